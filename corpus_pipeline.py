"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last return only the ``documents`` columns. Every stage accepts empty input and
processes texts of any length without truncation.

Usage: ``spark-submit corpus_pipeline.py <data directory> <new output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.llm.decontamination import find_contamination, add_long_line_items
from trailkeep.llm.language import fit_language_model, identify_language
from trailkeep.llm.line_dedup import drop_template_lines
from trailkeep.llm.near_dedup import drop_near_duplicates
from trailkeep.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from trailkeep.llm.tables import read_corpus_table, resolve_tokenizer_path
from trailkeep.session import build_session
from trailkeep.sources.folders import checkpoint_to_parquet, interim_tables

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts it cannot identify.

    Null texts, texts with no letters and ambiguous texts are dropped. A null ``lang`` is filled
    with the prediction. If there are no labelled documents, the ambiguity check is skipped and
    every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    identified_df = identify_language(docs, model).filter(~F.col("ambiguous"))
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop texts left null or blank, and recompute ``n_chars``.

    Each template is kept in the first text that contains it, so that a widely duplicated article
    is not removed entirely.
    """
    cleaned_df = drop_template_lines(docs, keep_first=True).filter(
        F.col("text").rlike(r"\S")
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest ``doc_id`` in each group.

    Null texts and texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or one of its long lines.

    Null and empty texts are kept. If the benchmark is empty, no documents are dropped.
    """
    benchmark_df = add_long_line_items(read_corpus_table(spark, sf_dir, "benchmark"))
    return (
        find_contamination(docs, benchmark_df)
        .filter(~F.col("contaminated"))
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their token IDs and sequence positions.

    A null or empty text produces only the end-of-document token.
    """
    chunks_df = tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with interim_tables() as materialize:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_to_parquet(packing_stage(spark, docs, sf_dir))


def main() -> None:
    """Write the training sequences for the documents in a data folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus"), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
