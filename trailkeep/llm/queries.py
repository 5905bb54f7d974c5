"""Predefined reports, each applying one operator to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.llm.decontamination import find_contamination
from trailkeep.llm.language import fit_language_model, identify_language
from trailkeep.llm.line_dedup import drop_template_lines
from trailkeep.llm.near_dedup import find_near_duplicates
from trailkeep.llm.packing import tokenize_and_split, pack_pieces
from trailkeep.llm.span_dedup import remove_repeated_spans
from trailkeep.llm.suffix_dedup import remove_duplicate_substrings
from trailkeep.llm.tables import read_corpus_table, resolve_tokenizer_path
from trailkeep.llm.token_counts import count_tokens
from trailkeep.llm.url_filter import (
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)

# Crawl policy rules as (host, path, verdict).
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# URL patterns for adult content, gambling, drug sales, spam, advertising and login pages.
BLOCKED_PATTERNS = (
    *("^adult^", "^porn^", "^xxx^"),
    *("^casino^", "^poker^", "^bets^", "^betting^"),
    *("^cheap^*^pills^", "^viagra^"),
    *("^spam^", "^ads^*^track", "/adserver/"),
    *("/wp-login.php", "/login?"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_texts(spark, data_dir), benchmark_df).select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.array_min("matches.item_id").alias("first_item_id"),
        F.array_min("matches.edits").alias("fewest_edits"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the minimum ID in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(_texts(spark, data_dir), threshold)
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions_df = identify_language(
        docs_df, fit_language_model(docs_df.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    capacity: int = 4096,
) -> DataFrame:
    """Assign each document piece to a training sequence, with a checksum of its token IDs."""
    pieces_df = tokenize_and_split(
        _texts(spark, data_dir), resolve_tokenizer_path(tokenizer), capacity, end_id=1
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def line_dedup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    cleaned_df = drop_template_lines(_texts(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "text", F.size("dropped").alias("n_dropped_lines")
    )


def suffix_dedup_plan(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Report each document's bytes in long duplicate substrings, with a checksum of the rest."""
    return remove_duplicate_substrings(_texts(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl policy, falling back to the blocked patterns."""
    sites_df = _literal_table(spark, SITE_RULES).toDF("host", "path", "verdict")
    patterns_df = _literal_table(
        spark, [(pattern, "block") for pattern in BLOCKED_PATTERNS]
    )
    rules_df = compile_site_rules(sites_df).union(
        compile_pattern_rules(patterns_df.toDF("pattern", "verdict"))
    )
    verdicts_df = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def span_dedup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence of each."""
    deduplicated_df = remove_repeated_spans(_texts(spark, data_dir))
    n_removed_sentences = F.size("removed").alias("n_removed_sentences")
    return deduplicated_df.select(
        "doc_id", "text", n_removed_sentences, "n_removed_chars"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context limit."""
    return count_tokens(
        _texts(spark, data_dir), resolve_tokenizer_path(tokenizer)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "n_whole",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _literal_table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a small DataFrame of literals, avoiding the Python workers ``createDataFrame`` starts."""
    return spark.tvf.inline(F.array(*(F.struct(*map(F.lit, row)) for row in rows)))
