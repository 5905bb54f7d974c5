import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    add_conflicting_columns,
    documents,
    apply_random_edits,
    generate_text,
    collect_results,
)
from trailkeep.sources.folders import checkpoint_to_parquet

ITEM = generate_text(30, 900)
FOOTER = "All rights reserved, page {}."
CLEAN_ROWS = [
    (n, generate_text(200, n, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 8)
]


def create_documents_df(spark, rows):
    docs = documents(spark, rows, "lang source")
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, folder):
    rows = [(n, f"{text}\n{FOOTER.format(n)}", lang) for n, text, lang in CLEAN_ROWS]
    rows += [
        (101, "今天天气很好我们去公园"),
        (102, "12 34"),
        (103, None, "en"),
        (104, ""),
    ]
    rows += [(201, FOOTER.format(0), "en")]
    rows += [
        (301, CLEAN_ROWS[4][1], "en"),
        (None, apply_random_edits(CLEAN_ROWS[5][1], 2, 1), "de"),
        rows[6],
    ]
    rows += [(401, f"{generate_text(60, 901)} {apply_random_edits(ITEM, 2, 1)}", "en")]
    rows += [(501, generate_text(30_000, 902, "fr"))]
    docs, current_ids, dropped_by_stage = (
        create_documents_df(spark, rows),
        {row[0] for row in rows},
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_parquet(
            stage(
                spark,
                add_conflicting_columns(docs, "kept", "matches", "ambiguous"),
                folder,
            )
        )
        assert docs.dtypes == create_documents_df(spark, []).dtypes
        remaining_ids = {doc_id for (doc_id,) in collect_results(docs, "doc_id")}
        dropped_by_stage = [*dropped_by_stage, current_ids - remaining_ids]
        current_ids = remaining_ids
    assert dropped_by_stage == [{101, 102, 103, 104}, {201}, {301, None}, {401}]
    expected = [rows[0], *CLEAN_ROWS[1:], (*rows[-1], "fr")]
    actual = collect_results(docs, "doc_id", "text", "lang", "n_chars")
    assert sorted(actual) == [(*row, len(row[1])) for row in expected]
    packed_df = corpus_pipeline.pack_sequences(
        spark, add_conflicting_columns(docs, "length"), folder
    )
    assert {doc_id for (doc_id,) in collect_results(packed_df, "doc_id")} == current_ids


@pytest.mark.parametrize(
    ("name", "remaining"),
    [
        (name, count)
        for (name, _), count in zip(corpus_pipeline.STAGES, [6, 7, 10, 11, 11])
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, name, remaining):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage(spark, create_documents_df(spark, EDGE_CASE_ROWS), folder).count()
        == remaining
    )


@pytest.mark.parametrize("name", ["language_id", "decontamination"])
def test_filter_stage_evaluates_model_udf_once(spark, folder, capsys, name):
    dict(corpus_pipeline.STAGES)[name](
        spark, create_documents_df(spark, CLEAN_ROWS), folder
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_pipeline_handles_empty_input(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
