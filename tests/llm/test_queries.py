import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from trailkeep.llm import queries, sql
from trailkeep.llm.distinct import DistinctTexts
from trailkeep.llm.lanes import salted_left_join, with_salted_aggregates
from trailkeep.llm.tables import TABLE_SCHEMAS, resolve_tokenizer_path
from trailkeep.llm.tasks import text_udf
from trailkeep.llm.token_counts import count_tokens

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def max_partition_fraction(df) -> float:
    counts = [
        count for _, count in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.url_verdicts, sql.URL_VERDICTS),
    ],
    ids=["near_duplicate_groups", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    expected = connection.sql(statement)
    result_df = query(spark, sample_dir).select(expected.columns)
    assert_same_rows(collect_rows(result_df), expected.fetchall())


@pytest.mark.parametrize(
    "query", [queries.benchmark_leaks, queries.document_languages, queries.token_counts]
)
def test_per_document_query_runs_in_one_pass_without_shuffle(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "source" not in plan
    )


def test_url_verdicts_avoids_python_udfs_and_prunes_html_column(spark, sample_dir):
    plan = get_executed_plan(queries.url_verdicts(spark, sample_dir))
    assert not re.search("Python|Arrow|RDD|html", plan)


def test_suffix_dedup_reuses_text_shuffle_for_excerpts_and_removal(
    spark, sample_dir, with_settings
):
    with with_settings(NO_BROADCAST_CONF):
        plan = get_executed_plan(queries.suffix_dedup_plan(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1


def test_skewed_key_is_distributed_across_partitions(spark, with_settings):
    skewed_df = spark.range(4000).selectExpr(
        "id AS doc_id", "concat('same', id div 9999) AS text"
    )
    with with_settings(NO_BROADCAST_CONF):
        counts_df = with_salted_aggregates(
            skewed_df, "text", "doc_id", total=F.count("*")
        )
        assert collect_rows(counts_df.groupBy("total").count()) == [(4000, 4000)]
        joined_df = salted_left_join(
            skewed_df, skewed_df.groupBy("text").count(), "text", "doc_id"
        )
        texts = DistinctTexts.of(skewed_df, F.length("text"))
        annotated_df = texts.annotate(
            texts.table, lambda row: F.struct(row["copies"].alias("n"))
        )
        for df in (
            counts_df,
            joined_df.filter("count = 4000"),
            annotated_df.filter("n = 4000"),
        ):
            assert max_partition_fraction(df) < 0.45


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # The first text deliberately contains invalid UTF-8.
    texts = F.array(
        F.lit(b"a \xff b").cast("string"), F.lit("a \N{REPLACEMENT CHARACTER} b")
    )
    docs = spark.range(1).select(F.explode(texts).alias("text"))
    counts_df = count_tokens(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    invalid_row, replacement_row = collect_rows(
        counts_df.select("n_tokens", text_udf(lambda t: t, "string")("text"))
    )
    assert invalid_row == replacement_row
