"""Spark execution tests: scan pruning, window limit pushdown, skew handling and executor loss."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import day, people, record, table, version
from tests.compare import assert_matches_sql
from trailkeep import Archive, StoredTable
from trailkeep.operators.audit.reports import search_archive
from trailkeep.operators.joins import lookup_join
from trailkeep.plans.catalog import discover_plans
from trailkeep.plans.security import sql as security_sql

PLANS = discover_plans()

# Disable automatic broadcast joins and lower the AQE thresholds so test data counts as skewed.
LARGE_JOB_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def explained(capsys, with_settings):
    def get_physical_plan(df) -> str:
        with with_settings({"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_as_of_query_prunes_columns_and_pushes_down_filter(
    spark, sample_dir, explained
):
    scans = re.findall(
        r"FileScan .*", explained(PLANS["name_counts_as_of"](spark, sample_dir))
    )
    assert len(scans) == 2
    for scan in scans:
        assert (
            "struct<first_name:string,sys_start:timestamp_ntz,sys_end:timestamp_ntz>"
            in scan
        )
        assert "GreaterThan(sys_end" in scan


def test_current_query_does_not_scan_history(spark, sample_dir, explained):
    assert "person_history" not in explained(PLANS["person_current"](spark, sample_dir))


def test_file_pattern_is_pushed_down_to_scan(spark, sample_dir, explained):
    plan = explained(PLANS["audit_new_records"](spark, sample_dir))
    assert "StringStartsWith(file_name,ObjectAccessLog)" in plan
    assert "struct<event_time:timestamp_ntz,sequence_number:int>" in plan


@pytest.mark.parametrize("name", ["audit_new_records", "audit_reconcile"])
def test_archive_is_filtered_by_semi_join_before_shuffle(
    spark, sample_dir, with_settings, explained, name
):
    with with_settings(LARGE_JOB_CONF):
        plan = explained(PLANS[name](spark, sample_dir))
    no_shuffle = r"(?:(?!.*Exchange).*\n)*"
    assert re.search(
        rf"BroadcastHashJoin .*LeftSemi.*\n{no_shuffle}.*Scan .*audit_archive", plan
    )


@pytest.mark.parametrize(
    "name", ["audit_top_objects", "audit_review_sample", "audit_reconcile"]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_dir, explained, name
):
    assert re.search(
        r"WindowGroupLimit .*Partial", explained(PLANS[name](spark, sample_dir))
    )


def test_stored_table_as_of_query_prunes_year_partitions(spark, tmp_path, explained):
    people_table = people(spark, [], [version(1, "Ann", day(1), day(3))])
    snapshot_df = StoredTable.create(people_table, str(tmp_path)).table.as_of(day(2))
    assert re.search(
        r"PartitionFilters: \[[^\]]*sys_end_year#\d+ >= 2020", explained(snapshot_df)
    )
    assert snapshot_df.count() == 1


def test_stored_archive_search_prunes_date_partitions(spark, tmp_path, explained):
    archive_df = table(spark, "audit_archive", [record(day(1)), record(day(9))])
    result_df = search_archive(
        Archive.create(archive_df, str(tmp_path)).rows(), day(8), day(10)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2020-01-08", explained(result_df))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_with_aggregated_lookup_table(
    spark, with_settings, explained, how
):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k")
    df = spark.range(60_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("payload")
    )
    with with_settings(LARGE_JOB_CONF):
        joined_df = lookup_join(df, df.groupBy("k").count(), ["k"], how).agg(
            F.max(F.hash("*"))
        )
        joined_df.collect()
        assert "skew=true" in explained(joined_df)


@pytest.mark.parametrize("clustered", [False, True])
def test_large_partition_is_written_by_multiple_tasks(
    spark, tmp_path, with_settings, clustered
):
    records = [record(day(1) + timedelta(seconds=n), str(n**5)) for n in range(4000)]
    archive_df = table(spark, "audit_archive", records).repartition(8)
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
    }
    with with_settings(LARGE_JOB_CONF | small_partition_conf):
        Archive.create(archive_df, str(tmp_path), clustered)
    assert len(list(tmp_path.rglob("*.parquet"))) > 3


@pytest.mark.parametrize("name", ["role_closure", "key_chain"])
def test_iterative_results_survive_executor_loss(spark, awkward_dir, name):
    result_df = PLANS[name](spark, awkward_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert_matches_sql(result_df, awkward_dir, getattr(security_sql, name.upper()))
