"""Test that many small commits rewrite only the affected data and keep the folder count low."""

from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F

from tests.builders import day, create_df, record, table
from tests.compare import collect_row_counts, collect_rows
from trailkeep import Archive, Store
from trailkeep.operators.audit.load import load_records
from trailkeep.sources import datasets, folders
from trailkeep.sources.datasets import (
    MAX_FOLDERS,
    Replace,
    Upsert,
    select_folders_to_compact,
)


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_repeated_upserts_do_not_rewrite_large_or_unaffected_buckets(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = spark.range(200_000).select(
        F.col("id").alias("k"), F.xxhash64("id").alias("v")
    )
    store.commit(Replace("a", df, bucket_by=["k"]))
    initial_files = list_parquet_files(tmp_path)
    for value in range(100):
        store.commit(
            Upsert("a", create_df(spark, "k long, v long", [(7, value)]), ["k"])
        )
        store.tidy()
        assert len(list_parquet_files(tmp_path) - initial_files) <= MAX_FOLDERS
    assert initial_files < list_parquet_files(tmp_path)
    assert len(folders.list_created_paths(store.location)) < 4 * MAX_FOLDERS
    (pruned_df,) = store.read_near(create_df(spark, "k int", [(7,)]), "a")
    assert (
        collect_rows(pruned_df.filter("k = 7")) == [(7, 99)]
        and pruned_df.count() < 30_000
    )
    assert store.read("a").count() == 200_000


def test_folder_count_and_write_amplification_grow_logarithmically():
    sizes, total_rewritten = [], 0
    for _ in range(100_000):
        sizes.append(1)
        if to_compact := select_folders_to_compact(sizes, int):
            sizes[-len(to_compact) :], total_rewritten = [
                sum(to_compact)
            ], total_rewritten + sum(to_compact)
        assert len(sizes) <= 17
    assert total_rewritten < 17 * 100_000


def test_partial_compaction_preserves_tombstones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(datasets, "MAX_FOLDERS", 2)
    store = Store(spark, str(tmp_path))
    store.commit(
        Replace("a", spark.range(20_000).selectExpr("id AS k", "xxhash64(id) AS v"))
    )
    for change in [(1, 0), (2, 5), (2, 6), (3, 0), (3, 7)]:
        store.commit(
            Upsert(
                "a",
                create_df(spark, "k long, v long", [change]),
                ["k"],
                F.col("v") == 0,
            )
        )
    assert collect_row_counts(store.read("a").filter("k IN (1, 2, 3)")) == {
        (2, 6): 1,
        (3, 7): 1,
    }


def test_appends_limit_folders_per_partition_and_preserve_load_numbers(spark, tmp_path):
    archive = Archive.create(
        table(spark, "audit_archive", [record(day(1), "1")]), str(tmp_path)
    )
    initial_files = list_parquet_files(tmp_path)
    for load_no in range(2, 22):
        archive.append(
            table(spark, "audit_archive", [record(day(2, 0, load_no), str(load_no))])
        )
    assert archive.store.sweep() == []
    assert (
        initial_files < list_parquet_files(tmp_path)
        and len(list_parquet_files(tmp_path)) <= 1 + MAX_FOLDERS
    )
    result_df = archive.rows_since(0).select("statement", "load_no")
    assert collect_row_counts(result_df) == {
        (str(load_no), load_no): 1 for load_no in range(1, 22)
    }


def test_load_without_new_records_skips_commit(spark, tmp_path):
    records = [record(day(1) + timedelta(hours=9 * n)) for n in range(4)]
    archive = Archive.create(table(spark, "audit_archive", records), str(tmp_path))
    assert load_records(archive, table(spark, "audit_log", records)).load_no == 1
