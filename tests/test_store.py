import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import create_df, read_parquet_values
from tests.compare import collect_row_counts, collect_rows
from trailkeep.errors import StoreError
from trailkeep.sources import datasets, folders
from trailkeep.sources.datasets import Append, Clear, Replace, Upsert
from trailkeep.sources.store import Store


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "k string, v int", list(rows))


@pytest.fixture
def store(spark, tmp_path, pairs):
    seeded_store = Store(spark, str(tmp_path / "store"))
    seeded_store.commit(
        Replace("a", pairs(("x", 1), (None, 2))), properties={"kept": 1}
    )
    return seeded_store


def test_reopened_store_reads_latest_commit(spark, store, pairs):
    store.commit(Append("a", pairs(("x", 1)).select("v", "k")), properties={"new": 2})
    reopened = Store(spark, store.location)
    result_df = reopened.read("a", commit_column="n")
    assert collect_row_counts(result_df) == {
        ("x", 1, 1): 1,
        (None, 2, 1): 1,
        ("x", 1, 2): 1,
    }
    assert reopened.properties == {"kept": 1, "new": 2}


def test_commit_is_atomic_when_one_write_fails(spark, tmp_path, store, pairs):
    failing_df = (
        pairs(("y", 3)).repartition(1).withColumn("v", F.raise_error("k").cast("int"))
    )
    with pytest.raises(PySparkException):
        store.commit(Replace("a", pairs(("z", 9))), Replace("b", failing_df))
    reopened = Store(spark, store.location)
    assert "b" not in reopened and reopened.read("a").count() == 2
    assert sorted(read_parquet_values(tmp_path, "v")) == [1, 2]


def test_stale_writer_cannot_commit_or_sweep(spark, store, pairs):
    Store(spark, store.location).commit(Replace("a", pairs(("other", 5))))
    with pytest.raises(StoreError):
        store.commit(Replace("a", pairs(("mine", 6))))
    with pytest.raises(StoreError):
        store.sweep()
    assert collect_rows(Store(spark, store.location).read("a")) == [("other", 5)]


def test_sweep_preserves_in_progress_commit(spark, store, pairs, monkeypatch):
    original_create_text = folders.create_text

    def sweep_then_create_text(*args):
        Store(spark, store.location).sweep()
        original_create_text(*args)

    monkeypatch.setattr(folders, "create_text", sweep_then_create_text)
    store.commit(Replace("a", pairs(("new", 9))))
    assert collect_rows(store.read("a")) == [("new", 9)]


def test_append_rejects_column_type_mismatch(store, pairs):
    with pytest.raises(StoreError, match="'v'"):
        store.commit(Append("a", pairs(("y", 3)).withColumn("v", F.lit("3"))))


def test_upserts_update_delete_and_reinsert_keys(store, pairs):
    store.commit(
        Upsert("a", pairs((None, 3), ("x", 0), ("y", 4)), ["k"], F.col("v") == 0)
    )
    assert collect_row_counts(store.read("a")) == {(None, 3): 1, ("y", 4): 1}
    store.commit(Upsert("a", pairs(("x", 5), ("y", 6)), ["k"]))
    assert collect_row_counts(store.read("a")) == {
        (None, 3): 1,
        ("x", 5): 1,
        ("y", 6): 1,
    }


def test_upserts_are_compacted_at_folder_limit(tmp_path, store, pairs, monkeypatch):
    monkeypatch.setattr(datasets, "MAX_FOLDERS", 3)
    for value in (3, 4, 5):
        store.commit(Upsert("a", pairs(("x", value)), ["k"]))
    store.sweep()
    assert sorted(read_parquet_values(tmp_path, "v")) == [2, 5]


def test_partitions_are_read_and_cleared_independently(spark, tmp_path):
    first, second = date(2020, 1, 1), date(2020, 1, 2)
    store = Store(spark, str(tmp_path))
    store.commit(
        Append("a", create_df(spark, "d date, v int", [(first, 1), (second, 2)]), "d")
    )
    assert collect_rows(store.read("a", [second])) == [(second, 2)]
    store.commit(Clear("a", [first]))
    assert store.partitions("a") == ["2020-01-02"]
    assert store.sweep() == []
    assert read_parquet_values(tmp_path, "v") == [2]


def test_folders_from_previous_run_are_reported_but_not_removed(
    spark, tmp_path, store, pairs
):
    shutil.copytree(tmp_path / "store", tmp_path / "inherited")
    copied_store = Store(spark, str(tmp_path / "inherited"))
    copied_store.commit(Replace("a", pairs(("new", 9))))
    (orphaned_folder,) = copied_store.sweep()
    assert sorted(read_parquet_values(Path(urlparse(orphaned_folder).path), "v")) == [
        1,
        2,
    ]
    assert collect_rows(copied_store.read("a")) == [("new", 9)]


def test_caller_supplied_path_is_never_removed(spark, tmp_path, store):
    assert not folders.remove_own(spark, store.location)
    assert (tmp_path / "store").exists()


def test_intermediate_data_is_written_to_shared_folder_and_cleaned_up(spark, pairs):
    with folders.computed_once(pairs(("x", 1))) as materialized_df:
        path = urlparse(materialized_df.inputFiles()[0]).path
        assert path.startswith(urlparse(folders.get_shared_folder(spark)).path)
    assert not Path(path).exists()


def test_shared_folder_uses_configured_checkpoint_dir(spark, tmp_path, with_settings):
    with with_settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with with_settings({"spark.checkpoint.dir": str(tmp_path)}):
            scratch_dir = Path(
                urlparse(folders.create_scratch_folder(spark, "probe")).path
            )
    assert scratch_dir.is_dir() and scratch_dir.is_relative_to(tmp_path)
