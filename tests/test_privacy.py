"""Tests for personal data erasure and export. All names and addresses are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    change,
    day,
    create_df,
    people,
    record,
    table,
    read_parquet_values,
    version,
)
from tests.compare import collect_rows
from trailkeep import Archive, Store, StoredTable
from trailkeep.operators import privacy
from trailkeep.operators.audit import load, maintenance
from trailkeep.operators.skew import MIN_SLICE_ROWS_SETTING
from trailkeep.plans.privacy.requests import person_data_export
from trailkeep.sources.datasets import Replace

STATEMENTS = {
    "email = 'ann@a.test' OR 'bo@b.test'": "email = '[erased]' OR 'bo@b.test'",
    "'old@a.test'ann@a.test'": "'[erased]'[erased]'",
    "ann@a.test'ANN@a.test''ann@a.test": "ann@a.test'ANN@a.test''ann@a.test",
    "": "",
    None: None,
}


def test_retry_of_interrupted_erasure_removes_personal_data_from_disk(
    spark, tmp_path, monkeypatch
):
    current_rows = [
        version(1, "Ann", day(2), email="ann@a.test"),
        version(2, "Bo", day(1), email="bo@b.test"),
    ]
    people_table = people(
        spark, current_rows, [version(1, "Annie", day(1), day(2), email="")]
    )
    stored_table = StoredTable.create(people_table, str(tmp_path / "people"))
    stored_table.merge(
        table(spark, "person_changes", [change(1, 1, "?", day(3), "Anna")])
    )
    backups = Store(spark, str(tmp_path / "backups"))
    backup_rows = [
        {"person_id": 1, "first_name": "Nan", "email": "old@a.test"},
        {"first_name": "Nobody"},
    ]
    backups.commit(Replace("sets", table(spark, "person_backups", backup_rows)))
    records = [record(day(n), text) for n, text in enumerate(STATEMENTS, start=1)]
    archive = Archive.create(
        table(spark, "audit_archive", records), str(tmp_path / "hot")
    )
    cold_archive = Archive.open_or_create(spark, str(tmp_path / "cold"))
    maintenance.move_to_cold(archive, cold_archive, day(2).date())
    load.load_records(
        archive, table(spark, "audit_log", [record(None, "'ann@a.test'")])
    )

    person_ids_df = create_df(spark, "person_id long", [(1,), (1,), (None,)])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(privacy, "_delete_rows", None)
        privacy.erase(person_ids_df, stored_table, [backups], archive)
    reopened = StoredTable.open(spark, stored_table.store.location)
    assert privacy.erase(person_ids_df, reopened, [backups], archive) == []

    assert reopened.versioning
    assert collect_rows(reopened.table.all_versions().select("person_id")) == [(2,)]
    assert sorted(read_parquet_values(tmp_path, "first_name")) == ["Bo", "Nobody"]
    expected = [*STATEMENTS.values(), "'[erased]'"]
    assert sorted(read_parquet_values(tmp_path, "statement"), key=str) == sorted(
        expected, key=str
    )


def test_export_document_counts_distinct_rows_per_value(spark):
    history_rows = [
        *2 * [version(1, "Ann", day(1), day(2))],
        version(1, "Ann", day(2), day(3), city=""),
    ]
    people_table = people(
        spark, [version(1, "ann", day(3)), version(2, None, day(1))], history_rows
    )
    documents_df = privacy.build_personal_data_documents(
        people_table.current,
        {"versions": people_table.history},
        people_table.keys,
        people_table.data_columns,
    )
    ((person_id, values),) = collect_rows(documents_df)
    assert person_id == 1 and [tuple(value.values()) for value in values] == [
        ("city", "", False, 1),
        ("first_name", "Ann", False, 2),
        ("first_name", "ann", True, 0),
    ]


def test_export_writes_one_json_line_per_selected_person(spark, sample_dir, tmp_path):
    selected_df = (
        spark.read.parquet(f"{sample_dir}/persons.parquet")
        .orderBy("person_id")
        .limit(3)
    )
    person_data_export(spark, sample_dir, selected_df, str(tmp_path / "out"))
    lines = b"".join(
        path.read_bytes() for path in tmp_path.glob("out/*.json")
    ).splitlines()
    exported_ids = sorted((json.loads(line)["person_id"],) for line in lines)
    assert exported_ids == collect_rows(selected_df.select("person_id"))


def test_large_export_scales_task_count_instead_of_task_size(spark, monkeypatch):
    monkeypatch.setattr(privacy, "VALUES_PER_TASK", 200, raising=False)
    df = spark.range(6000).select(
        "id", (F.col("id") % 7).alias("a"), F.lit("x").alias("b")
    )
    documents_df = privacy.build_personal_data_documents(df, {}, ["id"], ["a", "b"])
    sizes_df = documents_df.select(
        F.spark_partition_id().alias("task"), F.size("values").alias("size")
    )
    values_per_task = [
        count for _, count in collect_rows(sizes_df.groupBy("task").sum("size"))
    ]
    assert sum(values_per_task) == 12_000 and max(values_per_task) < 400


def test_skewed_person_key_produces_single_document(spark, with_settings):
    current_df = create_df(spark, "k long, name string", [(1, "Ann"), (2, "Bo")])
    history_df = spark.range(5000).select(
        F.lit(1).alias("k"), F.lit("Ann").alias("name"), "id"
    )
    with with_settings({MIN_SLICE_ROWS_SETTING: "100"}):
        other_sources = {"versions": history_df.union(history_df)}
        documents_df = privacy.build_personal_data_documents(
            current_df, other_sources, ["k"], ["name"]
        )
    actual = sorted(collect_rows(documents_df.select("k", F.inline("values"))))
    assert actual == [(1, "name", "Ann", True, 5000), (2, "name", "Bo", True, 0)]
