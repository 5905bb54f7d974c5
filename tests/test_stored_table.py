import pytest
from pyspark.sql import functions as F

from tests.builders import (
    OPEN_END,
    change,
    day,
    people,
    table,
    read_parquet_values,
    version,
)
from tests.compare import collect_row_counts, collect_rows
from trailkeep import Store, StoredTable
from trailkeep.errors import (
    InconsistentTable,
    StoreError,
    UnknownBackupSetError,
    VersioningError,
)
from trailkeep.operators.versioning import backups, changes, edits, history
from trailkeep.operators.versioning.stored import (
    CURRENT,
    REJECTED_CHANGES,
    SET_ASIDE_HISTORY,
)
from trailkeep.sources.datasets import Replace
from trailkeep.sources.folders import checkpoint_to_parquet, written


@pytest.fixture
def stored(spark, tmp_path):
    current_rows = [version(1, "Ann", day(5)), version(2, "Bo", day(1))]
    periods = [("Annie", 1, 3), ("Anna", 3, 5)]
    history_rows = [
        version(1, name, day(start), day(end)) for name, start, end in periods
    ]
    versioned = people(
        spark, current_rows, [*history_rows, version(3, "Cy", day(1), day(7))]
    )
    return StoredTable.create(versioned, str(tmp_path))


@pytest.fixture
def backup_sets(spark):
    rows = [{"person_id": n, "first_name": f"set {n}", "backup_set": n} for n in (1, 2)]
    return table(spark, "person_backups", rows)


def rename(stored: StoredTable, person_id: int, name: str, changed_at) -> None:
    condition = F.col("person_id") == person_id
    stored.apply(
        edits.update(stored.table, condition, {"first_name": F.lit(name)}, changed_at)
    )


def read_stored_names(directory) -> list[str]:
    return sorted(filter(None, read_parquet_values(directory, "first_name")))


def test_update_writes_only_affected_rows(spark, tmp_path, stored):
    names_before = read_stored_names(tmp_path)
    rename(stored, 2, "Bob", day(9))
    assert read_stored_names(tmp_path) == sorted([*names_before, "Bo", "Bob"])
    reopened = StoredTable.open(spark, str(tmp_path)).table
    assert sorted(collect_rows(reopened.read().select("first_name"))) == [
        ("Ann",),
        ("Bob",),
    ]
    assert sorted(collect_rows(reopened.as_of(day(8)).select("first_name"))) == [
        ("Ann",),
        ("Bo",),
    ]


def test_create_fails_if_location_is_in_use(tmp_path, stored):
    with pytest.raises(StoreError):
        StoredTable.create(stored.table, str(tmp_path))


def test_purge_fails_while_versioning_is_enabled(stored):
    with pytest.raises(VersioningError):
        stored.purge_history()
    assert stored.table.history.count() == 3


def test_purge_removes_all_historical_values_from_disk(spark, tmp_path, stored):
    rename(stored, 2, "Bob", day(9))
    stored.merge(table(spark, "person_changes", [change(1, 2, "U", day(2), "too old")]))
    for _ in range(2):
        assert stored.expire_history() == []
        assert read_stored_names(tmp_path) == ["Ann", "Bob"]
    assert collect_rows(stored.table.as_of(day(8)).select("first_name")) == [("Ann",)]


def test_retention_keeps_versions_of_active_keys_valid_after_cutoff(tmp_path, stored):
    assert stored.expire_history(cutoff=day(3)) == []
    assert read_stored_names(tmp_path) == ["Ann", "Anna", "Bo"]
    assert stored.versioning


def test_purge_removes_report_checkpoints_and_lists_saved_reports(
    spark, shared_dir, stored
):
    unrelated_df = checkpoint_to_parquet(spark.range(3))
    report_df = changes.detect_mass_updates(stored.table, min_rows=1)
    written(report_df, str(shared_dir / "report"))
    assert read_parquet_values(shared_dir, "new_value").count("Anna") > 1
    assert stored.expire_history() == [f"file:{shared_dir}/report"]
    report_values = read_parquet_values(shared_dir / "report", "new_value")
    assert read_parquet_values(shared_dir, "new_value") == report_values
    assert unrelated_df.count() == 3


def test_retention_policy_applies_to_quarantined_changes(spark, tmp_path, stored):
    rejected = {"recent": (1, day(9)), "undated": (1, None)}
    rejected |= {"old": (1, day(2)), "deleted": (3, day(9))}
    feed = [
        change(n, key, "?", ts, name)
        for n, (name, (key, ts)) in enumerate(rejected.items())
    ]
    stored.merge(table(spark, "person_changes", feed))
    assert stored.expire_history(cutoff=day(3)) == []
    assert read_stored_names(tmp_path) == ["Ann", "Anna", "Bo", "recent", "undated"]


def test_enable_versioning_fails_until_history_is_repaired(spark, tmp_path):
    overlapping = 2 * [version(1, "old", day(1), day(9))]
    versioned = people(spark, [version(1, "new", day(5))], overlapping)
    stored = StoredTable.create(versioned, str(tmp_path))
    stored.disable_versioning()
    with pytest.raises(InconsistentTable):
        stored.enable_versioning()
    assert not StoredTable.open(spark, str(tmp_path)).versioning
    stored.mend_history(history.repair_history(stored.table))
    assert stored.versioning
    assert collect_rows(stored.table.history.select("sys_start", "sys_end")) == [
        (day(1), day(5))
    ]
    assert collect_rows(stored.store.read(SET_ASIDE_HISTORY).select("reason")) == [
        ("repeated",)
    ]


def test_merge_keeps_all_versions_and_is_idempotent(spark, stored):
    accepted = [change(2, 2, "U", day(9), "c"), change(1, 2, "U", day(9), "b")]
    rejected = {
        "missing_key": change(3, None, "U", day(9)),
        "missing_time": change(4, 1, "U", None),
        "unknown_op": change(5, 1, "u", day(9)),
        "stale": change(6, 3, "I", day(6)),
    }
    feed_df = table(spark, "person_changes", 2 * [*accepted, *rejected.values()])
    for _ in range(2):
        stored.merge(feed_df)
        versions_df = stored.table.all_versions().filter("person_id = 2")
        assert sorted(
            collect_rows(versions_df.select("first_name", "sys_start", "sys_end"))
        ) == [
            ("Bo", day(1), day(9)),
            ("b", day(9), day(9)),
            ("c", day(9), OPEN_END),
        ]
        quarantine_df = stored.store.read(REJECTED_CHANGES).select(
            "reason", "change_id"
        )
        assert collect_row_counts(quarantine_df) == {
            (reason, c["change_id"]): 1 for reason, c in rejected.items()
        }


def test_restore_overwrites_all_existing_data(tmp_path, stored, backup_sets):
    for _ in range(2):
        restored = backups.restore(backup_sets, 2, str(tmp_path))
        assert collect_rows(restored.read(CURRENT).select("first_name")) == [("set 2",)]
        assert read_stored_names(tmp_path) == ["set 2"]


def test_restore_of_unknown_backup_set_leaves_target_unchanged(
    spark, tmp_path, stored, backup_sets
):
    with pytest.raises(UnknownBackupSetError):
        backups.restore(backup_sets, 7, str(tmp_path))
    assert StoredTable.open(spark, str(tmp_path)).table.all_versions().count() == 5


def test_convert_marks_period_columns_hidden(spark, tmp_path, backup_sets):
    StoredTable.convert(backups.restore(backup_sets, 1, str(tmp_path)), ["person_id"])
    converted = StoredTable.open(spark, str(tmp_path)).table
    assert converted.history.schema == converted.current.schema
    hidden_columns = [
        field.name for field in converted.current.schema if field.metadata.get("hidden")
    ]
    assert hidden_columns == ["sys_start", "sys_end"]


def test_convert_rejects_duplicate_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(Replace(CURRENT, spark.range(2).select(F.lit(1).alias("key"), "id")))
    with pytest.raises(InconsistentTable):
        StoredTable.convert(store, ["key"])


def test_retention_validates_history_before_enabling_versioning(spark, tmp_path):
    versioned = people(
        spark, [version(1, "new", day(5))], [version(1, "old", day(1), day(9))]
    )
    stored = StoredTable.create(versioned, str(tmp_path))
    stored.disable_versioning()
    with pytest.raises(InconsistentTable):
        stored.expire_history(cutoff=day(2))
    assert not stored.versioning
