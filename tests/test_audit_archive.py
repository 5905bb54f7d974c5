import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import day, deliver, record, table, read_parquet_values
from tests.compare import collect_row_counts, collect_rows
from trailkeep import Archive
from trailkeep.errors import InvalidRecordsError, LoadFailed, StoreError
from trailkeep.operators.audit import events, exports, load, maintenance
from trailkeep.operators.audit.load import LoadOptions
from trailkeep.schemas import ARCHIVE_COLUMNS
from trailkeep.sources import folders


@pytest.fixture
def archive(spark, tmp_path):
    df = table(
        spark, "audit_archive", [*2 * [record(day(2), "old")], record(day(5), "recent")]
    )
    return Archive.create(df, str(tmp_path / "hot"))


@pytest.fixture
def cold(spark, tmp_path):
    return Archive.open_or_create(spark, str(tmp_path / "cold"))


@pytest.fixture
def log(spark):
    return lambda *records: table(spark, "audit_log", list(records))


def collect_statements(df) -> list[str]:
    return sorted(text for (text,) in collect_rows(df.select("statement")))


def test_initial_load_creates_archive(spark, tmp_path):
    records = [record(day(1), "own"), record(day(2), "other", file_name="SignIns")]
    log_dir = deliver(tmp_path / "log", "audit_log", records)
    location = str(tmp_path / "archive")
    report = load.load_log_table(spark, log_dir, location)
    created = Archive.open(spark, location)
    assert (report.staged, report.rejected) == (1, 0)
    assert created.columns == list(ARCHIVE_COLUMNS) and collect_statements(
        created.rows()
    ) == ["own"]


@pytest.mark.parametrize("time_cells", [1, 4, 100])
def test_load_detects_new_records_by_key_only(archive, log, monkeypatch, time_cells):
    monkeypatch.setattr(events, "MAX_TIME_CELLS", time_cells)
    log_df = log(
        record(day(2), "same key"),
        record(day(2), "second piece", sequence_number=2),
        record(day(1), "late"),
        *2 * [record(day(6), "twice")],
        record(None, "invalid"),
    )
    for _ in range(2):
        load.load_records(archive, log_df)
        assert collect_statements(archive.rows_since(1)) == [
            "late",
            "second piece",
            "twice",
            "twice",
        ]
        assert collect_statements(archive.store.read(load.QUARANTINE)) == ["invalid"]


@settings(max_examples=3)
@given(st.lists(st.sets(st.integers(1, 9), min_size=2), min_size=2, max_size=3))
def test_overlapping_batches_load_each_record_once(spark, tmp_path_factory, batches):
    archive = Archive.open_or_create(spark, str(tmp_path_factory.mktemp("archive")))
    for batch in batches:
        records = [
            record(day(1 + n // 2), str(n), sequence_number=n % 2) for n in batch
        ]
        load.load_records(archive, table(spark, "audit_log", records))
    assert collect_statements(archive.rows()) == sorted(map(str, set().union(*batches)))


def test_strict_load_fails_before_append_and_cleans_up_staging(tmp_path, archive, log):
    with pytest.raises(InvalidRecordsError, match="missing:event_time"):
        load.load_records(
            archive, log(record(day(9)), record(None)), LoadOptions(strict=True)
        )
    assert (
        archive.rows().count() == len(read_parquet_values(tmp_path, "statement")) == 3
    )


def test_load_failing_before_commit_is_rolled_back(
    spark, tmp_path, archive, log, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("the file system went away")

    log_df = log(record(day(9), "a"), record(day(9), "b"))
    with monkeypatch.context() as patch, pytest.raises(LoadFailed) as exc_info:
        patch.setattr(folders, "create_text", raise_os_error)
        patch.setattr(folders, "remove_own", lambda *_: False)
        load.load_records(archive, log_df)
    assert exc_info.value.step == "append"
    assert read_parquet_values(tmp_path, "statement").count("a") == 2
    reopened = Archive.open(spark, archive.store.location)
    assert collect_statements(reopened.rows()) == ["old", "old", "recent"]
    load.load_records(reopened, log_df)
    assert sorted(read_parquet_values(tmp_path, "statement")) == [
        "a",
        "b",
        "old",
        "old",
        "recent",
    ]


def test_deduplicating_load_keeps_first_record_per_custom_key(archive, log):
    log_df = log(
        record(day(2), "second", offset=2, session_id=60),
        record(day(2), "first", offset=1, session_id=60),
        record(day(2), "archived key", offset=0),
    )
    options = LoadOptions(
        load.OnePerNewKey(["event_time", "session_id", "server_principal_sid"])
    )
    for _ in range(2):
        load.load_records(archive, log_df, options)
        assert collect_statements(archive.rows_since(1)) == ["first"]
        assert collect_rows(archive.store.read(load.DROPPED)) == [(day(2), 60, None, 1)]


def test_deduplication_key_requires_event_time():
    with pytest.raises(ValueError):
        load.OnePerNewKey(["session_id"])


def test_lost_event_recovery_is_idempotent(archive, log):
    log_df = log(
        record(day(2), "old"), *2 * [record(day(2), "lost")], record(day(9), "new")
    )
    for _ in range(2):
        load.load_records(archive, log_df, LoadOptions(load.LostEvents()))
        assert collect_statements(archive.rows_since(1)) == ["lost"]


def test_export_load_preserves_100_nanosecond_precision(spark, tmp_path):
    def make_export_row(export_no: int, line_no: int, last_digit: str) -> dict:
        event_time = f"2020-01-01 00:00:00.000000{last_digit}"
        payload = json.dumps(record(event_time, succeeded=1, is_column_permission=0))
        return {
            "file_name": "e",
            "line_no": line_no,
            "export_no": export_no,
            "line": payload,
        }

    rows = [
        make_export_row(1, 1, "1"),
        make_export_row(2, 2, "1"),
        make_export_row(2, 3, "9"),
        make_export_row(2, 4, ""),
    ]
    for _ in range(2):
        exports.load_exports(table(spark, "audit_export", rows), str(tmp_path))
        archive = Archive.open(spark, str(tmp_path))
        assert sorted(
            collect_rows(
                archive.rows().select(exports.format_exact_event_time(), "export_no")
            )
        ) == [
            ("2020-01-01 00:00:00.0000001", 1),
            ("2020-01-01 00:00:00.0000009", 2),
        ]
        quarantine_df = archive.store.read(load.QUARANTINE).select("line_no", "reasons")
        assert collect_rows(quarantine_df) == [(4, ["bad_value:event_time"])]


def test_compaction_writes_one_sorted_compressed_file_per_small_partition(
    tmp_path, archive, log
):
    for hour in (9, 3):
        load.load_records(archive, log(record(day(5, hour), f"at {hour}")))
    counts_before = collect_row_counts(archive.rows())
    assert maintenance.compact(archive) == []
    assert collect_row_counts(archive.rows()) == counts_before
    (path,) = tmp_path.rglob("event_date=2020-01-05/*.parquet")
    assert pq.ParquetFile(path).read()["statement"].to_pylist() == [
        "recent",
        "at 3",
        "at 9",
    ]
    assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "ZSTD"


def test_move_to_cold_can_be_retried_if_interrupted_after_copy(
    tmp_path, archive, cold, log
):
    cutoff = date(2020, 1, 5)
    maintenance.copy_to_cold(archive, cold, cutoff)
    load.load_records(archive, log(record(day(2, 12), "late")))
    all_statements = ["late", "old", "old", "recent"]
    assert collect_statements(maintenance.union_tiers(archive, cold)) == all_statements
    for _ in range(2):
        assert maintenance.move_to_cold(archive, cold, cutoff) == []
        assert collect_statements(cold.rows()) == all_statements[:3]
        assert read_parquet_values(tmp_path / "hot", "statement") == ["recent"]


def test_rows_remain_in_hot_tier_until_copy_completes(archive, cold, monkeypatch):
    original_append = cold.append
    monkeypatch.setattr(cold, "append", lambda df: original_append(df.limit(1)))
    with pytest.raises(StoreError):
        maintenance.move_to_cold(archive, cold, date(2020, 1, 5))
    assert archive.rows().count() == 3
    # The retry is also limited to one row, but only one row is still missing.
    maintenance.move_to_cold(archive, cold, date(2020, 1, 5))
    assert collect_statements(cold.rows()) == ["old", "old"]


def test_default_load_skips_records_moved_through_two_tiers(
    spark, tmp_path, archive, cold, log
):
    maintenance.move_to_cold(archive, cold, date(2020, 1, 5))
    frozen_tier = Archive.open_or_create(spark, str(tmp_path / "frozen"))
    maintenance.move_to_cold(cold, frozen_tier, date(2020, 1, 5))
    reopened = Archive.open(spark, archive.store.location)
    load.load_records(reopened, log(record(day(2), "old"), record(day(2, 1), "late")))
    assert collect_statements(reopened.rows()) == ["late", "recent"]


def test_load_skips_keys_in_explicitly_configured_tiers(archive, cold, log):
    options = LoadOptions(other_tiers=[archive.store.location])
    load.load_records(cold, log(record(day(2), "old"), record(day(3), "new")), options)
    assert collect_statements(cold.rows()) == ["new"]


def test_load_fails_if_cold_tier_is_unreadable(tmp_path, archive, cold, log):
    maintenance.move_to_cold(archive, cold, date(2020, 1, 5))
    (tmp_path / "cold").rename(tmp_path / "unmounted")
    with pytest.raises(LoadFailed):
        load.load_records(archive, log(record(day(9), "new")))
    assert collect_statements(archive.rows()) == ["recent"]


def test_load_reads_only_files_matching_glob(spark, tmp_path, archive):
    records = [record(day(9), "own", file_name=None), record(None, file_name=None)]
    log_dir = deliver(tmp_path / "log", "audit_log", records)
    location = archive.store.location
    (tmp_path / "log" / "notes.txt").write_text("not Parquet")
    assert load.load_log(spark, log_dir, location, "Nothing*").staged == 0
    assert load.load_log(spark, log_dir, location).staged == 1
    (rejected,) = Archive.open(spark, location).store.read(load.QUARANTINE).collect()
    assert rejected.file_name.endswith("ObjectAccessLog_0.parquet")
