"""Tests for late data, restarts and batch replays. Each ``catch_up`` restarts from the checkpoint."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    OPEN_END,
    change,
    day,
    deliver,
    people,
    record,
    table,
    version,
)
from tests.compare import collect_row_counts, collect_rows
from trailkeep import Archive, Store, StoredTable, StreamRun
from trailkeep.errors import VersioningError
from trailkeep.operators.audit.load import QUARANTINE
from trailkeep.operators.versioning import edits
from trailkeep.schemas import TABLES
from trailkeep.sources import folders
from trailkeep.streaming import audit, monitors, versioning
from trailkeep.streaming.runtime import read_folder_stream


class StreamingHarness:
    """Manage the directories, test input and execution of a streaming query."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark = spark
        self.folder = base_dir
        self.monkeypatch = monkeypatch
        self.location = str(base_dir / "result")
        self.run = StreamRun(str(base_dir / "progress"), until_caught_up=True)

    def send(self, table_name: str, *rows: dict) -> str:
        return deliver(self.folder / table_name, table_name, list(rows))

    def stream(self, table_name: str):
        return read_folder_stream(self.spark, self.send(table_name), TABLES[table_name])

    def catch_up(self, start_query) -> None:
        start_query(self.run).awaitTermination()

    def catch_up_with_replay(
        self, start_query, target=Store, method_name: str = "commit"
    ) -> None:
        """Inject a failure right after a batch is written, then restart to replay that batch."""
        original_write = getattr(target, method_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("crashed before the batch was confirmed")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(target, method_name, write_then_fail)
            self.catch_up(start_query)
        self.catch_up(start_query)

    def findings(self, *columns: str) -> list[tuple]:
        return sorted(
            collect_rows(
                monitors.read_findings(self.spark, self.location).select(*columns)
            )
        )


@pytest.fixture
def rig(spark, tmp_path, monkeypatch):
    return StreamingHarness(spark, tmp_path, monkeypatch)


def test_captured_events_are_written_to_size_limited_files_and_archived(
    spark, tmp_path, rig
):
    spec = {"database_name": "shop", "action_group": "OBJECT_ACCESS", "enabled": True}
    specs_df = table(spark, "audit_specs", [spec])
    log_dir = tmp_path / "log"
    events_df = rig.stream("audit_log")
    start_query = partial(
        audit.start_capture, events_df, specs_df, str(log_dir), max_file_bytes=2048
    )
    rig.send(
        "audit_log",
        *(record(day(n)) for n in (1, 2, 3)),
        record(day(4), schema_name="sys")
    )
    rig.catch_up_with_replay(start_query, folders, "rename")
    rig.send("audit_log", record(day(5)))
    processing_time_query = start_query(StreamRun(rig.run.checkpoint))
    processing_time_query.processAllAvailable()
    processing_time_query.stop()
    assert (
        max(
            pq.ParquetFile(path).metadata.num_rows
            for path in log_dir.rglob("*.parquet")
        )
        == 2
    )

    (log_dir / "notes.txt").write_text("not Parquet")
    load_run = StreamRun(str(tmp_path / "loading"), until_caught_up=True)
    audit.start_load(spark, str(log_dir), rig.location, load_run).awaitTermination()
    archived_df = Archive.open(spark, rig.location).rows().select(F.day("event_time"))
    assert sorted(collect_rows(archived_df)) == [(1,), (2,), (3,), (5,)]


def test_load_is_idempotent_on_replay(spark, rig):
    start_query = partial(
        audit.start_load, spark, rig.send("audit_log", record(day(9))), rig.location
    )
    rig.catch_up(start_query)
    rig.send("audit_log", record(day(9)), record(day(1)), record(day(1)), record(None))
    rig.catch_up_with_replay(start_query)
    archive = Archive.open(spark, rig.location)
    assert collect_row_counts(archive.rows().select("event_time")) == {
        (day(9),): 1,
        (day(1),): 2,
    }
    assert archive.store.read(QUARANTINE).count() == 1


def test_stream_loads_nothing_when_no_files_match(spark, rig):
    log_dir = rig.send("audit_log", record(day(9)))
    audit.start_load(
        spark, log_dir, rig.location, rig.run, "Missing"
    ).awaitTermination()
    assert Archive.open(spark, rig.location).rows().isEmpty()


def test_late_denial_updates_existing_alert(rig):
    denials = {n: record(day(1, 0, n), offset=n, succeeded=False) for n in (1, 4, 5)}
    log_df = rig.stream("audit_log")
    start_query = partial(
        monitors.start_denial_alerts, log_df, rig.location, min_denials=2
    )
    rig.send(
        "audit_log", denials[4], denials[5], record(day(30), offset=9, succeeded=False)
    )
    rig.catch_up(start_query)
    assert rig.findings("window_start", "denials") == [(day(1), 2)]
    rig.send("audit_log", denials[1], denials[5])
    rig.catch_up_with_replay(start_query)
    assert rig.findings("denials", "first_denied") == [
        (2, day(1, 0, 1)),
        (3, day(1, 0, 1)),
    ]
    assert any(rig.folder.rglob("*.changelog")), "the state should be RocksDB's"


def test_late_record_updates_first_access_time(spark, rig):
    baseline = [record(day(1)), record(day(1), object_name="vault", succeeded=False)]
    archive_df = table(spark, "audit_archive", baseline)
    start_query = partial(
        monitors.start_first_accesses, rig.stream("audit_log"), archive_df, rig.location
    )
    rig.send("audit_log", record(day(5)), record(day(5), object_name="vault"))
    rig.catch_up(start_query)
    rig.send("audit_log", *(record(day(n), object_name="vault") for n in (3, 7)))
    rig.catch_up_with_replay(start_query)
    assert rig.findings("object_name", "first_seen") == [("vault", day(3))]


def test_finding_is_retracted_when_matching_audit_record_arrives(rig):
    changes = {n: change(n, 1, "U", day(n), changed_by="ann") for n in (2, 3, 4)}
    audit_records = {n: record(day(n - 1, 23, 59, 55), action_id="UPD") for n in (2, 3)}
    feed_df = rig.stream("person_changes")
    log_df = rig.stream("audit_log")
    start_query = partial(
        monitors.start_unaudited_changes, feed_df, ["person_id"], log_df, rig.location
    )
    rig.send("person_changes", changes[2], changes[4])
    rig.send("audit_log", audit_records[3])
    rig.catch_up(start_query)
    assert rig.findings("change_id") == [(2,), (4,)]
    rig.send("person_changes", *changes.values())
    rig.send("audit_log", audit_records[2])
    rig.catch_up_with_replay(start_query)
    assert rig.findings("change_id") == [(4,)]


def test_late_changes_are_merged_into_history(spark, rig):
    def collect_versions(stored: StoredTable) -> list[tuple]:
        versions_df = stored.table.all_versions()
        return sorted(
            collect_rows(versions_df.select("sys_start", "sys_end", "first_name"))
        )

    StoredTable.create(people(spark, [version(1, "given", day(1))]), rig.location)
    start_query = partial(
        versioning.start_merge, rig.stream("person_changes"), rig.location
    )
    rig.send("person_changes", change(4, 1, "U", day(8), "last"))
    rig.catch_up(start_query)
    rig.send(
        "person_changes", change(3, 1, "D", day(5)), change(2, 1, "U", day(3), "early")
    )
    rig.catch_up_with_replay(start_query)
    stored = StoredTable.open(spark, rig.location)
    expected = [
        (day(1), day(3), "given"),
        (day(3), day(5), "early"),
        (day(8), OPEN_END, "last"),
    ]
    assert collect_versions(stored) == expected

    edit_df = edits.update(
        stored.table, F.lit(True), {"first_name": F.lit("by hand")}, day(9)
    )
    with pytest.raises(VersioningError):
        stored.apply(edit_df)
    versioning.close_feed(stored)
    assert collect_versions(stored) == expected
    stored.apply(edit_df)

    rig.send(
        "person_changes",
        change(5, 1, "U", day(4), "too late"),
        change(6, 1, "D", day(10)),
    )
    rig.catch_up(start_query)
    closed_versions = [(day(8), day(9), "last"), (day(9), day(10), "by hand")]
    assert (
        collect_versions(StoredTable.open(spark, rig.location))
        == expected[:2] + closed_versions
    )


def test_value_counts_use_latest_change_regardless_of_arrival_order(spark, rig):
    current_df = people(spark, [version(n, "Ann", day(2)) for n in (1, 2, 3)]).current
    feed_df = rig.stream("person_changes")
    start_query = partial(
        versioning.start_value_counts,
        feed_df,
        current_df,
        ["person_id"],
        "first_name",
        rig.location,
    )
    rig.send(
        "person_changes",
        change(5, 1, "U", day(5), None),
        change(6, 2, "U", day(2), "Bo"),
    )
    rig.catch_up(start_query)
    late_changes = [
        change(1, 1, "U", day(4), "Cy"),
        change(2, 3, "D", day(1)),
        change(7, 2, "D", day(2)),
    ]
    rig.send("person_changes", *late_changes)
    rig.catch_up_with_replay(start_query)
    counts_df = versioning.read_value_counts(spark, rig.location)
    assert collect_row_counts(counts_df) == {("Ann", 3, 1): 1, (None, 0, 1): 1}
