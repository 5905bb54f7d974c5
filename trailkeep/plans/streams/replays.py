"""Plans that replay input tables through a streaming job and return its persisted output.

Rows arrive out of order across several batches, and the job restarts from its checkpoint for
each batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailkeep.operators.audit.archive import Archive
from trailkeep.operators.versioning.stored import StoredTable
from trailkeep.plans.common import (
    CAPTURED_COLUMNS,
    PERSON_KEY,
    copy_archive,
    format_archive_rows,
    is_on_person_table,
    copy_person_table,
    format_stored_versions,
)
from trailkeep.schemas import LOAD_KEY
from trailkeep.sources.folders import create_scratch_folder
from trailkeep.sources.log_files import scan_log
from trailkeep.sources.tables import read_table, read_tables
from trailkeep.streaming import audit, monitors, versioning
from trailkeep.streaming.replay import Inbox, replay


def audit_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture audit events from a stream and return the final log contents."""
    audit_log, specs = read_tables(spark, data_dir, "audit_log", "audit_specs")
    event_inbox = Inbox(audit_log)
    log_dir = create_scratch_folder(spark, "log")
    replay(
        [event_inbox],
        partial(audit.start_capture, event_inbox.stream(), specs, log_dir),
    )
    return scan_log(spark, log_dir).select(*CAPTURED_COLUMNS)


def audit_persist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log into the archive and return the new rows, deduplicated by load key."""
    log_inbox = Inbox(read_table(spark, data_dir, "audit_log"))
    archive = copy_archive(spark, data_dir)
    location = archive.store.location
    replay(
        [log_inbox], partial(audit.start_table_load, spark, log_inbox.folder, location)
    )
    new_rows = Archive.open(spark, location).rows_since(archive.load_no)
    return format_archive_rows(new_rows.dropDuplicates(list(LOAD_KEY)))


def denial_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for logins denied at least five times in a ten-minute window."""
    log_inbox = Inbox(read_table(spark, data_dir, "audit_log"))
    location = create_scratch_folder(spark, "alerts")
    replay(
        [log_inbox], partial(monitors.start_denial_alerts, log_inbox.stream(), location)
    )
    return monitors.read_findings(spark, location)


def first_access_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each login's first access to an object it has not accessed before."""
    audit_log, archive = read_tables(spark, data_dir, "audit_log", "audit_archive")
    log_inbox = Inbox(audit_log)
    location = create_scratch_folder(spark, "first-accesses")
    replay(
        [log_inbox],
        partial(monitors.start_first_accesses, log_inbox.stream(), archive, location),
    )
    return monitors.read_findings(spark, location)


def unaudited_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the person change feed to the audit log and return changes with no audit record."""
    change_inbox, log_inbox = map(
        Inbox, read_tables(spark, data_dir, "person_changes", "audit_log")
    )
    audit_records = log_inbox.stream().filter(is_on_person_table())
    location = create_scratch_folder(spark, "unaudited")
    start_query = partial(
        monitors.start_unaudited_changes,
        change_inbox.stream(),
        PERSON_KEY,
        audit_records,
        location,
    )
    replay([change_inbox, log_inbox], start_query)
    return monitors.read_findings(spark, location)


def versioned_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed changes, including late data, into the person table; return all versions."""
    change_inbox = Inbox(read_table(spark, data_dir, "person_changes"))
    location = copy_person_table(spark, data_dir).store.location
    replay(
        [change_inbox], partial(versioning.start_merge, change_inbox.stream(), location)
    )
    return format_stored_versions(StoredTable.open(spark, location))


def name_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update first-name counts incrementally so that a mass rename is visible immediately."""
    change_feed, persons = read_tables(spark, data_dir, "person_changes", "persons")
    change_inbox = Inbox(change_feed)
    location = create_scratch_folder(spark, "name-counts")
    start_query = partial(
        versioning.start_value_counts,
        change_inbox.stream(),
        persons,
        PERSON_KEY,
        "first_name",
        location,
    )
    replay([change_inbox], start_query)
    return versioning.read_value_counts(spark, location)
