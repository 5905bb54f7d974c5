"""Jobs that load and maintain the audit archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.operators.audit import exports, load, maintenance
from trailkeep.operators.audit.archive import Archive, cluster_by_key
from trailkeep.operators.audit.rolling import load_rolling
from trailkeep.operators.audit.validation import validate_records, get_valid_records
from trailkeep.operators.joins import lookup_join
from trailkeep.plans.common import (
    copy_archive,
    format_archive_rows,
    read_audit_records,
    saved,
)
from trailkeep.schemas import LOAD_KEY
from trailkeep.sources.folders import DEFAULT_CODEC, create_scratch_folder
from trailkeep.sources.tables import read_table, read_tables, table_path


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_records(validate_records(read_audit_records(spark, data_dir)))


def _create_tiered_copy(
    spark: SparkSession, data_dir: str, before: str
) -> tuple[Archive, Archive]:
    hot = copy_archive(spark, data_dir)
    cold = Archive.open_or_create(spark, create_scratch_folder(spark, "cold-archive"))
    maintenance.move_to_cold(hot, cold, date.fromisoformat(before))
    return hot, cold


def audit_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist valid log records to a staging table in the archive schema, sorted by load key."""
    return format_archive_rows(
        saved(cluster_by_key(_read_valid_records(spark, data_dir), LOAD_KEY), "stage")
    )


def audit_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load: return the valid log records it would append, without writing anything."""
    archive_df = read_table(spark, data_dir, "audit_archive")
    return format_archive_rows(
        load.find_unarchived_records(_read_valid_records(spark, data_dir), archive_df)
    )


def audit_persist(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run one full load of the log and return all rows of the resulting archive."""
    location = copy_archive(spark, data_dir).store.location
    options = load.LoadOptions(strict=strict)
    load.load_log_table(
        spark, table_path(data_dir, "audit_log"), location, options=options
    )
    return format_archive_rows(Archive.open(spark, location).rows())


def audit_capture_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture events to log files, load them into the archive, and return the appended rows."""
    events, specs = read_tables(spark, data_dir, "audit_log", "audit_specs")
    archive = copy_archive(spark, data_dir)
    previous_load_no = archive.load_no
    load.capture_and_load(events, specs, create_scratch_folder(spark, "log"), archive)
    return format_archive_rows(archive.rows_since(previous_load_no))


def audit_load_deduplicated(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = LOAD_KEY
) -> DataFrame:
    """Load one row per new key; return the appended rows with their dropped duplicate counts."""
    archive = copy_archive(spark, data_dir)
    previous_load_no = archive.load_no
    options = load.LoadOptions(load.OnePerNewKey(keys))
    load.load_records(archive, read_audit_records(spark, data_dir), options)
    appended = lookup_join(
        archive.rows_since(previous_load_no), archive.store.read(load.DROPPED), keys
    )
    return format_archive_rows(appended.fillna(0, ["dropped_rows"]), "dropped_rows")


def audit_recover_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return the events that regular loads skip because of key collisions."""
    archive = copy_archive(spark, data_dir)
    previous_load_no = archive.load_no
    options = load.LoadOptions(load.LostEvents())
    load.load_records(archive, read_audit_records(spark, data_dir), options)
    return format_archive_rows(archive.rows_since(previous_load_no))


def audit_persist_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new archive from overlapping loads of rolling log files; tag rows with ``run_no``."""
    archive = Archive.open_or_create(spark, create_scratch_folder(spark, "archive"))
    reports = load_rolling(archive, read_audit_records(spark, data_dir))
    load_numbers = F.lit([report.load_no for report in reports]).cast("array<int>")
    run_no = (
        F.array_position(load_numbers, F.col("load_no")).cast("int").alias("run_no")
    )
    return format_archive_rows(archive.rows_since(0), run_no)


def audit_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exported lines into a new archive, batch by batch, at full timestamp precision."""
    location = create_scratch_folder(spark, "archive")
    exports.load_exports(read_table(spark, data_dir, "audit_export"), location)
    archive_df = Archive.open(spark, location).rows()
    return format_archive_rows(
        archive_df.withColumn("event_time", exports.format_exact_event_time()),
        "export_no",
    )


def audit_archive_compact(
    spark: SparkSession, data_dir: str, codec: str = DEFAULT_CODEC
) -> DataFrame:
    """Compact the archive into compressed files, partitioned by date and sorted by load key."""
    archive_df = read_table(spark, data_dir, "audit_archive")
    compacted = Archive.create(
        archive_df, create_scratch_folder(spark, "archive"), clustered=True, codec=codec
    )
    return format_archive_rows(compacted.rows(), "event_date")


def audit_archive_tiering(
    spark: SparkSession, data_dir: str, before: str = "2017-10-01"
) -> DataFrame:
    """Move partitions older than ``before`` to a cold archive, and summarise both tiers by date."""
    return (
        maintenance.union_tiers(*_create_tiered_copy(spark, data_dir, before))
        .groupBy("tier", "event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.sum(F.coalesce(F.length("statement"), F.lit(0))).alias("statement_chars"),
        )
    )


def audit_load_across_tiers(
    spark: SparkSession, data_dir: str, before: str = "2017-11-01"
) -> DataFrame:
    """Move old partitions to a cold archive, load the log, and return the rows of both tiers."""
    hot, cold = _create_tiered_copy(spark, data_dir, before)
    location = hot.store.location
    load.load_log_table(spark, table_path(data_dir, "audit_log"), location)
    return format_archive_rows(
        maintenance.union_tiers(Archive.open(spark, location), cold), "tier"
    )
