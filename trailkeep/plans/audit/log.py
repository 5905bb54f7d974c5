"""Jobs for event capture and for audit log scanning, validation and rollover."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.operators.audit import capture, exports, validation
from trailkeep.operators.audit.capture import ROLLOVER_FILES, is_from_audit_file
from trailkeep.plans.common import CAPTURED_COLUMNS, binary_as_hex, saved
from trailkeep.schemas import LOAD_KEY, RECORD_ID
from trailkeep.session import run_concurrently
from trailkeep.sources import log_files
from trailkeep.sources.folders import create_scratch_folder
from trailkeep.sources.tables import read_table, read_tables

_SCANNED_COLUMNS = (
    "source_file",
    *RECORD_ID,
    *LOAD_KEY,
    "succeeded",
    "session_id",
    "server_principal_name",
    "server_principal_sid",
    "schema_name",
    "statement",
    "additional_information",
)


def audit_capture(
    spark: SparkSession, data_dir: str, max_file_bytes: int = log_files.MAX_FILE_BYTES
) -> DataFrame:
    """Write the events that match the audit rules to size-limited log files."""
    events, specs = read_tables(spark, data_dir, "audit_log", "audit_specs")
    log_dir = create_scratch_folder(spark, "log")
    capture.capture_to_log(events, specs, log_dir, max_file_bytes)
    return log_files.scan_log(spark, log_dir).select(*CAPTURED_COLUMNS)


def audit_capture_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events dropped by each capture filter, to show gaps in audit coverage."""
    return capture.count_capture_outcomes(
        *read_tables(spark, data_dir, "audit_log", "audit_specs")
    )


def audit_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as JSON, CSV and Parquet, and read the audit files back by glob pattern."""
    log_df = read_table(spark, data_dir, "audit_log")
    trace_filters = {
        log_files.AUDIT_NAME: is_from_audit_file(),
        "OtherTraces": ~is_from_audit_file(),
    }

    def export_and_scan(file_format: str) -> DataFrame:
        log_dir = create_scratch_folder(spark, f"{file_format}-log")
        for name, condition in trace_filters.items():
            log_files.write_log(
                log_df.filter(condition), f"{log_dir}/{name}", file_format
            )
        scanned = log_files.scan_log(spark, log_dir, log_files.AUDIT_FILES, file_format)
        return scanned.select(
            F.lit(file_format).alias("file_format"), *_SCANNED_COLUMNS
        )

    scans = run_concurrently(spark, export_and_scan, log_files.FILE_FORMATS)
    return binary_as_hex(reduce(DataFrame.unionByName, scans))


def audit_log_rejects(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine the log records that violate archive constraints, and list every violation."""
    validated = validation.validate_records(read_table(spark, data_dir, "audit_log"))
    quarantine = saved(validation.get_rejected_records(validated), "quarantine")
    if strict:
        validation.require_valid(quarantine)
    return validation.violations(quarantine)


def audit_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export lines, and return each with its primary reject reason."""
    validated = exports.validate_export_lines(
        read_table(spark, data_dir, "audit_export")
    )
    quarantine = saved(validation.get_rejected_records(validated), "quarantine")
    return quarantine.select(
        *exports.LINE_KEY, exports.primary_reject_reason().alias("reason"), "line"
    )


def audit_log_retain(
    spark: SparkSession, data_dir: str, files: int = ROLLOVER_FILES
) -> DataFrame:
    """Persist the log, retaining only the most recent files for each server."""
    retained = saved(
        capture.apply_log_retention(read_table(spark, data_dir, "audit_log"), files),
        "log",
    )
    return retained.select("server_instance_name", "segment", *RECORD_ID, *LOAD_KEY)
