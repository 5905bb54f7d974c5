"""Deciding which raised events enter the log, and which log files are kept."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.functions.text import equals_ignore_case, matches_wildcard
from trailkeep.operators.audit.events import SERVER, SYSTEM_SCHEMA, exclude_schema
from trailkeep.operators.joins import lookup_join, salted_lookup_join
from trailkeep.sources.folders import checkpoint_to_parquet
from trailkeep.sources.log_files import (
    AUDIT_FILES,
    AUDIT_NAME,
    MAX_FILE_BYTES,
    write_bounded_log,
)

# How many log files each server keeps before the oldest is rolled over.
ROLLOVER_FILES = 4

_SPEC_KEY = ("database_name", "action_group")


def filter_by_enabled_specs(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Keep the events whose database audits their action group; one enabled row is enough."""
    return salted_lookup_join(events, _get_enabled_specs(specs), _SPEC_KEY, "left_semi")


def _get_enabled_specs(specs: DataFrame) -> DataFrame:
    return specs.filter("enabled").select(*_SPEC_KEY, "enabled").dropna().distinct()


def capture_events(
    events: DataFrame, specs: DataFrame, ignored_schema: str = SYSTEM_SCHEMA
) -> DataFrame:
    """The events that the audit records."""
    return filter_by_enabled_specs(exclude_schema(events, ignored_schema), specs)


def count_capture_outcomes(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Count each database's events by what ``capture`` does with them.

    The ``outcome`` is 'captured', or the first filter that drops the event: 'no_schema',
    'system_schema' or 'no_specification'.
    """
    is_system = F.col("is_system")
    outcome = (
        F.when(is_system.isNull(), "no_schema")
        .when(is_system, "system_schema")
        .when(F.col("enabled"), "captured")
        .otherwise("no_specification")
    )
    marked = events.withColumn(
        "is_system", equals_ignore_case(F.col("schema_name"), SYSTEM_SCHEMA)
    )
    counts = marked.groupBy(*_SPEC_KEY, is_system).agg(
        F.count("*").alias("event_count")
    )
    judged = lookup_join(counts, _get_enabled_specs(specs), _SPEC_KEY)
    return judged.select(*_SPEC_KEY, outcome.alias("outcome"), "event_count")


def capture_to_log(
    events: DataFrame,
    specs: DataFrame,
    log_folder: str,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Append the events that the audit records to its own files in a log folder."""
    write_bounded_log(
        capture_events(events, specs), f"{log_folder}/{AUDIT_NAME}", max_file_bytes
    )


def is_from_audit_file(file_pattern: str = AUDIT_FILES) -> Column:
    """Whether a record came from the audit's own files and not from a trace beside them."""
    return matches_wildcard(F.col("file_name"), file_pattern)


def get_latest_segments(records: DataFrame, files: int = ROLLOVER_FILES) -> DataFrame:
    """The highest ``files`` segment numbers of each server."""
    if files < 1:
        raise ValueError("a log keeps at least one file")
    age = F.row_number().over(Window.partitionBy(SERVER).orderBy(F.desc("segment")))
    segments = records.select(SERVER, "segment").distinct()
    return segments.withColumn("age", age).filter(F.col("age") <= files).drop("age")


def apply_log_retention(
    log: DataFrame, files: int = ROLLOVER_FILES, file_pattern: str = AUDIT_FILES
) -> DataFrame:
    """The log without each server's older audit files; other traces are left alone."""
    is_own = is_from_audit_file(file_pattern)
    own = log.filter(is_own)
    # Once its size is known, a short list of segments is broadcast and the log is not shuffled.
    newest = checkpoint_to_parquet(get_latest_segments(own, files))
    kept = salted_lookup_join(own, newest, [SERVER, "segment"], "left_semi")
    return kept.unionByName(log.filter(~is_own))
