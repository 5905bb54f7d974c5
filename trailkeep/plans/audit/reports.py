"""Reporting jobs for the audit archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.times import Instant
from trailkeep.operators.audit import reports, signals, statistics
from trailkeep.operators.audit.events import (
    LOGIN,
    OBJECT,
    WRITE_ACTIONS,
    filter_object_accesses,
    drop_continuation_records,
)
from trailkeep.operators.similarity import find_similar_sets
from trailkeep.plans.common import format_archive_rows, read_audit_records, saved
from trailkeep.schemas import LOAD_KEY
from trailkeep.sources.tables import read_table


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_archive")


def audit_browse(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2017-10-31",
    end: Instant = "2017-11-02",
    database: str = "people_hub",
    actions: tuple[str, ...] = WRITE_ACTIONS,
    except_login: str = "svc_portal",
) -> DataFrame:
    """Find write attempts on a database within a time range, excluding its service account."""
    archive_df = _read_archive(spark, data_dir)
    return format_archive_rows(
        reports.search_archive(archive_df, start, end, database, actions, except_login)
    )


def audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per server and day that are archived, pending, late or about to roll over."""
    return reports.reconcile_log_with_archive(
        read_audit_records(spark, data_dir), _read_archive(spark, data_dir)
    )


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise access per day, database and action, for a compliance report."""
    return reports.summarize_daily_activity(_read_archive(spark, data_dir))


def audit_top_objects(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Rank the most accessed objects in each database, excluding the system schema."""
    return reports.rank_top_objects(_read_archive(spark, data_dir), places)


def audit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events, accounting for servers reusing session ids."""
    return reports.summarize_sessions(_read_archive(spark, data_dir))


def audit_statement_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble statements that were split across multiple records."""
    return reports.reassemble_statements(_read_archive(spark, data_dir))


def audit_details_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-empty XML details into columns, flagging malformed XML."""
    records_with_details = _read_archive(spark, data_dir).filter(
        F.col("additional_information") != ""
    )
    return reports.with_parsed_details(records_with_details).select(
        *LOAD_KEY, LOGIN, "well_formed", "client", "address", "row_count"
    )


def audit_statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise query patterns by grouping statements on their text with literals removed."""
    return reports.summarize_statement_patterns(_read_archive(spark, data_dir))


def audit_denied_then_allowed(
    spark: SparkSession, data_dir: str, min_denials: int = 3
) -> DataFrame:
    """Find logins that gained access after repeated denials, a sign of privilege escalation."""
    return signals.detect_success_after_denials(
        _read_archive(spark, data_dir), min_denials
    )


def audit_silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over a day in each server's audit trail, which may mean unrecorded activity."""
    return signals.detect_activity_gaps(_read_archive(spark, data_dir))


def login_day_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a login accessed far more objects than usual."""
    return signals.detect_daily_spikes(_read_archive(spark, data_dir))


def impersonation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every identity that a login could assume through a chain of impersonations."""
    return signals.find_impersonation_chains(_read_archive(spark, data_dir))


def similar_logins(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.5,
    min_objects: int = 5,
) -> DataFrame:
    """Find all login pairs that access similar sets of objects, as candidates for a shared role."""
    accesses = filter_object_accesses(_read_archive(spark, data_dir))
    pairs = find_similar_sets(accesses, LOGIN, OBJECT, min_similarity, min_objects)
    return pairs.toDF("login_a", "login_b", "shared_objects", "similarity")


def distinct_logins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a sketch per schema and day, and use them to estimate daily and weekly distinct logins."""
    sketches = saved(
        statistics.login_sketches(_read_archive(spark, data_dir)), "login-sketches"
    )
    return statistics.estimate_daily_and_weekly_logins(sketches)


def heavy_hitters_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent logins, databases and statements, to help tune the capture filters."""
    columns = (LOGIN, "database_name", "statement")
    return statistics.find_heavy_hitters(
        _read_archive(spark, data_dir), columns, min_share
    )


def audit_review_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of events for audit review, stratified by database and outcome."""
    strata = ("database_name", "succeeded")
    events = drop_continuation_records(_read_archive(spark, data_dir))
    sample = statistics.stratified_sample(events, strata, size, seed)
    event_columns = (
        "event_time",
        LOGIN,
        "action_id",
        "schema_name",
        "object_name",
        "statement",
    )
    return sample.select(*strata, "draw_no", "stratum_rows", *event_columns)


def audit_volume_forecast(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Forecast each server's daily row count, for log and archive capacity planning."""
    return statistics.forecast_daily_volume(_read_archive(spark, data_dir), days)
