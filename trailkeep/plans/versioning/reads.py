"""Current-state, point-in-time and change history queries on the person table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.times import Instant
from trailkeep.operators.versioning import changes, counts, edits, history
from trailkeep.plans.common import is_on_person_table, period_as_text, read_person_table
from trailkeep.plans.versioning.incident import LAST_GOOD_INSTANT
from trailkeep.sources.tables import read_table


def person_current(
    spark: SparkSession, data_dir: str, include_hidden: bool = False
) -> DataFrame:
    """Return the current rows, optionally including the hidden period columns."""
    return read_person_table(spark, data_dir).read(include_hidden)


def person_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first ``rows`` current rows."""
    return read_person_table(spark, data_dir).preview(rows)


def person_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the historical versions, with their validity periods."""
    return period_as_text(read_person_table(spark, data_dir).history)


def person_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical and current versions, with their validity periods."""
    return period_as_text(read_person_table(spark, data_dir).all_versions())


def person_as_of(
    spark: SparkSession, data_dir: str, at: Instant = LAST_GOOD_INSTANT
) -> DataFrame:
    """Return a snapshot of the table as of the given timestamp."""
    return read_person_table(spark, data_dir).as_of(at)


def name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by first name, most frequent first."""
    return counts.value_counts(read_person_table(spark, data_dir).read(), "first_name")


def name_counts_as_of(
    spark: SparkSession, data_dir: str, at: Instant = LAST_GOOD_INSTANT
) -> DataFrame:
    """Count people by first name as of the given timestamp, most frequent first."""
    return counts.value_counts(
        read_person_table(spark, data_dir).as_of(at), "first_name"
    )


def name_counts_monthly(
    spark: SparkSession,
    data_dir: str,
    first: str = "2010-01-01",
    last: str = "2017-12-01",
) -> DataFrame:
    """Count first names in monthly snapshots to show when the distribution changed."""
    date_bounds = map(date.fromisoformat, (first, last))
    return counts.monthly_value_counts(
        read_person_table(spark, data_dir), "first_name", *date_bounds
    )


def as_of_diff(
    spark: SparkSession, data_dir: str, at: Instant = LAST_GOOD_INSTANT
) -> DataFrame:
    """List people whose first name differs from its value as of ``at``, to preview a repair."""
    return edits.diff_column_as_of(
        read_person_table(spark, data_dir), "first_name", at
    ).select(
        "person_id",
        F.col("first_name").alias("current_name"),
        F.col("past_value").alias("past_name"),
        F.col("sys_start").alias("current_since"),
    )


def person_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's column-level changes with the timestamp, old value and new value."""
    return changes.build_change_log(read_person_table(spark, data_dir))


def mass_update_detection(
    spark: SparkSession, data_dir: str, min_persons: int = 5
) -> DataFrame:
    """Detect potentially malicious updates that set the same value for many people at once."""
    mass_updates = changes.detect_mass_updates(
        read_person_table(spark, data_dir), min_persons
    )
    return mass_updates.withColumnRenamed("rows_hit", "persons_hit")


def change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the audit archive to identify the login that closed each version."""
    table = read_person_table(spark, data_dir)
    audit_records = read_table(spark, data_dir, "audit_archive").filter(
        is_on_person_table()
    )
    return changes.attribute_changes(table.history, table.keys, audit_records)


def person_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logins queried each person, matching on the email valid at query time."""
    audit_records = read_table(spark, data_dir, "audit_archive").filter(
        is_on_person_table()
    )
    return changes.count_lookups_by_login(
        read_person_table(spark, data_dir), audit_records
    )


def version_lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate version lifetime quantiles by year to help choose a retention period."""
    return history.estimate_lifetime_quantiles(
        read_table(spark, data_dir, "person_history")
    )
