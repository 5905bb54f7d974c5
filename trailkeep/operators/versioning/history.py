"""History maintenance: period merging, repair, retention and version lifetime statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.times import Instant, timestamp_literal, seconds_between
from trailkeep.operators.joins import lookup_join, salted_lookup_join
from trailkeep.operators.ordered import GroupOrder
from trailkeep.operators.versioning.table import (
    PERIOD_COLUMNS,
    VersionedTable,
    has_duration,
)


def merge_periods(versions: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping periods of rows that match on all other columns.

    ``merged_rows`` counts the input rows per merged period. Zero-length and inverted periods are
    dropped.
    """
    group_columns = [name for name in versions.columns if name not in PERIOD_COLUMNS]
    valid_versions = versions.filter(has_duration())
    period_starts = valid_versions.groupBy(*group_columns, "sys_start").agg(
        F.max("sys_end").alias("sys_end"), F.count("*").alias("merged_rows")
    )
    group_order = GroupOrder.fit(valid_versions, group_columns, ["sys_start"])
    with_prior_end = group_order.max_before(period_starts, "covered", F.col("sys_end"))
    follows_gap = F.col("covered").isNull() | (F.col("covered") < F.col("sys_start"))
    island_start = F.when(follows_gap, F.col("sys_start"))
    return (
        group_order.max_before(with_prior_end, "earlier_start", island_start)
        .groupBy(
            *group_columns, F.coalesce(island_start, "earlier_start").alias("sys_start")
        )
        .agg(
            F.max("sys_end").alias("sys_end"), F.sum("merged_rows").alias("merged_rows")
        )
    )


def repair_history(table: VersionedTable) -> DataFrame:
    """Deduplicate and validate the history so that rows with a null ``reason`` do not overlap.

    The reject reasons are 'inverted', 'zero_length', 'rival' (another row has the same start) and
    'after_current'. A retained row that overlaps the next version is truncated to that version's
    start and flagged as ``trimmed``. ``copies`` is the row's count before deduplication.
    """
    start, end = F.col("sys_start"), F.col("sys_end")
    distinct_rows = table.history.groupBy(*table.columns).agg(
        F.count("*").alias("copies")
    )
    reason = F.when(end < start, "inverted").when(end == start, "zero_length")
    needs_trim = F.col("reason").isNull() & (F.least("next_start", end) < end)
    return (
        lookup_join(
            distinct_rows, _find_inconsistent_starts(table), [*table.keys, "sys_start"]
        )
        .withColumn("reason", reason.otherwise(F.col("reason")))
        .withColumn("trimmed", needs_trim)
        .withColumn(
            "sys_end", F.when(F.col("trimmed"), F.col("next_start")).otherwise(end)
        )
        .select(*table.columns, "trimmed", "reason", "copies")
    )


def _find_inconsistent_starts(table: VersionedTable) -> DataFrame:
    """Find the period starts whose rows have a reject ``reason`` or end after ``next_start``."""
    keys, start = list(table.keys), F.col("sys_start")
    valid_versions = table.history.filter(has_duration())
    payload = F.struct("sys_end", *table.data_columns)
    period_starts = valid_versions.groupBy(*keys, start).agg(
        (F.min(payload) != F.max(payload)).alias("has_rivals"),
        F.max("sys_end").alias("sys_end"),
    )
    reason = F.when(F.col("has_rivals"), "rival")
    reason = reason.when(start >= F.col("current_start"), "after_current")
    current_starts = table.current.select(*keys, start.alias("current_start"))
    validated = lookup_join(period_starts, current_starts, keys).withColumn(
        "reason", reason
    )
    is_valid = F.col("reason").isNull()
    return (
        GroupOrder.fit(valid_versions, keys, ["sys_start"])
        .min_after(validated, "next_start", F.when(is_valid, start))
        .withColumn("next_start", F.least("next_start", "current_start"))
        .filter(~is_valid | (F.col("next_start") < F.col("sys_end")))
        .select(*keys, start, "reason", "next_start")
    )


def get_rejected_history(validated: DataFrame) -> DataFrame:
    """Return the rows ``repair_history`` rejects, plus duplicates of valid rows as 'repeated'."""
    is_valid = F.col("reason").isNull()
    copies = F.col("copies")
    rejected = validated.drop("trimmed").withColumns(
        {
            "reason": F.coalesce("reason", F.lit("repeated")),
            "copies": F.when(is_valid, copies - 1).otherwise(copies),
        }
    )
    return rejected.filter(copies > 0)


def filter_retained_history(table: VersionedTable, cutoff: Instant) -> DataFrame:
    """Return the history needed for reads as of ``cutoff`` or later, for keys that still exist."""
    recent = table.ended_after(cutoff)
    return salted_lookup_join(
        recent, table.current.select(*table.keys), table.keys, "left_semi"
    )


def filter_retained_rejects(
    rejects: DataFrame, time_column: str, table: VersionedTable, cutoff: Instant
) -> DataFrame:
    """Drop quarantined rows dated at or before ``cutoff``, or whose key has been deleted.

    A null timestamp does not count as expired, and a null key does not count as deleted.
    """
    recent = rejects.filter(
        F.col(time_column).isNull() | (F.col(time_column) > timestamp_literal(cutoff))
    )
    existing_keys = table.current.select(*table.keys, F.lit(True).alias("_exists"))
    null_key_flags = (F.when(F.col(key).isNull(), True) for key in table.keys)
    joined = salted_lookup_join(recent, existing_keys, table.keys)
    return joined.filter(F.coalesce("_exists", *null_key_flags)).drop("_exists")


def estimate_lifetime_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate version lifetime percentiles by end year, with rank error at most 1/accuracy."""
    start, end = F.col("sys_start"), F.col("sys_end")
    probabilities = [percentile / 100 for percentile in percentiles]
    yearly_stats = (
        history.filter(start <= end)
        .groupBy(F.year(end).alias("end_year"))
        .agg(
            F.count("*").alias("version_count"),
            F.percentile_approx(
                seconds_between(start, end), probabilities, accuracy
            ).alias("seconds"),
        )
    )
    quantiles = (
        F.col("seconds")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    )
    return yearly_stats.select("end_year", "version_count", *quantiles)
