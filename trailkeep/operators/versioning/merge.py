"""Convert a change data capture (CDC) feed of inserts, updates and deletes into row versions.

A feed has the table's key and data columns, ``change_id``, ``changed_at`` and ``op`` (I, U or
D). Rows with the same change id are duplicates. Per key, the current row and the changes form an
ordered sequence of *steps*, each valid until the next one starts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.times import OPEN_END, timestamp_literal
from trailkeep.operators.joins import lookup_join, filter_by_batch_keys
from trailkeep.operators.ordered import GroupOrder
from trailkeep.operators.versioning.table import VersionedTable

OPERATIONS = ("I", "U", "D")

# A current row has a null change id, so it sorts before changes with the same start time.
STEP_ORDER = ("sys_start", "change_id")


def malformed_change_reason(keys: Sequence[str]) -> Column:
    """Return the reason a change is invalid regardless of table state, or null if well formed."""
    has_null_key = F.coalesce(*(F.when(F.col(key).isNull(), True) for key in keys))
    return (
        F.when(has_null_key, "missing_key")
        .when(F.col("changed_at").isNull(), "missing_time")
        .when(F.col("op").isNull() | ~F.col("op").isin(*OPERATIONS), "unknown_op")
    )


def recorded_until(table: VersionedTable) -> DataFrame:
    """Return each key's high-water mark: the timestamp of its latest recorded change."""
    last_change = F.when(F.col("is_current"), F.col("sys_start")).otherwise(
        F.col("sys_end")
    )
    return (
        table.all_versions()
        .groupBy(*table.keys)
        .agg(F.max(last_change).alias("recorded_until"))
    )


def validate_changes(
    feed: DataFrame,
    keys: Sequence[str],
    high_water_marks: DataFrame,
    known_ids: DataFrame,
) -> DataFrame:
    """Deduplicate the feed, skip ``known_ids`` and add a reject ``reason`` (null if valid).

    ``high_water_marks`` is the output of ``recorded_until``. A change older than its key's mark is
    rejected as stale because it would rewrite history.
    """
    seen_ids = filter_by_batch_keys(known_ids, feed, ["change_id"])
    new_changes = feed.distinct().join(seen_ids, "change_id", "left_anti")
    is_stale = F.col("changed_at") < F.col("recorded_until")
    reason = F.coalesce(malformed_change_reason(keys), F.when(is_stale, "stale"))
    joined = lookup_join(
        new_changes, filter_by_batch_keys(high_water_marks, feed, keys), keys
    )
    return joined.select(*feed.columns, reason.alias("reason"))


def build_change_steps(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Convert accepted changes to open-ended steps; ``link_steps`` sets their end times."""
    return changes.select(
        *table.keys,
        *table.data_columns,
        F.col("changed_at").alias("sys_start"),
        timestamp_literal(OPEN_END).alias("sys_end"),
        "change_id",
        (F.col("op") == "D").alias("is_deletion"),
    )


def build_current_steps(table: VersionedTable, affected_keys: DataFrame) -> DataFrame:
    """Return the current rows for ``affected_keys`` as the initial step of each key."""
    current_rows = filter_by_batch_keys(table.current, affected_keys, table.keys)
    return current_rows.withColumns(
        {"change_id": F.lit(None).cast("bigint"), "is_deletion": F.lit(False)}
    )


def link_steps(steps: DataFrame, group_order: GroupOrder) -> DataFrame:
    """End each step at the next step's start, and flag each key's last step as ``is_current``."""
    linked = group_order.min_after(steps, "next_start", F.col("sys_start"))
    return linked.withColumns(
        {
            "sys_end": F.coalesce("next_start", "sys_end"),
            "is_current": F.col("next_start").isNull(),
        }
    ).drop("next_start")


def get_closed_versions(steps: DataFrame) -> DataFrame:
    """Return the linked steps that belong in the history: neither current nor deletions."""
    return steps.filter(~F.col("is_current") & ~F.col("is_deletion"))


def build_merge_edit(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Build the edit that applies accepted changes, preserving all intermediate versions."""
    new_steps = build_change_steps(table, changes)
    steps = new_steps.unionByName(build_current_steps(table, changes))
    linked = link_steps(steps, GroupOrder.fit(new_steps, table.keys, STEP_ORDER))
    return linked.filter(~F.col("is_deletion")).select(*table.columns, "is_current")
