"""Updates, merges and four repair strategies, applied to a stored copy of the person table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.times import Instant
from trailkeep.operators.versioning import edits
from trailkeep.operators.versioning.stored import StoredTable
from trailkeep.plans.common import copy_person_table, saved, format_stored_versions
from trailkeep.plans.versioning.incident import (
    CHANGE_TIME,
    LAST_GOOD_INSTANT,
    NEW_NAME,
    OLD_NAME,
    RENAMED_AT,
    has_first_name,
    rename,
)
from trailkeep.sources.datasets import Replace
from trailkeep.sources.tables import read_table

log = logging.getLogger(__name__)

# Dataset stored alongside the table for rows that matched an update but could not be changed.
SKIPPED_ROWS = "skipped_rows"


def _update_stored_first_name(
    stored: StoredTable, old_name: str, new_name: str, at: Instant
) -> DataFrame:
    table = stored.table
    skipped_rows = edits.find_rows_started_after(table, has_first_name(old_name), at)
    stored.apply(
        rename(table, old_name, new_name, at), Replace(SKIPPED_ROWS, skipped_rows)
    )
    if skipped_count := stored.store.read(SKIPPED_ROWS).count():
        log.warning(
            "%d matching rows start after %s; %r lists them",
            skipped_count,
            at,
            SKIPPED_ROWS,
        )
    return format_stored_versions(stored)


def versioned_update(
    spark: SparkSession,
    data_dir: str,
    old_name: str = OLD_NAME,
    new_name: str = NEW_NAME,
    at: Instant = CHANGE_TIME,
) -> DataFrame:
    """Update all matching first names, preserving history, and return all versions."""
    return _update_stored_first_name(
        copy_person_table(spark, data_dir), old_name, new_name, at
    )


def update_without_versioning(
    spark: SparkSession,
    data_dir: str,
    old_name: str = OLD_NAME,
    new_name: str = NEW_NAME,
    at: Instant = CHANGE_TIME,
) -> DataFrame:
    """Update all matching first names without recording history and return all versions."""
    stored = copy_person_table(spark, data_dir)
    stored.disable_versioning()
    return _update_stored_first_name(stored, old_name, new_name, at)


def versioned_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed (inserts, updates, deletes) into the table and return all versions."""
    stored = copy_person_table(spark, data_dir)
    stored.merge(read_table(spark, data_dir, "person_changes"))
    return format_stored_versions(stored)


def repair_from_history(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = ("first_name",),
    as_of: Instant = LAST_GOOD_INSTANT,
    at: Instant = CHANGE_TIME,
) -> DataFrame:
    """Restore columns to their ``as_of`` values with a versioned update and return all versions."""
    stored = copy_person_table(spark, data_dir)
    stored.apply(edits.repair_columns(stored.table, columns, as_of, at))
    return format_stored_versions(stored)


def repair_all_columns(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = LAST_GOOD_INSTANT,
    at: Instant = CHANGE_TIME,
) -> DataFrame:
    """Restore entire rows, including nulls, and return current rows with restored column counts."""
    stored = copy_person_table(spark, data_dir)
    table = stored.table
    repairs = saved(edits.repair_rows(table, as_of, at), "repairs")
    stored.apply(repairs)
    change_counts = edits.count_changed_columns(table, repairs)
    current_with_counts = stored.table.current.join(change_counts, stored.keys, "left")
    columns_restored = F.coalesce("changed_columns", F.lit(0)).alias("columns_restored")
    return current_with_counts.select(
        *table.keys, *table.data_columns, columns_restored, "sys_start"
    )


def rollback_table(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = LAST_GOOD_INSTANT,
    at: Instant = CHANGE_TIME,
) -> DataFrame:
    """Roll the table back to ``as_of`` using versioned changes and return the rollback actions."""
    stored = copy_person_table(spark, data_dir)
    table = stored.table
    actions = saved(edits.rollback_actions(table, as_of), "rollback-actions")
    stored.apply(edits.apply_rollback(table, actions, at))
    return actions


def undo_mass_update(
    spark: SparkSession,
    data_dir: str,
    changed_at: Instant = RENAMED_AT,
    at: Instant = CHANGE_TIME,
) -> DataFrame:
    """Revert one first-name update, preserving other edits, and return each person's outcome."""
    stored = copy_person_table(spark, data_dir)
    table = stored.table
    outcomes = saved(
        edits.undo_outcomes(table, "first_name", changed_at), "undo-outcomes"
    )
    stored.apply(edits.apply_undo(table, "first_name", outcomes, at))
    column_mapping = {
        "before": "name_before",
        "after": "name_after",
        "final": "final_name",
    }
    return outcomes.withColumnsRenamed(column_mapping)
