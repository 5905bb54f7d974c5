"""History maintenance jobs: validation, repair, compaction and purging."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.errors import InconsistentTable
from trailkeep.functions.times import Instant, timestamp_literal
from trailkeep.operators.versioning import consistency, history
from trailkeep.operators.versioning.table import is_valid_at
from trailkeep.plans.common import (
    period_as_text,
    read_person_table,
    copy_person_table,
    saved,
    format_stored_versions,
)
from trailkeep.plans.versioning.incident import LAST_GOOD_INSTANT
from trailkeep.sources.tables import read_table

log = logging.getLogger(__name__)


def check_history_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List versions whose inverted or overlapping periods prevent reattaching the history."""
    table = read_person_table(spark, data_dir)
    consistency.require_valid_keys(table)
    violations = saved(consistency.count_period_violations(table), "violations")
    try:
        consistency.require_no_violations(violations)
    except InconsistentTable as error:
        log.warning("this history cannot be reattached: %s", error)
    return period_as_text(consistency.expand_violations(violations))


def history_mend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair consistency violations in manually edited history, reattach it and return its rows."""
    stored = copy_person_table(spark, data_dir)
    stored.disable_versioning()
    repair_results = saved(history.repair_history(stored.table), "judged-history")
    stored.mend_history(repair_results)
    return period_as_text(
        repair_results.filter(F.col("reason").isNull()).drop("reason", "copies")
    )


def coalesce_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted history that merges consecutive versions with identical values."""
    merged = history.merge_periods(read_table(spark, data_dir, "person_history"))
    return period_as_text(saved(merged, "merged-history"))


def purge_history(
    spark: SparkSession, data_dir: str, look_back: Instant = LAST_GOOD_INSTANT
) -> DataFrame:
    """Permanently delete all history; return current rows, flagged if valid at ``look_back``."""
    stored = copy_person_table(spark, data_dir)
    stored.expire_history()
    versions = stored.table.all_versions()
    return period_as_text(
        versions.withColumn("in_look_back", is_valid_at(timestamp_literal(look_back)))
    )


def apply_history_retention(
    spark: SparkSession, data_dir: str, cutoff: Instant = "2017-01-01"
) -> DataFrame:
    """Delete versions that ended by ``cutoff`` or belong to deleted people, and return the rest."""
    stored = copy_person_table(spark, data_dir)
    stored.expire_history(cutoff)
    return format_stored_versions(stored)
