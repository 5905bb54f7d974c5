"""Consistency checks that a history must pass before it is attached to a table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.errors import InconsistentTable
from trailkeep.operators.copies import repeat_rows
from trailkeep.operators.ordered import GroupOrder
from trailkeep.operators.versioning.table import (
    PERIOD_COLUMNS,
    VersionedTable,
    has_duration,
)


def count_period_violations(table: VersionedTable) -> DataFrame:
    """Count the invalid versions (``offenders``) for each 'inverted' or 'overlap' period.

    A version overlaps if it starts before the end of any preceding version. This needs a running
    maximum: checking only the previous version would miss a long one that spans several.
    """
    start = F.col("sys_start")
    end = F.col("sys_end")
    version_count = F.col("copies")
    versions = table.all_versions().filter(start != end)
    periods = versions.groupBy(*table.keys, *PERIOD_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    period_order = GroupOrder.fit(versions, table.keys, PERIOD_COLUMNS)
    with_max_end = period_order.max_before(
        periods, "covered", F.when(has_duration(), end)
    )
    is_invalid_period = ~has_duration() | (start < F.col("covered"))
    return with_max_end.select(
        *table.keys,
        *PERIOD_COLUMNS,
        F.when(has_duration(), "overlap").otherwise("inverted").alias("violation"),
        F.when(is_invalid_period, version_count)
        .otherwise(version_count - 1)
        .alias("offenders"),
    ).filter(F.col("offenders") > 0)


def expand_violations(counts: DataFrame) -> DataFrame:
    """Expand the result of ``count_period_violations`` to one row per invalid version."""
    return repeat_rows(counts, "offenders")


def require_valid_keys(table: VersionedTable) -> None:
    """Raise ``InconsistentTable`` on null keys, null period bounds or duplicate current keys."""
    has_null = F.greatest(
        *(F.col(name).isNull() for name in (*table.keys, *PERIOD_COLUMNS))
    )
    null_errors = (
        table.all_versions()
        .filter(has_null)
        .select(F.lit("a null key or period bound"))
    )
    duplicate_keys = (
        table.current.groupBy(*table.keys).count().filter(F.col("count") > 1)
    )
    errors = null_errors.union(
        duplicate_keys.select(F.lit("several current rows for one key"))
    )
    if (error := errors.toDF("fault").agg(F.min("fault")).first()[0]) is not None:
        raise InconsistentTable(f"the table has {error}")


def require_no_violations(counts: DataFrame) -> None:
    """Raise ``InconsistentTable`` if ``count_period_violations`` found any violations."""
    if violation_count := counts.agg(F.sum("offenders")).first()[0]:
        raise InconsistentTable(f"{violation_count} versions are inverted or overlap")


def require_consistent(table: VersionedTable) -> None:
    """Raise ``InconsistentTable`` unless the history is consistent with the current rows.

    A current row that ends before it starts does not count as a violation.
    """
    require_valid_keys(table)
    if not table.history.isEmpty():
        filtered_table = replace(table, current=table.current.filter(has_duration()))
        require_no_violations(count_period_violations(filtered_table))
