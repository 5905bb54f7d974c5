"""Restore, verify and derive history from numbered full backups of an unversioned table.

A backups DataFrame has the table's columns plus ``backup_set`` and ``taken_at``. Keys are unique
within each backup set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.errors import UnknownBackupSetError
from trailkeep.functions.times import OPEN_END, timestamp_literal
from trailkeep.operators.versioning.stored import CURRENT
from trailkeep.operators.versioning.table import VersionedTable, is_valid_at
from trailkeep.sources.datasets import Replace
from trailkeep.sources.store import Store

_BACKUP_SET_COLUMNS = ("backup_set", "taken_at")


def restore(backups: DataFrame, set_number: int, target: str) -> Store:
    """Restore a backup set as an unversioned table at ``target``, overwriting any existing data."""
    backup_rows = backups.filter(F.col("backup_set") == set_number).drop(
        *_BACKUP_SET_COLUMNS
    )
    if backup_rows.isEmpty():
        raise UnknownBackupSetError(f"there is no backup set {set_number}")
    store = Store(backups.sparkSession, target)
    store.commit(Replace(CURRENT, backup_rows), afresh=True)
    store.sweep()
    return store


def verify_backups(backups: DataFrame, table: VersionedTable) -> DataFrame:
    """Return the keys where a backup set differs from the versions valid when it was taken.

    The ``problem`` is 'not_in_backup', 'not_in_history' or 'differs'. Both sides are unioned and
    aggregated instead of joined, so duplicate and overlapping versions cannot cause fan-out.
    """
    compare_columns = ["backup_set", *table.keys, *table.data_columns]
    expected = (
        table.all_versions()
        .withColumn("sets", _backup_set_times(backups))
        .select(*table.columns, F.inline("sets"))
        .filter(is_valid_at(F.col("taken_at")))
        .select(*compare_columns, F.lit(False).alias("is_backup"))
    )
    is_backup, in_backup, in_history = map(
        F.col, ("is_backup", "in_backup", "in_history")
    )
    problem = (
        F.when(~F.max(in_backup), "not_in_backup")
        .when(~F.max(in_history), "not_in_history")
        .when(~F.max(in_backup & in_history), "differs")
    )
    return (
        expected.unionByName(
            backups.select(*compare_columns, F.lit(True).alias("is_backup"))
        )
        .groupBy(*compare_columns)
        .agg(F.max(is_backup).alias("in_backup"), F.max(~is_backup).alias("in_history"))
        .groupBy("backup_set", *table.keys)
        .agg(problem.alias("problem"))
        .dropna(subset="problem")
    )


def derive_versions(backups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive one version for each run of consecutive backup sets in which a row is unchanged.

    A version is valid from the time of its ``first_set`` to that of the set after the run, and is
    flagged ``is_current`` if there is no later set. A window partition has at most one row per set.
    """
    data_columns = [
        name for name in backups.columns if name not in (*keys, *_BACKUP_SET_COLUMNS)
    ]
    sets, position = F.col("sets"), F.col("position")
    numbered = backups.withColumn("sets", _backup_set_times(backups)).select(
        *keys,
        *data_columns,
        F.array_position(sets["backup_set"], F.col("backup_set")).alias("position"),
    )
    # Gaps and islands: position minus row number is constant within a run.
    run_id = position - F.row_number().over(
        Window.partitionBy(*keys, *data_columns).orderBy(position)
    )
    runs = (
        numbered.withColumn("run", run_id)
        .groupBy(*keys, *data_columns, "run")
        .agg(
            F.min(position).cast("int").alias("first"),
            F.max(position).cast("int").alias("last"),
        )
    )
    first_set = F.get(sets, F.col("first") - 1)
    next_set = F.get(sets, F.col("last"))
    return runs.withColumn("sets", _backup_set_times(backups)).select(
        *keys,
        *data_columns,
        first_set["taken_at"].alias("sys_start"),
        F.coalesce(next_set["taken_at"], timestamp_literal(OPEN_END)).alias("sys_end"),
        next_set.isNull().alias("is_current"),
        first_set["backup_set"].alias("first_set"),
    )


def _backup_set_times(backups: DataFrame) -> Column:
    """Return a scalar subquery of the sorted backup sets and their times, one entry per backup."""
    times = backups.groupBy("backup_set").agg(F.max("taken_at").alias("taken_at"))
    return times.agg(
        F.sort_array(F.collect_list(F.struct(*_BACKUP_SET_COLUMNS)))
    ).scalar()
