"""Jobs that use the numbered backup sets as input."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.operators.versioning import backups, edits
from trailkeep.operators.versioning.stored import CURRENT, StoredTable
from trailkeep.operators.versioning.table import VersionedTable
from trailkeep.plans.common import (
    PERSON_KEY,
    period_as_text,
    read_person_table,
    saved,
    format_stored_versions,
)
from trailkeep.plans.versioning.incident import (
    LAST_GOOD_BACKUP,
    LAST_GOOD_INSTANT,
    NEW_NAME,
    NOTICED_AT,
    OLD_NAME,
    RENAMED_AT,
    has_first_name,
    rename,
)
from trailkeep.sources.datasets import Replace
from trailkeep.sources.folders import create_scratch_folder
from trailkeep.sources.store import Store
from trailkeep.sources.tables import read_table


def _read_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_backups")


def _restore_and_version(
    spark: SparkSession, data_dir: str, set_number: int
) -> StoredTable:
    unversioned_store = backups.restore(
        _read_backups(spark, data_dir),
        set_number,
        create_scratch_folder(spark, "people"),
    )
    return StoredTable.convert(unversioned_store, PERSON_KEY)


def backup_restore(
    spark: SparkSession, data_dir: str, set_number: int = LAST_GOOD_BACKUP
) -> DataFrame:
    """Overwrite a copy of the person table with a backup set and return the restored rows."""
    target = Store(spark, create_scratch_folder(spark, "people"))
    target.commit(Replace(CURRENT, read_table(spark, data_dir, "persons")))
    return backups.restore(
        _read_backups(spark, data_dir), set_number, target.location
    ).read(CURRENT)


def backup_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between each backup set and the table as of the backup time."""
    return backups.verify_backups(
        _read_backups(spark, data_dir), read_person_table(spark, data_dir)
    )


def history_from_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a versioned table at backup granularity when its history has been lost."""
    versions = saved(
        backups.derive_versions(_read_backups(spark, data_dir), PERSON_KEY), "versions"
    )
    current, history = (
        versions.filter(F.col("is_current") == is_current).drop(
            "is_current", "first_set"
        )
        for is_current in (True, False)
    )
    table = VersionedTable(current, history, PERSON_KEY)
    StoredTable.create(table, create_scratch_folder(spark, "people"))
    return period_as_text(versions)


def versioning_enable(
    spark: SparkSession, data_dir: str, set_number: int = LAST_GOOD_BACKUP
) -> DataFrame:
    """Enable versioning on a table restored from backup and return its versions."""
    return format_stored_versions(_restore_and_version(spark, data_dir, set_number))


def versioning_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the incident end to end and count first names at each stage.

    Enable versioning, apply the malicious rename, read the original names with an as-of query,
    repair them, and purge the history. After the purge, the as-of query omits the renamed people.
    """
    stored = _restore_and_version(spark, data_dir, LAST_GOOD_BACKUP)
    baseline = stored.table
    stored.apply(rename(baseline, OLD_NAME, NEW_NAME, RENAMED_AT))
    updated = stored.table
    stored.apply(
        edits.repair_columns(updated, ["first_name"], LAST_GOOD_INSTANT, NOTICED_AT)
    )
    repaired = stored.table
    # Materialize these counts first because the purge deletes their source files.
    counts = _count_names_by_stage(
        baseline=baseline.read(),
        updated=updated.read(),
        look_back=updated.as_of(LAST_GOOD_INSTANT),
        repaired=repaired.read(),
        history=repaired.history,
    )
    before_purge = saved(counts, "name-counts")
    stored.expire_history()
    after_purge = _count_names_by_stage(
        look_back_purged=stored.table.as_of(LAST_GOOD_INSTANT)
    )
    return before_purge.union(after_purge)


def stored_table_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update, detach, update, reattach and update again, reopening the table for each step.

    This mirrors the ``update``, ``detach`` and ``attach`` commands. The update made while
    the history is detached leaves a gap in the returned versions.
    """
    location = _restore_and_version(spark, data_dir, LAST_GOOD_BACKUP).store.location

    def update_first_name(old_name: str, new_name: str, at: str) -> None:
        StoredTable.open(spark, location).update(
            has_first_name(old_name), {"first_name": F.lit(new_name)}, at
        )

    update_first_name(OLD_NAME, NEW_NAME, RENAMED_AT)
    StoredTable.open(spark, location).disable_versioning()
    update_first_name(NEW_NAME, OLD_NAME, NOTICED_AT)
    StoredTable.open(spark, location).enable_versioning()
    update_first_name(OLD_NAME, NEW_NAME, "2017-11-01 12:00")
    return format_stored_versions(StoredTable.open(spark, location))


def _count_names_by_stage(**stages: DataFrame) -> DataFrame:
    stage_dfs = (df.select(F.lit(stage), "first_name") for stage, df in stages.items())
    names = reduce(DataFrame.union, stage_dfs).toDF("stage", "first_name")
    return names.groupBy("stage", "first_name").agg(F.count("*").alias("row_count"))
