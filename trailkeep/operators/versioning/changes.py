"""Derive changes from a table's history, and attribute changes and reads to logins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.text import looked_up_address
from trailkeep.operators.audit.events import LOGIN, drop_continuation_records
from trailkeep.operators.joins import (
    join_many_to_many,
    as_of_join,
    lookup_join,
    salted_lookup_join,
    range_join_periods,
)
from trailkeep.operators.versioning.history import merge_periods
from trailkeep.operators.versioning.table import (
    PERIOD_COLUMNS,
    VersionedTable,
    has_duration,
)
from trailkeep.sources.folders import checkpoint_to_parquet

# A statement is audited at most this long before its change takes effect.
AUDIT_LEAD = timedelta(seconds=5)


def _get_effective_versions(table: VersionedTable) -> DataFrame:
    """Return versions with a positive duration, with their data as a string array, ``values``."""
    values = F.array(*(F.col(column).cast("string") for column in table.data_columns))
    effective_versions = table.all_versions().filter(has_duration())
    return effective_versions.select(
        *table.keys, *PERIOD_COLUMNS, values.alias("values")
    )


def _split_old_and_new_versions(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Project the versions as both the ``old`` and ``new`` sides of a change at ``changed_at``."""
    return (
        versions.drop("sys_start").withColumnsRenamed(
            {"sys_end": "changed_at", "values": "old"}
        ),
        versions.drop("sys_end").withColumnsRenamed(
            {"sys_start": "changed_at", "values": "new"}
        ),
    )


def _column_name(table: VersionedTable) -> Column:
    return F.lit(table.data_columns)[F.col("position")].alias("column_name")


def build_change_log(table: VersionedTable) -> DataFrame:
    """Return one row per column that differs between a version and one that starts when it ends."""
    change_key = [*table.keys, "changed_at"]
    old_versions, new_versions = _split_old_and_new_versions(
        _get_effective_versions(table).distinct()
    )
    return (
        join_many_to_many(old_versions, new_versions, change_key)
        .select(*change_key, "old", F.posexplode("new").alias("position", "new_value"))
        .withColumn("old_value", F.get("old", "position"))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(*change_key, _column_name(table), "old_value", "new_value")
    )


def detect_mass_updates(table: VersionedTable, min_rows: int = 5) -> DataFrame:
    """Find the timestamps at which a column was set to the same value in many rows (``rows_hit``).

    ``old_values`` counts the distinct values replaced; ``old_value`` is set if there was only one.
    Old values are looked up only for the detected updates, which avoids a many-to-many join of
    conflicting versions.
    """
    change_key = [*table.keys, "changed_at"]
    update_key = ["changed_at", "position", "new_value"]
    old_versions, new_versions = _split_old_and_new_versions(
        _get_effective_versions(table)
    )
    changes = checkpoint_to_parquet(
        _find_changed_values(
            old_versions, new_versions, change_key, len(table.data_columns)
        )
    )
    update_counts = changes.groupBy(*update_key).agg(F.count("*").alias("rows_hit"))
    mass_changes = lookup_join(
        changes,
        update_counts.filter(F.col("rows_hit") >= min_rows),
        update_key,
        "inner",
    )
    old_value = F.get("old", "position")
    return (
        salted_lookup_join(
            old_versions, checkpoint_to_parquet(mass_changes), change_key, "inner"
        )
        .filter(~old_value.eqNullSafe(F.col("new_value")))
        .select(*update_key, "rows_hit", old_value.alias("old_value"))
        .distinct()
        .groupBy("changed_at", _column_name(table), "new_value", "rows_hit")
        .agg(
            F.count("*").alias("old_values"),
            F.when(F.count("*") == 1, F.min("old_value")).alias("old_value"),
        )
    )


def _find_changed_values(
    old_versions: DataFrame,
    new_versions: DataFrame,
    change_key: Sequence[str],
    num_columns: int,
) -> DataFrame:
    """Return each distinct ``new_value``, by ``position``, that differs from at least one old value.

    A value has changed unless it equals both the minimum and maximum old value for its change key.
    Values are wrapped in single-element arrays to make the comparison null-safe.
    """
    wrapped_old = [F.array(F.col("old")[position]) for position in range(num_columns)]
    old_bounds = old_versions.groupBy(*change_key).agg(
        F.array(*map(F.min, wrapped_old)).alias("lowest"),
        F.array(*map(F.max, wrapped_old)).alias("highest"),
    )
    wrapped_new = F.array("new_value")
    return (
        salted_lookup_join(new_versions, old_bounds, change_key, "inner")
        .select("*", F.posexplode("new").alias("position", "new_value"))
        .filter(
            (wrapped_new != F.get("lowest", "position"))
            | (wrapped_new != F.get("highest", "position"))
        )
        .select(*change_key, "position", "new_value")
        .distinct()
    )


def attribute_changes(
    history: DataFrame,
    keys: Sequence[str],
    audit_records: DataFrame,
    tolerance: timedelta = AUDIT_LEAD,
) -> DataFrame:
    """Identify the login that ended each version, using the table's own ``audit_records``.

    The ``evidence`` is 'email' if a write within ``tolerance`` before the change referenced the
    version's email address, 'time' if one referenced no address, and otherwise 'none'. The latest
    such write is reported.
    """
    writes = (
        audit_records.filter(F.col("succeeded") & F.col("action_id").isin("UPD", "DEL"))
        .groupBy(looked_up_address(F.col("statement")).alias("address"), "event_time")
        .agg(F.min(LOGIN).alias(LOGIN))
    )
    # Look up each change by its own address, and by null to match writes without an address.
    addresses = F.explode(F.array_distinct(F.array("email", F.lit(None)))).alias(
        "address"
    )
    change_lookups = history.select(
        *keys, F.col("sys_end").alias("changed_at"), addresses
    ).distinct()
    event = F.col("event")
    has_no_address = F.col("address").isNull()
    evidence = (
        F.when(event.isNull(), "none").when(has_no_address, "time").otherwise("email")
    )
    match_priority = F.struct(
        event.isNull(),
        has_no_address,
        F.col("changed_at") - event["event_time"],
        event[LOGIN].isNull(),
        event[LOGIN],
    )
    return (
        as_of_join(change_lookups, writes, ["address"], "changed_at", tolerance)
        .groupBy(*keys, "changed_at")
        .agg(
            F.min_by(F.struct(evidence.alias("evidence"), event), match_priority).alias(
                "best"
            )
        )
        .select(*keys, "changed_at", "best.evidence", "best.event.*")
    )


def count_lookups_by_login(
    table: VersionedTable, audit_records: DataFrame
) -> DataFrame:
    """Count each login's audited lookups of a row by the email address it had at the time.

    The periods in which a row had an address are merged first, so a read matches each row once.
    A period that covers all reads of its address is joined to per-login totals, so individual
    reads are range-joined only where an address was reassigned between them.
    """
    reads = checkpoint_to_parquet(
        drop_continuation_records(audit_records)
        .filter(F.col("succeeded") & (F.col("action_id") == "SEL"))
        .groupBy(
            looked_up_address(F.col("statement")).alias("email"), LOGIN, "event_time"
        )
        .agg(F.count("*").alias("read_count"))
        .dropna(subset="email")
    ).withColumns({"first_read": F.col("event_time"), "last_read": F.col("event_time")})
    read_ranges = (
        _aggregate_reads(reads, "email")
        .drop("read_count")
        .toDF("email", "earliest", "latest")
    )
    start, end, earliest, latest = map(F.col, (*PERIOD_COLUMNS, "earliest", "latest"))
    versions = table.all_versions().select(*table.keys, "email", *PERIOD_COLUMNS)
    matched_versions = salted_lookup_join(versions, read_ranges, ["email"], "inner")
    versions_in_range = checkpoint_to_parquet(
        matched_versions.filter((start <= latest) & (earliest < end))
    )
    email_periods = checkpoint_to_parquet(merge_periods(versions_in_range))
    login_totals = _aggregate_reads(reads, "email", LOGIN)
    covers_all_reads = (start <= earliest) & (latest < end)
    matched_totals = join_many_to_many(
        email_periods.filter(covers_all_reads), login_totals, ["email"]
    )
    matched_reads = range_join_periods(
        reads, email_periods.filter(~covers_all_reads), ["email"], "event_time"
    )
    return _aggregate_reads(
        matched_totals.unionByName(matched_reads.drop("event_time")), *table.keys, LOGIN
    )


def _aggregate_reads(reads: DataFrame, *group_columns: str) -> DataFrame:
    return reads.groupBy(*group_columns).agg(
        F.sum("read_count").alias("read_count"),
        F.min("first_read").alias("first_read"),
        F.max("last_read").alias("last_read"),
    )
