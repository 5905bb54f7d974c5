"""Updates and repairs, each expressed as an edit for ``apply`` (see ``VersionedTable``).

An edit contains only the rows that change. Its timestamp is a single literal, so the end of an old
version always equals the start of its successor. Edits are built from plaintext values, so an
encrypted table is rejected; pass ``StoredTable.decrypted`` instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.errors import VersioningError
from trailkeep.functions.ciphers import validate_key
from trailkeep.functions.times import OPEN_END, Instant, timestamp_literal
from trailkeep.operators.joins import salted_lookup_join
from trailkeep.operators.versioning.table import (
    VersionedTable,
    has_duration,
    is_valid_at,
)


def update(
    table: VersionedTable,
    condition: Column,
    assignments: Mapping[str, Column],
    effective_at: Instant,
) -> DataFrame:
    """Update the matching rows, evaluating the condition and assignments against the old row.

    Rows that start after ``effective_at`` are skipped; ``find_rows_started_after`` lists them.
    """
    return _assign_values(
        table,
        table.current.filter(condition & _has_started(effective_at)),
        assignments,
        effective_at,
    )


def find_rows_started_after(
    table: VersionedTable, condition: Column, effective_at: Instant
) -> DataFrame:
    """Return the keys and start times of matching rows that an update at ``effective_at`` skips."""
    return table.current.filter(condition & ~_has_started(effective_at)).select(
        *table.keys, "sys_start"
    )


def diff_column_as_of(table: VersionedTable, column: str, as_of: Instant) -> DataFrame:
    """Return current rows with each differing ``past_value``, where neither value is null."""
    validate_key(table.current.schema, None)
    past_values = table.superseded_since(as_of).select(
        *table.keys, F.col(column).alias("past_value")
    )
    joined = salted_lookup_join(past_values, table.current, table.keys, "inner")
    return joined.filter(F.col(column) != F.col("past_value"))


def repair_columns(
    table: VersionedTable, columns: Sequence[str], as_of: Instant, effective_at: Instant
) -> DataFrame:
    """Restore columns that differ from their value at ``as_of``, where neither value is null.

    If a corrupt history has several past values, the minimum is used.
    """
    _require_data_columns(table, columns)
    min_values = F.struct(*(F.min(name).alias(name) for name in columns))
    past_values = (
        table.superseded_since(as_of).groupBy(*table.keys).agg(min_values.alias("past"))
    )

    def get_past_value_if_changed(name: str) -> Column:
        value = F.least(
            F.col("past")[name],
            F.when(is_valid_at(timestamp_literal(as_of)), F.col(name)),
        )
        return F.when(value != F.col(name), value)

    restored = {name: get_past_value_if_changed(name) for name in columns}
    has_changed = F.coalesce(
        *(F.when(value.isNotNull(), True) for value in restored.values())
    )
    rows_to_repair = table.current.join(past_values, list(table.keys)).filter(
        has_changed & _has_started(effective_at)
    )
    return _assign_values(
        table,
        rows_to_repair,
        {n: F.coalesce(v, n) for n, v in restored.items()},
        effective_at,
    )


def repair_rows(
    table: VersionedTable, as_of: Instant, effective_at: Instant
) -> DataFrame:
    """Restore all data columns, including nulls, for rows with an unambiguous state at ``as_of``."""
    joined = _with_past_values(table, as_of, "inner")
    rows_to_repair = joined.filter(
        F.col("is_clear") & _differs_from_past(table) & _has_started(effective_at)
    )
    return _assign_values(
        table,
        rows_to_repair,
        {name: F.col("past")[name] for name in table.data_columns},
        effective_at,
    )


def rollback_actions(table: VersionedTable, as_of: Instant) -> DataFrame:
    """Return the ``action`` that rolls each key back to ``as_of``, with the values to restore.

    The action is 'insert', 'update' or 'delete', or 'conflict' if the past versions disagree.
    """
    action = (
        F.when(F.col("past").isNull(), "delete")
        .when(~F.col("is_clear"), "conflict")
        .when(F.col("sys_start").isNull(), "insert")
        .when(_differs_from_past(table), "update")
    )
    values = (
        F.when(F.col("is_clear"), F.col("past")[n]).alias(n) for n in table.data_columns
    )
    joined = _with_past_values(table, as_of, "full")
    return joined.select(*table.keys, action.alias("action"), *values).dropna(
        subset="action"
    )


def apply_rollback(
    table: VersionedTable, actions: DataFrame, effective_at: Instant
) -> DataFrame:
    """Build the edit that applies ``rollback_actions``, skipping conflicts.

    A key that was changed or deleted after ``effective_at`` is rolled back at that later time. The
    time comes from the history only for deleted keys, and an open-ended history row is treated as
    corrupt data, not as a deletion.
    """
    keys = list(table.keys)
    new_values = F.when(
        F.col("action") != "delete", F.struct(*table.data_columns)
    ).alias("next")
    target_states = actions.filter(F.col("action") != "conflict").select(
        *keys, new_values
    )
    ended_later = table.ended_after(effective_at).filter(
        F.col("sys_end") < timestamp_literal(OPEN_END)
    )
    last_end_times = ended_later.groupBy(*keys).agg(F.max("sys_end").alias("last_end"))
    joined = target_states.join(last_end_times, keys, "left").join(
        table.current, keys, "left"
    )
    change_time = F.greatest(
        F.coalesce("sys_start", "last_end"), timestamp_literal(effective_at)
    )
    return _supersede_versions(table, joined, F.col("next"), change_time)


def undo_outcomes(table: VersionedTable, column: str, changed_at: Instant) -> DataFrame:
    """Return the keys whose column changed at ``changed_at`` and the outcome of undoing each change.

    Includes the value ``before`` and ``after``, the ``final`` value and the ``outcome``: 'restored',
    or 'kept' if the value has since changed again, or 'gone' if the row was deleted.
    """
    value = F.col(column)
    ends_at_change, starts_at_change = (
        F.col(bound) == timestamp_literal(changed_at)
        for bound in ("sys_end", "sys_start")
    )
    changes = (
        table.all_versions()
        .filter(has_duration() & (ends_at_change | starts_at_change))
        .groupBy(*table.keys)
        .agg(
            F.min(F.when(ends_at_change, value)).alias("before"),
            F.min(F.when(starts_at_change, value)).alias("after"),
        )
        .filter(F.col("before") != F.col("after"))
    )
    is_unchanged = value == F.col("after")
    outcome = F.when(F.col("sys_start").isNull(), "gone").when(is_unchanged, "restored")
    return changes.join(table.current, list(table.keys), "left").select(
        *changes.columns,
        outcome.otherwise("kept").alias("outcome"),
        F.when(is_unchanged, F.col("before")).otherwise(value).alias("final"),
    )


def apply_undo(
    table: VersionedTable, column: str, outcomes: DataFrame, effective_at: Instant
) -> DataFrame:
    """Build the edit that applies ``undo_outcomes``, leaving the other columns unchanged."""
    restored = outcomes.filter(F.col("outcome") == "restored").select(
        *table.keys, "final"
    )
    rows_to_restore = table.current.join(restored, list(table.keys))
    return _assign_values(
        table, rows_to_restore, {column: F.col("final")}, effective_at
    )


def count_changed_columns(table: VersionedTable, edit: DataFrame) -> DataFrame:
    """Return the number of ``changed_columns`` for each key that an edit updates once."""
    states = edit.select(
        *table.keys, "is_current", F.struct(*table.data_columns).alias("state")
    )
    old = states.filter(~F.col("is_current")).withColumnRenamed("state", "old")
    new = states.filter("is_current").withColumnRenamed("state", "new")
    unchanged_flags = (
        F.col("old")[name].eqNullSafe(F.col("new")[name]) for name in table.data_columns
    )
    changed_count = sum(
        (~is_unchanged).cast("int") for is_unchanged in unchanged_flags
    ).alias("changed_columns")
    return old.join(new, list(table.keys)).select(*table.keys, changed_count)


def _has_started(effective_at: Instant) -> Column:
    return F.col("sys_start") <= timestamp_literal(effective_at)


def _with_past_values(table: VersionedTable, as_of: Instant, how: str) -> DataFrame:
    """Join the current rows to the keys changed since ``as_of``.

    Adds the ``past`` values, and whether all versions valid at that time agree (``is_clear``).
    """
    state = F.struct(*table.data_columns)
    superseded = table.superseded_since(as_of).groupBy(*table.keys)
    state_bounds = superseded.agg(
        F.min(state).alias("lowest"), F.max(state).alias("highest")
    )
    current_if_valid = F.when(is_valid_at(timestamp_literal(as_of)), state)
    min_state = F.least("lowest", current_if_valid)
    max_state = F.greatest("highest", current_if_valid)
    joined = table.current.join(state_bounds, list(table.keys), how)
    return joined.withColumns({"past": min_state, "is_clear": min_state == max_state})


def _differs_from_past(table: VersionedTable) -> Column:
    """Check whether the data columns differ from ``past``. Struct field comparison is null-safe."""
    return F.struct(*table.data_columns) != F.col("past")


def _require_data_columns(table: VersionedTable, columns: Sequence[str]) -> None:
    if not columns or not set(columns) <= set(table.data_columns):
        raise VersioningError(
            f"only {table.data_columns} can be assigned, not {list(columns)}"
        )


def _assign_values(
    table: VersionedTable,
    df: DataFrame,
    assignments: Mapping[str, Column],
    effective_at: Instant,
) -> DataFrame:
    _require_data_columns(table, list(assignments))
    schema = table.current.schema
    new_values = (
        assignments.get(name, F.col(name)).cast(schema[name].dataType).alias(name)
        for name in table.data_columns
    )
    # A version that starts after ``effective_at`` ends at its own start to avoid an inverted period.
    return _supersede_versions(
        table,
        df,
        F.struct(*new_values),
        F.greatest("sys_start", timestamp_literal(effective_at)),
    )


def _supersede_versions(
    table: VersionedTable, df: DataFrame, new_values: Column, change_time: Column
) -> DataFrame:
    """Close each row's current version, if any, and open a new one unless ``new_values`` is null."""
    validate_key(table.current.schema, None)
    new_end = (
        timestamp_literal(OPEN_END)
        if table.versioning
        else F.coalesce("sys_end", timestamp_literal(OPEN_END))
    )

    def build_version(
        values: Column, start: Column, end: Column, is_current: bool
    ) -> Column:
        period = (start.alias("sys_start"), end.alias("sys_end"))
        return F.struct(
            values.alias("values"), *period, F.lit(is_current).alias("is_current")
        )

    closed_version = build_version(
        F.struct(*table.data_columns), F.col("sys_start"), change_time, is_current=False
    )
    new_version = build_version(new_values, change_time, new_end, is_current=True)
    return (
        df.select(*table.keys, F.inline(F.array(closed_version, new_version)))
        .dropna(subset=["values", "sys_start"])
        .select(*table.keys, "values.*", "sys_start", "sys_end", "is_current")
    )
