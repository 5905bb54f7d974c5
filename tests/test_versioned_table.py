from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import OPEN_END, day, create_df, people, table, version
from tests.compare import collect_row_counts, collect_rows
from trailkeep import VersionedTable
from trailkeep.errors import InconsistentTable, VersioningError
from trailkeep.operators.versioning import consistency, edits, history


def names(df) -> dict:
    return dict(collect_rows(df.select("person_id", "first_name")))


def collect_periods(df) -> list[tuple]:
    return sorted(collect_rows(df.select("first_name", "sys_start", "sys_end")))


def update_first_name(
    versioned: VersionedTable, old: str, new: str, changed_at
) -> VersionedTable:
    condition = F.col("first_name") == old
    return versioned.apply(
        edits.update(versioned, condition, {"first_name": F.lit(new)}, changed_at)
    )


def test_period_columns_are_hidden_by_default(spark):
    source_df = create_df(spark, "id int, city string", [(1, "Oslo")])
    versioned = VersionedTable.from_plain(source_df, ["id"], start=day(1))
    assert versioned.read().schema == source_df.schema
    assert collect_rows(versioned.read(include_hidden=True)) == [
        (1, "Oslo", day(1), OPEN_END)
    ]
    assert versioned.history.isEmpty()


@pytest.mark.parametrize(
    "at, expected",
    [(day(1), {}), (day(2), {1: "old"}), (day(3), {1: "new"}), (OPEN_END, {})],
)
def test_period_is_start_inclusive_and_end_exclusive(spark, at, expected):
    versioned = people(
        spark, [version(1, "new", day(3))], [version(1, "old", day(2), day(3))]
    )
    assert names(versioned.as_of(at)) == expected


def test_update_skips_null_conditions_and_future_dated_rows(spark):
    rows = [version(1, "a", day(1)), version(2, None, day(1)), version(3, "a", day(9))]
    versioned = people(spark, rows)
    assert names(update_first_name(versioned, "a", "b", day(5)).read()) == {
        1: "b",
        2: None,
        3: "a",
    }
    skipped_df = edits.find_rows_started_after(
        versioned, F.col("first_name") == "a", day(5)
    )
    assert collect_rows(skipped_df) == [(3, day(9))]


def test_noop_and_same_timestamp_updates_are_recorded(spark):
    updated_once = update_first_name(
        people(spark, [version(1, "a", day(1))]), "a", "a", day(2)
    )
    updated_twice = update_first_name(updated_once, "a", "b", day(2))
    assert collect_periods(updated_twice.history) == [
        ("a", day(1), day(2)),
        ("a", day(2), day(2)),
    ]
    assert names(updated_twice.as_of(day(2))) == {1: "b"}


def test_assignments_use_pre_update_values(spark):
    versioned = people(spark, [version(1, "a", day(1), last_name="b")])
    assignments = {"first_name": F.col("last_name"), "last_name": F.col("first_name")}
    swapped = versioned.apply(edits.update(versioned, F.lit(True), assignments, day(2)))
    assert collect_rows(swapped.read().select(*assignments)) == [("b", "a")]


@pytest.mark.parametrize("column", ["sys_start", "sys_end", "person_id", "unknown"])
def test_only_data_columns_can_be_assigned(spark, column):
    with pytest.raises(VersioningError):
        edits.update(people(spark, []), F.lit(True), {column: F.lit(None)}, day(1))


def test_disabled_versioning_records_no_history_and_rejects_as_of(spark):
    unversioned = replace(people(spark, [version(1, "a", day(1))]), versioning=False)
    updated = update_first_name(unversioned, "a", "b", day(2))
    assert collect_periods(updated.all_versions()) == [("b", day(2), OPEN_END)]
    with pytest.raises(VersioningError):
        updated.as_of(day(1))


@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.sampled_from("abc")),
        min_size=2,
        max_size=3,
    )
)
def test_as_of_matches_point_in_time_snapshot(spark, renames):
    snapshots = [{("x", 1): "a", ("x", 2): "b", ("y", 1): "c", ("y", 2): None}]
    rows = [(*key, name) for key, name in snapshots[0].items()]
    source_df = create_df(spark, "site string, id int, first_name string", rows)
    versioned = VersionedTable.from_plain(source_df, ["site", "id"], start=day(1))
    for day_number, (old, new) in enumerate(renames, start=2):
        versioned = update_first_name(versioned, old, new, day(day_number))
        snapshots.append(
            {k: new if name == old else name for k, name in snapshots[-1].items()}
        )
    for day_number, snapshot in enumerate(snapshots, start=1):
        assert collect_row_counts(versioned.as_of(day(day_number))) == Counter(
            (*k, v) for k, v in snapshot.items()
        )


@pytest.fixture
def damaged(spark):
    """Build a table where key 1 changed name and city, 2/3 changed to/from null, 4 is new and 5 is deleted."""
    current_names = {1: "bad", 2: None, 3: "set", 4: "new"}
    previous_names = {1: "good", 2: "lost", 3: None, 5: "gone"}
    return people(
        spark,
        [
            version(key, name, day(5), city="Oslo")
            for key, name in current_names.items()
        ],
        [version(key, name, day(1), day(5)) for key, name in previous_names.items()],
    )


def test_repair_columns_skips_nulls_and_preserves_other_changes(damaged):
    repaired = damaged.apply(
        edits.repair_columns(damaged, ["first_name"], day(2), day(6))
    )
    assert names(repaired.read().filter("city = 'Oslo'")) == {
        1: "good",
        2: None,
        3: "set",
        4: "new",
    }
    assert names(repaired.as_of(day(5)))[1] == "bad"
    assert edits.repair_columns(repaired, ["first_name"], day(2), day(7)).isEmpty()


def test_repair_rows_restores_nulls(damaged):
    repaired = damaged.apply(edits.repair_rows(damaged, day(2), day(6)))
    assert names(repaired.read()) == {1: "good", 2: "lost", 3: None, 4: "new"}


def test_rollback_restores_snapshot_and_preserves_history(damaged):
    actions_df = edits.rollback_actions(damaged, day(2))
    rolled_back = damaged.apply(edits.apply_rollback(damaged, actions_df, day(6)))
    assert collect_row_counts(rolled_back.read()) == collect_row_counts(
        damaged.as_of(day(2))
    )
    assert collect_row_counts(rolled_back.as_of(day(5))) == collect_row_counts(
        damaged.read()
    )
    assert edits.rollback_actions(rolled_back, day(2)).isEmpty()


def test_rollback_does_not_create_inverted_periods(damaged):
    actions_df = edits.rollback_actions(damaged, day(2))
    consistency.require_consistent(
        damaged.apply(edits.apply_rollback(damaged, actions_df, day(3)))
    )


@pytest.mark.parametrize("damaged_end", [OPEN_END, day(20)])
def test_invalid_history_end_does_not_shift_rollback_timestamp(spark, damaged_end):
    versioned = people(
        spark, [version(1, "bad", day(5))], [version(1, "good", day(1), damaged_end)]
    )
    edit_df = edits.apply_rollback(
        versioned, edits.rollback_actions(versioned, day(2)), day(6)
    )
    assert collect_periods(edit_df) == [
        ("bad", day(5), day(6)),
        ("good", day(6), OPEN_END),
    ]


def test_undo_reverts_only_rows_that_still_have_the_changed_value(damaged):
    outcomes_df = edits.undo_outcomes(damaged, "first_name", day(5))
    edit_df = edits.apply_undo(damaged, "first_name", outcomes_df, day(6))
    assert collect_periods(edit_df.filter("city = 'Oslo'")) == [
        ("bad", day(5), day(6)),
        ("good", day(6), OPEN_END),
    ]


def test_versions_contained_in_a_longer_period_are_flagged_as_overlaps(spark):
    periods = [(1, 9), (2, 3), (4, 5), (6, 6), (9, 10), (12, 13), (15, 14)]
    versioned = people(
        spark, [], [version(1, "a", day(start), day(end)) for start, end in periods]
    )
    violations_df = consistency.expand_violations(
        consistency.count_period_violations(versioned)
    )
    actual = sorted(
        (start.day, kind) for _, start, _, kind in collect_rows(violations_df)
    )
    assert actual == [(2, "overlap"), (4, "overlap"), (15, "inverted")]


def test_each_duplicate_version_counts_as_a_violation(spark):
    single_row_df = table(spark, "persons", [version(1, "a", day(1), day(2))])
    duplicates_df = single_row_df.withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(25_000)))
    ).drop("n")
    counts_df = consistency.count_period_violations(
        VersionedTable(single_row_df.limit(0), duplicates_df, ["person_id"])
    )
    assert consistency.expand_violations(counts_df).count() == 25_000


@pytest.mark.parametrize(
    "current",
    [
        [version(None, "a", day(1))],
        [version(1, "a", None)],
        2 * [version(1, "a", day(1))],
    ],
    ids=["null key", "null bound", "repeated key"],
)
def test_rejects_invalid_keys(spark, current):
    with pytest.raises(InconsistentTable):
        consistency.require_valid_keys(people(spark, current))


def test_rejects_reserved_column_name(spark):
    with pytest.raises(VersioningError, match="is_current"):
        VersionedTable.from_plain(
            create_df(spark, "id int, is_current boolean", []), ["id"]
        )


def test_rejects_history_schema_mismatch(spark):
    versioned = people(spark, [])
    with pytest.raises(InconsistentTable):
        replace(versioned, history=versioned.history.drop("city"))


def test_repair_history_classifies_every_row_and_is_idempotent(spark):
    periods = [
        ("a", 1, 4),
        ("a", 1, 4),
        ("b", 2, 3),
        ("c", 2, 3),
        ("d", 3, 30),
        ("e", 5, 5),
    ]
    periods += [("f", 7, 6), ("g", 9, 10)]
    rows = [version(1, name, day(start), day(end)) for name, start, end in periods]
    versioned = people(spark, [version(1, "now", day(9))], rows)
    classified_df = history.repair_history(versioned)
    valid_df = classified_df.filter("reason IS NULL").select(*versioned.columns)
    assert collect_periods(valid_df) == [("a", day(1), day(3)), ("d", day(3), day(9))]
    assert dict(
        collect_rows(
            history.get_rejected_history(classified_df).select("first_name", "reason")
        )
    ) == {
        "a": "repeated",
        "b": "rival",
        "c": "rival",
        "e": "zero_length",
        "f": "inverted",
        "g": "after_current",
    }
    second_pass_df = history.repair_history(replace(versioned, history=valid_df))
    assert collect_row_counts(second_pass_df.select("trimmed", "reason")) == {
        (False, None): 2
    }
