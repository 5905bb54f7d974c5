"""Test skew-resistant windows, joins, graph traversals and similarity join against brute force."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import OPEN_END, day, create_df
from tests.compare import collect_row_counts, collect_rows
from trailkeep.operators import joins
from trailkeep.operators.graphs import find_shortest_paths, find_root_nodes
from trailkeep.operators.joins import as_of_join, range_join_periods
from trailkeep.operators.ordered import GroupOrder
from trailkeep.operators.similarity import find_similar_sets
from trailkeep.operators.skew import MIN_SLICE_ROWS_SETTING


@pytest.mark.parametrize("min_slice_rows", [10, 100_000])
def test_running_aggregates_do_not_depend_on_slicing(
    spark, with_settings, min_slice_rows
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "hot", f"k{n % 40}"]),
            n // 300,
            n,
            rng.choice([None, n * 7 % 997]),
        )
        for n in range(900)
    ]
    df = create_df(
        spark, "k string, major int, minor int, v int", rng.sample(rows, len(rows))
    )
    with with_settings({MIN_SLICE_ROWS_SETTING: str(min_slice_rows)}):
        order = GroupOrder.fit(df, ["k"], ["major", "minor"])
    assert (order.most_cuts > 1) == (min_slice_rows == 10)
    result_df = order.max_before(df, "max", F.col("v"))
    result_df = order.count_after(
        order.min_after(result_df, "min", F.col("v")), "later"
    )

    def compute_expected_row(index: int) -> tuple:
        preceding, following = (
            [row[3] for row in frame if row[0] == rows[index][0]]
            for frame in (rows[:index], rows[index + 1 :])
        )
        max_preceding = max((v for v in preceding if v is not None), default=None)
        min_following = min((v for v in following if v is not None), default=None)
        return *rows[index], max_preceding, min_following, len(following)

    assert collect_row_counts(result_df) == Counter(
        map(compute_expected_row, range(len(rows)))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("files", [1, 8])
def test_salted_lookup_join_matches_unsalted_and_distributes_hot_keys(
    spark, with_settings, how, files
):
    keys = [*300 * [None, -1, -2], *range(100)]
    skewed_df = create_df(spark, "k int", [(key,) for key in keys]).repartition(files)
    lookup_df = create_df(
        spark, "k bigint, v int", [(key, 1) for key in (None, -1, *range(50))]
    )
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings({MIN_SLICE_ROWS_SETTING: "10", **no_aqe_or_broadcast}):
        salted_df = joins.salted_lookup_join(skewed_df, lookup_df, ["k"], how)
        assert collect_row_counts(salted_df) == collect_row_counts(
            joins.lookup_join(skewed_df, lookup_df, ["k"], how)
        )
        assert (
            max(
                collect_row_counts(
                    salted_df.select("k", F.spark_partition_id())
                ).values()
            )
            < 200
        )


@pytest.mark.parametrize("pairs_per_lane", [5, 100_000])
def test_many_to_many_join_does_not_depend_on_salt_bucket_size(
    spark, monkeypatch, pairs_per_lane
):
    monkeypatch.setattr(joins, "PAIRS_PER_LANE", pairs_per_lane)
    sizes = {
        None: (60, 40),
        -1: (1, 30),
        -2: (5, 0),
        **{key: (3, 3) for key in range(12)},
    }
    left, right = (
        [(k, n // 2) for k in sizes for n in range(sizes[k][side])] for side in (0, 1)
    )
    joined_df = joins.join_many_to_many(
        create_df(spark, "k int, a int", left),
        create_df(spark, "k int, b int", right),
        ["k"],
    )
    assert collect_row_counts(joined_df) == Counter(
        (k, a, b) for k, a in left for right_key, b in right if k == right_key
    )
    if pairs_per_lane == 5:
        partition_counts = collect_row_counts(
            joined_df.select("k", F.spark_partition_id())
        )
        assert sum(key is None for key, _ in partition_counts) > 2


@pytest.mark.parametrize("seconds", [0, 2.5, 5])
def test_as_of_join_matches_latest_event_within_tolerance(spark, seconds):
    rng = random.Random(2)
    tolerance = timedelta(seconds=seconds)

    def generate_keyed_timestamps(count: int) -> list[tuple]:
        times = (
            day(1) + timedelta(seconds=rng.randrange(200) / 2) for _ in range(count)
        )
        return [(rng.choice(["a", None]), time) for time in times]

    rows = generate_keyed_timestamps(200)
    events = list(set(generate_keyed_timestamps(30)))
    joined_df = as_of_join(
        create_df(spark, "k string, at timestamp_ntz", rows),
        create_df(spark, "k string, event_time timestamp_ntz", events),
        ["k"],
        "at",
        tolerance,
    )
    assert collect_row_counts(
        joined_df.select("k", "at", "event.event_time")
    ) == Counter(
        (
            key,
            ts,
            max(
                (t for k, t in events if k == key and ts - tolerance <= t <= ts),
                default=None,
            ),
        )
        for key, ts in rows
    )


def test_range_join_matches_periods_of_any_length_exactly_once(spark):
    rng = random.Random(3)
    times = [day(1) + timedelta(seconds=1.7**power / 8) for power in range(40)]
    rows = [(rng.choice("ab"), rng.choice(times)) for _ in range(100)]
    periods = [
        (rng.choice("ac"), *rng.choices([*times, OPEN_END], k=2)) for _ in range(150)
    ]
    joined_df = range_join_periods(
        create_df(spark, "k string, at timestamp_ntz", rows),
        create_df(
            spark, "k string, sys_start timestamp_ntz, sys_end timestamp_ntz", periods
        ),
        ["k"],
        "at",
    )
    assert collect_row_counts(joined_df) == Counter(
        (key, ts, start, end)
        for key, ts in rows
        for period_key, start, end in periods
        if key == period_key and start <= ts < end
    )


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=20))
@example([(n, (n + 1) % 70) for n in range(70)])
@example(
    [(n, n + 1) for n in range(14)]
    + [p for n in range(20, 60) for p in ((0, n), (n, 0))]
)
def test_shortest_paths_match_breadth_first_search(spark, edges):
    expected = Counter()
    for source in {source for source, _ in edges}:
        visited, frontier, hops = {source}, {source}, 0
        while frontier := {b for a, b in edges if a in frontier} - visited:
            hops += 1
            visited |= frontier
            expected.update((source, target, hops) for target in frontier)
    assert (
        collect_row_counts(
            find_shortest_paths(create_df(spark, "source int, target int", edges))
        )
        == expected
    )


@given(st.lists(st.none() | st.integers(0, 14), max_size=12))
@example([None, *range(40)])
@example([2, 0, 1, 2, 3, None, 5, 7, 99, 8])
def test_root_traversal_stops_at_last_existing_ancestor(spark, parents):
    def find_root(node: int) -> tuple:
        ancestor = node
        for depth in range(len(parents)):
            if parents[ancestor] not in range(len(parents)):
                return node, ancestor, depth
            ancestor = parents[ancestor]
        return node, None, None

    nodes_df = create_df(spark, "node int, parent int", list(enumerate(parents)))
    assert collect_row_counts(find_root_nodes(nodes_df)) == Counter(
        map(find_root, range(len(parents)))
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    sets = {n: {0, *rng.sample(range(1, 14), rng.randint(1, 11))} for n in range(60)}
    sets |= {60: sets[0], 61: sets[1] | {99}, 62: set(range(200))}
    expected = {
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 3], 2
        )
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    }
    df = create_df(
        spark,
        "who int, what int",
        2 * [(set_id, item) for set_id in sets for item in sets[set_id]],
    )
    actual = collect_rows(find_similar_sets(df, "who", ["what"], threshold, min_size=3))
    assert expected and sorted(actual) == sorted(expected)
