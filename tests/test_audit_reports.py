from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import day, record, table
from tests.compare import collect_row_counts, collect_rows
from trailkeep.operators.audit import reports, signals, statistics

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def archive(spark):
    return lambda *records: table(spark, "audit_archive", list(records))


def test_session_continues_at_exact_timeout_and_across_midnight(archive):
    times = [
        day(1, 23, 45),
        day(2, 0, 15),
        day(2, 0, 15),
        day(2, 0, 45) + ONE_MICROSECOND,
    ]
    sessions_df = reports.summarize_sessions(archive(*map(record, times)))
    spans_df = sessions_df.select("session_start", "session_end", "event_count")
    assert sorted(collect_rows(spans_df)) == [
        (times[0], times[2], 3),
        (times[3], times[3], 1),
    ]


def test_activity_gap_must_exceed_one_day(archive):
    gaps_df = signals.detect_activity_gaps(
        archive(*map(record, [day(1), day(2), day(3) + ONE_MICROSECOND]))
    )
    assert collect_rows(gaps_df) == [("s1", day(2), day(3) + ONE_MICROSECOND, 86400)]


def test_denials_count_only_between_successes(archive):
    denied = [
        record(day(1, 0, minute), succeeded=False) for minute in (1, 2, 3, 3, 4, 5)
    ]
    allowed = [record(day(1, 0, minute)) for minute in (2, 5)]
    result_df = signals.detect_success_after_denials(archive(*denied, *allowed))
    assert [row[-3:] for row in collect_rows(result_df)] == [
        (day(1, 0, 5), 3, day(1, 0, 3))
    ]


def test_reassembly_keeps_longest_conflicting_fragment_and_detects_sequence_gaps(
    archive,
):
    fragments = [(1, "a"), (1, "c "), (1, "b "), (3, None), (4, "d")]
    records = (
        record(day(1), text, sequence_number=seq_no) for seq_no, text in fragments
    )
    reassembled_df = reports.reassemble_statements(
        archive(*records, record(day(2), "short"))
    )
    assert [row[-3:] for row in collect_rows(reassembled_df)] == [("b d", 3, False)]


def test_sketches_estimate_distinct_logins_over_date_range(archive):
    logins = [(1, "ann"), (2, "ann"), (2, ""), (3, "bo"), (4, "cy")]
    records = (
        record(day(day_no), server_principal_name=principal)
        for day_no, principal in logins
    )
    sketches_df = statistics.login_sketches(archive(*records))
    estimate_df = statistics.estimate_distinct_logins(
        sketches_df, date(2020, 1, 1), date(2020, 1, 3)
    )
    assert collect_rows(estimate_df) == [("app", 3)]


def test_heavy_hitters_exclude_rare_values_in_frequent_buckets(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col < 500, "half")
        .when(id_col < 600, "")
        .otherwise(id_col.cast("string"))
    )
    result_df = statistics.find_heavy_hitters(
        spark.range(1000).select(value_col.alias("v")), ["v"], 0.1
    )
    assert sorted(collect_rows(result_df)) == [
        ("v", "", 100, 1000),
        ("v", "half", 500, 1000),
    ]


def test_stratified_sample_depends_on_seed_but_not_order_or_duplicates(spark):
    df = spark.range(300).withColumn("stratum", F.col("id") % 3)
    reordered_df = df.union(df).orderBy(F.desc("id"))
    sample = collect_row_counts(
        statistics.stratified_sample(df, ["stratum"], 5, seed=1)
    )
    assert sample == collect_row_counts(
        statistics.stratified_sample(reordered_df, ["stratum"], 5, seed=1)
    )
    assert sample != collect_row_counts(
        statistics.stratified_sample(df, ["stratum"], 5, seed=2)
    )


@pytest.mark.parametrize(
    "days, expected_rows, growth",
    [([1, 1], [2, 2], 0), ([1, 2, 2], [3, 4], 1), ([1, 1, 1, 2], [0, 0], -2)],
)
def test_forecast_follows_linear_trend_clamped_at_zero(
    archive, days, expected_rows, growth
):
    forecast_df = statistics.forecast_daily_volume(
        archive(*(record(day(n)) for n in days)), days=2
    )
    assert [row[2:] for row in sorted(collect_rows(forecast_df))] == [
        (n, growth) for n in expected_rows
    ]
