"""Detect anomalies and suspicious access patterns in the archive."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.functions.times import seconds_between, time_bucket
from trailkeep.operators.audit.events import (
    ACCESS,
    LOGIN,
    OBJECT,
    SERVER,
    event_date,
    is_denied,
    drop_continuation_records,
)
from trailkeep.operators.graphs import find_shortest_paths
from trailkeep.operators.ordered import GroupOrder


def detect_success_after_denials(
    archive_df: DataFrame,
    min_denials: int = 3,
    lookback: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Find successful accesses shortly after repeated denials for the same login and object.

    Each denial is attributed to the next success, unless a success has the same timestamp.
    """
    event_time = F.col("event_time")
    events = drop_continuation_records(archive_df).dropna(subset=ACCESS)
    per_timestamp_df = events.groupBy(*ACCESS, event_time).agg(
        F.count_if(is_denied()).alias("denials"), F.max("succeeded").alias("allowed")
    )
    time_order = GroupOrder.fit(events, ACCESS, ["event_time"])
    return (
        time_order.min_after(
            per_timestamp_df, "allowed_at", F.when(F.col("allowed"), event_time)
        )
        .filter(~F.col("allowed") & (F.col("allowed_at") - event_time <= lookback))
        .groupBy(*ACCESS, "allowed_at")
        .agg(F.sum("denials").alias("denials"), F.min(event_time).alias("first_denied"))
        .filter(F.col("denials") >= min_denials)
    )


def detect_activity_gaps(
    archive_df: DataFrame, gap_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` in each server's audit trail.

    Such a gap cannot fit in a time bucket of that width, so only the first and last event of
    each bucket are compared.
    """
    buckets = (
        archive_df.dropna(subset=SERVER)
        .groupBy(SERVER, time_bucket(F.col("event_time"), gap_threshold))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    prev_end = F.lag("last").over(Window.partitionBy(SERVER).orderBy("first"))
    gap_start = F.col("silent_from")
    gap_end = F.col("silent_until")
    return (
        buckets.select(
            SERVER, prev_end.alias("silent_from"), F.col("first").alias("silent_until")
        )
        .filter(gap_end - gap_start > gap_threshold)
        .withColumn("silent_seconds", seconds_between(gap_start, gap_end))
    )


def detect_daily_spikes(
    archive_df: DataFrame, min_days: int = 5, mad_multiplier: float = 5.0
) -> DataFrame:
    """Find days when a login accessed far more distinct objects than its daily median.

    ``spread`` is the median absolute deviation (MAD), which is robust to the spikes themselves.
    The window functions process one row per login and day.
    """
    count = F.col("object_count")
    baseline = F.col("usual")
    login_window = Window.partitionBy(LOGIN)
    return (
        archive_df.dropna(subset=ACCESS)
        .groupBy(LOGIN, event_date())
        .agg(F.count_distinct(*OBJECT).alias("object_count"))
        .withColumn("days", F.count("*").over(login_window))
        .withColumn("usual", F.median(count).over(login_window))
        .filter(F.col("days") >= min_days)
        .withColumn("spread", F.median(F.abs(count - baseline)).over(login_window))
        .filter(count > baseline + mad_multiplier * F.greatest("spread", F.lit(1.0)))
        .drop("days")
    )


def find_impersonation_chains(archive_df: DataFrame) -> DataFrame:
    """Find every identity a login could assume by chaining recorded impersonations."""
    edges = archive_df.filter("succeeded").select(
        F.col("session_server_principal_name").alias("source"),
        F.col(LOGIN).alias("target"),
    )
    return find_shortest_paths(edges).toDF("from_login", "to_login", "hops")
