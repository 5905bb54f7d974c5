"""Sketches, samples and trends for audit capacity planning and spot checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.operators.audit.events import LOGIN, SERVER, event_date
from trailkeep.operators.joins import lookup_join
from trailkeep.sources.folders import checkpoint_to_parquet

# 2**14 registers give a standard error of 0.8% in about 8 KB.
_SKETCH_BITS = 14


def login_sketches(archive_df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the logins that accessed each schema per day."""
    accesses = archive_df.filter("succeeded").dropna(subset=["schema_name", LOGIN])
    # Hash the login first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(LOGIN), _SKETCH_BITS)
    return accesses.groupBy("schema_name", event_date()).agg(sketch.alias("sketch"))


def estimate_distinct_logins(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each schema's distinct logins over an inclusive date range."""
    return (
        sketches.filter(F.col("event_date").between(start_date, end_date))
        .groupBy("schema_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("logins"))
    )


def estimate_daily_and_weekly_logins(sketches: DataFrame) -> DataFrame:
    """Estimate each schema's distinct logins per day and over a trailing 7-day window."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "schema_name", F.date_add("event_date", "days_later").alias("event_date")
        )
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_logins"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_logins"),
        )
        .dropna(subset="day_logins")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Return the string values that occur in at least ``min_share`` of rows, with exact counts.

    The first pass counts hash buckets in bounded memory. A frequent value always falls in a
    frequent bucket, so the second pass shuffles only the few values in those buckets instead of
    every distinct statement (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.00001 and 1")
    total_rows = df.count()
    is_frequent = F.col("count") / max(total_rows, 1) >= min_share
    items = df.unpivot([], list(columns), "column_name", "item").dropna(subset="item")
    items = items.withColumn(
        "bucket", F.pmod(F.xxhash64("item"), F.lit(int(32 / min_share)))
    )
    # Safe to broadcast: each column has at most 1 / min_share frequent buckets.
    frequent_buckets = (
        items.groupBy("column_name", "bucket").count().filter(is_frequent)
    )
    return (
        items.join(
            F.broadcast(frequent_buckets), ["column_name", "bucket"], "left_semi"
        )
        .groupBy("column_name", "item")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "estimated_rows")
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` distinct rows per stratum, adding ``draw_no`` and ``stratum_rows``.

    Rows with the smallest seeded hash are selected, so the sample is deterministic across row
    orders and retries. For sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000),
    each task keeps only its local top rows before the ranking shuffle.
    """
    population_df = df.distinct()
    # xxhash64 ignores nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    rank = F.row_number().over(Window.partitionBy(*strata).orderBy(row_hash))
    sample_df = population_df.withColumn("draw_no", rank).filter(
        F.col("draw_no") <= size
    )
    stratum_counts = population_df.groupBy(*strata).agg(
        F.count("*").alias("stratum_rows")
    )
    return lookup_join(sample_df, stratum_counts, strata, "inner")


def forecast_daily_volume(archive_df: DataFrame, days: int = 7) -> DataFrame:
    """Forecast each server's daily row count past the archive's last date by linear regression.

    Days are centered on the midpoint of the date range, so a day without rows contributes nothing
    to either least-squares sum and no date spine is needed.
    """
    day, row_count = F.col("day"), F.col("count")
    epoch_day = F.unix_date(event_date()).cast("bigint")
    daily_counts = checkpoint_to_parquet(
        archive_df.groupBy(SERVER, epoch_day.alias("day")).count()
    )
    day_range = daily_counts.agg(
        F.struct(F.min(day).alias("first"), F.max(day).alias("last"))
    ).scalar()
    first_day = F.col("span.first")
    last_day = F.col("span.last")
    regression_sums = (
        daily_counts.dropna(subset=SERVER)
        .withColumn("span", day_range)
        .groupBy(SERVER, (last_day - first_day + 1).cast("double").alias("length"))
        .agg(
            F.sum(row_count).alias("total"),
            F.sum(row_count * (2 * day - first_day - last_day)).alias("moment"),
        )
    )
    num_days = F.col("length")
    slope = F.coalesce(
        F.try_divide(6.0 * F.col("moment"), num_days**3 - num_days), F.lit(0.0)
    )
    forecast = F.col("total") / num_days + slope * (
        (num_days - 1) / 2 + F.col("days_ahead")
    )
    return regression_sums.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(days)))
    ).select(
        SERVER,
        "days_ahead",
        F.greatest(forecast, F.lit(0.0)).alias("expected_rows"),
        slope.alias("daily_growth"),
    )
