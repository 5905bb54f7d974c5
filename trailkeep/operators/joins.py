"""Equi-join helpers that keep work evenly distributed when join keys are skewed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.functions.times import to_ordinal_seconds, time_bucket
from trailkeep.operators.skew import find_hot_key_hashes
from trailkeep.session import get_shuffle_partitions

# Target number of output rows per salt bucket for a key in a many-to-many join.
PAIRS_PER_LANE = 1_000_000
# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_LANES_PER_TASK = 4


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``table`` on shared key columns using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A table just grouped by the join keys does not, because Spark reuses
    its partitioning. Null-safe equality forces a new shuffle, so skew handling can still apply.
    Spark still broadcasts the table whenever its runtime size allows.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` with hot keys salted, for stored rows that cannot be deduplicated first.

    Duplicates compress so well that AQE does not detect the skew. The rows of each hot key are
    therefore salted round-robin, and its few lookup rows are replicated for every salt value.
    Partitions are sorted first, so a retried task assigns the same salts regardless of input order.
    """
    if not (hot_key_hashes := find_hot_key_hashes(rows, keys)):
        return lookup_join(rows, table, keys, how)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in keys)
    )
    num_salts = F.when(
        key_hash.isin(hot_key_hashes), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salt_index = F.monotonically_increasing_id() + F.spark_partition_id()
    salted = rows.sortWithinPartitions(F.xxhash64(*rows.columns)).withColumn(
        "_lane", salt_index % num_salts
    )
    replicated = table.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_lane"], how).drop("_lane")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe inner join, salting keys that produce a very large number of output rows.

    AQE only considers a join's input size, so it misses keys with small input but huge output.
    Rows are first counted per key on both sides. For each hot key, the larger side is salted and
    the smaller side is replicated for every salt value. The number of keys that exceed one task's
    share is bounded by the number of tasks, so at most that many are collected and broadcast.
    """
    spark = left.sparkSession
    num_partitions = get_shuffle_partitions(left.sparkSession)
    key_hash = F.xxhash64(*keys)
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    tagged_keys = left.select(key_hash, F.lit(True)).union(
        right.select(key_hash, F.lit(False))
    )
    hot_keys = (
        tagged_keys.toDF("_key", "is_left")
        .groupBy("_key")
        .agg(
            F.ceil(left_count / PAIRS_PER_LANE * right_count).alias("_lanes"),
            (left_count >= right_count).alias("_deals_left"),
        )
        .filter(F.col("_lanes") > 1)
        .orderBy(F.desc("_lanes"))
        .limit(num_partitions)
        .toArrow()
    )
    if hot_keys.num_rows == 0:
        return lookup_join(left, right, keys, "inner")

    def salt_and_repartition(rows: DataFrame, is_salted_side: Column) -> DataFrame:
        num_salts = F.least(
            F.coalesce("_lanes", F.lit(1)), F.lit(_LANES_PER_TASK * num_partitions)
        )
        row_salt = F.array(F.pmod(F.xxhash64(*rows.columns), num_salts))
        salts = F.when(is_salted_side, row_salt).otherwise(
            F.sequence(F.lit(0), num_salts - 1)
        )
        return (
            rows.join(
                F.broadcast(spark.createDataFrame(hot_keys)),
                key_hash == F.col("_key"),
                "left",
            )
            .withColumn("_lane", F.explode(salts))
            .select(*rows.columns, F.struct(*keys, "_lane").alias("_place"))
            .repartition(num_partitions, "_place")
        )

    is_left_salted = F.col("_deals_left")
    salted_right = salt_and_repartition(right, ~is_left_salted).drop(*keys)
    return (
        salt_and_repartition(left, is_left_salted)
        .join(salted_right, "_place")
        .drop("_place")
    )


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table with one row per key to the keys present in ``batch``.

    The left side of an outer or anti join cannot be broadcast, so looking up a small batch in a
    large table would shuffle the table. Pre-filtering with a semi join only scans the table, as
    long as Spark finds the batch's keys small enough to broadcast.
    """
    return table.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add ``event``: the latest matching event at or up to ``tolerance`` before ``time_column``.

    ``events`` must be unique on ``keys`` and ``event_time``. The struct holds its non-key columns
    and is null if no event matches. Distinct timestamps are sorted within time buckets sized to
    the tolerance, so a window partition holds at most two bucket widths of data for a key.
    """
    bucket_width = max(tolerance, timedelta(seconds=1))
    event_time = F.col("event_time")
    buckets = F.sequence(
        time_bucket(event_time, bucket_width),
        time_bucket(event_time + tolerance, bucket_width),
    )
    bucketed_events = events.select(
        *keys,
        event_time.alias(time_column),
        F.explode(buckets).alias("_bucket"),
        F.struct(*(name for name in events.columns if name not in keys)).alias("_mark"),
    )
    probes = rows.select(*keys, time_column).distinct()
    probes = probes.withColumn("_bucket", time_bucket(F.col(time_column), bucket_width))
    is_probe = F.col("_mark").isNull()
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(time_column, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        bucketed_events.unionByName(probes, allowMissingColumns=True)
        .withColumn("event", F.last("_mark", ignorenulls=True).over(running_window))
        .filter(
            is_probe & (F.col("event.event_time") + tolerance >= F.col(time_column))
        )
        .select(*keys, time_column, "event")
    )
    return salted_lookup_join(rows, matches, [*keys, time_column])


def range_join_periods(
    rows: DataFrame, periods: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Join each row to the periods with matching keys where ``sys_start <= time_column < sys_end``.

    Joining on the keys alone would compare every row of a key with all its periods. Instead,
    each period is binned using the smallest power-of-16 bin size that exceeds its duration, so it
    overlaps at most two bins. Each row then probes one bin for each bin size that its key uses.
    """

    def bin_index(column: str) -> Column:
        return F.floor(
            to_ordinal_seconds(F.col(column)) / F.pow(F.lit(16), F.col("_grid"))
        )

    duration_seconds = to_ordinal_seconds(F.col("sys_end")) - to_ordinal_seconds(
        F.col("sys_start")
    )
    valid_periods = periods.filter(F.col("sys_start") < F.col("sys_end"))
    valid_periods = valid_periods.withColumn("_grid", F.length(F.hex(duration_seconds)))
    bin_levels = valid_periods.groupBy(*keys).agg(
        F.collect_set("_grid").alias("_grids")
    )
    binned = valid_periods.withColumn(
        "_cell", F.explode(F.sequence(bin_index("sys_start"), bin_index("sys_end")))
    )
    return (
        lookup_join(rows, bin_levels, keys, "inner")
        .withColumn("_grid", F.explode("_grids"))
        .withColumn("_cell", bin_index(time_column))
        .join(binned, [*keys, "_grid", "_cell"])
        .filter(
            (F.col("sys_start") <= F.col(time_column))
            & (F.col(time_column) < F.col("sys_end"))
        )
        .drop("_grids", "_grid", "_cell")
    )
