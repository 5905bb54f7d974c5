"""Skew-resistant running aggregates over ordered groups.

A window processes all rows of a group in one task. This module first samples the data to find
groups that exceed one task's share, and picks evenly spaced range boundaries in their sort order.
Each slice of such a group is windowed separately, then combined with the aggregate of the
preceding slices. The boundaries affect only how work is distributed, never the result. If no
group is skewed, the plan is a single ordinary window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trailkeep.operators.joins import lookup_join
from trailkeep.operators.skew import sample_for_skew


@dataclass(frozen=True, eq=False)
class GroupOrder:
    """An ordering of rows within groups, with range boundaries for slicing skewed groups.

    Rows with equal sort keys share a slice, so callers should collapse exact duplicates first.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "GroupOrder":
        """Estimate range boundaries in two passes over only the key and sort columns of ``df``.

        The result can be reused for DataFrames derived from ``df``. There is at most about one
        boundary per shuffle partition.
        """
        sample = sample_for_skew(df.select(*keys, *order))
        if sample is None:
            return cls(keys, order)
        group_window = Window.partitionBy("_group").orderBy("position")
        boundaries = (
            sample.rows.select(F.xxhash64(*keys), F.struct(*order))
            .toDF("_group", "position")
            .withColumn("nth", F.row_number().over(group_window))
            .filter(F.col("nth") % sample.per_slice == 0)
            .groupBy("_group")
            .agg(F.sort_array(F.collect_set("position")).alias("_cuts"))
        )
        collected = boundaries.toArrow()
        if collected.num_rows == 0:
            return cls(keys, order)
        max_boundaries = max(map(len, collected["_cuts"]))
        return cls(
            keys,
            order,
            df.sparkSession.createDataFrame(collected, boundaries.schema),
            max_boundaries,
        )

    def max_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` over the group's preceding rows, or null if there is none."""
        return self._running(df, name, value, F.max, F.greatest, F.asc)

    def min_after(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the minimum ``value`` over the group's following rows, or null if there is none."""
        return self._running(df, name, value, F.min, F.least, F.desc)

    def count_after(self, df: DataFrame, name: str) -> DataFrame:
        """Add the number of following rows in the group."""

        def null_safe_sum(*operands: Column) -> Column:
            return sum(F.coalesce(operand, F.lit(0)) for operand in operands)

        counted = self._running(df, name, F.lit(1), F.sum, null_safe_sum, F.desc)
        return counted.fillna(0, [name])

    def _running(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def preceding_window(
            partition_by: Sequence[str], order_by: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        if self.cuts is None:
            return df.withColumn(
                name, aggregate(value).over(preceding_window(self.keys, self.order))
            )

        sliced = self._with_slice(df)
        slice_key = [*self.keys, "_slice"]
        # One row per slice, so its size is bounded by the number of range boundaries.
        prefix_aggregates = (
            sliced.filter(F.col("_group").isNotNull())
            .groupBy(*slice_key)
            .agg(aggregate(value).alias("_total"))
            .withColumn(
                "_carried",
                aggregate(F.col("_total")).over(
                    preceding_window(self.keys, ["_slice"])
                ),
            )
            .drop("_total")
        )
        partials = sliced.withColumn(
            name, aggregate(value).over(preceding_window(slice_key, self.order))
        )
        return (
            lookup_join(partials, F.broadcast(prefix_aggregates), slice_key)
            .withColumn(name, combine(F.col(name), F.col("_carried")))
            .drop("_group", "_slice", "_carried")
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` by binary search over the boundaries; ``_group`` is null for unsplit groups."""
        sort_key = F.struct(*self.order)
        boundaries = F.col("_cuts")
        slice_index = F.col("_slice")
        in_group = F.xxhash64(*self.keys) == F.col("_group")
        sliced = df.join(F.broadcast(self.cuts), in_group, "left").withColumn(
            "_slice", F.lit(0)
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = slice_index + 2**bit
            meets_lower_bound = F.get(boundaries, candidate - 1) <= sort_key
            sliced = sliced.withColumn(
                "_slice", F.when(meets_lower_bound, candidate).otherwise(slice_index)
            )
        return sliced.drop("_cuts")
