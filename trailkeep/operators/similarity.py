"""An exact set similarity join that compares only sets sharing one of their rarest items.

This is prefix filtering with the size and position bounds of Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008. With each set's items sorted by ascending frequency,
two similar sets must share an item in their prefixes. Very common items sort last, so they generate
no candidate pairs. Sets stay as one row per item, so a very large set does not overload one task.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.joins import join_many_to_many, lookup_join
from trailkeep.operators.ordered import GroupOrder
from trailkeep.sources.folders import checkpoint_to_parquet


def find_similar_sets(
    df: DataFrame,
    owner_column: str,
    item_columns: Sequence[str],
    min_similarity: float = 0.5,
    min_size: int = 1,
) -> DataFrame:
    """Return all pairs of owners whose item sets have at least the given Jaccard similarity.

    The result has ``owner_a`` < ``owner_b``, the number of ``shared`` items and ``similarity``.
    Owners and items must not be null.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    set_items = _get_shared_items(
        df.select(F.col(owner_column).alias("owner"), *item_columns),
        item_columns,
        min_size,
    )
    small_set_items = set_items.select(F.col("owner").alias("small"), *item_columns)
    large_set_items = set_items.select(F.col("owner").alias("large"), *item_columns)
    overlap = F.col("shared")
    size_sum = F.col("sizes")
    return (
        join_many_to_many(
            checkpoint_to_parquet(
                _generate_candidate_pairs(set_items, item_columns, threshold)
            ),
            small_set_items,
            ["small"],
        )
        .join(large_set_items, ["large", *item_columns], "left_semi")
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(_meets_similarity_threshold(overlap, size_sum, threshold))
        .select(
            F.least("small", "large").alias("owner_a"),
            F.greatest("small", "large").alias("owner_b"),
            overlap,
            (overlap / (size_sum - overlap)).alias("similarity"),
        )
    )


def _meets_similarity_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _get_shared_items(
    df: DataFrame, item_columns: Sequence[str], min_size: int
) -> DataFrame:
    """Return items found in multiple sets, with the set's ``size`` and the item's ``frequency``."""
    deduplicated = df.distinct()
    sizes = deduplicated.groupBy("owner").agg(F.count("*").alias("size"))
    frequencies = deduplicated.groupBy(*item_columns).agg(
        F.count("*").alias("frequency")
    )
    set_items = lookup_join(
        deduplicated, sizes.filter(F.col("size") >= min_size), ["owner"], "inner"
    )
    set_items = lookup_join(
        set_items, frequencies.filter(F.col("frequency") > 1), item_columns, "inner"
    )
    return checkpoint_to_parquet(set_items)


def _generate_candidate_pairs(
    set_items: DataFrame, item_columns: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return the (``small``, ``large``) set pairs that pass the prefix and positional filters.

    The overlap of two sets is at most the ``rest`` of either: the number of items from their first
    common item onward.
    """
    frequency_order = GroupOrder.fit(set_items, ["owner"], ["frequency", *item_columns])
    ranked = frequency_order.count_after(set_items, "later").withColumn(
        "rest", F.col("later") + 1
    )
    remaining, size = F.col("rest"), F.col("size")
    # For the larger set, the best case is a match that consists of exactly its remaining items.
    large_prefix = checkpoint_to_parquet(
        ranked.filter(
            _meets_similarity_threshold(remaining, size + remaining, threshold)
        )
    )
    # The smaller set is paired with sets of at least its own size, so a shorter prefix suffices.
    small_prefix = large_prefix.filter(
        _meets_similarity_threshold(remaining, size + size, threshold)
    )

    def select_join_side(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            *item_columns,
            F.struct(size, "owner").alias(name),
            remaining.alias(f"{name}_rest"),
        )

    size_sum = F.col("small.size") + F.col("large.size")
    return (
        join_many_to_many(
            select_join_side("small", small_prefix),
            select_join_side("large", large_prefix),
            item_columns,
        )
        .filter(F.col("small") < F.col("large"))
        .filter(
            _meets_similarity_threshold(
                F.least("small_rest", "large_rest"), size_sum, threshold
            )
        )
        .select("small.owner", "large.owner", size_sum)
        .toDF("small", "large", "sizes")
        .distinct()
    )
