"""Salted joins that spread each key's rows across partitions to mitigate data skew.

The other side of the join is replicated only for the salt values a key actually uses, so rare keys
add no overhead and hot keys do not need to be detected in advance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.llm.expressions import unique_column_name
from trailkeep.session import get_shuffle_partitions

_MASK_BITS = 64


def with_salted_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row, keeping only non-null keys that satisfy ``having``.

    Acts like a window aggregation without shuffling all rows of a key to one task. The salts in use
    are tracked in a bitmask, which keeps the aggregation as cheap as a count. ``df`` is read twice.
    """
    salt = F.pmod(F.hash(salt_by), F.lit(_MASK_BITS))
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), salt))
    aggregated = df.groupBy(F.col(key).alias("_key")).agg(
        mask.alias("_mask"), *(expr.alias(name) for name, expr in aggregates.items())
    )
    if having is not None:
        aggregated = aggregated.filter(having)
    all_salts = F.sequence(F.lit(0), F.lit(_MASK_BITS - 1))
    used_salts = F.filter(all_salts, lambda bit: F.bit_get("_mask", bit) == 1)
    replicated = aggregated.select(
        "_key", F.explode(used_salts).alias("_lane"), *aggregates
    )
    join_condition = (F.col(key) == F.col("_key")) & (salt == F.col("_lane"))
    return df.join(replicated, join_condition).drop("_key", "_lane")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, using one salt per shuffle partition."""
    salt_col = unique_column_name(df, "_lane")
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(salt_col, F.pmod(F.hash(salt_by), F.lit(num_salts)))
    replicated = salted.select(key, salt_col).distinct().join(lookup_df, key)
    return salted.join(replicated, [key, salt_col], "left").drop(salt_col)
