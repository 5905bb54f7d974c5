"""Handle duplicate rows as counts, so that heavily duplicated rows do not cause task skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, in chunks spread across tasks, and drop that column."""
    total = F.col(count_column)
    offset = F.col("_done")
    chunk_offsets = F.sequence(F.lit(0), total - 1, F.lit(_COPIES_PER_CHUNK))
    chunk_size = F.least(total - offset, F.lit(_COPIES_PER_CHUNK))
    chunks = df.filter(total > 0).withColumn("_done", F.explode(chunk_offsets))
    # Set the partition count explicitly, or AQE would coalesce the few chunk rows into one task.
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_column, "_done", "_copy")
    )


def except_all_skewed(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Like ``df.exceptAll(other_df)``, but without generating all copies of a row in one task."""
    signed_df = df.withColumn("_sign", F.lit(1)).unionByName(
        other_df.withColumn("_sign", F.lit(-1))
    )
    return repeat_rows(
        signed_df.groupBy(*df.columns).agg(F.sum("_sign").alias("_sum")), "_sum"
    )
