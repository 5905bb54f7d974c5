"""Skew detection: find hot keys with more rows than one task should process.

Sampling only determines how work is partitioned. It never affects results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.session import get_shuffle_partitions

# Session setting: groups with fewer rows than this are not worth splitting into slices.
MIN_SLICE_ROWS_SETTING = "spark.trailkeep.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

_SAMPLES_PER_SLICE = 40


@dataclass(frozen=True, eq=False)
class SkewSample:
    """Sampled ``rows``, where ``per_slice`` rows represent one task's share of the input."""

    rows: DataFrame
    per_slice: int


def sample_for_skew(df: DataFrame) -> SkewSample | None:
    """Return a sample sized by shuffle partition count, not row count, or None for small inputs."""
    spark, row_count = df.sparkSession, df.count()
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    slice_rows = max(row_count // get_shuffle_partitions(spark), min_slice_rows)
    if row_count < 2 * slice_rows:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    return SkewSample(
        df.sample(fraction=samples_per_slice / slice_rows, seed=0), samples_per_slice
    )


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each key large enough to fill a task (at most about one per task)."""
    sample = sample_for_skew(df.select(*keys))
    if sample is None:
        return []
    counts = sample.rows.groupBy(F.xxhash64(*keys).alias("hash")).count()
    return [
        row["hash"]
        for row in counts.filter(F.col("count") >= sample.per_slice).collect()
    ]
