"""Exact substring deduplication across a corpus using a bucketed suffix array.

Suffixes are bucketed by an anchor within their leading bytes (see ``windows``). A suffix whose
anchor occurs once is the only one in its bucket, so its bytes are never shuffled. The rest are
partitioned by bucket and ranked with a deep-shallow sort; equal ranks mean equal prefixes.

Only unique suffixes are joined back to their texts. Identical excerpts can therefore be merged
map-side without tracking their source texts, no matter how many documents contain them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeep.llm.deep_shallow import rank_suffixes
from trailkeep.llm.distinct import DistinctTexts
from trailkeep.llm.expressions import text_or_empty
from trailkeep.llm.lanes import with_salted_aggregates
from trailkeep.llm.tasks import (
    flatten_bytes,
    repeat_indices,
    iter_python_rows,
    text_udf,
    rebatch_by_key,
)
from trailkeep.llm.windows import Windows
from trailkeep.sources.folders import checkpoint_to_parquet

_MERGE_BATCH_SIZE = 50_000
_SORT_BATCH_SIZE = 512

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start long, stop long>>, kept binary"


def remove_duplicate_substrings(
    docs_df: DataFrame, min_bytes: int = 200, bucket_size: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Texts are processed as UTF-8 bytes. Duplicates may be in the same text and may overlap, but
    never cross text boundaries. All occurrences are removed, including the first. Adds
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (start, stop), and the ``kept`` bytes,
    which are binary because a span may end mid-character. ``bucket_size`` limits how many suffixes
    must be sorted together and does not affect the result.

    Null text is treated as empty. Repeated rows count as duplicates, and ``doc_id`` may be null or
    non-unique. Texts are never truncated, and empty input produces an empty result.
    """
    windows = Windows(min_bytes, bucket_size)
    text = text_or_empty().cast("binary")

    def extract_anchors(text: bytes) -> np.ndarray:
        return windows.runs(text)[:, 0].copy()

    def remove_duplicates(
        text: bytes,
        n_copies: int,
        shared_anchors: list | None,
        unique_ranges: list | None,
    ) -> tuple:
        return _cut(
            text,
            _repeated_starts(windows, text, n_copies, shared_anchors, unique_ranges),
            min_bytes,
        )

    def build_result(finding: Column) -> Column:
        udf_args = finding["copies"], finding["shared"]["anchor"], finding["unique"]
        return text_udf(remove_duplicates, _RESULT_SCHEMA)(text, *udf_args)

    distinct_texts = DistinctTexts.of(
        docs_df, text_udf(extract_anchors, "array<long>")(text)
    )
    shared_anchors_df = checkpoint_to_parquet(
        _find_shared_anchors(distinct_texts.table)
    )
    unique_windows_df = _find_unique_windows(
        distinct_texts.with_text(shared_anchors_df).withColumn("text", text), windows
    )
    findings_df = distinct_texts.table.select("text_id", "copies").join(
        shared_anchors_df, "text_id", "left"
    )
    return distinct_texts.annotate(
        findings_df.join(unique_windows_df, "text_id", "left"), build_result
    )


def _find_shared_anchors(features_df: DataFrame) -> DataFrame:
    """Collect each text's non-unique anchors and their ``uses`` counts. Omits texts with none."""
    anchors_df = features_df.select("text_id", F.explode("features").alias("anchor"))
    shared_df = with_salted_aggregates(
        anchors_df, "anchor", "text_id", F.col("uses") > 1, uses=F.count("*")
    )
    return shared_df.groupBy("text_id").agg(
        F.collect_set(F.struct("anchor", "uses")).alias("shared")
    )


def _find_unique_windows(texts_df: DataFrame, windows: Windows) -> DataFrame:
    """Return each text's ranges of windows that have a shared anchor but no duplicate."""

    def schema_with_text_id(ddl: str) -> StructType:
        return StructType([*StructType.fromDDL(ddl), texts_df.schema["text_id"]])

    excerpts_df = texts_df.mapInArrow(
        partial(_extract_and_merge_excerpts, windows),
        schema_with_text_id(
            "excerpt binary, bucket long, lead long, start long, copies long"
        ),
    )
    source_aggs = (F.first(name).alias(name) for name in ("text_id", "start"))
    ranges_df = (
        excerpts_df.repartition("bucket")
        .groupBy("bucket", "lead", "excerpt")
        .agg(F.sum("copies").alias("copies"), *source_aggs)
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_sort_buckets, windows),
            schema_with_text_id("start long, stop long"),
        )
    )
    return ranges_df.groupBy("text_id").agg(
        F.collect_list(F.array("start", "stop")).alias("unique")
    )


def _extract_and_merge_excerpts(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract windows with shared anchors, merging and counting identical excerpts map-side."""
    merged: dict[bytes, list] = {}

    def flush() -> pa.RecordBatch:
        columns = [list(merged), *map(list, zip(*merged.values()))]
        merged.clear()
        return pa.record_batch(
            columns, ["excerpt", "bucket", "lead", "start", "copies", "text_id"]
        )

    for batch in batches:
        for text_id, text, shared_anchors in iter_python_rows(
            batch["text_id"], batch["text"], batch["shared"]
        ):
            anchor_counts = {entry["anchor"]: entry["uses"] for entry in shared_anchors}
            for bucket, anchor_offset, start, excerpt in windows.excerpts(
                text, anchor_counts
            ):
                merged.setdefault(excerpt, [bucket, anchor_offset, start, 0, text_id])[
                    3
                ] += 1
                if len(merged) == _MERGE_BATCH_SIZE:
                    yield flush()
    if merged:
        yield flush()


def _sort_buckets(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes a few buckets at a time and yield the position ranges of the unique ones."""
    for batch in rebatch_by_key(batches, "bucket", _SORT_BATCH_SIZE):
        data, excerpt_offsets = flatten_bytes(batch["excerpt"])
        rows, window_offsets = repeat_indices(
            np.diff(excerpt_offsets) - windows.length + 1
        )
        _, buckets = np.unique(batch["bucket"], return_inverse=True)
        alignments = (buckets * windows.leads + batch["lead"].to_numpy())[
            rows
        ] - window_offsets
        ranks = rank_suffixes(
            data, excerpt_offsets[rows] + window_offsets, alignments, windows.length
        )
        occurrences = np.bincount(ranks, batch["copies"].to_numpy()[rows])[ranks]
        unique_indices = np.flatnonzero(occurrences == 1)
        # Add the row index so that a range cannot extend into the next excerpt.
        first_indices, last_indices = (
            unique_indices[bounds]
            for bounds in _run_bounds(unique_indices + rows[unique_indices], 1)
        )
        starts = batch["start"].to_numpy()[rows] + window_offsets
        text_ids = batch["text_id"].take(rows[first_indices])
        ranges = {
            "start": starts[first_indices],
            "stop": starts[last_indices] + 1,
            "text_id": text_ids,
        }
        yield pa.record_batch(ranges)


def _repeated_starts(
    windows: Windows,
    text: bytes,
    n_copies: int,
    shared_anchors: list | None,
    unique_ranges: list | None,
) -> np.ndarray:
    is_duplicate = np.full(max(len(text) - windows.length + 1, 0), n_copies > 1)
    if n_copies == 1 and shared_anchors:
        anchors, _, run_starts, run_stops = windows.runs(text).T
        is_duplicate = np.repeat(
            np.isin(anchors, shared_anchors), run_stops - run_starts
        )
        for start, stop in unique_ranges or ():
            is_duplicate[start:stop] = False
    return np.flatnonzero(is_duplicate)


def _cut(text: bytes, window_starts: np.ndarray, window_length: int) -> tuple:
    first_indices, last_indices = _run_bounds(window_starts, window_length)
    span_starts = window_starts[first_indices].tolist()
    span_stops = (window_starts[last_indices] + window_length).tolist()
    remaining = b"".join(
        text[start:stop]
        for start, stop in zip([0, *span_stops], [*span_starts, len(text)])
    )
    return (
        len(text),
        len(text) - len(remaining),
        list(zip(span_starts, span_stops)),
        remaining,
    )


def _run_bounds(values: np.ndarray, max_gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of sorted values with no gap over ``max_gap``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] - values[:-1] > max_gap
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1
