"""Pack documents into fixed-capacity training sequences with little padding.

``tokenize_and_split`` tokenizes documents into pieces, ``pack_pieces`` assigns each piece to a
sequence, and ``assemble_sequences`` concatenates the token ids. Token ids are stored as
little-endian unsigned 32-bit integers in a single binary value.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeep.llm.bin_completion import pack_bins
from trailkeep.llm.chunks import (
    PORTION_BYTES,
    ChunkEncoder,
    ChunkCache,
    cut_chunks,
    load_tokenizer,
    supports_chunking,
)
from trailkeep.llm.expressions import text_or_empty
from trailkeep.llm.tasks import (
    broadcast,
    repeat_indices,
    batch_by_bytes,
    release_memory,
)
from trailkeep.sources.folders import checkpoint_to_parquet

_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length`` and ``ids``. Every piece of a document except the last is full. A null
    or empty text yields just ``end_id``. Each input row produces its own pieces, even if its
    ``doc_id`` is null or duplicated. Other columns are dropped.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    split = cut_chunks if supports_chunking(tokenizer) else _as_single_chunks
    encode = ChunkEncoder(tokenizer).encode_all
    cache = broadcast(docs.sparkSession, ChunkCache(encode, pa.large_list(pa.uint32())))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_by_bytes(batch["text"], PORTION_BYTES):
                chunks, bounds = split(batch["text"][rows])
                chunk_ids = cache.value.values_of(chunks)
                offsets = chunk_ids.offsets.to_numpy()[bounds]
                ids = np.insert(chunk_ids.flatten().to_numpy(), offsets[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids, np.diff(offsets) + 1, capacity
                )
        release_memory()

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = 8192, steps_per_piece: int = 10
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding each row's ``sequence_id`` and ``offset`` within it.

    Pieces are hash-partitioned into groups of about ``group_size``, and each group is packed by bin
    completion. The search stops at a proven optimum, or after ``steps_per_piece`` completions per
    piece with a result at least as good as best fit. Partitioning wastes about half a sequence per
    group.

    Offsets are contiguous. Duplicate rows and pieces of equal length are each placed separately. If
    a length is null or not between 1 and ``capacity``, both columns are null. All columns go
    through a single shuffle, so drop ``ids`` first if only the packing plan is needed.
    """
    staged = checkpoint_to_parquet(pieces.drop("sequence_id", "offset"))
    num_groups = max(math.ceil(staged.count() / group_size), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        release_memory()
        order = np.argsort(group["identity"].to_numpy())
        lengths = group["length"].take(order).to_pylist()
        sorted_assignments = _assign_bin_offsets(
            lengths, capacity, steps_per_piece * group_size
        )
        bin_indices, offsets = sorted_assignments[:, np.argsort(order)]
        sequence_ids = bin_indices * num_groups + group["number"][0].as_py()
        assignments = (
            pa.array(values, mask=bin_indices < 0) for values in (sequence_ids, offsets)
        )
        return pa.table(
            [group["piece"], *assignments], ["piece", "sequence_id", "offset"]
        )

    # The file name and row index distinguish duplicate rows. Unlike arrival order, they are stable
    # across task retries, so a retried task produces the same assignments.
    metadata = staged.metadataColumn("_metadata")
    row_id = F.xxhash64(
        F.substring_index(metadata["file_name"], "-", 2), metadata["row_index"]
    )
    keyed = staged.select(
        F.pmod(row_id, F.lit(num_groups)), row_id, "length", F.struct("*")
    )
    schema = StructType().add("piece", staged.schema)
    schema = schema.add("sequence_id", "long").add("offset", "long")
    grouped = keyed.toDF("number", "identity", "length", "piece").groupBy("number")
    packed = grouped.applyInArrow(pack_group, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing the pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _as_single_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts.cast(pa.large_string()), np.arange(len(texts) + 1)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split concatenated token ``ids`` into pieces, given each document's length in ``sizes``."""
    rows, piece_indices = repeat_indices(-(-sizes // capacity))
    lengths = np.minimum(sizes[rows] - piece_indices * capacity, capacity)
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * _TOKEN_ID_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.astype(_TOKEN_ID_DTYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
                pa.binary()
            ),
        }
    )


def _assign_bin_offsets(
    lengths: list[int | None], capacity: int, max_steps: int
) -> np.ndarray:
    """Return a 2 x N array of bin indices and offsets, with -1 for null or out-of-range lengths."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        if length is not None and 1 <= length <= capacity:
            rows_by_length[length].append(row)
    valid_lengths = [length for length in lengths if length in rows_by_length]
    assignments = np.full((2, len(lengths)), -1)
    for bin_index, bin_lengths in enumerate(
        pack_bins(valid_lengths, capacity, max_steps)
    ):
        offset = 0
        for length in bin_lengths:
            assignments[:, rows_by_length[length].pop()] = bin_index, offset
            offset += length
    return assignments
