"""Running NumPy and Arrow code inside tasks, on portions of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# So many rows of a batch exist as Python objects at a time.
_ROW_BATCH_SIZE = 256


class _PickleByValue:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Send an object and its code once to each Python worker, which keeps it between tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def release_memory() -> None:
    """Hand freed memory back to the system.

    A worker outlives its tasks, and its allocators would each keep the peak of every earlier job.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_python_values(column: pa.Array) -> list:
    """The values of a column. Spark lets damaged UTF-8 through, which becomes U+FFFD here."""
    if column.type not in (pa.string(), pa.large_string()):
        return column.to_pylist()
    encoded = column.cast(pa.large_binary()).to_pylist()
    return [
        None if value is None else value.decode(errors="replace") for value in encoded
    ]


def iter_python_rows(*columns: pa.Array) -> Iterator[tuple]:
    """The rows of Arrow columns, converted a few at a time."""
    for start in range(0, len(columns[0]), _ROW_BATCH_SIZE):
        yield from zip(
            *(
                to_python_values(column.slice(start, _ROW_BATCH_SIZE))
                for column in columns
            )
        )


def to_arrow_array(values: Iterable, value_type: pa.DataType) -> pa.Array:
    """An array of the values, converted a few at a time."""
    parts = [pa.array(some, value_type) for some in batched(values, _ROW_BATCH_SIZE)]
    return pa.chunked_array(parts, value_type).combine_chunks()


def text_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """An Arrow UDF for a function that does its own vectorized work along one whole text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        release_memory()
        return to_arrow_array(
            (function(*row) for row in iter_python_rows(*columns)), arrow_type
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)


def as_nondeterministic(udf: Callable[..., Column]) -> Callable[..., Column]:
    """The UDF for a result that callers filter on.

    Spark would copy it into the filter and run it twice, each copy in a Python worker of its own.
    It does not copy a function that it is told may vary.
    """
    return udf.asNondeterministic()


def batch_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    """Divide texts into runs of about ``size`` bytes; a text is never cut."""
    lengths = pc.binary_length(texts).to_numpy()
    _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches sorted by an integer key anew, between keys, about every ``rows`` rows."""
    held = []
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            keys = part[key].to_numpy()
            if cut := np.searchsorted(keys, keys[-1]):
                yield pa.concat_batches([*held, part[:cut]])
                held = []
            held.append(part[cut:])
    if held:
        yield pa.concat_batches(held)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of non-null strings or binaries, and the bounds of each value among them."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index by its count, and number the repeats: [2, 1] gives [0, 0, 1], [0, 1, 0]."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]
