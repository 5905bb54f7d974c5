"""Change operations accepted by a ``Store``, and the manifest metadata for its datasets."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Session setting for the number of buckets in a new bucketed dataset.
BUCKETS_SETTING = "spark.trailkeep.keyBuckets"
DEFAULT_BUCKETS = 8

# Compact a partition's newest folders when its folder count exceeds this threshold.
MAX_FOLDERS = 8

BUCKET = "_bucket"


@dataclass(frozen=True, eq=False)
class _Write:
    """Rows to write, and the layout to use if the write creates the dataset.

    A dataset is either partitioned by the ``partition_by`` column or bucketed by a hash of the
    ``bucket_by`` columns. Rows are sorted by ``sort_by`` during compaction.
    """

    name: str
    rows: DataFrame
    partition_by: str | None = None
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()


class Append(_Write):
    """Append rows to a dataset, creating it if it does not exist."""


class Replace(_Write):
    """Replace a dataset's contents and layout."""


@dataclass(frozen=True, eq=False)
class Upsert:
    """Insert or update rows by key; rows matching ``delete_where`` delete their key instead.

    A key must not move to a different partition or bucket.
    """

    name: str
    rows: DataFrame
    keys: Sequence[str]
    delete_where: Column | None = None


@dataclass(frozen=True)
class Clear:
    """Drop the given partitions, or truncate the dataset if ``partitions`` is None."""

    name: str
    partitions: Collection | None = None


Change = Append | Replace | Upsert | Clear


def build_overwrite_changes(name: str, rows: DataFrame) -> list[Change]:
    """Return the changes that overwrite a dataset's rows while preserving its layout."""
    return [Clear(name), Append(name, rows)]


def get_partition_value(folder: str) -> str:
    """Return a folder's partition value or bucket ID, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def group_by_partition(folders: Sequence[str]) -> dict[str, list[str]]:
    """Group folders by partition value, preserving their order."""
    grouped = defaultdict(list)
    for folder in folders:
        grouped[get_partition_value(folder)].append(folder)
    return grouped


def select_folders_to_compact(
    folders: Sequence[str], get_size: Callable[[str], int]
) -> Sequence[str]:
    """Select the newest folders for compaction if a partition has more than ``MAX_FOLDERS``.

    Selection stops at the first folder more than twice the combined size of all newer ones. This
    keeps both the folder count and write amplification logarithmic.
    """
    if len(folders) <= MAX_FOLDERS:
        return ()
    count, total_size = 1, get_size(folders[-1])
    while (
        count < len(folders)
        and (size := get_size(folders[-count - 1])) <= 2 * total_size
    ):
        count, total_size = count + 1, total_size + size
    return folders[-count:] if count > 1 else ()


@dataclass(frozen=True)
class Dataset:
    """A dataset's manifest entry. ``folders`` are ordered oldest first; upserts set ``keys``."""

    schema: dict
    partition_by: str | None = None
    bucket_by: Sequence[str] = ()
    buckets: int = 0
    sort_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    folders: Sequence[str] = ()

    @classmethod
    def before_writing(cls, change: Change, existing: "Dataset | None") -> "Dataset":
        """Return the entry with the change applied, excluding the folders yet to be written."""
        if isinstance(change, Clear):
            return existing.exchanged(existing.folders_of(change.partitions), [])
        if isinstance(change, Upsert):
            return replace(existing, keys=list(change.keys))
        if isinstance(change, Append) and existing:
            return existing._with_metadata_of(change.rows)
        buckets = int(
            change.rows.sparkSession.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        partition_by = BUCKET if change.bucket_by else change.partition_by
        schema = change.rows.schema.jsonValue()
        return cls(
            schema, partition_by, list(change.bucket_by), buckets, list(change.sort_by)
        )

    @property
    def struct(self) -> StructType:
        """The schema as a ``StructType``, including column metadata."""
        return StructType.fromJson(self.schema)

    def bucket(self) -> Column:
        """Return an expression that computes each row's bucket ID."""
        key_cols = (
            F.col(name).cast(self.struct[name].dataType) for name in self.bucket_by
        )
        return F.pmod(F.xxhash64(*key_cols), F.lit(self.buckets))

    def folders_of(self, partitions: Collection | None) -> Sequence[str]:
        """Return the folders for the given partitions or buckets, or all folders if None."""
        if partitions is None:
            return self.folders
        requested = {str(value) for value in partitions}
        return [
            folder
            for folder in self.folders
            if get_partition_value(folder) in requested
        ]

    def exchanged(self, old: Collection[str], new: Sequence[str]) -> "Dataset":
        """Return a copy with the ``old`` folders removed and the ``new`` folders appended."""
        removed = set(old)
        return replace(
            self, folders=[*(f for f in self.folders if f not in removed), *new]
        )

    def _with_metadata_of(self, rows: DataFrame) -> "Dataset":
        new_metadata = {field.name: field.metadata for field in rows.schema}
        fields = [
            {
                **field,
                "metadata": field["metadata"] | new_metadata.get(field["name"], {}),
            }
            for field in self.schema["fields"]
        ]
        return replace(self, schema={**self.schema, "fields": fields})
