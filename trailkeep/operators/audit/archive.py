"""The audit archive: append-only Parquet, partitioned by event date and sorted by the load key."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeep.errors import StoreError
from trailkeep.operators.audit.events import event_date
from trailkeep.schemas import AUDIT_ARCHIVE, LOAD_KEY
from trailkeep.session import overridden
from trailkeep.sources.datasets import Append, Change, Clear
from trailkeep.sources.folders import DEFAULT_CODEC
from trailkeep.sources.store import Store
from trailkeep.sources.tables import empty_table

QUARANTINE = "quarantine"

_ROWS = "rows"
_COLD_TIERS = "cold_tiers"

# Files averaging at least this many rows are not worth a shuffle to compact them.
_MIN_FILE_ROWS = 10_000
# Use small input splits: records expand to over ten times their on-disk size during a sort.
_SORT_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def cluster_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition evenly and sort by key; rows with the same key may span partitions."""
    return df.repartitionByRange(*keys, F.spark_partition_id()).sortWithinPartitions(
        *keys
    )


def _is_clustered_by_date(df: DataFrame) -> bool:
    """Check whether writing without a shuffle would give large files; reads only event times."""
    file_keys = df.select(F.spark_partition_id().alias("task"), event_date())
    (avg_file_rows,) = (
        file_keys.groupBy(*file_keys.columns).count().agg(F.avg("count")).first()
    )
    return (avg_file_rows or 0) >= _MIN_FILE_ROWS


def _prepare_append(df: DataFrame, clustered: bool, in_place: bool = False) -> Append:
    """Build a date-partitioned append, splitting large partitions and coalescing small ones.

    Clustering also gives each date's files disjoint time ranges, at the cost of an extra pass.
    Without it, rows already grouped by date can be sorted and written ``in_place``, unshuffled.
    """
    with_date = df.withColumn("event_date", event_date())
    sort_keys = ["event_date", *LOAD_KEY]
    if clustered:
        sorted_df = cluster_by_key(with_date, sort_keys)
    elif in_place:
        sorted_df = with_date.sortWithinPartitions(*sort_keys)
    else:
        sorted_df = with_date.hint("rebalance", "event_date").sortWithinPartitions(
            *sort_keys
        )
    return Append(_ROWS, sorted_df, partition_by="event_date", sort_by=sort_keys)


class Archive:
    """An audit archive backed by a store. Every change is atomic and gets a load number."""

    def __init__(self, store: Store) -> None:
        if _ROWS not in store:
            raise StoreError(f"{store.location} holds no audit archive")
        self.store = store

    @classmethod
    def create(
        cls,
        df: DataFrame,
        location: str,
        clustered: bool = False,
        codec: str = DEFAULT_CODEC,
    ) -> "Archive":
        """Create an archive from ``df``, shuffling only to cluster it or to avoid small files."""
        store = Store(df.sparkSession, location, codec)
        if store.commit_no:
            raise StoreError(f"{location} is in use already")
        with overridden(df.sparkSession, _SORT_SPLIT_CONF):
            store.commit(
                _prepare_append(
                    df, clustered, not clustered and _is_clustered_by_date(df)
                )
            )
        return cls(store)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Archive":
        """Open an existing archive."""
        return cls(Store(spark, location))

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, location: str, schema: StructType = AUDIT_ARCHIVE
    ) -> "Archive":
        """Open an archive, creating an empty one if it is missing."""
        store = Store(spark, location)
        return (
            cls(store)
            if store.commit_no
            else cls.create(empty_table(spark, schema), location)
        )

    @property
    def load_no(self) -> int:
        """The latest commit number."""
        return self.store.commit_no

    @property
    def schema(self) -> StructType:
        """The record schema, excluding the ``event_date`` partition column."""
        return StructType(
            [f for f in self.store.schema(_ROWS) if f.name != "event_date"]
        )

    @property
    def columns(self) -> list[str]:
        """The column names in ``schema``."""
        return self.schema.names

    def tiers(self) -> list["Archive"]:
        """Return this archive and all of its direct and transitive cold tiers."""
        archives = [self]
        for tier in archives:
            for location in tier.store.properties.get(_COLD_TIERS, ()):
                if all(archive.store.location != location for archive in archives):
                    archives.append(Archive.open(self.store.spark, location))
        return archives

    def add_tier(self, cold_tier: "Archive") -> None:
        """Register a cold tier so that later loads do not re-ingest the rows moved there."""
        locations = {
            *self.store.properties.get(_COLD_TIERS, ()),
            cold_tier.store.location,
        }
        self.store.commit(properties={_COLD_TIERS: sorted(locations)})

    def dates(self) -> list[str]:
        """Return the event dates that have rows, as ISO strings in ascending order."""
        return self.store.partitions(_ROWS)

    def rows(self, dates: Collection | None = None) -> DataFrame:
        """Read records with their ``event_date``, pruning to ``dates`` before listing files."""
        return self.store.read(_ROWS, dates)

    def rows_since(self, load_no: int) -> DataFrame:
        """Read the rows written after the given load, each with its own ``load_no``."""
        return self.store.read(_ROWS, commit_column="load_no").filter(
            F.col("load_no") > load_no
        )

    def append(self, df: DataFrame, *extra_changes: Change) -> None:
        """Append rows and apply ``extra_changes`` to the store in a single commit."""
        self.store.commit(
            _prepare_append(df.select(*self.columns), clustered=False), *extra_changes
        )

    def rewrite(
        self,
        dates: Collection,
        df: DataFrame,
        clustered: bool = False,
        in_place: bool = False,
    ) -> list[str]:
        """Overwrite the given date partitions and return what ``Store.sweep`` could not delete.

        Rows read directly from the archive's files can be written ``in_place``, without a shuffle.
        """
        with overridden(self.store.spark, _SORT_SPLIT_CONF if in_place else {}):
            self.store.commit(
                Clear(_ROWS, dates), _prepare_append(df, clustered, in_place)
            )
        return self.store.sweep()

    def drop(self, dates: Collection) -> list[str]:
        """Drop only the given date partitions and return what ``Store.sweep`` could not delete."""
        if dates:
            self.store.commit(Clear(_ROWS, dates))
        return self.store.sweep()
