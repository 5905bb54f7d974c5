"""Helpers for reading folders as streams and starting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from trailkeep.session import SHUFFLE_PARTITIONS_SETTING
from trailkeep.sources.datasets import Change
from trailkeep.sources.store import Store

# Trigger intervals for flushing captured events to the log, and for all other jobs.
FLUSH_INTERVAL = "1 second"
LOAD_INTERVAL = "30 seconds"

# State grows unbounded without a watermark, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, regardless of file age.

    A file must be complete when it appears; rows appended later are not read.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state settings for a streaming query.

    The query triggers every ``interval`` (or the job's default) until stopped. With
    ``until_caught_up`` it processes the available data and terminates. A stateful query uses
    ``state_tasks`` state partitions, defaulting to the session's shuffle partitions; that count
    is fixed on the first start.
    """

    checkpoint: str
    interval: str | None = None
    until_caught_up: bool = False
    state_tasks: int | None = None

    def state_settings(self, spark: SparkSession) -> dict[str, str]:
        """Return config overrides for a stateful query, keeping explicit state store settings."""
        settings = {
            k: v
            for k, v in _ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(k, None) is None
        }
        if self.state_tasks:
            settings[SHUFFLE_PARTITIONS_SETTING] = str(self.state_tasks)
        return settings

    def start(
        self, writer: DataStreamWriter, default_interval: str = LOAD_INTERVAL
    ) -> StreamingQuery:
        """Start the query with the configured trigger and checkpoint location."""
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.interval or default_interval)
        return writer.option("checkpointLocation", self.checkpoint).start()


def start_store_updates(
    stream: DataFrame,
    location: str,
    initial_writes: Sequence[Change],
    apply_batch: Callable[[Store, DataFrame], None],
    run: StreamRun,
) -> StreamingQuery:
    """Start a query that updates a store by calling ``apply_batch`` on each micro-batch.

    A new store is initialized with ``initial_writes``. Spark replays uncommitted batches, so
    ``apply_batch`` must be idempotent.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        store = Store(batch.sparkSession, location)
        # Clean up before writing so readers of the previous commit get one more interval to finish.
        store.tidy()
        apply_batch(store, batch)

    store = Store(stream.sparkSession, location)
    if not store.commit_no:
        store.commit(*initial_writes)
    return run.start(
        stream.writeStream.outputMode("update").foreachBatch(process_batch)
    )
