"""Replay full tables through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailkeep.sources import folders
from trailkeep.streaming.runtime import StreamRun, read_folder_stream


class Inbox:
    """A streaming source ``folder`` that receives a table's rows in randomly split batches.

    Each batch is delivered as a subfolder whose name starts with ``prefix``.
    """

    def __init__(
        self, rows: DataFrame, num_batches: int = 3, prefix: str = "delivery"
    ) -> None:
        self.spark = rows.sparkSession
        self._schema = rows.schema
        self._label = prefix
        self.folder = folders.create_scratch_folder(self.spark, "inbox")
        self._depot = folders.create_scratch_folder(self.spark, "deliveries")
        batched = rows.withColumn("delivery", F.floor(F.rand(seed=0) * num_batches))
        self.waiting = folders.write_to_new_folder(
            batched, self._depot, "table", partition_by="delivery"
        )

    def stream(self) -> DataFrame:
        """Read the inbox folder as a streaming DataFrame."""
        return read_folder_stream(self.spark, self.folder, self._schema)

    def deliver(self) -> None:
        """Move the next staged batch, if any, into the inbox folder."""
        if self.waiting:
            target = f"{self.folder}/{folders.unique_name(self._label)}"
            folders.rename(self.spark, f"{self._depot}/{self.waiting.pop()}", target)


def replay(
    inboxes: Sequence[Inbox], start_query: Callable[[StreamRun], StreamingQuery]
) -> None:
    """Run a job after each delivery, resuming from the same checkpoint, until no batches remain."""
    spark = inboxes[0].spark
    checkpoint = folders.create_scratch_folder(spark, "progress")
    parallelism = spark.sparkContext.defaultParallelism
    run = StreamRun(checkpoint, until_caught_up=True, state_tasks=parallelism)
    while True:
        for inbox in inboxes:
            inbox.deliver()
        start_query(run).awaitTermination()
        if not any(inbox.waiting for inbox in inboxes):
            return
