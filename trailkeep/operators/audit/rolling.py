"""Backfill an archive from rolling log files, in batches of a few files per server."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.operators.audit.archive import Archive
from trailkeep.operators.audit.capture import ROLLOVER_FILES
from trailkeep.operators.audit.events import SERVER
from trailkeep.operators.audit.load import LoadOptions, LoadReport, load_checked
from trailkeep.operators.audit.validation import validate_records
from trailkeep.operators.joins import salted_lookup_join
from trailkeep.sources.folders import checkpoint_to_parquet, computed_once


def load_rolling(
    archive: Archive,
    records: DataFrame,
    files: int = ROLLOVER_FILES,
    advance: int = ROLLOVER_FILES - 1,
    options: LoadOptions = LoadOptions(),
) -> list[LoadReport]:
    """Load a sliding window of ``files`` files per server, moving ``advance`` files per batch.

    The backlog is validated once and partitioned by file position, so each batch reads only its
    own files.
    """
    if not 1 <= advance <= files:
        raise ValueError("a run must advance by at least one file and skip none")
    position = F.row_number().over(Window.partitionBy(SERVER).orderBy("segment"))
    segments = (
        records.select(SERVER, "segment").distinct().withColumn("position", position)
    )
    numbered_df = salted_lookup_join(
        records, checkpoint_to_parquet(segments), [SERVER, "segment"], "inner"
    )
    checked_df = validate_records(
        numbered_df, [*options.rule.staged_columns, "position"]
    )
    checked_df = checked_df.withColumn("reject", F.col("reject").dropFields("position"))
    with computed_once(checked_df, partition_by="position") as backlog_df:
        max_position = backlog_df.agg(F.max("position")).first()[0] or 0
        reports = []
        for batch_end in range(advance, max_position + advance, advance):
            batch_df = backlog_df.filter(
                F.col("position").between(batch_end - files + 1, batch_end)
            )
            reports.append(load_checked(archive, batch_df.drop("position"), options))
    return reports
