"""Streaming jobs that capture audit events to the log and load the log into the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailkeep.functions.ciphers import validate_key
from trailkeep.operators.audit.archive import Archive
from trailkeep.operators.audit.capture import capture_events, is_from_audit_file
from trailkeep.operators.audit.load import LoadOptions, load_records
from trailkeep.schemas import AUDIT_LOG
from trailkeep.sources import folders
from trailkeep.sources.log_files import (
    AUDIT_FILES,
    AUDIT_NAME,
    MAX_FILE_BYTES,
    write_bounded_log,
)
from trailkeep.streaming.runtime import FLUSH_INTERVAL, StreamRun, read_folder_stream


def start_capture(
    events: DataFrame,
    specs: DataFrame,
    log_folder: str,
    run: StreamRun,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> StreamingQuery:
    """Append the audited events to a log folder exactly once, in size-limited files.

    Each micro-batch is written to a hidden staging folder, then renamed with the audit name as its
    prefix. Glob reads therefore see only complete batches, and a replayed batch is skipped because
    its folder already exists.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_name = f"{AUDIT_NAME}-{query_id}-{batch_id:09d}"
        if not folders.list_names(spark, log_folder, batch_name):
            with folders.drafted(spark, log_folder, batch_name) as staging_path:
                write_bounded_log(
                    capture_events(batch_df, specs), staging_path, max_file_bytes
                )

    return run.start(events.writeStream.foreachBatch(write_batch), FLUSH_INTERVAL)


def start_load(
    spark: SparkSession,
    log_folder: str,
    archive_location: str,
    run: StreamRun,
    file_pattern: str = AUDIT_FILES,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Load each micro-batch of new files and subfolders matching a glob into the archive.

    Non-matching files are never opened. The archive is the only state. A watermark would drop late
    records, so the load instead deduplicates against archived keys of any age, which also makes
    replays idempotent.
    """
    # The braces turn even a literal name into a glob, so the path does not have to exist yet.
    log_df = read_folder_stream(spark, f"{log_folder}/{{{file_pattern}}}", AUDIT_LOG)
    records_df = log_df.withColumn(
        "file_name", F.coalesce("file_name", "_metadata.file_path")
    )
    return _start_loading(records_df, archive_location, run, options)


def start_table_load(
    spark: SparkSession,
    log_location: str,
    archive_location: str,
    run: StreamRun,
    file_pattern: str = AUDIT_FILES,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Like ``start_load``, but read a consolidated log table and match the glob on ``file_name``."""
    log_df = read_folder_stream(spark, log_location, AUDIT_LOG).filter(
        is_from_audit_file(file_pattern)
    )
    return _start_loading(log_df, archive_location, run, options)


def _start_loading(
    log_df: DataFrame, archive_location: str, run: StreamRun, options: LoadOptions
) -> StreamingQuery:
    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_records(
            Archive.open(batch_df.sparkSession, archive_location), batch_df, options
        )

    validate_key(
        Archive.open_or_create(log_df.sparkSession, archive_location).schema,
        options.key,
    )
    return run.start(log_df.writeStream.foreachBatch(load_batch))
