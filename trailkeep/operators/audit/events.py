"""Constants, column expressions and filters shared by the audit jobs."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.text import equals_ignore_case
from trailkeep.functions.times import time_bucket

LOGIN = "server_principal_name"
SERVER = "server_instance_name"
OBJECT = ("database_name", "schema_name", "object_name")
ACCESS = (LOGIN, *OBJECT)

SYSTEM_SCHEMA = "sys"
WRITE_ACTIONS = ("INS", "UPD", "DEL")

# Maximum number of time buckets to broadcast, which amounts to tens of megabytes.
MAX_TIME_CELLS = 1_000_000


def event_date() -> Column:
    """Return the calendar date of the event."""
    return F.col("event_time").cast("date").alias("event_date")


def is_denied() -> Column:
    """Return whether the request was denied."""
    return ~F.col("succeeded")


def is_write() -> Column:
    """Return whether the request was a successful insert, update or delete."""
    return F.col("succeeded") & F.col("action_id").isin(*WRITE_ACTIONS)


def is_impersonated() -> Column:
    """Return whether the acting login differs from the session login; null if either is null."""
    return F.col("session_server_principal_name") != F.col(LOGIN)


def is_on_object(database: str, schema: str, object_name: str) -> Column:
    """Return whether the record's database, schema and object name match exactly."""
    return (
        (F.col("database_name") == database)
        & (F.col("schema_name") == schema)
        & (F.col("object_name") == object_name)
    )


def drop_continuation_records(records: DataFrame) -> DataFrame:
    """Keep one row per event by dropping the continuation records of long statements."""
    return records.filter(F.col("sequence_number") == 1)


def exclude_schema(records: DataFrame, schema: str = SYSTEM_SCHEMA) -> DataFrame:
    """Drop records whose schema is null or matches ``schema`` (ASCII case-insensitive)."""
    return records.filter(~equals_ignore_case(F.col("schema_name"), schema))


def filter_object_accesses(records: DataFrame) -> DataFrame:
    """Keep successful records with a login and fully qualified object outside the system schema."""
    return exclude_schema(records.filter("succeeded").dropna(subset=ACCESS))


def prune_archive_by_time(
    archive: DataFrame, records: DataFrame, record_stats: tuple[int, int] | None = None
) -> DataFrame:
    """Keep archived rows whose event time may match a record's, without shuffling the archive.

    The records' timestamps are broadcast. If there are too many, they are rounded to buckets just
    wide enough to bound their number. ``record_stats`` is their (row count, day count), if known.
    """
    num_rows, num_days = (
        record_stats
        or records.agg(F.count("*"), F.size(F.collect_set(event_date()))).first()
    )
    bucket = F.col("event_time")
    if num_rows > MAX_TIME_CELLS:
        bucket_seconds = math.ceil(
            timedelta(max(num_days, 1)).total_seconds() / MAX_TIME_CELLS
        )
        bucket = time_bucket(bucket, timedelta(seconds=bucket_seconds))
    buckets = F.broadcast(records.select(bucket.alias("_cell")).distinct())
    return archive.join(buckets, bucket == F.col("_cell"), "left_semi")
