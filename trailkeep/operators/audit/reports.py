"""Archive reports: searches, summaries, sessions and statements."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.functions.details import parse_details
from trailkeep.functions.text import statement_shape
from trailkeep.functions.times import Instant, timestamp_literal, time_bucket
from trailkeep.operators.audit.capture import ROLLOVER_FILES, get_latest_segments
from trailkeep.operators.audit.events import (
    LOGIN,
    OBJECT,
    SERVER,
    event_date,
    exclude_schema,
    is_denied,
    is_impersonated,
    is_write,
    prune_archive_by_time,
    drop_continuation_records,
)
from trailkeep.operators.joins import lookup_join, salted_lookup_join
from trailkeep.schemas import LOAD_KEY, RECORD_ID

# Servers reuse session IDs, so the same key starts a new session after the inactivity timeout.
SESSION_KEY = (SERVER, "session_id", "server_principal_id")
SESSION_TIMEOUT = timedelta(minutes=30)


def search_archive(
    archive_df: DataFrame,
    start: Instant,
    end: Instant,
    database: str | None = None,
    actions: Sequence[str] = (),
    except_login: str | None = None,
) -> DataFrame:
    """Return the records in the time range ``[start, end)`` that match all the given filters."""
    filtered_df = archive_df.filter(F.col("event_time") >= timestamp_literal(start))
    filtered_df = filtered_df.filter(F.col("event_time") < timestamp_literal(end))
    if "event_date" in archive_df.columns:
        # Filters on timestamp_ntz are not pushed down to Parquet, so prune by partition as well.
        date_bounds = (timestamp_literal(bound).cast("date") for bound in (start, end))
        filtered_df = filtered_df.filter(F.col("event_date").between(*date_bounds))
    if database is not None:
        filtered_df = filtered_df.filter(F.col("database_name") == database)
    if actions:
        filtered_df = filtered_df.filter(F.col("action_id").isin(*actions))
    if except_login is not None:
        filtered_df = filtered_df.filter(~F.col(LOGIN).eqNullSafe(except_login))
    return filtered_df


def reconcile_log_with_archive(
    log_df: DataFrame, archive_df: DataFrame, files: int = ROLLOVER_FILES
) -> DataFrame:
    """Count archived and pending log records per server and day.

    Pending records are ``late`` if they are no newer than the latest archived event, and
    ``at_risk`` if they are outside the newest ``files`` files, so the next rollover deletes them.
    """
    records = log_df.select(*RECORD_ID, SERVER, "segment", *LOAD_KEY).distinct()
    archived_keys = (
        prune_archive_by_time(archive_df, log_df).select(*LOAD_KEY).distinct()
    )
    is_pending = F.col("is_archived").isNull()
    file_counts = (
        lookup_join(
            records, archived_keys.withColumn("is_archived", F.lit(True)), LOAD_KEY
        )
        .withColumn(
            "is_old",
            F.col("event_time") <= archive_df.agg(F.max("event_time")).scalar(),
        )
        .groupBy(SERVER, "segment", event_date())
        .agg(
            F.count("*").alias("log_records"),
            F.count("is_archived").alias("archived"),
            F.count_if(is_pending).alias("pending"),
            F.count_if(is_pending & F.col("is_old")).alias("late"),
        )
    )
    retained_segments = get_latest_segments(log_df, files).withColumn(
        "is_kept", F.lit(True)
    )
    return (
        lookup_join(file_counts, retained_segments, [SERVER, "segment"])
        .groupBy(SERVER, "event_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("log_records", "archived", "pending", "late")
            ),
            F.sum(F.when(F.col("is_kept"), 0).otherwise(F.col("pending"))).alias(
                "at_risk"
            ),
        )
    )


def summarize_daily_activity(archive_df: DataFrame) -> DataFrame:
    """Count events, denials, logins and impersonations per day, database and action."""
    return (
        drop_continuation_records(archive_df)
        .groupBy(event_date(), "database_name", "action_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_denied()).alias("denied"),
            F.count_if("is_column_permission").alias("column_checks"),
            F.count_distinct(LOGIN).alias("logins"),
            F.count_if(is_impersonated()).alias("impersonated"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def rank_top_objects(archive_df: DataFrame, places: int = 5) -> DataFrame:
    """Rank the most accessed objects per database; each task keeps its top N before the shuffle."""
    accesses = exclude_schema(
        drop_continuation_records(archive_df).filter("succeeded").dropna(subset=OBJECT)
    )
    usage_df = accesses.groupBy(*OBJECT).agg(
        F.count("*").alias("event_count"),
        F.count_distinct(LOGIN).alias("logins"),
        F.max("event_time").alias("last_access"),
    )
    rank_window = Window.partitionBy("database_name").orderBy(
        F.desc("event_count"), *OBJECT[1:]
    )
    rank = F.row_number().over(rank_window).alias("place")
    return usage_df.select("database_name", rank, *usage_df.columns[1:]).filter(
        F.col("place") <= places
    )


def sum_by_session(
    events: DataFrame, measures: dict[str, Column], timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Return each session's start, end and sum of each measure, counting true values for booleans.

    Events in a time bucket as wide as the timeout always share a session, so they are
    pre-aggregated. The window then processes one row per bucket, even for a skewed session key.
    """
    dtypes = (dtype for _, dtype in events.select(*measures.values()).dtypes)
    typed_measures = zip(measures.values(), dtypes)
    values = (
        measure.cast("int") if dtype == "boolean" else measure
        for measure, dtype in typed_measures
    )
    buckets = events.groupBy(
        *SESSION_KEY, time_bucket(F.col("event_time"), timeout)
    ).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        *(
            F.sum(F.coalesce(value, F.lit(0))).alias(name)
            for name, value in zip(measures, values)
        ),
    )
    window = Window.partitionBy(*SESSION_KEY).orderBy("first")
    return (
        buckets.withColumn(
            "resumes", F.col("first") - F.lag("last").over(window) > timeout
        )
        .withColumn("session", F.count_if("resumes").over(window))
        .groupBy(*SESSION_KEY, "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .drop("session")
    )


def summarize_sessions(
    archive_df: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Sessionize the archive and count events, denials and writes per session."""
    measures = {"event_count": F.lit(1), "denied": is_denied(), "writes": is_write()}
    return sum_by_session(drop_continuation_records(archive_df), measures, timeout)


def reassemble_statements(archive_df: DataFrame) -> DataFrame:
    """Concatenate the fragments of each statement that was split across multiple records.

    If fragments share a sequence number, the longest is kept. Only events with a continuation
    record are aggregated.
    """
    event_key = ["event_time", *SESSION_KEY, *OBJECT]
    seq_no = F.col("sequence_number")
    text = F.coalesce("statement", F.lit(""))
    split_events = archive_df.filter(seq_no > 1).select(*event_key).distinct()
    fragments = (
        salted_lookup_join(archive_df, split_events, event_key, "left_semi")
        .groupBy(*event_key, seq_no)
        .agg(F.min(F.struct(-F.length(text), text.alias("text")))["text"].alias("text"))
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct(seq_no, "text")))
    return fragments.groupBy(*event_key).agg(
        F.array_join(sorted_fragments["text"], "").alias("full_statement"),
        F.count("*").cast("int").alias("pieces"),
        ((F.min(seq_no) == 1) & (F.max(seq_no) == F.count("*"))).alias("is_complete"),
    )


def with_parsed_details(records: DataFrame) -> DataFrame:
    """Add ``well_formed``, ``client``, ``address`` and ``row_count`` from the XML details."""
    details = F.col("_details")
    is_number = details["rows"].rlike(r"\A[0-9]{1,18}\z")
    return records.withColumn(
        "_details", parse_details(F.col("additional_information"))
    ).select(
        *records.columns,
        details["well_formed"].alias("well_formed"),
        F.nullif(details["client"], F.lit("")).alias("client"),
        F.nullif(details["address"], F.lit("")).alias("address"),
        F.when(is_number, details["rows"].try_cast("bigint")).alias("row_count"),
    )


def summarize_statement_patterns(archive_df: DataFrame) -> DataFrame:
    """Count events, denials and distinct logins per normalized statement."""
    return (
        drop_continuation_records(archive_df)
        .dropna(subset="statement")
        .groupBy(statement_shape(F.col("statement")).alias("shape"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_denied()).alias("denied"),
            F.count_distinct(LOGIN).alias("logins"),
            F.min("event_time").alias("first_seen"),
        )
    )
