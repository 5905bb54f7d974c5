"""Streaming audit log monitors. Each persists its findings and updates them for late data."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailkeep.operators.audit.events import (
    ACCESS,
    LOGIN,
    event_date,
    is_denied,
    filter_object_accesses,
    drop_continuation_records,
)
from trailkeep.operators.joins import as_of_join, filter_by_batch_keys
from trailkeep.operators.versioning.changes import AUDIT_LEAD
from trailkeep.schemas import RECORD_ID
from trailkeep.session import overridden
from trailkeep.sources.datasets import Append, Replace, Upsert
from trailkeep.sources.folders import computed_once
from trailkeep.sources.store import Store
from trailkeep.sources.tables import empty_table
from trailkeep.streaming.runtime import StreamRun, start_store_updates

FINDINGS = "findings"

_KNOWN_ACCESSES = "known_accesses"
_AUDITED_WRITES = "audited_writes"
_CHANGE_DATE = "change_date"

# Expected audit action for each change operation.
_ACTION_OF_OP = {"I": "INS", "U": "UPD", "D": "DEL"}


def read_findings(spark: SparkSession, location: str) -> DataFrame:
    """Read a monitor's current findings."""
    return Store(spark, location).read(FINDINGS).drop(_CHANGE_DATE)


def _init_findings(template_df: DataFrame, **layout: str | Sequence[str]) -> Replace:
    return Replace(
        FINDINGS, empty_table(template_df.sparkSession, template_df.schema), **layout
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch, since streaming deduplication has no map-side step."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def start_denial_alerts(
    log: DataFrame,
    location: str,
    run: StreamRun,
    min_denials: int = 5,
    window: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Alert on each sliding window where a login has at least ``min_denials`` distinct denials."""
    denials = (
        drop_continuation_records(log)
        .filter(is_denied())
        .select(*RECORD_ID, LOGIN, "event_time")
        .dropna()
    )
    alerts = (
        _deduplicate_within_batches(denials)
        .dropDuplicates(list(RECORD_ID))
        .groupBy(
            LOGIN, F.window("event_time", window, slide)["start"].alias("window_start")
        )
        .agg(
            F.count("*").alias("denials"),
            F.min("event_time").alias("first_denied"),
            F.max("event_time").alias("last_denied"),
        )
        .filter(F.col("denials") >= min_denials)
    )

    def upsert_alerts(store: Store, batch: DataFrame) -> None:
        store.commit(Upsert(FINDINGS, batch, [LOGIN, "window_start"]))

    with overridden(log.sparkSession, run.state_settings(log.sparkSession)):
        return start_store_updates(
            alerts, location, [_init_findings(alerts)], upsert_alerts, run
        )


def start_first_accesses(
    log: DataFrame,
    archive: DataFrame,
    location: str,
    run: StreamRun,
) -> StreamingQuery:
    """Report a login's first access to an object, unless the archive already has that access.

    The archive is reduced to its distinct accesses once, on the first start. Each micro-batch reads
    only the buckets for the accesses it contains.
    """

    def get_first_accesses(df: DataFrame) -> DataFrame:
        return df.groupBy(*ACCESS).agg(F.min("event_time").alias("first_seen"))

    def upsert_first_accesses(store: Store, batch: DataFrame) -> None:
        with computed_once(get_first_accesses(batch)) as first_accesses:
            stored_dfs = store.read_near(first_accesses, _KNOWN_ACCESSES, FINDINGS)
            known, reported = (
                filter_by_batch_keys(df, first_accesses, ACCESS) for df in stored_dfs
            )
            updates = (
                first_accesses.join(known, list(ACCESS), "left_anti")
                .join(
                    reported.withColumnRenamed("first_seen", "reported"),
                    list(ACCESS),
                    "left",
                )
                .filter(
                    F.col("reported").isNull()
                    | (F.col("first_seen") < F.col("reported"))
                )
            )
            store.commit(Upsert(FINDINGS, updates, ACCESS))

    accesses = filter_object_accesses(log).select(*ACCESS, "event_time").dropna()
    archived_accesses = filter_object_accesses(archive).select(*ACCESS).distinct()
    initial_writes = [
        _init_findings(get_first_accesses(accesses), bucket_by=ACCESS),
        Replace(_KNOWN_ACCESSES, archived_accesses, bucket_by=ACCESS),
    ]
    return start_store_updates(
        accesses, location, initial_writes, upsert_first_accesses, run
    )


def start_unaudited_changes(
    changes: DataFrame,
    keys: Sequence[str],
    records: DataFrame,
    location: str,
    run: StreamRun,
    lead: timedelta = AUDIT_LEAD,
) -> StreamingQuery:
    """Report changes to a table that have no match in its audit ``records``.

    A stream-stream outer join requires a watermark and cannot retract a finding. Instead, audited
    writes and findings are stored partitioned by date: a new change is matched against the writes
    for its date, and a late-arriving audit record retracts the matching finding for its date.
    """
    finding_columns = [
        "change_id",
        *keys,
        "op",
        "changed_at",
        "changed_by",
        _CHANGE_DATE,
    ]
    valid_changes = changes.filter(F.col("op").isin(*_ACTION_OF_OP)).dropna(
        subset="changed_at"
    )
    valid_changes = valid_changes.withColumn(
        _CHANGE_DATE, F.col("changed_at").cast("date")
    )
    valid_changes = valid_changes.select(*finding_columns)
    writes = records.filter(
        F.col("succeeded") & F.col("action_id").isin(*_ACTION_OF_OP.values())
    )
    writes = writes.select("action_id", LOGIN, "event_time", event_date()).dropna()

    def update_findings(store: Store, batch: DataFrame) -> None:
        with computed_once(batch.distinct()) as deduplicated:
            new_changes = deduplicated.dropna(subset="change_id").select(
                *finding_columns
            )
            new_writes = deduplicated.dropna(subset="event_time").select(
                *writes.columns
            )
            _update_unaudited_findings(store, new_changes, new_writes, lead)

    empty_writes = empty_table(writes.sparkSession, writes.schema)
    initial_writes = [
        _init_findings(valid_changes, partition_by=_CHANGE_DATE),
        Replace(_AUDITED_WRITES, empty_writes, "event_date"),
    ]
    combined_stream = valid_changes.unionByName(writes, allowMissingColumns=True)
    return start_store_updates(
        combined_stream, location, initial_writes, update_findings, run
    )


def _update_unaudited_findings(
    store: Store, changes: DataFrame, writes: DataFrame, lead: timedelta
) -> None:
    """Insert findings for new changes with no audited write, and delete those that now have one."""
    action_cases = (
        F.when(F.col("op") == op, action) for op, action in _ACTION_OF_OP.items()
    )
    changed_at = F.col("changed_at")
    event_time = F.col("event_time")
    stored_findings = store.read(
        FINDINGS, _get_covered_dates(writes, event_time, event_time + lead)
    )
    candidates = (
        changes.withColumn("is_reported", F.lit(False))
        .unionByName(stored_findings.withColumn("is_reported", F.lit(True)))
        .withColumns(
            {"action_id": F.coalesce(*action_cases), LOGIN: F.col("changed_by")}
        )
    )
    stored_writes = store.read(
        _AUDITED_WRITES, _get_covered_dates(changes, changed_at - lead, changed_at)
    )
    audited_writes = writes.unionByName(stored_writes)
    joined = as_of_join(
        candidates, audited_writes, ["action_id", LOGIN], "changed_at", lead
    )
    is_audited = F.col("event").isNotNull()
    updates = joined.filter(F.col("is_reported") == is_audited)
    store.commit(
        Upsert(FINDINGS, updates, ["change_id"], delete_where=is_audited),
        Append(_AUDITED_WRITES, writes.hint("rebalance", "event_date"), "event_date"),
    )


def _get_covered_dates(df: DataFrame, start: Column, end: Column) -> list:
    """Return the distinct dates covered by any row's ``start`` to ``end`` range, inclusive."""
    dates = df.select(F.explode(F.sequence(start.cast("date"), end.cast("date"))))
    return dates.agg(F.collect_set("col")).first()[0]
