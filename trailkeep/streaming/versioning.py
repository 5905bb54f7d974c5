"""Streaming jobs for change feeds that may be out of order (see ``operators.versioning.merge``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailkeep.errors import VersioningError
from trailkeep.functions.ciphers import validate_key
from trailkeep.operators.joins import lookup_join, filter_by_batch_keys
from trailkeep.operators.ordered import GroupOrder
from trailkeep.operators.versioning import merge
from trailkeep.operators.versioning.stored import (
    CURRENT,
    FEED_IS_OPEN,
    FEED_STEPS,
    StoredTable,
    build_history_append,
    build_change_tracking_writes,
)
from trailkeep.operators.versioning.table import VersionedTable
from trailkeep.sources.datasets import Clear, Replace, Upsert
from trailkeep.sources.folders import computed_once
from trailkeep.sources.store import Store
from trailkeep.streaming.runtime import StreamRun, start_store_updates

_RECORDED_UNTIL = "recorded_until"
_HOLDERS = "holders"
_COUNTS = "counts"


def start_merge(changes: DataFrame, location: str, run: StreamRun) -> StreamingQuery:
    """Merge a change stream into a stored table, inserting late changes into its history in order.

    History recorded before the feed was opened is final. Versions created since can be revised
    until ``close_feed`` is called, and the table rejects other edits until then. Each micro-batch
    reads and writes only the buckets for its keys. Encrypted tables are rejected.
    """
    _open_feed(StoredTable.open(changes.sparkSession, location))
    return start_store_updates(changes, location, [], _merge_batch, run)


def close_feed(stored_table: StoredTable) -> None:
    """Finalize the versions written by a stopped stream so the table can be edited again."""
    if stored_table.store.properties.get(FEED_IS_OPEN):
        stored_table.store.commit(
            build_history_append(
                merge.get_closed_versions(stored_table.store.read(FEED_STEPS))
            ),
            Clear(FEED_STEPS),
            Clear(_RECORDED_UNTIL),
            properties={FEED_IS_OPEN: False},
        )


def _open_feed(stored_table: StoredTable) -> None:
    validate_key(stored_table.store.schema(CURRENT), None)
    if not stored_table.versioning:
        raise VersioningError("a stream can feed a table only while versioning is on")
    if not stored_table.store.properties.get(FEED_IS_OPEN):
        table = stored_table.table
        empty_steps = merge.build_current_steps(table, table.current.limit(0))
        empty_steps = empty_steps.withColumn("is_current", F.lit(True))
        stored_table.store.commit(
            Replace(FEED_STEPS, empty_steps, bucket_by=table.keys),
            Replace(_RECORDED_UNTIL, merge.recorded_until(table), bucket_by=table.keys),
            properties={FEED_IS_OPEN: True},
        )


def _merge_batch(store: Store, feed: DataFrame) -> None:
    """Rebuild the version chain of each key in a micro-batch and upsert the steps that changed."""
    stored_table = StoredTable(store)
    keys = stored_table.keys
    current, recorded_until, steps = store.read_near(
        feed, CURRENT, _RECORDED_UNTIL, FEED_STEPS
    )
    table = VersionedTable(current, current.limit(0), keys)
    validated = merge.validate_changes(
        feed, keys, recorded_until, stored_table.known_change_ids(feed)
    )
    with computed_once(validated) as changes:
        new_steps = merge.build_change_steps(
            table, changes.filter(F.col("reason").isNull())
        )
        affected_keys = new_steps.select(*keys).distinct()
        old_steps = lookup_join(steps, affected_keys, keys, "left_semi")
        first_seen_keys = affected_keys.join(
            old_steps.filter("is_current"), keys, "left_anti"
        )
        end_state = F.struct("sys_end", "is_current")
        pending_steps = new_steps.unionByName(
            merge.build_current_steps(table, first_seen_keys)
        )
        stored_steps = old_steps.withColumn("stored_ending", end_state).drop(
            "is_current"
        )
        with computed_once(
            pending_steps.unionByName(stored_steps, allowMissingColumns=True)
        ) as all_steps:
            linked_steps = merge.link_steps(
                all_steps, GroupOrder.fit(all_steps, keys, merge.STEP_ORDER)
            )
            changed_steps = linked_steps.filter(
                ~end_state.eqNullSafe(F.col("stored_ending"))
            )
            store.commit(
                Upsert(FEED_STEPS, changed_steps, [*keys, "change_id"]),
                Upsert(
                    CURRENT,
                    changed_steps.filter("is_current"),
                    keys,
                    F.col("is_deletion"),
                ),
                *build_change_tracking_writes(changes),
            )


def start_value_counts(
    changes: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    column: str,
    location: str,
    run: StreamRun,
) -> StreamingQuery:
    """Incrementally maintain a column's value counts, starting from a table's ``current`` rows.

    The latest change is stored per key. A newer change decrements the old value's count and
    increments the new value's, so each micro-batch writes only the keys and values it affects.
    """
    state = F.struct(
        "changed_at", "change_id", "op", F.col(column).alias("value")
    ).alias("state")
    # Treat each initial row as an insert at its sys_start, ordered before any change at that time.
    inserts = current.withColumns(
        {
            "changed_at": F.col("sys_start"),
            "change_id": F.lit(None).cast("long"),
            "op": F.lit("I"),
        }
    )
    initial_counts = current.groupBy(column).agg(
        F.count("*").alias("start_count"), F.count("*").alias("row_count")
    )

    def update_counts(store: Store, feed: DataFrame) -> None:
        latest = feed.groupBy(*keys).agg(F.max("state").alias("state"))
        (stored_states,) = store.read_near(feed, _HOLDERS)
        previous = filter_by_batch_keys(stored_states, feed, keys).withColumnRenamed(
            "state", "before"
        )
        is_newer = F.col("before").isNull() | (F.col("state") > F.col("before"))
        with computed_once(
            latest.join(previous, list(keys), "left").filter(is_newer)
        ) as transitions:
            store.commit(
                Upsert(_HOLDERS, transitions, keys),
                Upsert(
                    _COUNTS,
                    _compute_updated_counts(store, transitions, column),
                    [column],
                ),
            )

    states = changes.filter(merge.malformed_change_reason(keys).isNull()).select(
        *keys, state
    )
    initial_writes = [
        Replace(_HOLDERS, inserts.select(*keys, state), bucket_by=keys),
        Replace(_COUNTS, initial_counts, bucket_by=[column]),
    ]
    return start_store_updates(states, location, initial_writes, update_counts, run)


def read_value_counts(spark: SparkSession, location: str) -> DataFrame:
    """Read each value's ``start_count`` and current ``row_count``, where either is positive."""
    return (
        Store(spark, location)
        .read(_COUNTS)
        .filter(F.greatest("start_count", "row_count") > 0)
    )


def _compute_updated_counts(
    store: Store, transitions: DataFrame, column: str
) -> DataFrame:
    """Return updated counts for each transition's old (``before``) and new (``state``) values."""
    decrement = F.struct("before.*", F.lit(-1).alias("step"))
    increment = F.struct("state.*", F.lit(1).alias("step"))
    deltas = (
        transitions.select(F.inline(F.array(decrement, increment)))
        .filter(F.col("op") != "D")
        .groupBy(F.col("value").alias(column))
        .agg(F.sum("step").alias("shift"))
    )
    (counts,) = store.read_near(deltas, _COUNTS)
    joined = lookup_join(deltas, counts, [column]).fillna(
        0, ["start_count", "row_count"]
    )
    return joined.withColumn("row_count", F.col("row_count") + F.col("shift"))
