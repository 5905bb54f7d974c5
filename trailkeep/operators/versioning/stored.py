"""Persistence for versioned tables. Current rows and history are always committed atomically.

An edit appends to the history and upserts the affected current rows. Current rows are bucketed by
key, and a bucket is compacted once its upserts reach half its size. The history is partitioned by
the year of ``sys_end``, so time travel queries prune all earlier years.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeep.errors import StoreError, VersioningError
from trailkeep.functions.ciphers import (
    DataKey,
    decrypt_columns,
    encrypt_to_match,
    validate_key,
)
from trailkeep.functions.times import Instant
from trailkeep.operators.versioning import edits
from trailkeep.operators.versioning import history as upkeep
from trailkeep.operators.versioning.consistency import (
    require_consistent,
    require_valid_keys,
)
from trailkeep.operators.versioning.merge import (
    get_closed_versions,
    validate_changes,
    build_merge_edit,
    recorded_until,
)
from trailkeep.operators.versioning.table import (
    BACKFILL_START,
    END_YEAR,
    PERIOD_COLUMNS,
    VersionedTable,
)
from trailkeep.sources.datasets import (
    Append,
    Change,
    Clear,
    Replace,
    Upsert,
    build_overwrite_changes,
)
from trailkeep.sources.folders import computed_once, remove_derived_checkpoints
from trailkeep.sources.store import Store
from trailkeep.sources.tables import empty_table

CURRENT = "current"
HISTORY = "history"
SEEN_CHANGES = "seen_changes"
REJECTED_CHANGES = "rejected_changes"
SET_ASIDE_HISTORY = "set_aside_history"

# While a streaming feed is open, its versions are staged here so that late changes can split them.
FEED_STEPS = "feed_steps"
FEED_IS_OPEN = "feed_is_open"

# Set while a job has temporarily detached the history, so that a retry reattaches it.
_TO_REATTACH = "to_reattach"

# Maps each quarantine dataset to the timestamp column used for retention.
_QUARANTINE_TIME_COLUMNS = {
    REJECTED_CHANGES: "changed_at",
    SET_ASIDE_HISTORY: "sys_end",
}


def _mark_period_hidden(versions: DataFrame) -> DataFrame:
    return reduce(
        lambda df, name: df.withMetadata(name, {"hidden": True}),
        PERIOD_COLUMNS,
        versions,
    )


def _with_end_year(versions: DataFrame) -> DataFrame:
    return versions.withColumn(END_YEAR, F.year("sys_end"))


def build_history_append(versions: DataFrame) -> Append:
    """Build the write that appends versions to the history, partitioned by end year."""
    return Append(
        HISTORY, _with_end_year(_mark_period_hidden(versions)), partition_by=END_YEAR
    )


def build_change_tracking_writes(changes: DataFrame) -> list[Change]:
    """Build the writes that record processed change ids and quarantine rejected changes."""
    return [
        Append(SEEN_CHANGES, changes.select("change_id"), sort_by=["change_id"]),
        Append(REJECTED_CHANGES, changes.dropna(subset="reason")),
    ]


class StoredTable:
    """A versioned table persisted in a store.

    Every edit of an encrypted table requires its encryption ``key`` and fails without it.
    Plaintext values are encrypted before anything is written.
    """

    def __init__(self, store: Store) -> None:
        if HISTORY not in store:
            raise StoreError(f"{store.location} holds no versioned table")
        self.store = store

    @classmethod
    def create(cls, table: VersionedTable, location: str) -> "StoredTable":
        """Persist a table as is, without checking its consistency."""
        store = Store(table.current.sparkSession, location)
        if store.commit_no:
            raise StoreError(f"{location} is in use already")
        return cls._commit_whole(store, table)

    @classmethod
    def convert(
        cls, store: Store, keys: Sequence[str], start: Instant = BACKFILL_START
    ) -> "StoredTable":
        """Convert a store's unversioned table to a versioned one; fail on null or duplicate keys."""
        table = VersionedTable.from_plain(store.read(CURRENT), keys, start)
        require_valid_keys(table)
        return cls._commit_whole(store, table)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "StoredTable":
        """Open an existing table."""
        return cls(Store(spark, location))

    @classmethod
    def _commit_whole(cls, store: Store, table: VersionedTable) -> "StoredTable":
        store.commit(
            Replace(CURRENT, _mark_period_hidden(table.current), bucket_by=table.keys),
            build_history_append(table.history),
            properties={"keys": list(table.keys), "versioning": table.versioning},
        )
        return cls(store)

    @property
    def keys(self) -> list[str]:
        """The key columns."""
        return self.store.properties["keys"]

    @property
    def versioning(self) -> bool:
        """Whether the history is attached, so that edits record superseded versions."""
        return self.store.properties["versioning"]

    @property
    def table(self) -> VersionedTable:
        """The current snapshot of the table."""
        history = self.store.read(HISTORY)
        if self.store.properties.get(FEED_IS_OPEN):
            closed_versions = _with_end_year(
                get_closed_versions(self.store.read(FEED_STEPS))
            )
            history = history.unionByName(closed_versions.select(*history.columns))
        return VersionedTable(
            self.store.read(CURRENT), history, self.keys, self.versioning
        )

    def decrypted(self, key: DataKey | None) -> VersionedTable:
        """Return the decrypted table; ``key`` must be None for an unencrypted table.

        Rows are repartitioned by the key columns before decryption, so that aggregations and joins
        on those columns do not write plaintext to shuffle files.
        """
        validate_key(self.store.schema(CURRENT), key)
        if key is None:
            return self.table
        encrypted_dfs = (
            self.store.read(name).repartition(*self.keys) for name in (CURRENT, HISTORY)
        )
        current, history = (decrypt_columns(df, key) for df in encrypted_dfs)
        return VersionedTable(current, history, self.keys, self.versioning)

    def apply(
        self, edit: DataFrame, *extra_writes: Change, key: DataKey | None = None
    ) -> None:
        """Apply a plaintext edit of the current snapshot, atomically with ``extra_writes``."""
        self._commit_edit(
            encrypt_to_match(edit, self.store.schema(CURRENT), key), *extra_writes
        )

    def update(
        self,
        condition: Column,
        assignments: Mapping[str, Column],
        at: Instant,
        key: DataKey | None = None,
    ) -> None:
        """Update the rows that match ``condition``; see ``edits.update``."""
        self.apply(
            edits.update(self.decrypted(key), condition, assignments, at), key=key
        )

    def repair(
        self,
        columns: Sequence[str],
        as_of: Instant,
        at: Instant,
        key: DataKey | None = None,
    ) -> None:
        """Restore columns from an earlier point in time; see ``edits.repair_columns``."""
        self.apply(
            edits.repair_columns(self.decrypted(key), columns, as_of, at), key=key
        )

    def known_change_ids(self, feed: DataFrame) -> DataFrame:
        """Return the change ids already applied or rejected, within the feed's id range.

        Ids increase over time, so the range filter lets the scan skip files of older changes.
        """
        if SEEN_CHANGES not in self.store:
            return empty_table(self.store.spark, StructType().add("change_id", "long"))
        bounds = feed.agg(F.min("change_id"), F.max("change_id")).first()
        return self.store.read(SEEN_CHANGES).filter(
            F.col("change_id").between(*map(F.lit, bounds))
        )

    def merge(self, feed: DataFrame, key: DataKey | None = None) -> None:
        """Apply a change feed idempotently and quarantine rejects; see the ``merge`` module."""
        table = self.table
        encrypted_feed = encrypt_to_match(feed, self.store.schema(CURRENT), key)
        if key is not None:
            # Duplicates encrypt to different ciphertexts, so deduplicate on the non-data columns.
            # The merge itself never compares data values.
            encrypted_feed = encrypted_feed.dropDuplicates(
                [c for c in feed.columns if c not in table.data_columns]
            )
        known_ids = self.known_change_ids(feed)
        validated = validate_changes(
            encrypted_feed, self.keys, recorded_until(table), known_ids
        )
        with computed_once(validated) as changes:
            accepted = changes.filter(F.col("reason").isNull())
            self._commit_edit(
                build_merge_edit(table, accepted),
                *build_change_tracking_writes(changes),
            )

    def disable_versioning(self) -> None:
        """Detach the history. It stays readable, but edits no longer append to it."""
        self._require_no_feed()
        self.store.commit(properties={"versioning": False})

    def enable_versioning(self, check: bool = True) -> None:
        """Reattach the history, by default only if it passes the consistency check."""
        if check:
            require_consistent(self.table)
        self.store.commit(properties={"versioning": True, _TO_REATTACH: False})

    @contextmanager
    def detached(self) -> Iterator[None]:
        """Disable versioning for a delete-only block, then re-enable it if it was enabled.

        Deleting versions from an attached history cannot make the rest inconsistent, so the
        consistency check is skipped. If the block is interrupted, the next one to complete
        reattaches the history.
        """
        self._require_no_feed()
        if self.versioning:
            self.store.commit(properties={"versioning": False, _TO_REATTACH: True})
        yield
        if self.store.properties.get(_TO_REATTACH):
            self.enable_versioning(check=False)

    def mend_history(self, validated: DataFrame) -> None:
        """Replace the detached history with the valid rows from ``history.repair_history``.

        Rejected rows are quarantined and the history is reattached. Nothing is committed unless
        the repaired history passes the consistency check.
        """
        self._require_detached()
        table = self.table
        is_valid = F.col("reason").isNull()
        repaired = validated.filter(is_valid).select(*table.columns)
        require_consistent(replace(table, history=repaired))
        self.store.commit(
            Clear(HISTORY),
            build_history_append(repaired),
            Append(SET_ASIDE_HISTORY, upkeep.get_rejected_history(validated)),
            properties={"versioning": True},
        )

    def purge_history(self, cutoff: Instant | None = None) -> list[str]:
        """Permanently delete the detached history.

        If ``cutoff`` is given, versions of existing keys that ended after it are retained.

        Old values also remain in superseded current rows, quarantines and the checkpoints of
        reports on the table. The current rows are therefore rewritten, the quarantines purged by
        the same rule, and the checkpoints removed.

        Returns the directories that may still contain old values but that this run must not
        delete. The data is physically purged only once those are deleted too.
        """
        self._require_detached()
        store, table = self.store, self.table
        quarantines = {
            name: time_column
            for name, time_column in _QUARANTINE_TIME_COLUMNS.items()
            if name in store
        }
        writes = [
            *build_overwrite_changes(CURRENT, table.current),
            *map(Clear, [HISTORY, *quarantines]),
        ]
        if cutoff is not None:
            writes.append(
                build_history_append(upkeep.filter_retained_history(table, cutoff))
            )
            for name, time_column in quarantines.items():
                retained = upkeep.filter_retained_rejects(
                    store.read(name), time_column, table, cutoff
                )
                writes.append(Append(name, retained))
        store.commit(*writes)
        return store.sweep() + remove_derived_checkpoints(store.spark, store.location)

    def expire_history(self, cutoff: Instant | None = None) -> list[str]:
        """Detach, purge and reattach the history; return the result of ``purge_history``."""
        with self.detached():
            remaining_dirs = self.purge_history(cutoff)
            if cutoff is None or not self.store.properties.get(_TO_REATTACH):
                self.enable_versioning()
        return remaining_dirs

    def _commit_edit(self, edit: DataFrame, *extra_writes: Change) -> None:
        self._require_no_feed()
        is_closed = ~F.col("is_current")
        with computed_once(edit) as versions:
            writes = [
                Upsert(CURRENT, versions, self.keys, delete_where=is_closed),
                *extra_writes,
            ]
            if self.versioning:
                writes.append(build_history_append(versions.filter(is_closed)))
            self.store.commit(*writes)

    def _require_detached(self) -> None:
        if self.versioning:
            raise VersioningError(
                "the history can only be changed while versioning is off"
            )

    def _require_no_feed(self) -> None:
        if self.store.properties.get(FEED_IS_OPEN):
            raise VersioningError("a stream feeds this table; close the feed first")
