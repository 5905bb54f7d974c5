"""A system-versioned table: current rows and superseded versions, each with a validity period.

A version is valid from ``sys_start`` (inclusive) to ``sys_end`` (exclusive).
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.errors import InconsistentTable, VersioningError
from trailkeep.functions.times import OPEN_END, Instant, timestamp_literal
from trailkeep.sources.tables import empty_table

PERIOD_COLUMNS = ("sys_start", "sys_end")

# Default ``sys_start`` for rows that already exist when versioning is first enabled.
BACKFILL_START = "2010-01-01"

# Filters on timestamp_ntz get no Parquet data skipping, so a history may be partitioned by this
# column to allow partition pruning.
END_YEAR = "sys_end_year"

# Internal columns that operators add; a table's own columns must not use these names.
_RESERVED_COLUMNS = (
    *(
        "is_current",
        "past",
        "is_clear",
        "trimmed",
        "covered",
        "earlier_start",
        "next_start",
    ),
    *("change_id", "is_deletion", "stored_ending", END_YEAR),
)


def is_valid_at(at: Column) -> Column:
    """Check whether a version is valid at the given timestamp."""
    return (F.col("sys_start") <= at) & (at < F.col("sys_end"))


def has_duration() -> Column:
    """Check that a version's period is neither zero-length nor inverted."""
    return F.col("sys_start") < F.col("sys_end")


def add_period(df: DataFrame, start: Instant = BACKFILL_START) -> DataFrame:
    """Add an open-ended validity period from ``start`` to every row of an unversioned table."""
    if conflicting_columns := set(PERIOD_COLUMNS) & set(df.columns):
        raise VersioningError(
            f"the table has period columns already: {sorted(conflicting_columns)}"
        )
    return df.withColumns(
        {"sys_start": timestamp_literal(start), "sys_end": timestamp_literal(OPEN_END)}
    )


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """An immutable pair of current rows and history. Use ``StoredTable`` to persist one.

    Changes are described by an *edit*: a DataFrame of the versions to add, with ``is_current``
    false for those that go to history and true for those that become current.
    """

    current: DataFrame
    history: DataFrame
    keys: Sequence[str]
    versioning: bool = True
    _history_as_given: DataFrame = field(init=False, repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "_history_as_given", self.history)
        object.__setattr__(self, "history", self.history.drop(END_YEAR))
        dtypes = dict(self.current.dtypes)
        if conflicting_columns := [
            name for name in _RESERVED_COLUMNS if name in dtypes
        ]:
            raise VersioningError(
                f"a versioned table cannot have columns named {conflicting_columns}"
            )
        if dtypes != dict(self.history.dtypes):
            raise InconsistentTable(
                "current rows and history differ in their columns or types"
            )
        if not self.keys or not dtypes.keys() >= set(self.keys):
            raise InconsistentTable(
                f"the table lacks the key columns {list(self.keys)}"
            )
        if any(dtypes.get(name) != "timestamp_ntz" for name in PERIOD_COLUMNS):
            raise InconsistentTable(
                f"the table needs the timestamp_ntz columns {PERIOD_COLUMNS}"
            )

    @classmethod
    def from_plain(
        cls, df: DataFrame, keys: Sequence[str], start: Instant = BACKFILL_START
    ) -> "VersionedTable":
        """Create a table from unversioned rows, with a backfilled period and an empty history."""
        current = add_period(df, start)
        return cls(current, empty_table(df.sparkSession, current.schema), keys)

    @property
    def columns(self) -> list[str]:
        """All stored columns."""
        return self.current.columns

    @property
    def data_columns(self) -> list[str]:
        """All columns except the key and period columns."""
        return [
            name for name in self.columns if name not in (*self.keys, *PERIOD_COLUMNS)
        ]

    def read(self, include_hidden: bool = False) -> DataFrame:
        """Return the current rows, with the period columns only if ``include_hidden`` is set."""
        return self.current if include_hidden else self.current.drop(*PERIOD_COLUMNS)

    def preview(self, num_rows: int = 10) -> DataFrame:
        """Return the first ``num_rows`` current rows in key order."""
        return self.read().orderBy(*self.keys).limit(num_rows)

    def all_versions(self) -> DataFrame:
        """Return the union of current rows and history, with an ``is_current`` flag."""
        current = self.current.withColumn("is_current", F.lit(True))
        return current.unionByName(self.history.withColumn("is_current", F.lit(False)))

    def as_of(self, at: Instant, include_hidden: bool = False) -> DataFrame:
        """Return a point-in-time snapshot of the table."""
        versions = self.current.filter(is_valid_at(timestamp_literal(at))).unionByName(
            self.superseded_since(at)
        )
        return versions if include_hidden else versions.drop(*PERIOD_COLUMNS)

    def superseded_since(self, at: Instant) -> DataFrame:
        """Return the history rows valid at ``at``, i.e. the versions since updated or deleted."""
        if not self.versioning:
            raise VersioningError(
                "the past cannot be read while the history is detached"
            )
        return self.ended_after(at).filter(F.col("sys_start") <= timestamp_literal(at))

    def ended_after(self, at: Instant) -> DataFrame:
        """Return the history rows whose ``sys_end`` is later than ``at``."""
        versions = self._history_as_given.filter(
            F.col("sys_end") > timestamp_literal(at)
        )
        if END_YEAR in versions.columns:
            return versions.filter(
                F.col(END_YEAR) >= F.year(timestamp_literal(at))
            ).drop(END_YEAR)
        return versions

    def apply(self, edit: DataFrame) -> "VersionedTable":
        """Return the table with an edit applied. Closed versions are dropped if versioning is off."""
        new_versions = edit.filter("is_current").select(*self.columns)
        closed_versions = edit.filter(~F.col("is_current")).select(*self.columns)
        affected_keys = edit.select(*self.keys).distinct()
        unchanged_rows = self.current.join(affected_keys, list(self.keys), "left_anti")
        history = (
            self.history.unionByName(closed_versions)
            if self.versioning
            else self.history
        )
        return replace(
            self, current=new_versions.unionByName(unchanged_rows), history=history
        )
