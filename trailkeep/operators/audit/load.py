"""Incremental archive loads: stage the input, quarantine invalid records, append new ones.

Every load key includes the event time, so a load reads only the archive dates present in the
staged data and shuffles only the rows near its event times, regardless of late-arriving records
or archive size. Records for dates not yet in the archive skip the comparison entirely.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.errors import LoadFailed
from trailkeep.functions.ciphers import (
    KEY_VERSION,
    DataKey,
    encrypt_with_version,
    encrypted,
    get_encrypted_columns,
    validate_key,
)
from trailkeep.operators.audit.archive import QUARANTINE, Archive
from trailkeep.operators.audit.capture import capture_to_log, is_from_audit_file
from trailkeep.operators.audit.events import event_date, prune_archive_by_time
from trailkeep.operators.audit.validation import (
    validate_records,
    get_rejected_records,
    require_valid,
    get_valid_records,
)
from trailkeep.operators.joins import lookup_join, salted_lookup_join
from trailkeep.schemas import ARCHIVE_COLUMNS, LOAD_KEY, RECORD_ID
from trailkeep.sources.datasets import Append, Change
from trailkeep.sources.log_files import AUDIT_FILES, MAX_FILE_BYTES, read_log, scan_log

DROPPED = "dropped"


def filter_new_records(
    staged_df: DataFrame, archived_df: DataFrame, keys: Sequence[str] = LOAD_KEY
) -> DataFrame:
    """Return the staged rows whose key is not in the archive, ignoring non-key columns."""
    return salted_lookup_join(
        staged_df, archived_df.select(*keys).distinct(), keys, "left_anti"
    )


def find_unarchived_records(records: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Run ``filter_new_records`` against a full archive, pruned by time to limit the shuffle."""
    return filter_new_records(records, prune_archive_by_time(archive_df, records))


def find_pending_records(records: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Like ``find_unarchived_records``, for a DataFrame that is cheap to scan twice.

    Records after the archive's latest event are guaranteed to be new, so they skip the shuffle.
    """
    (max_event_time,) = archive_df.agg(F.max("event_time").cast("string")).first()
    high_watermark = F.lit(max_event_time).cast(
        archive_df.schema["event_time"].dataType
    )
    is_newer = (F.col("event_time") > high_watermark).eqNullSafe(True)
    return find_unarchived_records(records.filter(~is_newer), archive_df).union(
        records.filter(is_newer)
    )


@dataclass(frozen=True)
class AllNewKeys:
    """Default load rule: append every row whose key is not in the archive."""

    keys: Sequence[str] = LOAD_KEY

    # Log columns this rule needs staged in addition to the archive columns.
    staged_columns = ()

    def __post_init__(self) -> None:
        if "event_time" not in self.keys:
            raise ValueError("a load key must include event_time")

    def select(self, staged_df: DataFrame, archived_df: DataFrame) -> DataFrame:
        """Return the rows to append."""
        return filter_new_records(staged_df, archived_df, self.keys)

    def notes(self, staged_df: DataFrame, archived_df: DataFrame) -> list[Change]:
        """Return additional changes to commit with the load."""
        return []


class OnePerNewKey(AllNewKeys):
    """Load the first log record for each new key and record how many duplicates were dropped."""

    staged_columns = RECORD_ID

    def select(self, staged_df: DataFrame, archived_df: DataFrame) -> DataFrame:
        values = F.struct(
            *(name for name in staged_df.columns if name not in self.keys)
        )
        deduped_df = staged_df.groupBy(*self.keys).agg(
            F.min_by(values, F.struct(*RECORD_ID)).alias("row")
        )
        return self._unarchived(deduped_df, archived_df).select(*self.keys, "row.*")

    def notes(self, staged_df: DataFrame, archived_df: DataFrame) -> list[Change]:
        dropped_counts = staged_df.groupBy(*self.keys).agg(
            (F.count("*") - 1).alias("dropped_rows")
        )
        duplicate_keys = dropped_counts.filter(F.col("dropped_rows") > 0)
        return [Append(DROPPED, self._unarchived(duplicate_keys, archived_df))]

    def _unarchived(self, per_key_df: DataFrame, archived_df: DataFrame) -> DataFrame:
        return lookup_join(
            per_key_df,
            archived_df.select(*self.keys).distinct(),
            self.keys,
            "left_anti",
        )


class LostEvents(AllNewKeys):
    """Load events the default rule skips because their key collides with another archived event."""

    def select(self, staged_df: DataFrame, archived_df: DataFrame) -> DataFrame:
        existing_keys = archived_df.select(*self.keys).distinct()
        skipped_df = salted_lookup_join(
            staged_df, existing_keys, self.keys, "left_semi"
        )
        combined_df = skipped_df.select(
            *ARCHIVE_COLUMNS, F.lit(False).alias("is_archived")
        ).unionByName(
            archived_df.select(*ARCHIVE_COLUMNS, F.lit(True).alias("is_archived"))
        )
        events = combined_df.groupBy(*ARCHIVE_COLUMNS).agg(
            F.max("is_archived").alias("is_archived")
        )
        return events.filter(~F.col("is_archived")).drop("is_archived")


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for an archive load.

    ``strict`` fails on any invalid record before appending. A load key counts as already loaded if
    it is in the archive, in one of its cold tiers, or in one of ``other_tiers``. An encrypted
    archive requires its encryption ``key``.
    """

    rule: AllNewKeys = AllNewKeys()
    strict: bool = False
    other_tiers: Sequence[str] = ()
    key: DataKey | None = None

    def __post_init__(self) -> None:
        if self.key and isinstance(self.rule, LostEvents):
            raise ValueError(
                "lost events are told apart by their text, which must be plain"
            )


@dataclass(frozen=True)
class LoadReport:
    """The archive's load number after a load, with the counts of valid and invalid input records."""

    load_no: int
    staged: int
    rejected: int


@contextmanager
def _load_step(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise LoadFailed(name) from error


def _build_quarantine_append(
    archive: Archive, rejected_df: DataFrame, id_columns: Sequence[str]
) -> Append:
    """Build the change that quarantines rejected records, skipping those already quarantined."""
    if QUARANTINE in archive.store:
        rejected_df = filter_new_records(
            rejected_df, archive.store.read(QUARANTINE), id_columns
        )
    for name in get_encrypted_columns(archive.schema):
        rejected_df = rejected_df.withMetadata(name, archive.schema[name].metadata)
    return Append(QUARANTINE, rejected_df)


def _encrypt_checked_records(
    checked_df: DataFrame, archive: Archive, key: DataKey
) -> DataFrame:
    """Apply the archive's column encryption to both the records and their ``reject`` structs."""
    column_types = get_encrypted_columns(archive.schema)
    key_col = key.as_column(checked_df.sparkSession)
    reject = F.col("reject").withField(KEY_VERSION, F.lit(key.version))
    for name, plaintext_type in column_types.items():
        reject = reject.withField(
            name, encrypted(F.col("reject")[name], plaintext_type, key_col)
        )
    return encrypt_with_version(
        checked_df.withColumn("reject", reject), list(column_types), key
    )


def load_checked(
    archive: Archive, checked_df: DataFrame, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Stage a checked DataFrame (see ``validation``), load it, and drop the staged data.

    A failed step raises ``LoadFailed`` and is not retried. Uncommitted output from a killed load
    is never visible to readers, and is cleaned up at the start of the next load.
    """
    validate_key(archive.schema, options.key)
    if options.key:
        checked_df = _encrypt_checked_records(checked_df, archive, options.key)
    with _load_step("prepare"):
        archive.store.tidy()
    try:
        with _load_step("stage"):
            staged_df = archive.store.stage(checked_df)
        return load_staged(archive, staged_df, options)
    finally:
        with _load_step("drop stage"):
            archive.store.drop_stage()


def load_staged(
    archive: Archive,
    staged_df: DataFrame,
    options: LoadOptions,
    id_columns: Sequence[str] = RECORD_ID,
) -> LoadReport:
    """Append a staged checked DataFrame's new rows and quarantine its rejects in one commit."""
    with _load_step("count"):
        is_valid = F.col("reject.reasons").isNull()
        distinct_dates = F.collect_set(event_date().cast("string"))
        totals = staged_df.agg(
            F.count_if(is_valid), F.count_if(~is_valid), distinct_dates
        )
        valid_count, rejected_count, dates = totals.first()
    if options.strict and rejected_count:
        require_valid(get_rejected_records(staged_df))
    with _load_step("append"):
        other_tiers = (
            Archive.open(staged_df.sparkSession, location)
            for location in options.other_tiers
        )
        tiers = [*archive.tiers(), *other_tiers]
        valid_df = get_valid_records(staged_df)
        same_dates_df = reduce(_union_by_name, (tier.rows(dates) for tier in tiers))
        archived_df = prune_archive_by_time(
            same_dates_df, valid_df, (valid_count, len(dates))
        )
        new_dates = set(dates).difference(*(tier.dates() for tier in tiers))
        extra_changes = options.rule.notes(valid_df, archived_df)
        if rejected_count:
            extra_changes.append(
                _build_quarantine_append(
                    archive, get_rejected_records(staged_df), id_columns
                )
            )
        archive.append(
            _select_rows_to_append(options.rule, valid_df, archived_df, new_dates),
            *extra_changes
        )
    return LoadReport(archive.load_no, valid_count, rejected_count)


def _select_rows_to_append(
    rule: AllNewKeys, valid_df: DataFrame, archived_df: DataFrame, new_dates: set[str]
) -> DataFrame:
    """Apply the load rule. Rows for new dates are compared with an empty table to avoid a join."""
    if not new_dates:
        return rule.select(valid_df, archived_df)
    is_new_date = event_date().cast("string").isin(sorted(new_dates))
    new_dates_df = rule.select(valid_df.filter(is_new_date), archived_df.limit(0))
    return rule.select(valid_df.filter(~is_new_date), archived_df).unionByName(
        new_dates_df
    )


def _union_by_name(rows: DataFrame, more: DataFrame) -> DataFrame:
    return rows.unionByName(more, allowMissingColumns=True)


def load_records(
    archive: Archive, records: DataFrame, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Validate raw log records and load them."""
    return load_checked(
        archive, validate_records(records, options.rule.staged_columns), options
    )


def load_log(
    spark: SparkSession,
    log_folder: str,
    archive_location: str,
    file_pattern: str = AUDIT_FILES,
    file_format: str = "parquet",
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load the files and subfolders matching a glob pattern, creating the archive if needed.

    Non-matching files are never opened. A null ``file_name`` defaults to the source file path.
    """
    log_df = scan_log(spark, log_folder, file_pattern, file_format)
    records = log_df.withColumn(
        "file_name", F.coalesce("file_name", "source_file")
    ).drop("source_file")
    return load_records(
        Archive.open_or_create(spark, archive_location), records, options
    )


def load_log_table(
    spark: SparkSession,
    log_location: str,
    archive_location: str,
    file_pattern: str = AUDIT_FILES,
    file_format: str = "parquet",
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Like ``load_log``, for files consolidated into one table; the pattern filters ``file_name``."""
    log_df = read_log(spark, log_location, file_format).drop("source_file")
    archive = Archive.open_or_create(spark, archive_location)
    return load_records(
        archive, log_df.filter(is_from_audit_file(file_pattern)), options
    )


def capture_and_load(
    events: DataFrame,
    specs: DataFrame,
    log_folder: str,
    archive: Archive,
    max_file_bytes: int = MAX_FILE_BYTES,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Run the pipeline end to end: write the audited events to log files, then load those files."""
    capture_to_log(events, specs, log_folder, max_file_bytes)
    records = scan_log(events.sparkSession, log_folder).drop("source_file")
    return load_records(archive, records, options)
