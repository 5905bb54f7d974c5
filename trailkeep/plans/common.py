"""Input readers and output formatters shared across plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.times import time_text
from trailkeep.operators.audit.archive import Archive
from trailkeep.operators.audit.capture import is_from_audit_file
from trailkeep.operators.audit.events import is_on_object
from trailkeep.operators.security.inventory import Inventory
from trailkeep.operators.versioning.stored import StoredTable
from trailkeep.operators.versioning.table import PERIOD_COLUMNS, VersionedTable
from trailkeep.schemas import ARCHIVE_COLUMNS
from trailkeep.sources.folders import create_scratch_folder, written
from trailkeep.sources.tables import read_table, read_tables

PERSON_KEY = ("person_id",)

# Columns the capture jobs return for each event they write.
CAPTURED_COLUMNS = (
    "file_name",
    "audit_file_offset",
    "event_time",
    "sequence_number",
    "action_id",
    "action_group",
    "server_principal_name",
    "database_name",
    "schema_name",
    "object_name",
    "statement",
)


def read_person_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Read the versioned person table."""
    current, history = read_tables(spark, data_dir, "persons", "person_history")
    return VersionedTable(current, history, PERSON_KEY)


def copy_person_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create a writable copy of the person table in a scratch folder."""
    return StoredTable.create(
        read_person_table(spark, data_dir), create_scratch_folder(spark, "people")
    )


def is_on_person_table() -> Column:
    """Return a predicate matching audit records for the person table."""
    return is_on_object("people_hub", "people", "person")


def read_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log, keeping only records from this audit's files."""
    return read_table(spark, data_dir, "audit_log").where(is_from_audit_file())


def copy_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Create a writable copy of the audit archive in a scratch folder."""
    archive_df = read_table(spark, data_dir, "audit_archive")
    return Archive.create(archive_df, create_scratch_folder(spark, "archive"))


def read_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    """Read the security inventory tables."""
    table_names = ("db_inventory", "db_members", "db_grants", "db_keys")
    return Inventory(*read_tables(spark, data_dir, *table_names))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new scratch folder and read it back."""
    return written(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


def binary_as_hex(df: DataFrame) -> DataFrame:
    """Convert binary columns to uppercase hex strings."""
    return df.withColumns(
        {name: F.hex(name) for name, dtype in df.dtypes if dtype == "binary"}
    )


def format_archive_rows(df: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the archive columns and ``extra_columns``, hex-encoding binary values."""
    return binary_as_hex(df.select(*ARCHIVE_COLUMNS, *extra_columns))


def period_as_text(versions: DataFrame) -> DataFrame:
    """Format the period columns as strings.

    The open-ended sentinel overflows the nanosecond timestamps used by clients such as pandas.
    """
    return versions.withColumns(
        {name: time_text(F.col(name)) for name in PERIOD_COLUMNS}
    )


def format_stored_versions(stored_table: StoredTable) -> DataFrame:
    """Return all stored row versions with the period columns formatted as strings."""
    return period_as_text(stored_table.table.all_versions())
