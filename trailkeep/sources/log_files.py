"""Audit log file I/O: size-limited appends and glob reads of Parquet, JSON and CSV."""

import uuid
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from trailkeep.schemas import AUDIT_LOG
from trailkeep.sources import folders
from trailkeep.sources.tables import empty_table

# The audit name, used as the log file name prefix, and the maximum size per file.
AUDIT_NAME = "ObjectAccessLog"
AUDIT_FILES = f"{AUDIT_NAME}*"
MAX_FILE_BYTES = 200 * 1024 * 1024

# Nearly all records are smaller than this, except those with long statements.
ORDINARY_RECORD_BYTES = 1024

FILE_FORMATS = ("json", "csv", "parquet")

_TEXT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "lineSep": "\n"}
_OPTIONS = {
    "parquet": {"compression": folders.DEFAULT_CODEC},
    "json": _TEXT_OPTIONS,
    "csv": {
        **_TEXT_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def _options(file_format: str) -> dict[str, str]:
    if file_format not in FILE_FORMATS:
        raise ValueError(f"log files are one of {FILE_FORMATS}, not {file_format!r}")
    return _OPTIONS[file_format]


def _hex_columns(schema: StructType, file_format: str) -> list[str]:
    """Return the binary columns that need hex encoding, which applies only to text formats."""
    if file_format == "parquet":
        return []
    return [field.name for field in schema if field.dataType == BinaryType()]


def write_log(
    events: DataFrame,
    folder: str,
    file_format: str = "parquet",
    max_rows: int | None = None,
) -> None:
    """Append events to a folder, in files of at most ``max_rows`` rows."""
    encoded_df = events.withColumns(
        {c: F.hex(c) for c in _hex_columns(events.schema, file_format)}
    )
    writer = encoded_df.write.options(
        **_options(file_format), maxRecordsPerFile=max_rows or 0
    )
    writer.save(folder, file_format, mode="append")


def write_bounded_log(
    events: DataFrame, folder: str, max_bytes: int = MAX_FILE_BYTES
) -> None:
    """Append events as Parquet files that hold at most ``max_bytes`` of uncompressed records.

    Spark limits file size by row count. A single limit based on the largest record would produce
    many small files, so the few large records are written separately with their own limit.
    """
    record_size = _record_bytes(events.schema)
    is_large = record_size > ORDINARY_RECORD_BYTES
    with folders.computed_once(events.filter(is_large)) as large_df:
        max_record_size = large_df.agg(F.max(record_size)).first()[0]
        rows_per_file = max(max_bytes // ORDINARY_RECORD_BYTES, 1)
        write_log(events.filter(~is_large), folder, max_rows=rows_per_file)
        if max_record_size is not None:
            write_log(large_df, folder, max_rows=max(max_bytes // max_record_size, 1))


def _record_bytes(schema: StructType) -> Column:
    """Estimate record size as 8 bytes per column plus the length of string and binary values."""
    lengths = (
        F.coalesce(F.octet_length(field.name), F.lit(0))
        for field in schema
        if field.dataType in (StringType(), BinaryType())
    )
    return reduce(add, lengths, F.lit(8 * len(schema)).cast("bigint"))


def read_log(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a log file, or all files under a folder, and add a ``source_file`` column.

    Malformed records fail the read, because silently dropping them would leave gaps in the
    audit trail.
    """
    reader = spark.read.options(
        **_options(file_format), recursiveFileLookup=True, mode="FAILFAST"
    )
    if file_format == "csv":
        # Use a null marker that appears in no file, so only unquoted empty fields are read as null.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    hex_cols = _hex_columns(AUDIT_LOG, file_format)
    fields = [
        StructField(f.name, StringType()) if f.name in hex_cols else f
        for f in AUDIT_LOG
    ]
    df = reader.load(location, file_format, StructType(fields))
    decoded_cols = {name: F.unhex(name) for name in hex_cols}
    return df.withColumns({**decoded_cols, "source_file": F.col("_metadata.file_path")})


def scan_log(
    spark: SparkSession,
    folder: str,
    pattern: str = AUDIT_FILES,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all files and subfolders matching a glob; return an empty DataFrame if none match."""
    if folders.list_names(spark, folder, pattern):
        return read_log(spark, f"{folder}/{pattern}", file_format)
    return empty_table(
        spark, StructType([*AUDIT_LOG, StructField("source_file", StringType())])
    )
