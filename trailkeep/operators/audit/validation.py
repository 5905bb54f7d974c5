"""Validate raw log records against the archive's schema constraints.

Parquet enforces neither length limits nor required columns, so loads do. A *checked* DataFrame
has the archive columns plus a ``reject`` struct, which is null for a valid record and otherwise
holds the full original record and its ``reasons``. A single pass over the input therefore yields
both the rows to load and the rows to quarantine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.errors import InvalidRecordsError
from trailkeep.schemas import AUDIT_ARCHIVE, MAX_LENGTHS, RECORD_ID, REQUIRED_COLUMNS


def build_length_checks() -> dict[str, Column]:
    """Build a too-long predicate per limited column, testing the cheaper byte length first."""
    return {
        name: (F.octet_length(name) > limit) & (F.length(name) > limit)
        for name, limit in MAX_LENGTHS.items()
    }


def build_reject_struct(
    source_columns: Sequence[str], checks: dict[str, dict[str, Column]]
) -> Column:
    """Build the ``reject`` column from failure predicates keyed by reason, then by column.

    ``reasons`` lists every failed check as ``reason:column``, in the order given.
    """
    reasons = F.concat_ws(
        ",",
        *(
            F.when(is_invalid, f"{reason}:{column}")
            for reason, column_checks in checks.items()
            for column, is_invalid in column_checks.items()
        ),
    )
    reject = F.struct(*source_columns, F.split(reasons, ",").alias("reasons"))
    return F.when(reasons != "", reject).alias("reject")


def validate_records(
    records: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Validate raw records and return a checked DataFrame, passing ``extra_columns`` through."""
    session_id = F.col("session_id")
    checks = {
        "missing": {name: F.col(name).isNull() for name in REQUIRED_COLUMNS},
        "out_of_range": {
            "session_id": session_id.isNotNull()
            & session_id.try_cast("smallint").isNull()
        },
        "too_long": build_length_checks(),
    }
    cast_columns = (
        F.col(f.name).try_cast(f.dataType).alias(f.name) for f in AUDIT_ARCHIVE
    )
    return records.select(
        *cast_columns, *extra_columns, build_reject_struct(records.columns, checks)
    )


def get_valid_records(checked_df: DataFrame) -> DataFrame:
    """Return the rows of a checked DataFrame that passed validation."""
    return checked_df.filter(F.col("reject.reasons").isNull()).drop("reject")


def get_rejected_records(checked_df: DataFrame) -> DataFrame:
    """Return the original records that failed validation, with their ``reasons``."""
    return checked_df.filter(F.col("reject").isNotNull()).select("reject.*")


def require_valid(rejected_df: DataFrame) -> None:
    """Enforce strict mode: raise ``InvalidRecordsError`` if any record was rejected."""
    example = rejected_df.select("file_name", "reasons").first()
    if example is not None:
        reasons = ", ".join(example.reasons)
        raise InvalidRecordsError(
            f"invalid records, such as one in {example.file_name}: {reasons}"
        )


def violations(rejected_df: DataFrame) -> DataFrame:
    """Return one row per rejected log record and invalid column, with its delivery count."""
    delivery_counts = rejected_df.groupBy(*RECORD_ID, "reasons").agg(
        F.count("*").alias("deliveries")
    )
    return delivery_counts.withColumn("fault", F.explode("reasons")).select(
        *RECORD_ID,
        F.substring_index("fault", ":", -1).alias("column_name"),
        F.substring_index("fault", ":", 1).alias("reason"),
        "deliveries",
    )
