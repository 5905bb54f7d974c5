"""Ingestion of audit records exported by remote servers as JSON Lines.

Exported timestamps have seven fractional digits, while Spark supports six. The seventh is stored
in ``event_tick`` and included in the load key so that events 100 ns apart are not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    IntegerType,
    StructField,
    StructType,
)

from trailkeep.functions.ciphers import validate_key
from trailkeep.functions.times import time_text
from trailkeep.operators.audit.archive import Archive
from trailkeep.operators.audit.load import (
    AllNewKeys,
    LoadOptions,
    LoadReport,
    load_staged,
)
from trailkeep.operators.audit.validation import (
    build_reject_struct,
    build_length_checks,
)
from trailkeep.schemas import ARCHIVE_COLUMNS, AUDIT_ARCHIVE, LOAD_KEY, REQUIRED_COLUMNS
from trailkeep.sources.folders import computed_once

EXPORT_ARCHIVE_SCHEMA = StructType(
    [
        *AUDIT_ARCHIVE,
        StructField("event_tick", ByteType()),
        StructField("export_no", IntegerType()),
    ]
)
EXPORT_LOAD_KEY = (*LOAD_KEY, "event_tick")
LINE_KEY = ("file_name", "line_no")

# Fields whose JSON type matters are parsed as variants, which distinguish 1, "1" and true.
_TYPED_FIELDS = (*REQUIRED_COLUMNS, "server_principal_sid")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{7}\z"
_HEX_BYTES_PATTERN = r"\A(?:\p{XDigit}{2})*+\z"


def _parse_json_line() -> Column:
    """Parse the line and a trailing sentinel as one JSON array.

    ``from_json`` ignores anything after the first value. The sentinel is the second element
    only if the line contained exactly one value.
    """
    fields = (
        f"{c}: {'variant' if c in _TYPED_FIELDS else 'string'}" for c in ARCHIVE_COLUMNS
    )
    sentinel = F.concat(F.lit('{"_line_hash":"'), _line_hash(), F.lit('"}'))
    wrapped = F.concat(F.lit("["), "line", F.lit(","), sentinel, F.lit("]"))
    schema = f"array<struct<{', '.join(fields)}, _line_hash: string>>"
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _line_hash() -> Column:
    return F.xxhash64("line").cast("string")


def _json_type(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))


def _extract_matching_string(value: Column, pattern: str) -> Column:
    text = value.cast("string")
    return F.when((_json_type(value) == "STRING") & text.rlike(pattern), text)


def _decode_fields(record: Column) -> dict[str, Column]:
    """Cast each field to its archive type; missing or invalid values become null."""
    time_str = _extract_matching_string(record["event_time"], _EVENT_TIME_PATTERN)
    sid_hex = _extract_matching_string(
        record["server_principal_sid"], _HEX_BYTES_PATTERN
    )
    decoded = {
        name: record[name] for name in ARCHIVE_COLUMNS if name not in _TYPED_FIELDS
    }
    decoded["event_time"] = F.substring(time_str, 1, 26).try_cast("timestamp_ntz")
    decoded["event_tick"] = F.substring(time_str, 27, 1).try_cast("tinyint")
    decoded["server_principal_sid"] = F.unhex(sid_hex)
    for field in AUDIT_ARCHIVE:
        if field.name not in decoded:
            value = record[field.name]
            number = F.when(_json_type(value) == "BIGINT", value.try_cast("bigint"))
            if field.dataType == BooleanType():
                number = F.when(number.isin(0, 1), number)
            decoded[field.name] = number.try_cast(field.dataType)
    return decoded


def validate_export_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate export lines (see ``validation``), most severe reject reason first."""
    parsed, record = F.col("parsed"), F.col("record")
    is_single_value = (F.size(parsed) == 2) & (
        F.get(parsed, 1)["_line_hash"] == _line_hash()
    )
    is_missing = {name: _json_type(record[name]) == "VOID" for name in _TYPED_FIELDS}
    checks = {
        "not_json": {"line": record.isNull()},
        "missing": {
            name: record.isNotNull() & is_missing[name] for name in REQUIRED_COLUMNS
        },
        "bad_value": {
            name: ~is_missing[name] & F.col(name).isNull() for name in _TYPED_FIELDS
        },
        "too_long": build_length_checks(),
    }
    return (
        # The explode blocks predicate pushdown, which would re-parse the line for each filter.
        lines.withColumn("parsed", F.explode(F.array(_parse_json_line())))
        .withColumn("record", F.when(is_single_value, F.get(parsed, 0)))
        .withColumns(_decode_fields(record))
        .select(
            *EXPORT_ARCHIVE_SCHEMA.names, build_reject_struct(lines.columns, checks)
        )
    )


def primary_reject_reason() -> Column:
    """Return the first of a rejected line's ``reasons``, without the column name suffix."""
    return F.substring_index(F.get("reasons", 0), ":", 1)


def format_exact_event_time() -> Column:
    """Format an archived export record's event time with its original seven fractional digits."""
    return F.concat(time_text(F.col("event_time")), F.col("event_tick").cast("string"))


def load_exports(
    lines: DataFrame, archive_location: str, strict: bool = False
) -> list[LoadReport]:
    """Parse the lines once and load them in ``export_no`` order, creating the archive if needed."""
    archive = Archive.open_or_create(
        lines.sparkSession, archive_location, EXPORT_ARCHIVE_SCHEMA
    )
    validate_key(archive.schema, None)
    options = LoadOptions(AllNewKeys(EXPORT_LOAD_KEY), strict)
    with computed_once(
        validate_export_lines(lines), partition_by="export_no"
    ) as validated:
        export_numbers = validated.agg(
            F.sort_array(F.collect_set("export_no"))
        ).first()[0]
        return [
            load_staged(
                archive,
                validated.filter(F.col("export_no") == export_no),
                options,
                LINE_KEY,
            )
            for export_no in export_numbers
        ]
