"""Builders for small test inputs. All names, addresses and statements are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailkeep import VersionedTable
from trailkeep.schemas import TABLES
from trailkeep.sources.log_files import AUDIT_NAME

OPEN_END = datetime.max


def day(day_of_month: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """Return a timestamp in January 2020."""
    return datetime(2020, 1, day_of_month, hour, minute, second)


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of tuples."""
    schema = StructType.fromDDL(ddl)
    return _from_dicts(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return _from_dicts(spark, TABLES[table_name], rows)


def _from_dicts(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def deliver(directory: Path, table_name: str, rows: list[dict]) -> str:
    """Write input table rows to a new Parquet file in ``directory``, named like an audit log."""
    directory.mkdir(exist_ok=True)
    path = directory / f"{AUDIT_NAME}_{len(list(directory.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )
    return str(directory)


def read_parquet_values(directory: Path, column: str) -> list:
    """Read a column's values from all Parquet files under ``directory``, including unused files."""
    tables = (pq.ParquetFile(path).read() for path in directory.rglob("*.parquet"))
    return [
        v
        for tbl in tables
        if column in tbl.column_names
        for v in tbl[column].to_pylist()
    ]


def record(
    time: datetime | None, statement: str | None = "", offset: int = 0, **other
) -> dict:
    """Build a valid audit log record, with optional field overrides."""
    return {
        "event_time": time,
        "sequence_number": 1,
        "action_id": "SEL",
        "succeeded": True,
        "is_column_permission": False,
        "session_id": 51,
        "server_principal_id": 1,
        "server_principal_name": "ann",
        "server_instance_name": "s1",
        "database_name": "shop",
        "schema_name": "app",
        "object_name": "orders",
        "statement": statement,
        "file_name": "ObjectAccessLog_1",
        "audit_file_offset": offset,
        "action_group": "OBJECT_ACCESS",
        "segment": 1,
        **other,
    }


def version(
    person_id, first_name, start: datetime, end: datetime = OPEN_END, **other
) -> dict:
    """Build a version of a person record, valid from ``start`` to ``end``."""
    period = {"sys_start": start, "sys_end": end}
    return {"person_id": person_id, "first_name": first_name, **period, **other}


def change(
    change_id: int, person_id, op, timestamp, first_name: str | None = None, **other
) -> dict:
    """Build a change record for a person."""
    values = {"person_id": person_id, "first_name": first_name, **other}
    return {"change_id": change_id, "op": op, "changed_at": timestamp, **values}


def people(
    spark: SparkSession, current: list[dict], history: list[dict] = ()
) -> VersionedTable:
    """Build a ``VersionedTable`` from current and historical person records."""
    dfs = (table(spark, "persons", list(versions)) for versions in (current, history))
    return VersionedTable(*dfs, ["person_id"])
