"""Helpers for comparing results with each other or with DuckDB, as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trailkeep.schemas import TABLES
from trailkeep.sources.tables import table_path


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return _to_tuples(df.toArrow())


def collect_row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_rows(df))


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""

    def mask_floats(row: tuple) -> tuple:
        return tuple(None if isinstance(value, float) else value for value in row)

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra, f"{len(extra)} rows such as {extra[:2]} in place of {missing[:2]}"
    assert not missing, f"{len(missing)} rows are missing, such as {missing[:2]}"
    if any(isinstance(value, float) for row in expected for value in row):
        expected_by_key = {mask_floats(row): row for row in expected}
        for row in actual:
            expected_row = expected_by_key[mask_floats(row)]
            float_pairs = [
                (a, b) for a, b in zip(row, expected_row) if isinstance(b, float)
            ]
            assert all(
                math.isclose(a, b, abs_tol=1e-7) for a, b in float_pairs
            ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)
