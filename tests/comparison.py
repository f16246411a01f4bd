"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "station_responses",
    "station_catalog",
    "sensor_listings",
    "day_responses",
    "staged_readings",
    "locations",
    "measurements",
    "fault_reviews",
    "pollutant_thresholds",
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds so the comparison is independent of each engine's time zone."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result, with a 1e-9 tolerance for floats."""
    actual = _normalize_timestamps(result.toArrow())
    expected = _normalize_timestamps(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    if not ordered:
        doubles_last = sorted(
            actual.schema, key=lambda column: pa.types.is_floating(column.type)
        )
        sort_keys = [(column.name, "ascending") for column in doubles_last]
        actual = actual.sort_by(sort_keys)
        expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, (left, right) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(left, right), (
                    actual.slice(index, 1).to_pylist(),
                    expected.slice(index, 1).to_pylist(),
                )
