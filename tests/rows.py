"""Helpers for building small test DataFrames and collecting them as Python values."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlens import schemas

UNIT = "µg/m³"


def day(offset: int) -> date:
    """Return the date `offset` days after Friday, 1 May 2026."""
    return date(2026, 5, 1) + timedelta(days=offset)


def make_timestamp(seconds: float) -> datetime:
    return datetime(2026, 8, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def measurements(
    spark: SparkSession, readings: Iterable[Sequence], first_id: int = 1
) -> DataFrame:
    """Build a measurements DataFrame from (location_id, parameter, date, value) tuples."""
    rows = [
        (measurement_id, *key, to_decimal(value), UNIT)
        for measurement_id, (*key, value) in enumerate(readings, first_id)
    ]
    return make_dataframe(spark, schemas.MEASUREMENTS, rows)


def locations(spark: SparkSession, cities: dict[int, str]) -> DataFrame:
    return make_dataframe(
        spark,
        schemas.LOCATIONS,
        [
            (location_id, f"Site {location_id}", city)
            for location_id, city in cities.items()
        ],
    )


def make_staged_line(line_no: int, location_id: int | None = 1, **overrides) -> tuple:
    """Build a staged line from valid defaults, with optional column overrides."""
    defaults = {
        "location_name": "Site",
        "city": "Pune",
        "parameter": "pm25",
        "date": "2026-05-01",
        "value": 1.0,
    }
    return line_no, location_id, *{**defaults, "unit": UNIT, **overrides}.values()


def make_staged_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    return make_dataframe(spark, schemas.STAGED_READINGS, lines)


def make_day_response(
    response_id: int,
    sensor_id: int,
    seconds: float,
    values: dict[date, float],
    status: int = 200,
) -> tuple:
    results = [
        {
            "value": value,
            "period": {"datetime_from": {"local": f"{reading_date}T00:00:00+05:30"}},
        }
        for reading_date, value in values.items()
    ]
    return (
        response_id,
        sensor_id,
        make_timestamp(seconds),
        day(0),
        day(30),
        status,
        {"results": results},
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a list of tuples, preserving order."""
    return [tuple(row) for row in df.select(*columns or df.columns).collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, ignoring order but counting duplicates."""
    return Counter(collect_rows(df, *columns))
