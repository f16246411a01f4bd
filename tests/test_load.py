"""Tests for loading staged lines into the warehouse and a relational database, and for warehouse maintenance."""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from airlens.operators import staged
from airlens.sources.warehouse import Warehouse
from tests.rows import make_staged_line, collect_rows, measurements, make_staged_df

FIRST_LINES = [
    make_staged_line(1, 1, city="", date="01/05/2026"),
    make_staged_line(2, 1, location_name="First", value=10.0, date="2026-04-30"),
    make_staged_line(3, 1, location_name="Later", value=20.0),
    make_staged_line(4, 1, location_name="Later", value=20.0),
    make_staged_line(6, 2, value=None, unit="", date="2026-05-02"),
]


@pytest.fixture
def first_lines(spark):
    return make_staged_df(spark, *reversed(FIRST_LINES))


def get_table_versions(warehouse: Warehouse) -> list[int]:
    tables = (
        warehouse.locations,
        warehouse.measurements,
        warehouse.quarantine,
        warehouse.daily_means,
        warehouse.archive,
    )
    return [table.manifest().version for table in tables]


def test_values_are_rounded_from_shortest_decimal_representation(spark):
    ties = [
        float(f"{integer_part}.{n:03d}5")
        for integer_part in (0, -1, 2, 1023, 9999999)
        for n in range(1000)
    ]
    values = [
        math.nextafter(tie, toward)
        for tie in ties
        for toward in (-math.inf, tie, math.inf)
    ]
    rounded = {
        n: Decimal(repr(value)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for n, value in enumerate(values)
    }
    valid_df = staged.get_valid_lines(
        make_staged_df(
            spark, *(make_staged_line(n, value=value) for n, value in enumerate(values))
        )
    )
    assert dict(collect_rows(valid_df, "line_no", "value")) == {
        n: value for n, value in rounded.items() if value < 10**7
    }
