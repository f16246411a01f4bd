"""Tests that aggregates packed by week match a plain groupBy on date."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from airlens.operators.weeks import pack_weeks, rollup_weeks, unpack_weeks
from tests.rows import collect_multiset, make_dataframe, collect_rows


def test_pack_and_rollup_match_group_by_date(spark):
    rng = random.Random(0)
    start_dates = [date(1969, 12, 20), date(2024, 2, 20), date(2025, 12, 20)]
    rows = [
        (
            rng.randrange(3),
            rng.choice(start_dates) + timedelta(days=rng.randrange(25)),
            rng.choice([None, 0, -4, 7, 2**40]),
        )
        for _ in range(300)
    ]
    readings_df = make_dataframe(spark, "station int, date date, value bigint", rows)
    packed_df = pack_weeks(
        readings_df, ["station"], total=("sum", "value"), peak=("max", "value")
    )
    assert {
        week_start.weekday() for (week_start,) in collect_rows(packed_df, "week")
    } == {0}

    by_station_df = (
        readings_df.dropna()
        .groupBy("station", "date")
        .agg(F.sum("value"), F.max("value"))
    )
    assert collect_multiset(
        unpack_weeks(packed_df, "total", "peak")
    ) == collect_multiset(by_station_df)

    rollup_df = rollup_weeks(
        packed_df, [], total=("sum", "total"), stations=("count", "peak")
    )
    by_date_df = (
        readings_df.dropna()
        .groupBy("date")
        .agg(F.sum("value"), count_distinct("station"))
    )
    assert collect_multiset(
        unpack_weeks(rollup_df, "total", "stations")
    ) == collect_multiset(by_date_df)
