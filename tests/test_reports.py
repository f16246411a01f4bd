"""Tests for each report layer against hand-calculated results for thirteen readings."""

import pytest
from pyspark.sql.functions import col, lit, when

from airlens.functions.dates import weekday_number
from airlens.operators import daily, quality, reports
from airlens.sources.warehouse import pollutant_thresholds
from airlens.standards import SANITY_CAPS
from tests.rows import (
    day,
    to_decimal,
    make_dataframe,
    collect_rows,
    locations,
    measurements,
)

CITIES = {1: "Delhi", 2: "Delhi", 3: "Mumbai", 4: "Mumbai", 5: "Pune"}
READINGS = [
    (1, "pm25", day(0), 100),
    (1, "pm25", day(0), 110),
    (2, "pm25", day(0), 60),
    (1, "no2", day(0), 25),
    (1, "pm25", day(1), 1000),
    (2, "pm25", day(1), 1000.001),
    (1, "pm25", day(31), 30),
    (2, "pm25", day(32), None),
    (3, "pm25", day(0), 57300),
    (4, "pm25", day(0), 15.004),
    (3, "pm25", day(7), -1),
    (4, "pm25", day(7), 3.01),
    (4, "nh3", day(0), 5),
]


@pytest.fixture(scope="module")
def tables(spark):
    return measurements(spark, READINGS), locations(spark, CITIES)


@pytest.fixture(scope="module")
def aqi(spark, tables):
    return daily.city_daily_aqi(
        daily.city_daily_avg(*tables), pollutant_thresholds(spark)
    )


def collect_as_strings(df) -> list[str]:
    return sorted(" ".join(map(str, row)) for row in collect_rows(df))


def test_daily_scores(aqi):
    assert collect_as_strings(aqi.drop("who_limit", "cpcb_limit")) == [
        "Delhi no2 2026-05-01 25.00 1 1.00 Good 0",
        "Delhi pm25 2026-05-01 90.00 2 6.00 Moderate 1",
        "Delhi pm25 2026-05-02 1000.00 1 66.67 Severe 1",
        "Delhi pm25 2026-06-01 30.00 1 2.00 Good 1",
        "Mumbai pm25 2026-05-01 15.00 1 1.00 Good 0",
        "Mumbai pm25 2026-05-08 1.01 2 0.07 Good 0",
    ]


def test_city_summary_stats(aqi):
    assert collect_as_strings(reports.city_summary_stats(aqi)) == [
        "Delhi no2 25.00 25.00 0 1 0.0",
        "Delhi pm25 373.33 1000.00 3 3 100.0",
        "Mumbai pm25 8.01 15.00 0 2 0.0",
    ]


def test_monthly_trend(aqi):
    assert collect_as_strings(reports.monthly_trend(aqi)) == [
        "Delhi no2 2026-05 25.00 25.00 0 1",
        "Delhi pm25 2026-05 545.00 1000.00 2 2",
        "Delhi pm25 2026-06 30.00 30.00 1 1",
        "Mumbai pm25 2026-05 8.01 15.00 0 2",
    ]


def test_weekday_series_ignores_case_and_starts_on_monday(aqi):
    series_df = reports.weekday_series(reports.weekday_pattern(aqi), "dELHI", "PM25")
    assert collect_rows(series_df, "day_of_week", "day_type", "avg_value") == [
        ("Monday", "Weekday", 30),
        ("Friday", "Weekday", 90),
        ("Saturday", "Weekend", 1000),
    ]


def test_ranking_counts_pollutant_days_and_any_breach_counts_dates(aqi):
    assert collect_as_strings(reports.city_overall_ranking(aqi)) == [
        "Delhi 18.92 75.0 2",
        "Mumbai 0.54 0.0 1",
    ]
    assert collect_as_strings(reports.any_breach_days(aqi)) == [
        "Delhi 3 3 0 100.0",
        "Mumbai 2 0 0 0.0",
    ]


def test_coverage_includes_readings_rejected_by_caps(tables):
    assert collect_as_strings(quality.coverage_report(*tables)) == [
        "Delhi no2 1 2026-05-01 2026-05-01",
        "Delhi pm25 4 2026-05-01 2026-06-02",
        "Mumbai nh3 1 2026-05-01 2026-05-01",
        "Mumbai pm25 2 2026-05-01 2026-05-08",
    ]


def test_drilldown_sorts_by_value_descending(tables):
    drilldown_df = quality.outlier_drilldown(
        *tables, "mumbai", "pm25", [day(0), day(1), day(7)]
    )
    assert collect_rows(drilldown_df, "location_name", "value") == [
        ("Site 3", 57300),
        ("Site 4", to_decimal(15.004)),
        ("Site 4", to_decimal(3.01)),
        ("Site 3", -1),
    ]


def test_caps_are_inclusive(spark):
    readings = [
        (1, name, day(0), cap + to_decimal(excess))
        for name, cap in SANITY_CAPS.items()
        for excess in (0, 0.001)
    ]
    assert (
        dict(
            collect_rows(
                daily.apply_sanity_caps(measurements(spark, readings)),
                "parameter",
                "value",
            )
        )
        == SANITY_CAPS
    )


def test_aqi_category_upper_bounds_are_inclusive(spark):
    rows = [
        ("pm25", bound + to_decimal(excess))
        for bound in (30, 60, 90, 120, 180)
        for excess in (0, 0.01)
    ]
    means_df = make_dataframe(spark, "parameter string, avg_value decimal(10,2)", rows)
    scored_df = daily.city_daily_aqi(means_df, pollutant_thresholds(spark)).orderBy(
        "avg_value"
    )
    categories = [category for (category,) in collect_rows(scored_df, "aqi_category")]
    assert categories[0::2] == ["Good", "Satisfactory", "Moderate", "Poor", "Very Poor"]
    assert categories[1::2] == [
        "Satisfactory",
        "Moderate",
        "Poor",
        "Very Poor",
        "Severe",
    ]


def test_large_group_mean_just_below_tie_avoids_double_rounding(spark):
    readings_df = spark.range(100_000).select(
        lit(1).alias("location_id"),
        lit("pm25").alias("parameter"),
        lit(day(0)).alias("date"),
        when(col("id") == 0, "15.004")
        .otherwise("15.005")
        .cast("decimal(10,3)")
        .alias("value"),
    )
    assert collect_rows(
        daily.city_daily_avg(readings_df, locations(spark, {1: "Pune"})), "avg_value"
    ) == [(15,)]


def test_unknown_weekdays_sort_first(spark):
    names_df = make_dataframe(
        spark, "name string", [("Sunday",), ("Someday",), (None,)]
    )
    assert collect_rows(
        names_df.select(weekday_number(col("name")).alias("place"))
    ) == [(7,), (0,), (0,)]
