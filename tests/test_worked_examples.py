"""Small test cases with hand-computed expected results, independent of the queries' SQL."""

import math
from datetime import date
from decimal import Decimal

import pytest

from airlens import schemas
from airlens.operators import (
    causes,
    daily,
    drilldown,
    pull,
    quality,
    replies,
    reports,
    staged,
    station_health,
    stations,
    trends,
    units,
)
from airlens.sources.warehouse import pollutant_thresholds
from airlens.standards import PullScope
from tests.rows import (
    UNIT,
    day,
    make_day_response,
    to_decimal,
    make_dataframe,
    make_timestamp,
    make_staged_line,
    locations,
    measurements,
    make_staged_df,
)

DECEMBER = date(2025, 12, 31)
JANUARY = date(2026, 1, 1)
MARCH = date(2026, 3, 1)


def collect_sorted_rows(df, *columns):
    """Collect rows in ascending order, converting decimals to floats."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(float(cell) if isinstance(cell, Decimal) else cell for cell in row)
        for row in sorted(
            selected_df.collect(),
            key=lambda row: [(cell is not None, cell) for cell in row],
        )
    ]


@pytest.fixture(scope="module")
def limits(spark):
    return pollutant_thresholds(
        spark, {"pm25": (10, 20), "no2": (20, 40), "o3": (None, None), "co": (0, 0)}
    )


@pytest.fixture(scope="module")
def places(spark):
    return locations(spark, {1: "A", 2: "A", 3: "A", 4: "A", 9: "B"})


def make_daily_means(spark, *rows):
    """Build a DataFrame of daily means from (city, pollutant, date, value) tuples."""
    schema = "city string, parameter string, date date, avg_value decimal(10,2)"
    return make_dataframe(
        spark, schema, [(*key, to_decimal(value)) for *key, value in rows]
    )


def make_daily_series(station_or_city, parameter, *values):
    """Build one row per value on consecutive days from Friday, 1 May. A None value skips that day."""
    return [
        (station_or_city, parameter, day(offset), value)
        for offset, value in enumerate(values)
        if value is not None
    ]


def catalog(spark, *entries):
    """Build a station catalog DataFrame from (id, name, locality, pollutants) tuples."""
    rows = [
        (
            index,
            *entry,
            None,
            pollutants and [{"parameter": {"name": name}} for name in pollutants],
        )
        for index, (*entry, pollutants) in enumerate(entries)
    ]
    return make_dataframe(spark, schemas.STATION_CATALOG, rows)


def make_readings_with_units(spark, *readings):
    """Build a measurements DataFrame for station 1 from (pollutant, value, unit) tuples."""
    rows = [
        (index, 1, pollutant, day(0), to_decimal(value), unit)
        for index, (pollutant, value, unit) in enumerate(readings)
    ]
    return make_dataframe(spark, schemas.MEASUREMENTS, rows)


def test_catalog_changes_compare_pollutant_sets_and_distinguish_null_from_empty_string(
    spark,
):
    old_entries = [
        (1, "a", None, ["o3", "co"]),
        (1, "later", None, []),
        (2, "b", None, None),
        (3, "c", None, None),
    ]
    new_entries = [
        (1, "a", None, ["co", "o3", "co", None]),
        (2, "b", "", None),
        (3, "c", None, []),
        (5, "e", None, []),
    ]
    changes_df = stations.catalog_changes(
        catalog(spark, *old_entries, (4, "d", None, [])), catalog(spark, *new_entries)
    )
    assert collect_sorted_rows(changes_df) == [
        (2, "changed", "b", "b"),
        (4, "removed", "d", None),
        (5, "added", None, "e"),
    ]


def test_ranks_cities_by_station_count_and_breaks_ties_by_name(spark):
    entries = [
        (1, "x", "C", ["o3", "CO"]),
        (1, "x", "D", []),
        (2, "x, C - y", "", ["o3"]),
        (3, "B", None, None),
    ]
    summary_df = stations.city_station_summary(
        catalog(spark, *entries, (4, None, "A", [None]))
    )
    assert collect_sorted_rows(summary_df) == [
        ("A", 1, ""),
        ("B", 1, ""),
        ("C", 2, "CO,o3"),
    ]
    assert [
        row.city for row in stations.top_cities_by_stations(summary_df, 2).collect()
    ] == ["C", "A"]


def test_revisions_count_reverted_values_and_ignore_duplicates(spark):
    duplicate_response = make_day_response(1, 7, 7200, {day(0): None, day(1): 3.0})
    responses = [
        make_day_response(3, 7, 0, {day(0): 1.0, day(1): 3.0}),
        duplicate_response,
        duplicate_response,
        make_day_response(2, 7, 7200, {day(0): 1.0}),
    ]
    assert collect_sorted_rows(
        replies.reading_revisions(
            make_dataframe(spark, schemas.DAY_RESPONSES, responses)
        )
    ) == [(7, day(0), 3, 2, 1, 1)]


def test_backfill_plan_lists_date_ranges_without_successful_response(spark):
    listings = [
        (1, 5, make_timestamp(0), 200, sensor, (pollutant, UNIT))
        for sensor, pollutant in [(1, "o3"), (2, "co"), (3, "CO")]
    ]
    requests = [
        (1, 2, 4, 200),
        (1, 3, 5, 200),
        (1, 6, 6, 429),
        (1, 9, 7, 200),
        (1, 9, 20, 200),
    ]
    responses = [
        (
            response_id,
            sensor,
            make_timestamp(0),
            day(start),
            day(end),
            status,
            {"results": []},
        )
        for response_id, (sensor, start, end, status) in enumerate(requests)
    ]
    tables = make_dataframe(spark, schemas.SENSOR_LISTINGS, listings), make_dataframe(
        spark, schemas.DAY_RESPONSES, responses
    )
    assert collect_sorted_rows(
        pull.sensor_backfill_plan(*tables, PullScope(day(10), 10))
    ) == [
        (1, day(0), day(1), 2, 5),
        (1, day(6), day(8), 3, 5),
        (2, day(0), day(10), 11, 5),
    ]


def test_staged_profile_includes_invalid_lines_and_excludes_blank_values(spark):
    staged_df = make_staged_df(
        spark,
        make_staged_line(1),
        make_staged_line(2, None),
        make_staged_line(3, city="pune"),
        make_staged_line(4, city="", parameter=None),
    )
    assert collect_sorted_rows(staged.staged_profile(staged_df)) == [
        ("city", "Pune", 2),
        ("city", "pune", 1),
        ("parameter", "pm25", 3),
        ("shape", "columns", 7),
        ("shape", "rows", 4),
    ]


def test_reconciliation_requires_matching_duplicate_counts(spark):
    staged_values = [(0, 1.0004), (0, None), (1, 2.0), (1, 2.0), (2, 3.0)]
    staged_df = make_staged_df(
        spark,
        *(
            make_staged_line(n, date=str(day(offset)), value=value)
            for n, (offset, value) in enumerate(staged_values)
        ),
    )
    stored_df = measurements(
        spark,
        [
            *make_daily_series(1, "pm25", 1, 2, None, 4, 5),
            (1, "pm25", day(0), None),
            *make_daily_series(1, "o3", 1),
        ],
    )
    assert collect_sorted_rows(
        staged.reconcile_staged_stored(staged.get_valid_lines(staged_df), stored_df)
    ) == [(1, "pm25", 1, 2, 1, 1)]


def test_current_status_ranks_ties_equally_and_leaves_stale_cities_unranked(
    spark, limits
):
    rows = [("A", 7, 99), ("A", 8, 30), ("B", 1, 30), ("C", 8, 10), ("D", 0, 61)]
    aqi_df = daily.city_daily_aqi(
        make_daily_means(
            spark, *((city, "pm25", day(n), value) for city, n, value in rows)
        ),
        limits,
    )
    assert collect_sorted_rows(
        reports.current_city_status(aqi_df),
        "city",
        "days_old",
        "aqi_category",
        "danger_rank",
    ) == [
        ("A", 0, "Moderate", 1),
        ("B", 7, "Moderate", 1),
        ("C", 0, "Good", 3),
        ("D", 8, "Severe", None),
    ]


def test_compliance_allows_nonconsecutive_breaches_on_two_percent_of_days(
    spark, limits
):
    breach_offsets = {"A": (0, 2), "B": (0, 1), "C": (0, 2, 4)}
    rows = [
        (city, "pm25", day(n), 25 if n in offsets else 20)
        for city, offsets in breach_offsets.items()
        for n in range(100)
    ]
    aqi_df = daily.city_daily_aqi(
        make_daily_means(spark, *rows, *make_daily_series("A", "o3", 5)), limits
    )
    assert collect_sorted_rows(reports.national_standard_compliance(aqi_df)) == [
        ("A", "pm25", 100, 2, 2, 0, 1.25, True),
        ("B", "pm25", 100, 2, 2, 1, 1.25, False),
        ("C", "pm25", 100, 3, 3, 0, 1.25, False),
    ]


def test_distribution_lists_all_categories_and_treats_null_limit_as_severe(
    spark, limits
):
    aqi_df = daily.city_daily_aqi(
        make_daily_means(
            spark,
            *make_daily_series("A", "pm25", 10, 10, 10.01),
            *make_daily_series("A", "o3", 1),
        ),
        limits,
    )
    distribution = collect_sorted_rows(
        reports.category_distribution(aqi_df),
        "parameter",
        "aqi_category",
        "days",
        "pct_days",
    )
    assert len(distribution) == 12
    assert [row for row in distribution if row[2]] == [
        ("o3", "Severe", 1, 100),
        ("pm25", "Good", 2, 66.7),
        ("pm25", "Satisfactory", 1, 33.3),
    ]


def test_dominant_pollutant_uses_exact_ratio_and_breaks_ties_by_name(spark, limits):
    daily_df = make_daily_means(
        spark,
        *make_daily_series("A", "pm25", 20, 20.01),
        *make_daily_series("A", "no2", 40, 40.01),
        *make_daily_series("A", "co", 9),
    )
    assert collect_sorted_rows(reports.dominant_pollutant(daily_df, limits)) == [
        ("A", day(0), 2, "no2", 1, "Satisfactory"),
        ("A", day(1), 2, "pm25", 1, "Moderate"),
    ]


def test_drilldown_aggregates_individual_readings_at_every_level(spark, places):
    readings = [
        *make_daily_series(1, "o3", 1, 2),
        (1, "o3", day(31), 3),
        *make_daily_series(9, "o3", 10, 501),
    ]
    assert collect_sorted_rows(
        drilldown.drilldown_totals(measurements(spark, readings), places).drop(
            "parameter"
        )
    ) == [
        (1, None, None, None, 4, 2, 4, 10),
        (2, "A", None, None, 3, 1, 2, 3),
        (2, "B", None, None, 1, 1, 10, 10),
        (3, "A", 1, None, 3, 1, 2, 3),
        (3, "B", 9, None, 1, 1, 10, 10),
        (4, "A", 1, "2026-05", 2, 1, 1.5, 2),
        (4, "A", 1, "2026-06", 1, 1, 3, 3),
        (4, "B", 9, "2026-05", 1, 1, 10, 10),
    ]


def test_worst_stations_require_thirty_days_and_break_ties_by_id(spark, places):
    values_by_station = {1: [99] * 29, 2: [5] * 30, 3: [6, 4] * 15, 4: [7] * 31}
    readings_df = measurements(
        spark,
        [
            row
            for station, values in values_by_station.items()
            for row in make_daily_series(station, "o3", *values)
        ],
    )
    worst_df = drilldown.worst_stations(readings_df, places, k=2)
    assert collect_sorted_rows(
        worst_df, "place", "location_id", "mean_value", "days"
    ) == [(1, 4, 7, 31), (2, 2, 5, 30)]


def test_stations_have_equal_weight_regardless_of_sensor_count(spark, places):
    readings_df = measurements(
        spark, [*make_daily_series(1, "o3", 10) * 3, *make_daily_series(2, "o3", 50)]
    )
    assert collect_sorted_rows(
        drilldown.station_weighted_daily_avg(readings_df, places)
    ) == [("A", "o3", day(0), 4, 2, 20, 30)]


def test_unit_conversion_handles_spelling_variants_and_counts_unconvertible_readings(
    spark, places
):
    gas_readings = [
        ("no2", 100, "ppb"),
        ("no2", 100, "PPB"),
        ("no2", 10, "µg/m³ "),
        ("no2", 14, "ug/m^3"),
        ("no2", 1, "ppm"),
    ]
    readings_df = make_readings_with_units(
        spark, *gas_readings, ("no2", 5, "%"), ("pm25", 5, "ppb"), ("co", 1.5, "mg/m3")
    )
    assert collect_sorted_rows(
        units.unit_converted_daily_avg(readings_df, places).drop("city", "date")
    ) == [
        ("co", 1500, 1, 1, 0),
        ("no2", 100, 4, 2, 1),
        ("pm25", None, 0, 0, 1),
    ]


def test_unit_mismatch_report_classifies_units_into_four_categories(
    spark, places, limits
):
    readings_df = make_readings_with_units(
        spark,
        *(
            ("no2", 1, unit)
            for unit in (None, "", UNIT, "ug/m3", "μg/m³", "ug/m³", "ppb")
        ),
    )
    assert collect_sorted_rows(
        quality.unit_mismatch_report(readings_df, places, limits)
    ) == [("A", "no2", 2, 1, 3, 1)]


def test_rolling_averages_use_calendar_day_windows(spark):
    daily_df = make_daily_means(
        spark,
        *(
            ("A", "o3", day(offset), value)
            for offset, value in [(0, 1), (6, 2), (7, 4), (30, 9)]
        ),
    )
    assert collect_sorted_rows(
        trends.rolling_city_average(daily_df).drop("city", "parameter", "date")
    ) == [
        (1, 1, 1, 1, 1),
        (2, 1.5, 2, 1.5, 2),
        (4, 3, 2, 2.33, 3),
        (9, 9, 1, 5, 3),
    ]


def test_month_over_month_spans_year_boundary_but_not_missing_months(spark):
    observations = [(DECEMBER, -4), (JANUARY, 2), (MARCH, 0), (date(2026, 4, 1), 3)]
    changes_df = trends.month_over_month(
        make_daily_means(
            spark, *(("A", "o3", *observation) for observation in observations)
        )
    )
    assert collect_sorted_rows(changes_df.drop("city", "parameter")) == [
        ("2025-12", -4, None, None, None),
        ("2026-01", 2, -4, 6, 150),
        ("2026-03", 0, None, None, None),
        ("2026-04", 3, 0, 3, None),
    ]


def test_best_and_worst_month_break_ties_by_earliest_month(spark, limits):
    rows = [
        ("A", "pm25", *observation)
        for observation in [(DECEMBER, 20), (JANUARY, 10), (MARCH, 20)]
    ]
    aqi_df = daily.city_daily_aqi(
        make_daily_means(spark, *rows, *make_daily_series("A", "pm25", 5, 15)), limits
    )
    assert collect_sorted_rows(trends.best_and_worst_month(aqi_df)) == [
        ("A", "pm25", "2026-01", 10, "2025-12", 20, 4, 1, 2)
    ]


def test_monthly_ranks_allow_ties_and_ignore_null_and_zero_limits(spark, limits):
    observations = [
        ("A", DECEMBER, 20),
        ("B", DECEMBER, 20),
        ("C", DECEMBER, 10),
        ("C", JANUARY, 30),
        ("A", MARCH, 5),
    ]
    rows = [
        (city, "pm25", reading_date, value)
        for city, reading_date, value in observations
    ]
    rows += [("A", "co", JANUARY, 9), ("B", "o3", MARCH, 9)]
    assert collect_sorted_rows(
        trends.monthly_city_ranks(
            daily.city_daily_aqi(make_daily_means(spark, *rows), limits)
        )
    ) == [
        ("A", "2025-12", 2, 1, None),
        ("A", "2026-03", 0.5, 1, None),
        ("B", "2025-12", 2, 1, None),
        ("C", "2025-12", 1, 3, None),
        ("C", "2026-01", 3, 1, 3),
    ]


def test_breach_episode_ends_at_limit_or_missing_day(spark, limits):
    daily_df = make_daily_means(
        spark,
        *make_daily_series("A", "pm25", 11, 30, 30, 10, 12, None, 13),
        *make_daily_series("A", "o3", 99),
    )
    assert collect_sorted_rows(
        trends.breach_episodes(daily.city_daily_aqi(daily_df, limits)).drop(
            "city", "parameter"
        )
    ) == [
        (day(0), day(2), 3, 30, day(1)),
        (day(4), day(4), 1, 12, day(4)),
        (day(6), day(6), 1, 13, day(6)),
    ]


def test_weekend_effect_requires_two_days_per_group_and_nonzero_variance(spark):
    values_by_city = {"A": (10, 1, 7, 18), "B": (2, 1, 1, 2), "C": (1, 2, 3)}
    daily_df = make_daily_means(
        spark,
        *(
            row
            for city, values in values_by_city.items()
            for row in make_daily_series(city, "no2", *values)
        ),
    )
    assert collect_sorted_rows(causes.weekend_effect(daily_df)) == [
        ("A", "no2", 2, 2, 14, 4, pytest.approx(10 / math.sqrt(32 / 2 + 18 / 2))),
        ("B", "no2", 2, 2, 2, 1, None),
    ]


def test_correlation_requires_ten_overlapping_days_and_nonzero_variance(spark):
    values_by_pollutant = {
        "co": [1] * 10,
        "no2": range(10),
        "o3": [*range(20, 0, -2), 99],
        "so2": range(9),
    }
    daily_df = make_daily_means(
        spark,
        *(
            row
            for pollutant, values in values_by_pollutant.items()
            for row in make_daily_series("A", pollutant, *values)
        ),
    )
    assert collect_sorted_rows(causes.pollutant_correlation(daily_df)) == [
        ("A", "co", "no2", 10, None),
        ("A", "co", "o3", 10, None),
        ("A", "no2", "o3", 10, pytest.approx(-1)),
    ]


def test_tracer_regression_distinguishes_exact_from_near_collinearity_at_any_magnitude(
    spark,
):
    large_values = [-100_003 * n for n in range(30)]
    tracers = {
        "Collinear": (range(30), range(5, 95, 3)),
        "Huge": (large_values, large_values),
        "Nearly": (
            large_values,
            [*large_values[:-1], large_values[-1] + Decimal("0.01")],
        ),
        "Plain": (range(30), [n % 4 for n in range(30)]),
        "Short": (range(29), [n % 4 for n in range(29)]),
    }
    rows = []
    for city, (no2, so2) in tracers.items():
        pm25 = [7 + 2 * no2_value + so2_value for no2_value, so2_value in zip(no2, so2)]
        rows += (
            make_daily_series(city, "no2", *no2)
            + make_daily_series(city, "so2", *so2)
            + make_daily_series(city, "pm25", *pm25)
        )
    assert collect_sorted_rows(
        causes.traffic_tracer_regression(make_daily_means(spark, *rows))
    ) == [
        ("Collinear", 30, None, None, None, None),
        ("Huge", 30, None, None, None, None),
        pytest.approx(("Nearly", 30, 7, 2, 1, 1)),
        pytest.approx(("Plain", 30, 7, 2, 1, 1)),
    ]


def test_coverage_gaps_include_leading_and_trailing_gaps(spark, places):
    boundary_readings = [(1, "o3", day(0), 1), (2, "o3", day(99), None)]
    readings_df = measurements(
        spark, [*boundary_readings, *make_daily_series(9, "o3", None, 1, 1, None, 1)]
    )
    assert collect_sorted_rows(
        quality.coverage_gaps(readings_df, places).drop("parameter")
    ) == [
        ("A", day(1), day(98), 98),
        ("B", day(0), day(0), 1),
        ("B", day(3), day(3), 1),
        ("B", day(5), day(99), 95),
    ]
    period_gaps_df = quality.coverage_gaps(
        readings_df, places, period=(day(-2), day(2))
    )
    assert collect_sorted_rows(period_gaps_df, "city", "missing_from", "days") == [
        ("A", day(-2), 2),
        ("A", day(1), 2),
        ("B", day(-2), 3),
    ]


def test_false_breach_requires_capped_mean_within_limit(spark, places, limits):
    readings_df = measurements(
        spark,
        [
            *make_daily_series(1, "pm25", 10, 11, None, 1000),
            *make_daily_series(2, "pm25", 1002, 1001, 2000),
        ],
    )
    assert collect_sorted_rows(
        quality.cap_impact(readings_df, places, limits).drop("city", "parameter")
    ) == [
        (day(0), 1, 506, 10, True),
        (day(1), 1, 506, 11, False),
        (day(2), 1, 2000, None, False),
    ]


def test_retraction_restates_affected_city_days(spark, places, limits):
    retracted_df = measurements(
        spark,
        [
            *make_daily_series(1, "pm25", 30, 30, 30, 2000),
            *make_daily_series(1, "dust", 1),
        ],
    )
    remaining_df = measurements(spark, make_daily_series(2, "pm25", 10, 12, None, 4, 4))
    assert collect_sorted_rows(
        quality.restated_days(retracted_df, remaining_df, places, limits).drop("city")
    ) == [
        ("dust", day(0), 1, None, None, False),
        ("pm25", day(0), 1, 20, 10, True),
        ("pm25", day(1), 1, 21, 12, False),
        ("pm25", day(2), 1, 30, None, True),
        ("pm25", day(3), 1, 4, 4, False),
    ]


def test_duplicate_load_requires_all_readings_of_a_day_to_be_duplicated(spark):
    readings = [
        *make_daily_series(1, "o3", 1, 1) * 3,
        *make_daily_series(1, "co", 2) * 2,
        *make_daily_series(1, "co", None, 2),
    ]
    assert collect_sorted_rows(
        quality.find_duplicate_loads(measurements(spark, readings))
    ) == [(1, day(0), 5, 2, 2)]


def test_outlier_exceeds_ten_times_positive_median_of_at_least_three_stations(
    spark, places
):
    values_by_station = {1: (1, 1, 0, 1), 2: (2, 2, 0), 3: (3, 20, 9, 999), 4: (26,)}
    readings_df = measurements(
        spark,
        [
            row
            for station, values in values_by_station.items()
            for row in make_daily_series(station, "o3", *values)
        ],
    )
    outliers_df = station_health.cross_station_outliers(readings_df, places)
    assert collect_sorted_rows(outliers_df) == [
        (4, "o3", day(0), "A", 26, 2.5, 4, 10.4)
    ]


def test_stuck_run_ignores_second_sensor_and_ends_at_gap(spark):
    readings_df = measurements(
        spark,
        [
            *make_daily_series(1, "o3", *[0] * 5, None, *[0] * 4),
            *make_daily_series(1, "o3", 1, 2, 0),
        ],
    )
    assert collect_sorted_rows(station_health.stuck_sensor_runs(readings_df)) == [
        (1, "o3", 0, day(0), day(4), 5)
    ]


def test_completeness_counts_outages_between_non_null_readings(spark):
    readings_df = measurements(
        spark,
        [
            *make_daily_series(1, "o3", 1, None, 999, None, None, 1, 1),
            (1, "o3", day(9), None),
        ],
    )
    assert collect_sorted_rows(station_health.station_completeness(readings_df)) == [
        (1, "o3", day(0), day(6), 4, 2, 2, 57.1)
    ]


def test_agreement_compares_with_other_stations_and_requires_ten_overlapping_days(
    spark, places
):
    readings = [
        *make_daily_series(1, "o3", *range(11)),
        *make_daily_series(2, "o3", *range(20, 0, -2)),
        *make_daily_series(9, "o3", *range(10)),
    ]
    assert collect_sorted_rows(
        station_health.station_city_agreement(measurements(spark, readings), places)
    ) == [
        pytest.approx((1, "o3", "A", 10, 4.5, 11, -1)),
        pytest.approx((2, "o3", "A", 10, 11, 4.5, -1)),
    ]


def test_particle_ratio_check_flags_only_pm25_above_pm10(spark, places):
    readings_df = measurements(
        spark,
        [
            *make_daily_series(1, "pm25", 5, 6, 4, 9),
            *make_daily_series(1, "pm10", 5, 5, 5),
            *make_daily_series(2, "pm25", 1),
        ],
    )
    assert collect_sorted_rows(
        station_health.particle_ratio_check(readings_df, places)
    ) == [(1, "A", 3, 1, 33.3, day(1))]
