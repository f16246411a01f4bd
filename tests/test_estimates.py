"""Check that sketches and samples stay within their documented error bounds."""

import bisect
import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from airlens.operators import sketches
from airlens.operators.quality import review_sample
from airlens.plans import quality
from airlens.plans.common_sql import (
    WITHIN_CAP_CTE,
    MONTH_EXPR,
    READINGS_WITH_LOCATION_CTE,
)
from airlens.sources.snapshot import Snapshot
from tests.comparison import connect_duckdb
from tests.rows import collect_multiset, day, collect_rows


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowd(spark):
    """Build readings whose station cardinality far exceeds sketch capacity. Stations -2 and -1 have 2% and just under 1% of rows."""
    row_id = col("id")
    return spark.range(300_000).select(
        when(row_id % 50 == 0, -2)
        .when(row_id % 101 == 1, -1)
        .otherwise(row_id % 99_991)
        .alias("location_id"),
        lit("pm25").alias("parameter"),
        date_add(lit(day(0)), (row_id % 61).cast("int")).alias("date"),
        lit(1).alias("value"),
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    groups_sql = f"WITH {WITHIN_CAP_CTE} SELECT (city, parameter), list(value ORDER BY value) FROM kept GROUP BY city, parameter"
    sorted_values = dict(connect_duckdb(data_dir).sql(groups_sql).fetchall())
    for city, parameter, reading_count, *estimates in collect_rows(
        quality.approx_reading_percentiles(spark, data_dir)
    ):
        values = sorted_values.pop((city, parameter))
        assert reading_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.98), estimates, strict=True):
            ranks = range(
                bisect.bisect_left(values, estimate) + 1,
                bisect.bisect_right(values, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * reading_count) <= 0.005 * reading_count + 1
                for rank in ranks
            )
    assert not sorted_values


def test_coverage_estimates(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        "SELECT parameter, coalesce(month, 'all'), count(*), count(DISTINCT location_id), "
        f"count(DISTINCT (location_id, date)) FROM (SELECT *, {MONTH_EXPR} AS month FROM measurements) "
        "WHERE value IS NOT NULL GROUP BY parameter, ROLLUP (month)"
    )
    expected = [
        (*row[:3], *(pytest.approx(n, rel=0.05, abs=2) for n in row[3:]))
        for row in sorted(exact_counts.fetchall())
    ]
    assert (
        sorted(collect_rows(quality.approx_network_coverage(spark, data_dir)))
        == expected
    )


def test_coverage_sketches_have_bounded_size_and_merge_without_double_counting(crowd):
    sketches_df = sketches.coverage_sketches(crowd)
    assert (
        max(len(sketch) for (sketch,) in collect_rows(sketches_df, "station_days"))
        < 20_000
    )
    overall = (
        sketches.approx_network_coverage(sketches_df.unionByName(sketches_df))
        .filter("month = 'all'")
        .first()
    )
    assert overall.approx_stations == pytest.approx(
        crowd.select("location_id").distinct().count(), rel=0.05
    )


def assert_heavy_hitters(actual: list[tuple], exact_counts: dict[tuple, int]) -> None:
    reported = {(parameter, station): stats for parameter, station, *stats in actual}
    totals = defaultdict(int)
    for (parameter, _), count in exact_counts.items():
        totals[parameter] += count
    assert reported.keys() <= exact_counts.keys()
    for key, count in exact_counts.items():
        total = totals[key[0]]
        if key in reported:
            assert count >= 0.01 * total and reported[key] == [
                total,
                pytest.approx(count, abs=0.01 * total),
            ]
        else:
            assert count < 0.02 * total


def test_heavy_hitter_stations(spark, data_dir):
    exact_counts = collect_multiset(
        Snapshot(spark, data_dir).measurements, "parameter", "location_id"
    )
    assert_heavy_hitters(
        collect_rows(quality.approx_heavy_stations(spark, data_dir)), exact_counts
    )


def test_heavy_hitter_stations_with_high_cardinality(crowd):
    assert_heavy_hitters(
        collect_rows(sketches.approx_heavy_stations(crowd)),
        collect_multiset(crowd, "parameter", "location_id"),
    )


def test_stratified_sample_is_complete_uniform_and_independent_of_row_order(
    spark, data_dir
):
    strata_sql = f"WITH {READINGS_WITH_LOCATION_CTE} SELECT (city, parameter), list((id, location_id, date, value)) FROM placed GROUP BY 1"
    sample = quality.review_sample(spark, data_dir)
    rows_by_stratum = defaultdict(list)
    for city, parameter, *row in sorted(collect_rows(sample)):
        rows_by_stratum[city, parameter].append(row)

    below_median = expected_below_median = 0
    for key, readings in connect_duckdb(data_dir).sql(strata_sql).fetchall():
        sample_size, sampled = min(20, len(readings)), {
            tuple(row[2:]) for row in rows_by_stratum[key]
        }
        assert [row[:2] for row in rows_by_stratum[key]] == [
            [i + 1, len(readings)] for i in range(sample_size)
        ]
        assert len(sampled) == sample_size and sampled <= set(readings)
        median_id = statistics.median(reading[0] for reading in readings)
        below_median += sum(reading[0] < median_id for reading in sampled)
        expected_below_median += sample_size * (len(readings) // 2) / len(readings)
    assert abs(below_median - expected_below_median) <= 2.5 * math.sqrt(sample.count())

    snapshot = Snapshot(spark, data_dir)
    assert collect_multiset(
        review_sample(snapshot.measurements.repartition(5, "date"), snapshot.locations)
    ) == collect_multiset(sample)
