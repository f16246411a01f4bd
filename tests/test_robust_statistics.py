"""Tests for row numbering, medians, outlier clipping and trends against brute-force reference implementations."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airlens.functions import kernels
from airlens.operators import clipping, ordering, station_health
from airlens.plans import quality, quality_sql, trends
from airlens.plans.common_sql import DAILY_CTE, WITHIN_CAP_CTE
from airlens.sources.snapshot import Snapshot
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.rows import make_dataframe, collect_rows

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


def test_rows_are_numbered_across_blocks_sections_and_signs(spark):
    rng = random.Random(0)
    keys = {-(2**63), 2**63 - 1} | {
        boundary + rng.randrange(-99, 99)
        for boundary in (0, 2**16, 2**40, -(2**40)) * 50
    }
    numbered_df = ordering.number_rows(
        make_dataframe(spark, "key bigint", [(key,) for key in keys]), "key", "number"
    )
    assert sorted(collect_rows(numbered_df)) == list(
        zip(sorted(keys), itertools.count(1))
    )


def test_weighted_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(0)
    rows = [
        (
            group,
            rng.randrange(-3, 4) * rng.choice([1, 2**18, 2**34]) + rng.randrange(-2, 2),
            rng.randrange(1, 4),
        )
        for group in range(400)
        for _ in range(rng.randrange(1, 8))
    ]
    groups = defaultdict(list)
    for group, value, weight in rows:
        groups[group] += [Fraction(value)] * weight
    weighted_df = make_dataframe(spark, "key int, value bigint, weight bigint", rows)
    medians_df = ordering.doubled_median(
        weighted_df, ["key"], "value", col("weight"), "doubled"
    )
    assert dict(collect_rows(medians_df)) == {
        group: 2 * statistics.median(values) for group, values in groups.items()
    }


@pytest.mark.parametrize("stations_per_task", [0, 3])
def test_outliers_match_sql_when_city_days_exceed_task_limit(
    spark, awkward_dir, stations_per_task
):
    snapshot = Snapshot(spark, awkward_dir)
    outliers_df = station_health.cross_station_outliers(
        snapshot.measurements, snapshot.locations, stations_per_task=stations_per_task
    )
    assert not outliers_df.isEmpty()
    assert_matches_sql(outliers_df, quality_sql.CROSS_STATION_OUTLIERS, awkward_dir)


def clip(values: list) -> tuple[list, int]:
    for passes in itertools.count():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        inliers = [value for value in values if abs(value - median) <= 5 * mad]
        if len(values) < 3 or mad == 0 or inliers == values:
            return values, passes
        values = inliers


@fast_settings
@given(
    st.lists(
        st.lists(st.integers(-9, 9).map(lambda n: n**5), min_size=1, max_size=25).map(
            sorted
        ),
        min_size=1,
    )
)
def test_clipping_kernel_matches_brute_force(groups):
    result = kernels.remove_outliers_by_group(
        np.concatenate(groups), np.array([len(group) for group in groups]), 5
    )
    assert list(zip(*result)) == [
        (len(inliers), sum(inliers), passes) for inliers, passes in map(clip, groups)
    ]


def clipped_by_brute_force(data_dir: str) -> list[tuple]:
    groups = connect_duckdb(data_dir).sql(
        f"WITH {WITHIN_CAP_CTE} SELECT city, parameter, date, list(value) FROM kept GROUP BY ALL"
    )
    rows = []
    for *key, values in groups.fetchall():
        inliers, passes = clip(values)
        mean = (sum(inliers) / len(inliers)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        rows.append((*key, len(values), len(values) - len(inliers), passes, mean))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_clipped_means_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert sorted(
        collect_rows(quality.clipped_daily_avg(spark, data_dir))
    ) == clipped_by_brute_force(data_dir)


def test_clipped_means_match_brute_force_when_city_days_exceed_task_limit(
    spark, awkward_dir
):
    snapshot = Snapshot(spark, awkward_dir)
    expected = clipped_by_brute_force(awkward_dir)
    assert max(passes for *_, passes, _ in expected) >= 2
    result_df = clipping.clipped_daily_avg(
        snapshot.measurements, snapshot.locations, readings_per_task=1
    )
    assert sorted(collect_rows(result_df)) == expected


def slope_and_score(points: list[tuple]) -> tuple[float, int]:
    slopes = [
        float(y2 - y1) / (x2 - x1)
        for (x1, y1), (x2, y2) in itertools.combinations(sorted(points), 2)
    ]
    return statistics.median(slopes), sum((slope > 0) - (slope < 0) for slope in slopes)


@fast_settings
@given(
    st.dictionaries(
        st.integers(0, 40_000),
        st.integers(-3, 3) | st.integers(-(10**9), 10**9),
        min_size=2,
    )
)
def test_theil_sen_selection_and_counting_match_brute_force(series):
    days, levels = np.array(sorted(series.items())).T
    expected = pytest.approx(slope_and_score(list(series.items())), rel=1e-9, abs=1e-9)
    assert kernels.theil_sen_slope(days, levels) == expected
    assert kernels.theil_sen_slope(days, levels, listed_slopes=0) == expected


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_robust_trend_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    series = connect_duckdb(data_dir).sql(
        f"WITH {DAILY_CTE} SELECT city, parameter, list((date - DATE '2026-01-01', avg_value)) FROM daily "
        "GROUP BY ALL HAVING count(*) >= 10"
    )
    expected = []
    for city, parameter, points in sorted(series.fetchall()):
        n, (slope, score) = len(points), slope_and_score(points)
        is_significant = abs(score) - 1 > 1.96 * math.sqrt(
            n * (n - 1) * (2 * n + 5) / 18
        )
        trend_label = (
            ("worsening" if score > 0 else "improving")
            if is_significant
            else "no_trend"
        )
        expected.append(
            (city, parameter, n, pytest.approx(slope, rel=1e-9), score, trend_label)
        )
    assert sorted(collect_rows(trends.robust_trend(spark, data_dir))) == expected
