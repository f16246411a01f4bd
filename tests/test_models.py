"""Tests for model row coverage, accuracy on held-out data and absence of data leakage."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, rand, when

from airlens import schemas
from airlens.jobs.reporting import read_metrics
from airlens.models import (
    apportionment,
    clusters,
    faults,
    imputation,
    next_day,
    offsets,
)
from airlens.plans import models
from airlens.plans.common_sql import DAILY_CTE, WITHIN_CAP_CTE, SCORED_CTE
from airlens.plans.reports import city_daily_avg
from airlens.sources.snapshot import Snapshot
from airlens.sources.versioned import read_report
from airlens.sources.warehouse import pollutant_thresholds
from airlens.standards import CORE_PARAMETERS
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.rows import (
    day,
    to_decimal,
    make_dataframe,
    collect_rows,
    locations,
    measurements,
)

DAILY_MEANS = "city string, parameter string, date date, avg_value decimal(10,2)"
NEXT_DAYS = """FROM {0} a JOIN {0} b ON a.city = b.city AND a.parameter = b.parameter AND a.date = b.date + 1
WHERE a.date >= '2026-07-01'"""
STATION_DAYS = f"""{WITHIN_CAP_CTE},
station_days AS (SELECT location_id, parameter, date, avg(value) AS actual FROM kept GROUP BY ALL),
known AS (SELECT * FROM station_days WHERE day(date) <> 15)"""


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def symmetric_mean_error(predicted: pd.Series, actual: pd.Series) -> float:
    predicted = predicted.astype(float)
    actual = actual.astype(float)
    return (
        ((predicted - actual).abs() / (predicted.abs() + actual.abs())).fillna(0).mean()
    )


def assert_metrics_close(left, right, keys: list[str], metric_col: str) -> None:
    left, right = (
        {row[:-1]: row[-1] for row in collect_rows(df, *keys, metric_col)}
        for df in (left, right)
    )
    assert left and left == pytest.approx(right, rel=1e-6, abs=1e-9)


def test_forecast_beats_persistence_baseline(spark, medium_dir):
    result_df = models.forecast_next_day(spark, medium_dir)
    columns = (
        "a.city, a.parameter, a.date, a.avg_value AS actual, b.avg_value AS previous"
    )
    sql = f"WITH {DAILY_CTE} SELECT {columns} {NEXT_DAYS.format('daily')}"
    assert_matches_sql(result_df.drop("forecast"), sql, medium_dir)
    pdf = result_df.toPandas()
    assert np.isfinite(pdf.forecast).all()
    assert symmetric_mean_error(
        pdf.forecast, pdf.actual
    ) <= 0.95 * symmetric_mean_error(pdf.previous, pdf.actual)


def test_breach_probability_beats_persistence_baseline(spark, medium_dir):
    result_df = models.predict_next_day_breach(spark, medium_dir)
    columns = "a.city, a.parameter, a.date, a.breaches_who_limit AS breached, b.breaches_who_limit AS breached_before"
    sql = f"WITH {SCORED_CTE} SELECT {columns} {NEXT_DAYS.format('scored')}"
    assert_matches_sql(result_df.drop("probability"), sql, medium_dir)
    pdf = result_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    predictions = pdf.probability, pdf.breached_before
    brier_score, baseline_brier_score = (
        ((predicted - pdf.breached) ** 2).mean() for predicted in predictions
    )
    assert brier_score <= 0.8 * baseline_brier_score


@pytest.mark.parametrize("figure", ["forecast", "probability"])
def test_next_day_models_have_no_target_leakage(spark, awkward_dir, work, figure):
    original_df = city_daily_avg(spark, awkward_dir)
    cutoff = day(20)
    perturbed_df = original_df.withColumn(
        "avg_value", when(col("date") < cutoff, col("avg_value")).otherwise(7)
    )

    def predict_cutoff_day(daily_df):
        if figure == "forecast":
            result_df = next_day.forecast_next_day(daily_df, cutoff, work)
        else:
            result_df = next_day.predict_next_day_breach(
                daily_df, Snapshot(spark, awkward_dir).thresholds, cutoff, work
            )
        assert all(math.isfinite(value) for (value,) in collect_rows(result_df, figure))
        return result_df.where(col("date") == cutoff)

    assert_metrics_close(
        predict_cutoff_day(original_df),
        predict_cutoff_day(perturbed_df),
        schemas.CITY_DAY_KEYS,
        figure,
    )
    assert work.latest_version().name == "version=2"


def test_models_fall_back_to_rules_without_training_data(spark, work):
    daily_df = make_dataframe(
        spark,
        DAILY_MEANS,
        [
            ("Pune", "pm25", day(0), to_decimal(20)),
            ("Pune", "pm25", day(1), to_decimal(9)),
        ],
    )
    assert collect_rows(
        next_day.forecast_next_day(daily_df, day(0), work), "forecast"
    ) == [(pytest.approx(20),)]
    probabilities_df = next_day.predict_next_day_breach(
        daily_df, pollutant_thresholds(spark), day(0), work
    )
    assert collect_rows(probabilities_df, "probability") == [(1,)]
    readings_df = measurements(spark, [(1, "o3", day(0), 20), (1, "o3", day(1), 900)])
    empty_reviews_df = make_dataframe(spark, schemas.FAULT_REVIEWS, [])
    scores_df = faults.classify_sensor_faults(
        readings_df, locations(spark, {1: "Pune"}), empty_reviews_df, day(0), work
    )
    assert sorted(collect_rows(scores_df)) == [(1, None, 0), (2, None, 1)]


def test_fault_scores_have_high_roc_auc_on_held_out_data(spark, medium_dir):
    result_df = models.classify_sensor_faults(spark, medium_dir)
    labels_sql = """SELECT id, if(count(DISTINCT is_fault) = 1, max(is_fault), NULL) AS label
        FROM measurements LEFT JOIN fault_reviews ON id = measurement_id
        WHERE date >= '2026-06-01' AND value IS NOT NULL GROUP BY id"""
    assert_matches_sql(result_df.drop("fault_score"), labels_sql, medium_dir)
    assert result_df.toPandas().fault_score.between(0, 1).all()
    positive_scores, negative_scores = (
        np.ravel(collect_rows(result_df.where(condition), "fault_score"))
        for condition in ("label", "NOT label")
    )
    pairwise_auc = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    assert pairwise_auc >= 0.9
    assert faults.compute_roc_auc(result_df) == pytest.approx(pairwise_auc, abs=0.002)


def test_fault_scores_ignore_held_out_labels(spark, awkward_dir, work):
    snapshot = Snapshot(spark, awkward_dir)
    cutoff = day(15)
    train_ids_df = snapshot.measurements.where(col("date") < cutoff).select(
        col("id").alias("measurement_id")
    )
    with_all_labels_df, with_train_labels_df = (
        faults.classify_sensor_faults(
            snapshot.measurements, snapshot.locations, reviews_df, cutoff, work
        )
        for reviews_df in (
            snapshot.fault_reviews,
            snapshot.fault_reviews.join(train_ids_df, "measurement_id"),
        )
    )
    assert_metrics_close(
        with_all_labels_df, with_train_labels_df, ["id"], "fault_score"
    )


def test_imputation_fills_all_gaps_without_leaking_held_out_days(spark, data_dir, work):
    result_df = models.impute_missing_days(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    gaps_sql = f"""WITH {STATION_DAYS},
        inner_dates AS (
            SELECT location_id, parameter, CAST(unnest(range(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
            FROM known GROUP BY location_id, parameter)
        SELECT * FROM inner_dates ANTI JOIN known USING (location_id, parameter, date)
        LEFT JOIN station_days USING (location_id, parameter, date)"""
    assert_matches_sql(result_df.drop("estimate"), gaps_sql, data_dir)
    assert np.isfinite(result_df.toPandas().estimate).all()
    without_holdout_df = imputation.impute_missing_days(
        snapshot.measurements.where("day(date) <> 15"), snapshot.locations, work
    )
    assert_metrics_close(
        result_df, without_holdout_df, schemas.STATION_DAY_KEYS, "estimate"
    )


def test_imputation_beats_median_baseline(spark, medium_dir):
    medians_sql = f"WITH {STATION_DAYS} SELECT location_id, parameter, median(actual) AS usual FROM known GROUP BY ALL"
    pdf = models.impute_missing_days(spark, medium_dir).dropna().toPandas()
    pdf = pdf.merge(connect_duckdb(medium_dir).sql(medians_sql).df())
    assert symmetric_mean_error(
        pdf.estimate, pdf.actual
    ) <= 0.75 * symmetric_mean_error(pdf.usual, pdf.actual)


@pytest.mark.parametrize("stations_per_task", [offsets.STATIONS_PER_TASK, 3])
def test_offsets_match_full_least_squares_fit(spark, data_dir, stations_per_task):
    log_means_sql = f"WITH {WITHIN_CAP_CTE} SELECT city, parameter, location_id, date, ln(avg(value)) AS y FROM kept WHERE value > 0"
    expected = []
    for (city, parameter), pdf in (
        connect_duckdb(data_dir)
        .sql(f"{log_means_sql} GROUP BY ALL")
        .df()
        .groupby(schemas.CITY_SERIES_KEYS)
    ):
        station_dummies = pd.get_dummies(pdf.location_id, dtype=float)
        design = np.hstack([station_dummies, pd.get_dummies(pdf.date, dtype=float)])
        penalty = np.diag(
            10.0 * (np.arange(design.shape[1]) < station_dummies.shape[1])
        )
        coefficients = np.linalg.solve(design.T @ design + penalty, design.T @ pdf.y)
        for (location_id, day_count), offset in zip(
            station_dummies.sum().items(), coefficients
        ):
            expected.append(
                (
                    location_id,
                    parameter,
                    city,
                    day_count,
                    pytest.approx(math.exp(offset)),
                )
            )
    snapshot = Snapshot(spark, data_dir)
    result_df = offsets.station_offsets(
        snapshot.measurements, snapshot.locations, stations_per_task=stations_per_task
    )
    assert sorted(collect_rows(result_df)) == sorted(expected)


def test_clustering_cost_is_near_brute_force_optimum(spark, small_dir, work):
    daily_df = city_daily_avg(spark, small_dir)
    means = (
        daily_df.toPandas()
        .astype({"avg_value": float})
        .pivot_table("avg_value", "city", "parameter")
    )
    profiles = np.log(means[means > 0].dropna())
    points = profiles.to_numpy()

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        same_cluster = np.equal.outer(labels, labels)
        return np.linalg.norm(
            points - same_cluster @ points / same_cluster.sum(axis=1, keepdims=True),
            axis=1,
        )

    result_pdf = (
        clusters.cluster_city_profiles(daily_df, work)
        .toPandas()
        .set_index("city")
        .sort_index()
    )
    assert list(result_pdf.index) == list(profiles.index) and set(
        result_pdf.cluster
    ) == {0, 1, 2, 3}
    assert result_pdf.distance.to_numpy() == pytest.approx(
        compute_centroid_distances(result_pdf.cluster.to_numpy()), abs=1e-9
    )
    assignments = itertools.product(*(range(min(4, i + 1)) for i in range(len(points))))
    assert (result_pdf.distance**2).sum() <= 1.15 * min(
        (compute_centroid_distances(np.array(labels)) ** 2).sum()
        for labels in assignments
    )
    assert (
        dict(collect_rows(read_report(work), "cluster", "cities"))
        == result_pdf.cluster.value_counts().to_dict()
    )


def test_identical_profiles_share_cluster_and_incomplete_profiles_are_dropped(
    spark, work
):
    levels = {"A": 10, "B": 10, "C": 10, "D": 10, "E": 99, "Zero": 0}
    rows = [
        (city, name, day(0), to_decimal(level))
        for city, level in levels.items()
        for name in CORE_PARAMETERS
    ]
    result_df = clusters.cluster_city_profiles(
        make_dataframe(
            spark, DAILY_MEANS, [*rows, ("Part", "o3", day(0), to_decimal(1))]
        ),
        work,
    )
    cluster_by_city = dict(collect_rows(result_df, "city", "cluster"))
    assert cluster_by_city in [
        dict.fromkeys("ABCD", label) | {"E": 1 - label} for label in (0, 1)
    ]


def test_apportionment_recovers_ground_truth_shares(spark, work):
    rng = np.random.default_rng(0)
    # Synthetic source profiles whose proportions differ from the model's priors.
    true_profiles = np.array(
        [
            [9, 5, 20, 0, 600, 0],
            [5, 60, 0, 0, 0, 0],
            [12, 9, 9, 15, 80, 0],
            [4, 2, 0, 0, 20, 40],
        ]
    )
    strengths = {
        "Roads": [4, 1, 1, 1],
        "Desert": [1, 4, 1, 1],
        "Works": [1, 1, 4, 1],
        "Hills": [1, 1, 1, 4],
    }
    rows, expected = [], {}
    for city, strength in strengths.items():
        contributions = rng.gamma(2, 0.5, (150, 4)) * strength
        for day_offset, levels in enumerate(
            contributions @ true_profiles * rng.lognormal(0, 0.03, (150, 6))
        ):
            measured = [
                pair for pair in zip(CORE_PARAMETERS, levels) if rng.random() < 0.9
            ]
            rows += [
                (city, name, day(day_offset), to_decimal(round(level, 2)))
                for name, level in measured
            ]
        pm25_by_source = contributions.sum(axis=0) * true_profiles[:, 0]
        expected |= dict(
            zip(
                itertools.product([city], apportionment.SOURCE_PRIORS),
                pm25_by_source / pm25_by_source.sum(),
            )
        )

    result_pdf = apportionment.source_apportionment(
        make_dataframe(spark, DAILY_MEANS, rows), work
    ).toPandas()
    assert result_pdf.set_index(
        ["city", "source"]
    ).pm25_share.to_dict() == pytest.approx(expected, abs=0.08)
    assert result_pdf.unexplained.max() < 0.1
    assert read_report(work).count() == 4 and read_metrics(work)["converged"]


def test_shares_are_null_when_sources_are_not_identifiable(spark, work):
    pollutants_by_city = {
        "All": CORE_PARAMETERS,
        "Coarse": ["pm10", "no2", "so2", "o3"],
        "Fine": ["pm25"],
        "Gases": ["no2", "so2", "co", "o3"],
        "Ozone": ["o3"],
    }
    rows = [
        (city, name, day(n), to_decimal(10 + n))
        for city, names in pollutants_by_city.items()
        for name in names
        for n in range(3)
    ]
    result_df = apportionment.source_apportionment(
        make_dataframe(spark, DAILY_MEANS, rows), work
    )
    non_null_counts_df = result_df.groupBy("city", "pollutants").agg(
        *map(count, ["source", "share", "pm25_share", "reason"])
    )
    assert sorted(collect_rows(non_null_counts_df)) == [
        ("All", 6, 4, 4, 4, 0),
        ("Coarse", 4, 4, 4, 0, 0),
        ("Fine", 1, 4, 0, 0, 4),
        ("Gases", 4, 4, 0, 0, 4),
        ("Ozone", 1, 4, 0, 0, 4),
    ]


def test_fit_reports_non_convergence_at_max_passes(spark, caplog):
    daily_df = spark.range(20).select(
        *(rand(seed).alias(name) for seed, name in enumerate(CORE_PARAMETERS))
    )
    assert not apportionment.fit_source_profiles(daily_df, max_passes=2)[1]["converged"]
    assert "not converged after 2 passes" in caplog.text


def test_city_shares_sum_to_one_or_are_null_with_reason(spark, data_dir):
    result_pdf = models.source_apportionment(spark, data_dir).toPandas()
    assert (
        set(result_pdf.groupby("city").size()) == {4}
        and (result_pdf.share.isna() == result_pdf.reason.notna()).all()
    )
    shares_pdf = result_pdf.dropna(subset="share")
    assert shares_pdf.share.between(0, 1).all() and shares_pdf.groupby(
        "city"
    ).share.sum().to_numpy() == pytest.approx(1)
