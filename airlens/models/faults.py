"""Sensor fault classifier that scores each reading, trained on analysts' reviews."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from airlens.functions.statistics import clamp, log_level
from airlens.jobs.reporting import save_metrics
from airlens.models.store import feature_array, fit_and_save, predict_probability
from airlens.operators.ordering import preceding_row_count
from airlens.operators.quality import cap_status
from airlens.operators.skew import splittable_join
from airlens.operators.sparse_joins import sparse_join
from airlens.operators.station_health import stuck_sensor_runs
from airlens.operators.weeks import day_columns, pack_weeks, rollup_weeks, unpack_weeks
from airlens.schemas import (
    CITY_DAY_KEYS,
    CITY_SERIES_KEYS,
    STATION_DAY_KEYS,
    STATION_SERIES_KEYS,
)
from airlens.session import run_concurrently
from airlens.sources.folders import Folder
from airlens.sources.scratch import materialize

# Bin edges for the log ratio to the expected level and for days with an unchanged value. Each bin gets its own weight.
_EXCESS_THRESHOLDS = (0.3, 0.6, 0.9, 1.2, 1.8)
_STUCK_THRESHOLDS = (3, 4, 5, 7)
# Maximum influence of one reading on its city's expected level, as a log ratio.
_MAX_INFLUENCE = 0.5


def get_consensus_labels(reviews: DataFrame) -> DataFrame:
    """Return the ``label`` of each reading ``id`` whose non-null verdicts all agree."""
    verdicts = reviews.groupBy(col("measurement_id").alias("id")).agg(
        bool_and("is_fault").alias("label"), bool_or("is_fault").alias("any_fault")
    )
    return verdicts.filter(col("label") == col("any_fault")).drop("any_fault")


def _approx_median(column: str) -> Column:
    return percentile_approx(column, 0.5, accuracy=100)


def _expected_levels(
    readings: DataFrame, locations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each station's city and baseline log level (``usual``), and each city-day's deviation (``swing``).

    City deviations are shrunk towards the network-wide median, so a city's only station is not compared with itself.
    """
    positive = readings.filter(col("value") > 0).withColumn(
        "log_level", log_level(col("value"))
    )
    baselines = materialize(
        positive.groupBy(*STATION_SERIES_KEYS)
        .agg(_approx_median("log_level").alias("usual"))
        .join(locations.select("location_id", "city"), "location_id", "left")
    )
    station_weeks = pack_weeks(
        positive, STATION_SERIES_KEYS, own=("avg", "log_level")
    ).join(baselines, STATION_SERIES_KEYS)
    station_weeks = station_weeks.withColumns(
        {day: col(day) - col("usual") for day in day_columns("own")}
    )
    city_weeks = rollup_weeks(
        station_weeks, CITY_SERIES_KEYS, own=("avg", "own"), stations=("count", "own")
    )
    city_days = unpack_weeks(materialize(city_weeks), "own", "stations")
    network_medians = materialize(
        city_days.groupBy("parameter", "date").agg(
            _approx_median("own").alias("network")
        )
    )
    adjustment = clamp(col("own") - col("network"), -_MAX_INFLUENCE, _MAX_INFLUENCE) * (
        1 - 1 / col("stations")
    )
    deviations = splittable_join(city_days, network_medians, ["parameter", "date"])
    return baselines, deviations.select(
        *CITY_DAY_KEYS, (col("network") + adjustment).alias("swing")
    )


def _stuck_days(measurements: DataFrame) -> DataFrame:
    runs = stuck_sensor_runs(measurements, min_days=min(_STUCK_THRESHOLDS))
    dates = explode(sequence("first_date", "last_date"))
    return materialize(
        runs.select(
            *STATION_SERIES_KEYS,
            "value",
            col("days").alias("stuck_days"),
            dates.alias("date")
        )
    )


def _is_invalid_reading() -> Column:
    return (cap_status() != "no_cap") & ((cap_status() != "kept") | (col("value") == 0))


def _features() -> Column:
    value = col("value")
    excess = when(
        value > 0, log_level(value) - col("usual") - coalesce("swing", lit(0.0))
    )
    return feature_array(
        [
            _is_invalid_reading(),
            value < 0,
            value == 0,
            *(
                clamp(excess, low, high) - low
                for low, high in zip(_EXCESS_THRESHOLDS, _EXCESS_THRESHOLDS[1:])
            ),
            clamp(-excess, 1.0, 2.0) - 1.0,
            *(col("stuck_days") >= days for days in _STUCK_THRESHOLDS),
        ]
    )


def compute_roc_auc(predictions: DataFrame) -> float | None:
    """Compute the area under the ROC curve, with fault scores rounded to four decimal places.

    Returns None unless both classes are present.
    """
    histogram = (
        predictions.filter(col("label").isNotNull())
        .groupBy(F.round("fault_score", 4).alias("score"))
        .agg(
            count_if("label").cast("double").alias("faulty"),
            count_if(~col("label")).alias("sound"),
        )
    )
    ranked = histogram.withColumn(
        "beaten", preceding_row_count("sound", [], "score") + col("sound") / 2
    )
    auc = try_divide(
        F.sum(col("faulty") * col("beaten")), F.sum("faulty") * F.sum("sound")
    )
    return ranked.agg(auc).first()[0]


def classify_sensor_faults(
    measurements: DataFrame,
    locations: DataFrame,
    reviews: DataFrame,
    cutoff: date,
    model_dir: Folder,
) -> DataFrame:
    """Train on labelled readings before ``cutoff``, and assign a ``fault_score`` to all non-null readings from then on.

    Features cover a reading's sign and cap status, its deviation from the level expected for its station and city, and
    how long its value has been stuck. The model is saved to ``model_dir`` and reloaded for scoring. Holdout labels are
    included in the result and used only for evaluation.
    """
    readings = measurements.filter(col("value").isNotNull())
    (baselines, city_deviations), stuck_days, labels = run_concurrently(
        model_dir.spark,
        lambda: _expected_levels(readings, locations),
        lambda: _stuck_days(measurements),
        lambda: materialize(get_consensus_labels(reviews)),
    )
    is_holdout = col("date") >= cutoff
    examples = sparse_join(readings, labels, ["id"], "left").filter(
        is_holdout | col("label").isNotNull()
    )
    features = materialize(
        sparse_join(examples, stuck_days, [*STATION_DAY_KEYS, "value"], "left")
        .join(baselines, STATION_SERIES_KEYS, "left")
        .join(city_deviations, CITY_DAY_KEYS, "left")
        .select(
            "id",
            "date",
            "label",
            _is_invalid_reading().alias("is_implausible"),
            _features(),
        )
    )
    fit_and_save(
        LogisticRegression(regParam=0.01, tol=1e-4),
        features.filter(~is_holdout),
        model_dir,
    )
    predictions = predict_probability(
        features.filter(is_holdout),
        model_dir,
        "fault_score",
        untrained=col("is_implausible").cast("double"),
    ).select("id", "label", "fault_score")
    save_metrics(
        model_dir,
        "chance that a later fault outscores a sound reading",
        ranking_quality=compute_roc_auc(predictions),
    )
    return predictions
