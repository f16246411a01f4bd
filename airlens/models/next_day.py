"""Next-day forecasts of pollutant concentration and of the probability of breaching the WHO guideline.

Concentrations revert from the previous day's value towards the mean of recent weeks. On a log scale this is similar
across cities, so one model is pooled over all series and works equally well for cities with little history.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    expm1,
    greatest,
    lag,
    lit,
    unix_date,
    when,
)

from airlens.functions.dates import is_weekend
from airlens.functions.scoring import breaches_who_limit
from airlens.functions.statistics import clamp, log_level, symmetric_relative_error
from airlens.jobs.reporting import save_metrics
from airlens.models.store import (
    feature_array,
    fit_and_save,
    predict_probability,
    predict_value,
)
from airlens.operators.daily import join_thresholds
from airlens.schemas import CITY_DAY_KEYS, CITY_SERIES_KEYS
from airlens.sources.folders import Folder
from airlens.sources.scratch import materialize

TRAILING_DAYS = (2, 7, 28)
TRAFFIC_POLLUTANTS = ("no2", "co")

# Larger log ratios indicate sensor faults rather than weather, so they are clamped to avoid distorting the fit.
_MAX_LOG_DEVIATION = 0.7
_MAX_MARGIN = 2.0


def _with_history(daily: DataFrame) -> DataFrame:
    """Add lag and trailing-mean features to the daily means, dropping rows with no value for the previous day.

    ``base`` is the previous day's log level. It falls back to a trailing mean if that day's value was not positive.
    """
    window = Window.partitionBy(*CITY_SERIES_KEYS).orderBy("day")
    level = col("avg_value")
    log_daily = daily.withColumns(
        {"day": unix_date("date"), "log_level": when(level > 0, log_level(level))}
    )
    trailing_means = {
        f"mean_{span}": avg("log_level").over(window.rangeBetween(-span, -1))
        for span in TRAILING_DAYS
    }
    history = log_daily.withColumns(
        {
            "previous": when(
                lag("day").over(window) == col("day") - 1, lag(level).over(window)
            ),
            "base": lag("log_level").over(window),
            **trailing_means,
        }
    )
    return history.dropna(subset=["previous"]).withColumn(
        "base", coalesce("base", *trailing_means, lit(0.0))
    )


def _drift_features() -> list[Column]:
    is_traffic = col("parameter").isin(*TRAFFIC_POLLUTANTS)
    day = col("date")
    return [
        *(
            clamp(
                col(f"mean_{span}") - col("base"),
                -_MAX_LOG_DEVIATION,
                _MAX_LOG_DEVIATION,
            )
            for span in TRAILING_DAYS
        ),
        is_traffic & is_weekend(day),
        is_traffic & is_weekend(date_sub(day, 1)),
    ]


def forecast_next_day(daily: DataFrame, cutoff: date, model_dir: Folder) -> DataFrame:
    """Train on dates before ``cutoff`` and forecast each remaining daily mean one day ahead.

    The model is saved to ``model_dir`` and reloaded for inference. Its mean symmetric relative error is saved alongside
    that of a persistence baseline, which repeats the previous day's value.
    """
    log_change = clamp(
        col("log_level") - col("base"), -_MAX_LOG_DEVIATION, _MAX_LOG_DEVIATION
    )
    features_df = materialize(
        _with_history(daily).select(
            *CITY_DAY_KEYS,
            col("avg_value").alias("actual"),
            "previous",
            "base",
            feature_array(_drift_features()),
            log_change.alias("label"),
        )
    )
    fit_and_save(
        LinearRegression(solver="normal", regParam=1e-4),
        features_df.filter(col("date") < cutoff),
        model_dir,
    )
    forecast = greatest(expm1(col("base") + col("change")), lit(0.0))
    forecasts = predict_value(
        features_df.filter(col("date") >= cutoff),
        model_dir,
        "change",
        untrained=lit(0.0),
    ).select(*CITY_DAY_KEYS, "actual", "previous", forecast.alias("forecast"))
    error_exprs = [
        avg(symmetric_relative_error(col(name), col("actual")))
        for name in ("forecast", "previous")
    ]
    error, baseline_error = forecasts.agg(*error_exprs).first()
    save_metrics(
        model_dir,
        "mean error of the forecast",
        error=error,
        error_of_repeating=baseline_error,
    )
    return forecasts


def predict_next_day_breach(
    daily: DataFrame, thresholds: DataFrame, cutoff: date, model_dir: Folder
) -> DataFrame:
    """Train on dates before ``cutoff`` and predict each remaining date's WHO breach probability one day ahead.

    The model is saved to ``model_dir`` and reloaded for inference. Its mean squared error (Brier score) is saved
    alongside that of a persistence baseline. Pollutants without a guideline get a probability of zero.
    """
    limit = col("who_limit")
    breached_before = breaches_who_limit(col("previous"), limit)
    margin = clamp(col("base") - log_level(limit), -_MAX_MARGIN, _MAX_MARGIN)
    features_df = materialize(
        join_thresholds(_with_history(daily), thresholds).select(
            *CITY_DAY_KEYS,
            "who_limit",
            breaches_who_limit(col("avg_value"), limit).alias("breached"),
            breached_before.alias("breached_before"),
            feature_array([margin, breached_before, *_drift_features()]),
        )
    )
    train_df = features_df.filter(
        (col("date") < cutoff) & limit.isNotNull()
    ).withColumnRenamed("breached", "label")
    fit_and_save(LogisticRegression(regParam=1e-4, tol=1e-4), train_df, model_dir)
    test_df = features_df.filter(col("date") >= cutoff)
    predictions = predict_probability(
        test_df, model_dir, "chance", untrained=col("breached_before") * 1.0
    ).select(
        *CITY_DAY_KEYS,
        "breached",
        "breached_before",
        when(limit.isNull(), 0.0).otherwise(col("chance")).alias("probability"),
    )
    error_exprs = [
        avg((col(name) - col("breached")) ** 2)
        for name in ("probability", "breached_before")
    ]
    error, baseline_error = predictions.agg(*error_exprs).first()
    save_metrics(
        model_dir,
        "mean squared error of the chance",
        error=error,
        error_of_repeating=baseline_error,
    )
    return predictions
