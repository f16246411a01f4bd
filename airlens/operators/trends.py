"""Whether the air is changing: rolling means, monthly movement, episodes and long-run trends.

The input has one row per city, pollutant and date, so a window over one series is bounded by the calendar, however
many readings the city has.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    lag,
    min_by,
    pandas_udf,
    row_number,
    sort_array,
    sqrt,
    struct,
    trunc,
    unix_date,
    when,
)

from airlens.functions import dates
from airlens.functions.decimals import (
    MULTIPLE_TYPE,
    to_hundredths,
    mean_level,
    rounded_mean,
    rounded_ratio,
    to_thousandths,
)
from airlens.functions.kernels import theil_sen_slope
from airlens.operators.ordering import rank_by_score
from airlens.operators.reports import monthly_trend
from airlens.schemas import CITY_DAY_KEYS, CITY_SERIES_KEYS
from airlens.sources.scratch import materialize


def _previous_month_value(column: str, *keys: str) -> Column:
    """A column's value in the calendar month before ``month_start``; null if that month has no row."""
    months = Window.partitionBy(*keys).orderBy("month_start")
    return when(
        lag("month_start").over(months) == add_months("month_start", -1),
        lag(column).over(months),
    )


def rolling_city_average(
    daily: DataFrame, spans: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Add the mean and the number of the daily means in each trailing span of calendar days."""
    series = Window.partitionBy(*CITY_SERIES_KEYS).orderBy("day")
    # A sliding frame is summed anew for every row, which is far cheaper in whole numbers than in decimals.
    prepared = daily.withColumns(
        {"day": unix_date("date"), "level": to_thousandths("avg_value")}
    )
    columns = []
    for span in spans:
        trailing = series.rangeBetween(1 - span, 0)
        total = F.sum("level").over(trailing)
        days = count("*").over(trailing)
        columns += [
            mean_level(total, days).alias(f"avg_{span}d"),
            days.alias(f"days_{span}d"),
        ]
    return prepared.select(*CITY_DAY_KEYS, "avg_value", *columns)


def month_over_month(daily: DataFrame) -> DataFrame:
    """Each month's mean level with its change, absolute and in percent, since the calendar month before."""
    months = daily.groupBy(
        *CITY_SERIES_KEYS, trunc("date", "month").alias("month_start")
    ).agg(rounded_mean("avg_value").alias("monthly_avg"))
    change = col("monthly_avg") - col("previous_avg")
    return months.withColumn(
        "previous_avg", _previous_month_value("monthly_avg", *CITY_SERIES_KEYS)
    ).select(
        *CITY_SERIES_KEYS,
        dates.format_year_month(col("month_start")).alias("month"),
        "monthly_avg",
        "previous_avg",
        change.alias("change"),
        rounded_ratio(change * 100, F.abs("previous_avg"), "decimal(14,1)").alias(
            "pct_change"
        ),
    )


def best_and_worst_month(aqi: DataFrame) -> DataFrame:
    """Per city and pollutant: the cleanest and dirtiest month, and the months never and always in breach.

    Ties go to the earlier month.
    """
    level = col("monthly_avg")
    breaches = col("days_breached_who")
    return (
        monthly_trend(aqi)
        .groupBy(*CITY_SERIES_KEYS)
        .agg(
            min_by("month", struct(level, "month")).alias("best_month"),
            F.min(level).alias("best_avg"),
            min_by("month", struct(-level, "month")).alias("worst_month"),
            F.max(level).alias("worst_avg"),
            count("*").alias("months"),
            count_if(breaches == 0).alias("safe_months"),
            count_if(breaches == col("days_in_month")).alias("always_breached_months"),
        )
    )


def monthly_city_ranks(aqi: DataFrame) -> DataFrame:
    """Each city's rank by mean WHO multiple in every month, beside its rank of the month before. Ties share a rank."""
    months = materialize(
        aqi.where(col("who_limit") != 0)
        .groupBy("city", trunc("date", "month").alias("month_start"))
        .agg(
            rounded_mean("times_who_limit", MULTIPLE_TYPE).alias("avg_times_who_limit")
        )
    )
    ranks = rank_by_score(
        months, ["month_start"], "avg_times_who_limit", "severity_rank"
    )
    return months.join(ranks, ["month_start", "avg_times_who_limit"]).select(
        "city",
        dates.format_year_month(col("month_start")).alias("month"),
        "avg_times_who_limit",
        "severity_rank",
        _previous_month_value("severity_rank", "city").alias("previous_rank"),
    )


def breach_episodes(aqi: DataFrame) -> DataFrame:
    """Unbroken runs of dates above the WHO guideline, each with its peak. A date without data ends a run."""
    place = row_number().over(Window.partitionBy(*CITY_SERIES_KEYS).orderBy("date"))
    return (
        aqi.where(col("breaches_who_limit") == 1)
        .withColumn("episode", unix_date("date") - place)
        .groupBy(*CITY_SERIES_KEYS, "episode")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("days"),
            F.max("avg_value").alias("peak_value"),
            min_by("date", struct(-col("avg_value"), "date")).alias("peak_date"),
        )
        .drop("episode")
    )


def robust_trend(
    daily: DataFrame, min_days: int = 10, critical_z: float = 1.96
) -> DataFrame:
    """Per city and pollutant: the Theil-Sen slope and the verdict of the Mann-Kendall test.

    Both rest on medians and signs, so single bad days do not sway them. Each series travels as one row.
    """

    @pandas_udf("slope double, score bigint")
    def fit(days: pd.Series, levels: pd.Series) -> pd.DataFrame:
        fits = [
            theil_sen_slope(np.asarray(x, np.int64), np.asarray(y, np.int64))
            for x, y in zip(days, levels)
        ]
        return pd.DataFrame(fits, columns=["slope", "score"])

    point = struct(
        unix_date("date").alias("day"), to_hundredths("avg_value").alias("hundredths")
    )
    series = (
        daily.groupBy(*CITY_SERIES_KEYS)
        .agg(count("*").alias("days"), sort_array(collect_list(point)).alias("points"))
        .where(col("days") >= min_days)
        .withColumn("fit", fit("points.day", "points.hundredths"))
    )
    n = col("days").cast("double")
    score = col("fit.score")
    significant = F.abs(score) - 1 > critical_z * sqrt(n * (n - 1) * (2 * n + 5) / 18)
    return series.select(
        *CITY_SERIES_KEYS,
        "days",
        (col("fit.slope") / 100).alias("slope_per_day"),
        score.alias("trend_score"),
        when(~significant, "no_trend")
        .when(score > 0, "worsening")
        .otherwise("improving")
        .alias("verdict"),
    )
