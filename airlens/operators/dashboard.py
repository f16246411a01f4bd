"""Tables for the four dashboard pages, small enough to import in full. The finest grain is city, pollutant, month."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import NumericType

from airlens.functions import scoring
from airlens.functions.dates import count_days_inclusive
from airlens.functions.decimals import percentage
from airlens.operators import reports
from airlens.operators.daily import join_locations, left_join_thresholds
from airlens.operators.quality import cap_status, coverage_report
from airlens.schemas import CITY_SERIES_KEYS, STATION_SERIES_KEYS

_DIMENSION_COLUMNS = ["city", "parameter", "period"]


def overview_page(aqi: DataFrame) -> DataFrame:
    """Return each city's overall severity and number of days with at least one breach."""
    return reports.city_overall_ranking(aqi).join(reports.any_breach_days(aqi), "city")


def city_detail_page(aqi: DataFrame) -> DataFrame:
    """Return concentration trends per city, pollutant and ``period`` (a month or a day of the week)."""
    months = reports.monthly_trend(aqi).withColumnRenamed("month", "period")
    weekdays = reports.weekday_pattern(aqi).withColumnsRenamed(
        {"day_of_week": "period", "avg_value": "weekday_avg"}
    )
    return months.unionByName(weekdays, allowMissingColumns=True)


def pollutant_comparison_page(aqi: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return summary statistics, limits, and the mean's WHO limit ratio and AQI category per city and pollutant."""
    level = col("mean_value")
    return (
        left_join_thresholds(reports.city_summary_stats(aqi), thresholds)
        .drop("has_threshold")
        .withColumn("times_who_limit", scoring.times_who_limit(level, col("who_limit")))
        .withColumn("aqi_category", scoring.aqi_category(level, col("cpcb_limit")))
    )


def data_quality_page(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Return data coverage and counts of rejected readings by reason for each city and pollutant."""
    counts = {"readings": count("*")}
    counts |= {
        f"rejected_{reason}": count_if(col("outcome") == reason)
        for reason in ("no_cap", "null_value", "over_cap")
    }
    classified = measurements.withColumn("outcome", cap_status())
    station_counts = classified.groupBy(*STATION_SERIES_KEYS).agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    totals = [F.sum(name).alias(name) for name in counts]
    coverage_pct = percentage(
        col("days_with_data"), count_days_inclusive("earliest_date", "latest_date")
    )
    return (
        coverage_report(measurements, locations)
        .withColumn("pct_days_covered", coverage_pct)
        .join(
            join_locations(station_counts, locations)
            .groupBy(*CITY_SERIES_KEYS)
            .agg(*totals),
            CITY_SERIES_KEYS,
        )
    )


def unpivot_page_metrics(pages: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot each page's numeric columns to (page, city, parameter, period, metric, value), dropping null values."""
    unpivoted_dfs = []
    for page, df in pages.items():
        metrics = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        aligned = df.select(
            lit(page).alias("page"),
            *(
                dim if dim in df.columns else lit(None).cast("string").alias(dim)
                for dim in _DIMENSION_COLUMNS
            ),
            *(col(metric).cast("decimal(22,3)") for metric in metrics),
        )
        unpivoted_dfs.append(
            aligned.unpivot(
                ["page", *_DIMENSION_COLUMNS], metrics, "metric", "value"
            ).dropna(subset=["value"])
        )
    return functools.reduce(DataFrame.unionByName, unpivoted_dfs)
