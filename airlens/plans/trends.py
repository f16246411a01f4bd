"""Queries on air quality trends and their drivers."""

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import causes, trends
from airlens.plans.reports import city_daily_aqi, city_daily_avg


def rolling_city_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 30-day rolling averages of the daily city means."""
    return trends.rolling_city_average(city_daily_avg(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in each city's pollutant levels."""
    return trends.month_over_month(city_daily_avg(spark, data_dir))


def best_and_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least and most polluted months and the number of breach-free months per city and pollutant."""
    return trends.best_and_worst_month(city_daily_aqi(spark, data_dir))


def monthly_city_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities within each month and include their rank in the previous month."""
    return trends.monthly_city_ranks(city_daily_aqi(spark, data_dir))


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pollution episodes, defined as runs of consecutive days above the WHO guideline."""
    return trends.breach_episodes(city_daily_aqi(spark, data_dir))


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an outlier-robust trend in each city's pollutant levels."""
    return trends.robust_trend(city_daily_avg(spark, data_dir))


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend levels using Welch's t-statistic."""
    return causes.weekend_effect(city_daily_avg(spark, data_dir))


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise pollutant correlations per city, which can indicate a shared source."""
    return causes.pollutant_correlation(city_daily_avg(spark, data_dir))


def traffic_tracer_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each city's PM2.5 on NO2 (a traffic tracer) and SO2 (an industry tracer)."""
    return causes.traffic_tracer_regression(city_daily_avg(spark, data_dir))
