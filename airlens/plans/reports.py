"""Reporting queries on air pollution levels by city and station."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from airlens.functions.text import equals_ignoring_case
from airlens.jobs import publish
from airlens.operators import daily, dashboard, drilldown, reports, units
from airlens.sources import views
from airlens.sources.scratch import create_scratch_folder
from airlens.sources.snapshot import Snapshot
from airlens.standards import SANITY_CAPS

MAIN_MEASURES = {
    "city_daily_avg": "avg_value",
    "city_daily_aqi": "times_who_limit",
    "city_summary_stats": "mean_value",
    "monthly_trend": "monthly_avg",
    "weekday_pattern": "avg_value",
    "city_overall_ranking": "avg_times_who_limit",
}


def city_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean per city and pollutant, excluding implausible readings."""
    snapshot = Snapshot(spark, data_dir)
    return daily.city_daily_avg(snapshot.measurements, snapshot.locations)


def city_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily city means with their WHO limit ratio, AQI category and breach flag."""
    return daily.city_daily_aqi(
        city_daily_avg(spark, data_dir), Snapshot(spark, data_dir).thresholds
    )


def city_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, highest daily value and percentage of days in breach per city and pollutant."""
    return reports.city_summary_stats(city_daily_aqi(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend for each city and pollutant."""
    return reports.monthly_trend(city_daily_aqi(spark, data_dir)).orderBy(
        "city", "parameter", "month"
    )


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean pollutant levels by day of the week."""
    return reports.weekday_pattern(city_daily_aqi(spark, data_dir))


def city_overall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean WHO limit ratio across all pollutants, highest first."""
    return reports.ranked_cities(
        reports.city_overall_ranking(city_daily_aqi(spark, data_dir))
    )


def _city_parameter_aqi(snapshot: Snapshot, city: str, parameter: str) -> DataFrame:
    """Return the daily AQI for one city and pollutant, filtering readings before any aggregation or shuffle."""
    stations = snapshot.locations.filter(equals_ignoring_case(col("city"), city))
    readings = daily.semi_join_readings(
        snapshot.measurements, stations.select("location_id")
    )
    caps = {
        name: cap
        for name, cap in SANITY_CAPS.items()
        if name.lower() == parameter.lower()
    }
    return daily.city_daily_aqi(
        daily.city_daily_avg(readings, stations, caps), snapshot.thresholds
    )


def monthly_series(
    spark: SparkSession, data_dir: str, *, city: str = "delhi", parameter: str = "pm25"
) -> DataFrame:
    """Return the monthly trend for one city and pollutant, matched case-insensitively."""
    trend = reports.monthly_trend(
        _city_parameter_aqi(Snapshot(spark, data_dir), city, parameter)
    )
    return reports.monthly_series(trend, city, parameter)


def weekday_series(
    spark: SparkSession, data_dir: str, *, city: str = "delhi", parameter: str = "no2"
) -> DataFrame:
    """Return day-of-week means for one city and pollutant, ordered Monday to Sunday."""
    pattern = reports.weekday_pattern(
        _city_parameter_aqi(Snapshot(spark, data_dir), city, parameter)
    )
    return reports.weekday_series(pattern, city, parameter)


def slice_city_parameter(
    spark: SparkSession, data_dir: str, *, city: str = "delhi", parameter: str = "pm25"
) -> DataFrame:
    """Return the daily AQI for one city and pollutant, matched case-insensitively."""
    return _city_parameter_aqi(Snapshot(spark, data_dir), city, parameter)


def lookup_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the WHO and CPCB limits for each city's measured pollutants, keeping pollutants without limits."""
    snapshot = Snapshot(spark, data_dir)
    return reports.measured_pollutant_limits(
        snapshot.measurements, snapshot.locations, snapshot.thresholds
    )


def current_city_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by their latest daily mean for each pollutant."""
    return reports.current_city_status(city_daily_aqi(spark, data_dir))


def any_breach_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of days on which each city breached at least one WHO guideline."""
    return reports.any_breach_days(city_daily_aqi(spark, data_dir))


def national_standard_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report national standard compliance per city and pollutant, with the frequency and size of exceedances."""
    return reports.national_standard_compliance(city_daily_aqi(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each AQI category per city and pollutant."""
    return reports.category_distribution(city_daily_aqi(spark, data_dir))


def dominant_pollutant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollutant that determines the overall AQI category for each city and day."""
    return reports.dominant_pollutant(
        city_daily_avg(spark, data_dir), Snapshot(spark, data_dir).thresholds
    )


def pollutant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each city's WHO limit ratios into one column for each of the six pollutants."""
    return reports.pollutant_comparison(
        city_daily_avg(spark, data_dir), Snapshot(spark, data_dir).thresholds
    )


def drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rollup totals for drilling down by pollutant, city, station and month."""
    snapshot = Snapshot(spark, data_dir)
    return drilldown.drilldown_totals(snapshot.measurements, snapshot.locations)


def worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most polluted stations per city and pollutant."""
    snapshot = Snapshot(spark, data_dir)
    return drilldown.worst_stations(snapshot.measurements, snapshot.locations)


def station_weighted_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily city means with stations weighted equally, so a station with many sensors cannot dominate."""
    snapshot = Snapshot(spark, data_dir)
    return drilldown.station_weighted_daily_avg(
        snapshot.measurements, snapshot.locations
    )


def unit_converted_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily city means after converting readings in ppb, ppm and mg/m³ to the threshold unit."""
    snapshot = Snapshot(spark, data_dir)
    return units.unit_converted_daily_avg(snapshot.measurements, snapshot.locations)


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six reports as temporary views and extracts, and return each extract's row count and checksum."""
    snapshot = Snapshot(spark, data_dir)
    views.register_views(
        spark, tables={name: snapshot.relation(name) for name in views.BASE_TABLES}
    )
    extracts = publish.write_report_extracts(
        snapshot.measurements,
        snapshot.locations,
        snapshot.thresholds,
        create_scratch_folder(spark, "extracts"),
    )
    checksums = [
        extracts[name].agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            F.sum(measure).cast("decimal(28,2)").alias("measure_sum"),
        )
        for name, measure in MAIN_MEASURES.items()
    ]
    return functools.reduce(DataFrame.unionByName, checksums)


def dashboard_page_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overview, city detail, pollutant comparison and data quality pages, and return all their metrics."""
    snapshot = Snapshot(spark, data_dir)
    pages = publish.write_dashboard_extracts(
        snapshot.measurements,
        snapshot.locations,
        snapshot.thresholds,
        create_scratch_folder(spark, "dashboard"),
    )
    return dashboard.unpivot_page_metrics(pages)
