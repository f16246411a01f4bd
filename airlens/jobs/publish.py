"""Publish dashboard extracts. The extracts in a version reflect the same snapshot and are published atomically."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from airlens.jobs.reporting import ReconciliationError
from airlens.operators import daily, dashboard, reports
from airlens.schemas import CITY_SERIES_KEYS
from airlens.session import run_concurrently
from airlens.sources.folders import Folder
from airlens.sources.scratch import materialize, write_and_read


def _write_extracts(
    extracts: Mapping[str, DataFrame], staging_dir: Folder
) -> dict[str, DataFrame]:
    write_tasks = [
        partial(write_and_read, df, staging_dir / name) for name, df in extracts.items()
    ]
    return dict(zip(extracts, run_concurrently(staging_dir.spark, *write_tasks)))


def _read_published_extracts(
    extracts: Mapping[str, DataFrame], output: Folder
) -> dict[str, DataFrame]:
    spark = output.spark
    latest_dir = output.latest_version()
    return {
        name: spark.read.schema(df.schema).parquet((latest_dir / name).path)
        for name, df in extracts.items()
    }


def validate_monthly_totals(monthly_df: DataFrame, summary_df: DataFrame) -> None:
    """Check that monthly day and breach counts sum to the summary totals for each city and pollutant, or raise."""
    totals_df = monthly_df.groupBy(*CITY_SERIES_KEYS).agg(
        array(F.sum("days_in_month"), F.sum("days_breached_who")).alias("of_months")
    )
    expected_df = summary_df.select(
        *CITY_SERIES_KEYS, array("total_days", "days_breached_who").alias("of_summary")
    )
    joined_df = totals_df.join(expected_df, CITY_SERIES_KEYS, "full")
    if mismatch := joined_df.filter(
        ~col("of_months").eqNullSafe(col("of_summary"))
    ).first():
        raise ReconciliationError(
            f"monthly counts do not add up to the summary: {mismatch}"
        )


def write_report_extracts(
    measurements: DataFrame, locations: DataFrame, thresholds: DataFrame, output: Folder
) -> dict[str, DataFrame]:
    """Publish the six reports as a new version of ``output`` and return the published DataFrames by name.

    The readings are scanned once: each aggregation level is computed from the written extract of the previous one.
    """
    with output.new_version() as staging_dir:
        means_df = write_and_read(
            daily.city_daily_avg(measurements, locations),
            staging_dir / "city_daily_avg",
        )
        aqi_df = write_and_read(
            daily.city_daily_aqi(means_df, thresholds), staging_dir / "city_daily_aqi"
        )
        rollups = {
            "city_summary_stats": reports.city_summary_stats(aqi_df),
            "monthly_trend": reports.monthly_trend(aqi_df),
            "weekday_pattern": reports.weekday_pattern(aqi_df),
            "city_overall_ranking": reports.city_overall_ranking(aqi_df),
        }
        rollups = _write_extracts(rollups, staging_dir)
        validate_monthly_totals(rollups["monthly_trend"], rollups["city_summary_stats"])
    return _read_published_extracts(
        {"city_daily_avg": means_df, "city_daily_aqi": aqi_df, **rollups}, output
    )


def write_dashboard_extracts(
    measurements: DataFrame, locations: DataFrame, thresholds: DataFrame, output: Folder
) -> dict[str, DataFrame]:
    """Publish the four dashboard pages as a new version of ``output`` and return the published DataFrames by name."""
    aqi_df = materialize(
        daily.city_daily_aqi(daily.city_daily_avg(measurements, locations), thresholds)
    )
    pages = {
        "overview": dashboard.overview_page(aqi_df),
        "city_detail": dashboard.city_detail_page(aqi_df),
        "pollutant_comparison": dashboard.pollutant_comparison_page(aqi_df, thresholds),
        "data_quality": dashboard.data_quality_page(measurements, locations),
    }
    with output.new_version() as staging_dir:
        _write_extracts(pages, staging_dir)
    return _read_published_extracts(pages, output)
