"""Queries that modify a populated, published copy of the warehouse and show the effect on the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airlens.jobs import end_to_end, upkeep
from airlens.operators import daily, quality
from airlens.plans.rehearsal import (
    DEFAULT_SCOPE,
    land_pull_inputs,
    create_published_warehouse,
)
from airlens.schemas import CITY_DAY_KEYS
from airlens.session import run_concurrently
from airlens.sources import views
from airlens.sources.scratch import materialize, create_scratch_folder
from airlens.sources.snapshot import Snapshot
from airlens.sources.sql_text import literal
from airlens.standards import PullScope

# (city, pollutant) lookup arguments. The last two must return no rows.
LOOKUP_REQUESTS = (
    ("delhi", "pm25"),
    ("delhi", "no2"),
    ("MUMBAI", "PM25"),
    ("del%", "pm25"),
    (None, "no2"),
)


def publish_sql_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the monthly and weekday series as SQL table functions and query them with ``LOOKUP_REQUESTS``."""
    database = create_published_warehouse(
        Snapshot(spark, data_dir), create_scratch_folder(spark, "lookups")
    ).database
    views.register_lookups(spark, database)
    columns_by_series = {
        "monthly": ("month", "monthly_avg"),
        "weekday": ("day_of_week", "avg_value"),
    }
    queries = [
        f"SELECT {request_no} AS request_no, '{series}' AS series, city, parameter, {period_column} AS period, "
        f"row_number() OVER (PARTITION BY city ORDER BY {views.LOOKUP_FUNCTIONS[f'{series}_series'][1]}) AS position, "
        f"{mean_column} AS mean_value FROM {series}_series({', '.join(map(literal, request))})"
        for request_no, request in enumerate(LOOKUP_REQUESTS, start=1)
        for series, (period_column, mean_column) in columns_by_series.items()
    ]
    original_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(" UNION ALL ".join(queries))
    finally:
        spark.catalog.setCurrentDatabase(original_database)


def retract_faulty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove readings that analysts confirmed as faulty from the warehouse and return the restated city-days."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_published_warehouse(
        snapshot, create_scratch_folder(spark, "retraction")
    )
    upkeep.retract_faulty_readings(warehouse, snapshot.fault_reviews)
    tables = (
        warehouse.retracted,
        warehouse.measurements,
        warehouse.locations,
        warehouse.thresholds,
    )
    return materialize(quality.restated_days(*(table.read() for table in tables)))


def roll_warehouse_forward(
    spark: SparkSession, data_dir: str, *, scope: PullScope = DEFAULT_SCOPE
) -> DataFrame:
    """Ingest, upsert, archive and refresh the reports.

    Returns the scored daily means in the lookback window alongside their previous values.
    """
    snapshot = Snapshot(spark, data_dir)
    work_dir = create_scratch_folder(spark, "update")
    warehouse, landing = run_concurrently(
        spark,
        lambda: create_published_warehouse(snapshot, work_dir),
        lambda: land_pull_inputs(snapshot, work_dir),
    )
    upkeep.rebuild_daily_means(warehouse)
    previous_df = warehouse.daily_means.read().select(
        *CITY_DAY_KEYS, col("avg_value").alias("previous_avg")
    )
    end_to_end.run_incremental_update(landing, work_dir / "runs", warehouse, scope)
    daily_avg_df = (
        warehouse.daily_means.read()
        .filter(col("date") >= scope.first_date)
        .join(previous_df, CITY_DAY_KEYS, "left")
    )
    return daily.city_daily_aqi(daily_avg_df, warehouse.thresholds.read()).select(
        *CITY_DAY_KEYS,
        "avg_value",
        "stations_reporting",
        "aqi_category",
        "breaches_who_limit",
        "previous_avg",
    )
