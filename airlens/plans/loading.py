"""Queries that validate and load staged rows and maintain the warehouse."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from airlens.functions.dates import format_year_month
from airlens.functions.decimals import READING_SUM_TYPE
from airlens.jobs import end_to_end, upkeep
from airlens.jobs.database_load import load_database
from airlens.jobs.load import Load, LoadRefused
from airlens.jobs.reporting import PREVIEW_ROWS, log, log_preview, reconcile_counts
from airlens.operators import staged
from airlens.operators.daily import join_locations
from airlens.operators.ordering import preview_rows
from airlens.plans.rehearsal import (
    DEFAULT_SCOPE,
    split_into_batches,
    land_pull_inputs,
    round_trip_staged_lines,
    create_temp_warehouse,
)
from airlens.schemas import CITY_SERIES_KEYS, STAGING_COLUMNS, STATION_SERIES_KEYS
from airlens.session import run_concurrently
from airlens.sources.database import URL_VARIABLE, Database
from airlens.sources.literals import literal_rows
from airlens.sources.scratch import create_scratch_folder
from airlens.sources.snapshot import Snapshot
from airlens.sources.staging import append_readings_csv, scan_readings_csv
from airlens.sources.versioned import save_report
from airlens.sources.warehouse import Warehouse
from airlens.standards import PullScope

LOAD_ID = "staged"


def reading_totals() -> list[Column]:
    """Return control totals (row count and value sum) for detecting readings lost or duplicated by a load."""
    return [
        count("*").alias("readings"),
        F.sum("value").cast(READING_SUM_TYPE).alias("value_sum"),
    ]


def _copy_warehouse(spark: SparkSession, snapshot: Snapshot) -> Warehouse:
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    run_concurrently(
        spark,
        lambda: warehouse.locations.append(snapshot.locations),
        lambda: warehouse.measurements.append(snapshot.measurements, laid_out=True),
    )
    return warehouse


def staged_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged rows to a CSV in two batches, with an empty batch between them, and read it back."""
    staged_df = Snapshot(spark, data_dir).staged_readings
    staging_dir = create_scratch_folder(spark, "staging")
    first_batch_df, second_batch_df = split_into_batches(staged_df, "line_no", 2)
    for batch_df in (first_batch_df, staged_df.filter(lit(False)), second_batch_df):
        append_readings_csv(batch_df, staging_dir)
    return scan_readings_csv(staging_dir)


def staged_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of the staged data and its row counts per city and per pollutant, most frequent first."""
    staged_df = Snapshot(spark, data_dir).staged_readings
    preview_df = save_report(
        preview_rows(staged_df, PREVIEW_ROWS, ["line_no"]),
        create_scratch_folder(spark, "first-lines"),
    )
    log_preview("first staged lines", preview_df, ["line_no"])
    return staged.staged_profile(staged_df).orderBy("section", desc("n"), "item")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the catalog, staging and warehouse tables."""
    snapshot = Snapshot(spark, data_dir)
    return staged.row_counts(
        {
            "station_catalog": snapshot.station_catalog,
            "staged_readings": snapshot.staged_readings.select(*STAGING_COLUMNS),
            "locations": snapshot.locations,
            "measurements": snapshot.measurements,
        }
    )


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged value that violates the warehouse's column constraints."""
    return staged.check_column_rules(Snapshot(spark, data_dir).staged_readings)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged and stored readings that reference a station missing from the warehouse."""
    snapshot = Snapshot(spark, data_dir)

    def find_orphans(
        table_name: str, readings_df: DataFrame, id_column: str
    ) -> DataFrame:
        orphans_df = staged.check_foreign_key(readings_df, snapshot.locations)
        return orphans_df.select(
            lit(table_name).alias("table_name"),
            col(id_column).alias("row_id"),
            "location_id",
        )

    return find_orphans(
        "staged_readings", snapshot.staged_readings, "line_no"
    ).unionByName(find_orphans("measurements", snapshot.measurements, "id"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be null or duplicated if the staged stations were appended."""
    snapshot = Snapshot(spark, data_dir)
    incoming_df = snapshot.staged_readings.select(
        *snapshot.locations.columns
    ).distinct()
    return staged.check_primary_key(incoming_df, snapshot.locations, "location_id")


def dedup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged stations, keeping the name and city from each station's first row."""
    return staged.dedup_locations(Snapshot(spark, data_dir).staged_readings).drop(
        "line_no"
    )


def assign_measurement_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staged rows as typed readings, with sequential IDs starting after the highest stored ID."""
    snapshot = Snapshot(spark, data_dir)
    last_id = snapshot.measurements.agg(coalesce(F.max("id"), lit(0))).scalar()
    return staged.assign_measurement_ids(
        staged.get_valid_lines(snapshot.staged_readings), last_id
    )


def reconcile_staged_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged and stored readings by day to show which are new or conflicting."""
    snapshot = Snapshot(spark, data_dir)
    return staged.reconcile_staged_stored(
        staged.get_valid_lines(snapshot.staged_readings), snapshot.measurements
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging CSV into a new warehouse and return the stored readings joined to their stations."""
    work_dir = create_scratch_folder(spark, "load")
    warehouse = create_temp_warehouse(work_dir)
    staged_df, _ = run_concurrently(
        spark,
        lambda: round_trip_staged_lines(Snapshot(spark, data_dir), work_dir),
        warehouse.create_tables,
    )
    load = Load(staged_df, warehouse, LOAD_ID)
    load.run()
    report = load.report()
    reconcile_counts(
        staged=report.staged,
        stored_or_quarantined=report.stored_readings + report.quarantined,
    )
    return join_locations(
        warehouse.measurements.read(), warehouse.locations.read()
    ).select(*STAGING_COLUMNS)


def guarded_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try appending all staged rows to a populated warehouse, then new stations' rows twice; return each outcome."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _copy_warehouse(spark, snapshot)
    new_station_rows_df = snapshot.staged_readings.join(
        snapshot.locations, "location_id", "left_anti"
    )
    outcomes = []
    for attempt, batch_df in enumerate(
        [snapshot.staged_readings, new_station_rows_df, new_station_rows_df], start=1
    ):
        load = Load(batch_df, warehouse, f"attempt-{attempt}")
        conflict_count = 0
        try:
            load.run()
        except LoadRefused as exc:
            log.warning("attempt %d was refused: %s", attempt, exc)
            conflict_count = exc.clashing_stations
        valid_count, *stored_counts = run_concurrently(
            spark,
            load.checked.valid.count,
            warehouse.locations.read().count,
            warehouse.measurements.read().count,
        )
        outcomes.append(
            (attempt, valid_count, conflict_count, not conflict_count, *stored_counts)
        )
    return literal_rows(
        spark,
        "attempt int, offered_lines bigint, clashing_stations bigint, accepted boolean, "
        "locations_after bigint, measurements_after bigint",
        outcomes,
    )


def restart_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after writing its stations, restart it, rerun it and return control totals per station."""
    staged_df = Snapshot(spark, data_dir).staged_readings
    warehouse_dir = create_scratch_folder(spark, "restart")
    Load(staged_df, Warehouse(warehouse_dir), LOAD_ID).append_stations()
    for _ in ("restart", "rerun"):
        Load(staged_df, Warehouse(warehouse_dir), LOAD_ID).run()
    warehouse = Warehouse(warehouse_dir)
    totals_df = (
        warehouse.measurements.read().groupBy("location_id").agg(*reading_totals())
    )
    return warehouse.locations.read().join(totals_df, "location_id")


def load_relational_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging CSV into a database with key constraints and return totals per city and pollutant.

    Connects to the database at ``AIRLENS_JDBC_URL``. If it is unset, local mode uses an embedded database.
    """
    work_dir = create_scratch_folder(spark, "database")
    database = (
        Database.from_environment(spark)
        if URL_VARIABLE in os.environ
        else Database.embedded(work_dir)
    )
    load_database(
        round_trip_staged_lines(Snapshot(spark, data_dir), work_dir),
        database,
        work_dir / "reports",
    )
    series_totals_df = (
        database.read("measurements")
        .groupBy(*STATION_SERIES_KEYS)
        .agg(*reading_totals())
    )
    return (
        join_locations(series_totals_df, database.read("locations"))
        .groupBy(*CITY_SERIES_KEYS)
        .agg(
            count("*").alias("stations"),
            F.sum("readings").alias("readings"),
            F.sum("value_sum").cast(READING_SUM_TYPE).alias("value_sum"),
        )
    )


def responses_to_ranking(
    spark: SparkSession, data_dir: str, *, scope: PullScope = DEFAULT_SCOPE
) -> DataFrame:
    """Run the pipeline from landed responses through staging to the warehouse and return the city ranking."""
    work_dir = create_scratch_folder(spark, "run")
    landing = land_pull_inputs(Snapshot(spark, data_dir), work_dir)
    return end_to_end.run_pipeline(
        landing, work_dir / "runs", create_temp_warehouse(work_dir), scope
    )


def upsert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged stations into a copy of the locations table and return each station with its merge action."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    warehouse.locations.append(snapshot.locations)
    merged_df = Load(snapshot.staged_readings, warehouse, LOAD_ID).merge_stations()
    return warehouse.locations.read().join(
        merged_df.select("location_id", "action"), "location_id"
    )


def upsert_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged readings into a copy of the measurements table and return each reading with its origin."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    warehouse.measurements.append(snapshot.measurements, laid_out=True)
    is_new = col("id") > warehouse.measurements.manifest().last_id
    load = Load(snapshot.staged_readings, warehouse, LOAD_ID)
    run_concurrently(spark, load.quarantine, load.merge_readings)
    return (
        warehouse.measurements.read()
        .withColumn("origin", when(is_new, "staged").otherwise("stored"))
        .drop("id")
    )


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily city means, append the staged readings, refresh the affected days and return all means."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _copy_warehouse(spark, snapshot)
    upkeep.rebuild_daily_means(warehouse)
    upkeep.append_and_refresh(snapshot.staged_readings, warehouse, LOAD_ID)
    is_refreshed = col("refreshed_by").eqNullSafe(LOAD_ID)
    return (
        warehouse.daily_means.read()
        .withColumn("refreshed", is_refreshed)
        .drop("refreshed_by")
    )


def expire_old_readings(
    spark: SparkSession, data_dir: str, *, scope: PullScope = DEFAULT_SCOPE
) -> DataFrame:
    """Archive readings older than the lookback window from a copy of the table and return live and archive totals."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    warehouse.measurements.append(Snapshot(spark, data_dir).measurements, laid_out=True)
    upkeep.archive_old_readings(warehouse, scope.run_date, scope.lookback_days)
    live_df = warehouse.measurements.read().withColumn("store", lit("live"))
    combined_df = live_df.unionByName(
        warehouse.archive.read().withColumn("store", lit("archive"))
    )
    return combined_df.groupBy(
        "store", "parameter", format_year_month(col("date")).alias("month")
    ).agg(*reading_totals())
