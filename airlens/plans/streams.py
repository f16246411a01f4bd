"""Queries that replay a table through a streaming job and return the job's final output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlens.operators import pull, stations
from airlens.operators.daily import join_locations
from airlens.plans.loading import reading_totals
from airlens.plans.rehearsal import replay
from airlens.schemas import STATION_SERIES_KEYS
from airlens.sources.folders import Folder
from airlens.sources.landing import json_writer, stream_day_responses
from airlens.sources.scratch import materialize, create_scratch_folder
from airlens.sources.snapshot import Snapshot
from airlens.sources.staging import csv_writer, stream_staged_lines
from airlens.sources.warehouse import Warehouse
from airlens.streaming.loading import WarehouseLoader
from airlens.streaming.readings import (
    BreachAlerter,
    CityScoreUpdater,
    StationActivityTracker,
)
from airlens.streaming.replies import (
    LatestReadingsUpdater,
    ReadingIngest,
    RequestHealthTracker,
)
from airlens.streaming.runner import stream_measurements

_StreamStarter = Callable[[DataFrame], StreamingQuery]


def _replay_day_responses(
    snapshot: Snapshot, work_dir: Folder, start: _StreamStarter
) -> None:
    replay(
        snapshot.day_responses,
        "response_id",
        json_writer,
        work_dir,
        lambda input_dir: start(stream_day_responses(input_dir)),
    )


def _replay_measurements(
    snapshot: Snapshot, work_dir: Folder, start: _StreamStarter
) -> None:
    replay(
        snapshot.measurements,
        "id",
        lambda df: df.write.format("parquet"),
        work_dir,
        lambda input_dir: start(stream_measurements(input_dir)),
    )


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming daily responses and append the readings for the target stations."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = create_scratch_folder(spark, "stream")
    sensors = pull.select_target_sensors(
        stations.target_stations(snapshot.station_catalog), snapshot.sensor_listings
    )
    job = ReadingIngest(work_dir / "output", materialize(sensors))
    _replay_day_responses(snapshot, work_dir, job.start)
    return job.readings.read()


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest value per sensor and day, handling overlapping, revised and late responses."""
    work_dir = create_scratch_folder(spark, "stream")
    job = LatestReadingsUpdater(work_dir / "output")
    _replay_day_responses(Snapshot(spark, data_dir), work_dir, job.start)
    return job.current.read().select("sensor_id", "date", "value", "response_id")


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of successful, rate-limited and failed requests, and of days delivered."""
    work_dir = create_scratch_folder(spark, "stream")
    job = RequestHealthTracker(work_dir / "output")
    _replay_day_responses(Snapshot(spark, data_dir), work_dir, job.start)
    return job.hourly.read()


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging files as they arrive and return totals of the stored readings per station and pollutant."""
    work_dir = create_scratch_folder(spark, "stream")
    warehouse = Warehouse(work_dir / "warehouse")
    job = WarehouseLoader(work_dir / "state", warehouse)
    lines = Snapshot(spark, data_dir).staged_readings
    replay(
        lines,
        "line_no",
        csv_writer,
        work_dir,
        lambda input_dir: job.start(stream_staged_lines(input_dir, numbered=True)),
    )
    grouped_readings = warehouse.measurements.read().groupBy(*STATION_SERIES_KEYS)
    totals = grouped_readings.agg(*reading_totals(), F.max("date").alias("latest_date"))
    return join_locations(totals, warehouse.locations.read()).select(
        *STATION_SERIES_KEYS,
        "location_name",
        "city",
        "readings",
        "value_sum",
        "latest_date"
    )


def stream_city_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily city AQI, correcting for late-arriving readings."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = create_scratch_folder(spark, "stream")
    job = CityScoreUpdater(work_dir / "output", snapshot.locations, snapshot.thresholds)
    _replay_measurements(snapshot, work_dir, job.start)
    return job.scores.read().drop("total", "readings")


def stream_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a station exceeds the national standard for three consecutive days."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = create_scratch_folder(spark, "stream")
    job = BreachAlerter(work_dir / "output", snapshot.locations, snapshot.thresholds)
    _replay_measurements(snapshot, work_dir, job.start)
    return job.alerts.read()


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last reporting date and activity status."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = create_scratch_folder(spark, "stream")
    job = StationActivityTracker(work_dir / "output")
    _replay_measurements(snapshot, work_dir, job.start)
    return job.states(snapshot.locations)
