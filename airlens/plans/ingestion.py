"""Ingestion queries that transform API responses into the station catalog and the staging CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from airlens.jobs import catalog, ingest
from airlens.operators import identity, pull, replies, stations
from airlens.plans.rehearsal import DEFAULT_SCOPE, land_pull_inputs
from airlens.schemas import STAGING_COLUMNS
from airlens.sources.landing import Landing, scan_catalog_json, write_catalog_json
from airlens.sources.scratch import create_scratch_folder
from airlens.sources.snapshot import Snapshot
from airlens.sources.staging import append_readings_csv, scan_readings_csv
from airlens.standards import PullScope


def scan_station_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the station listing pages into typed rows and quarantine unreadable pages."""
    listing_df = catalog.read_station_listing(
        Snapshot(spark, data_dir).station_responses,
        create_scratch_folder(spark, "listing"),
    )
    return listing_df.select(
        "response_id",
        "position",
        "id",
        "name",
        "locality",
        col("datetime_last.utc").alias("last_utc"),
        coalesce(array_size("sensors"), lit(0)).alias("sensor_count"),
    )


def refresh_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the landed station listing as the catalog and return the top 15 cities by station count."""
    work_dir = create_scratch_folder(spark, "catalog")
    responses_df = Snapshot(spark, data_dir).station_responses
    catalog_df = catalog.refresh_station_catalog(
        responses_df, work_dir / "catalog", work_dir / "reports"
    )
    return stations.top_cities_by_stations(stations.city_station_summary(catalog_df))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations added, removed or changed between the saved catalog and the latest listing."""
    snapshot = Snapshot(spark, data_dir)
    listing_df = replies.explode_station_pages(
        replies.parse_station_pages(snapshot.station_responses)
    )
    return stations.catalog_changes(
        snapshot.station_catalog, replies.get_latest_stations(listing_df)
    )


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city, last update and pollutants for each entry in the saved JSON catalog."""
    catalog_dir = create_scratch_folder(spark, "catalog")
    write_catalog_json(Snapshot(spark, data_dir).station_catalog, catalog_dir)
    return stations.station_profile(scan_catalog_json(catalog_dir))


def target_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations in the target cities, with New Delhi normalized to Delhi."""
    return stations.target_stations(Snapshot(spark, data_dir).station_catalog)


def search_stations(
    spark: SparkSession, data_dir: str, *, text: str = "delhi"
) -> DataFrame:
    """Return the catalog entries whose name or locality contains ``text``."""
    matches_df = stations.search_stations(
        Snapshot(spark, data_dir).station_catalog, text
    )
    return matches_df.select("entry_no", "id", "name", "locality")


def city_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station count and tracked pollutants for each city in the catalog."""
    return stations.city_station_summary(Snapshot(spark, data_dir).station_catalog)


def top_cities_by_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cities by station count in the saved catalog."""
    return stations.top_cities_by_stations(city_station_summary(spark, data_dir))


def completed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that a resumed pull will skip because they already have a staged row."""
    return stations.completed_stations(Snapshot(spark, data_dir).staged_readings)


def pending_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target stations that a resumed pull still has to fetch."""
    return stations.pending_stations(
        target_stations(spark, data_dir), Snapshot(spark, data_dir).staged_readings
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station IDs by site so that the history of a re-registered site can be linked across IDs."""
    snapshot = Snapshot(spark, data_dir)
    return identity.station_identity_groups(
        snapshot.station_catalog, snapshot.sensor_listings
    )


def scan_sensor_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current sensors from landed JSON listings and flag the core pollutants."""
    landing = Landing(create_scratch_folder(spark, "landing"))
    landing.land("sensor_listings", Snapshot(spark, data_dir).sensor_listings)
    return replies.get_current_sensors(landing.sensor_listings).withColumn(
        "is_core", replies.is_core_parameter()
    )


def scan_day_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed daily JSON responses and explode them into daily rows, dated by local time."""
    landing = Landing(create_scratch_folder(spark, "landing"))
    landing.land("day_responses", Snapshot(spark, data_dir).day_responses)
    return replies.explode_day_responses(
        landing.day_responses.dropDuplicates(["response_id"])
    ).drop("fetched_at")


def join_station_sensor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest value of each sensor-day to its station, for all cities, pollutants and dates."""
    snapshot = Snapshot(spark, data_dir)
    sensors_df = replies.get_current_sensors(snapshot.sensor_listings)
    station_sensors_df = pull.join_station_sensors(
        stations.catalog_stations(snapshot.station_catalog), sensors_df
    )
    sensor_days_df = replies.get_latest_sensor_days(
        replies.extract_valid_days(snapshot.day_responses)
    )
    return pull.join_station_sensor_days(station_sensors_df, sensor_days_df).select(
        "sensor_id", *STAGING_COLUMNS
    )


def failed_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store failed requests separately and return the affected stations and sensors with their recovery status."""
    failures_df = ingest.report_failed_requests(
        Snapshot(spark, data_dir), create_scratch_folder(spark, "requests")
    )
    return failures_df.select(
        "kind", "subject_id", "failed_replies", "rate_limited", "recovered"
    )


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily values that the API revised between overlapping pulls."""
    return replies.reading_revisions(Snapshot(spark, data_dir).day_responses)


def sensor_backfill_plan(
    spark: SparkSession, data_dir: str, *, scope: PullScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the date ranges to backfill per sensor, which resuming at station level would miss."""
    snapshot = Snapshot(spark, data_dir)
    return pull.sensor_backfill_plan(
        snapshot.sensor_listings, snapshot.day_responses, scope
    )


def trial_pull(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "delhi",
    scope: PullScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return readings from all sensors of the first three matching stations, as a smoke test before the full pull."""
    return ingest.trial_pull(
        Snapshot(spark, data_dir), create_scratch_folder(spark, "trial"), scope, text
    )


def ingest_daily_readings(
    spark: SparkSession, data_dir: str, *, scope: PullScope = DEFAULT_SCOPE
) -> DataFrame:
    """Flatten landed JSON into a new staging CSV and read it back."""
    work_dir = create_scratch_folder(spark, "ingest")
    ingest.ingest_readings(
        land_pull_inputs(Snapshot(spark, data_dir), work_dir),
        work_dir / "staging",
        work_dir / "reports",
        scope,
    )
    ingest.profile_staging(work_dir / "staging", work_dir / "reports")
    return scan_readings_csv(work_dir / "staging").withColumn(
        "date", col("date").cast("date")
    )


def resume_daily_ingest(
    spark: SparkSession, data_dir: str, *, scope: PullScope = DEFAULT_SCOPE
) -> DataFrame:
    """Append pending stations' readings to an interrupted pull's staging CSV and return the full CSV."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = create_scratch_folder(spark, "resume")
    append_readings_csv(snapshot.staged_readings, work_dir / "staging")
    ingest.ingest_readings(snapshot, work_dir / "staging", work_dir / "reports", scope)
    return scan_readings_csv(work_dir / "staging")
