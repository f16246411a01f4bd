"""Data quality queries for the stored readings and their stations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airlens.jobs import upkeep
from airlens.operators import clipping, daily, quality, sketches, station_health
from airlens.sources.scratch import create_scratch_folder
from airlens.sources.snapshot import Snapshot

# Days on which a Mumbai sensor reported PM2.5 values hundreds of times higher than its neighbours.
SUSPECT_DATES = (date(2026, 5, 1), date(2026, 5, 2), date(2026, 5, 8))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with data for each city and pollutant."""
    snapshot = Snapshot(spark, data_dir)
    return quality.coverage_report(snapshot.measurements, snapshot.locations).orderBy(
        "city", "parameter"
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges for each pollutant a city measures, including leading and trailing gaps."""
    snapshot = Snapshot(spark, data_dir)
    return quality.coverage_gaps(snapshot.measurements, snapshot.locations)


def outlier_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str = "Mumbai",
    parameter: str = "pm25",
    dates: Sequence[date] = SUSPECT_DATES,
) -> DataFrame:
    """Return a city's raw readings of a pollutant on suspect dates, to distinguish sensor faults from real events."""
    snapshot = Snapshot(spark, data_dir)
    return quality.outlier_drilldown(
        snapshot.measurements_around(dates), snapshot.locations, city, parameter, dates
    )


def apply_sanity_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings within the sanity caps, with station name and city. All reports use these readings."""
    snapshot = Snapshot(spark, data_dir)
    valid_df = daily.apply_sanity_caps(snapshot.measurements)
    return daily.join_locations(valid_df, snapshot.locations).select(
        *valid_df.columns, "location_name", "city"
    )


def sanity_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into valid and quarantined by the sanity caps and return an audit covering all of them."""
    snapshot = Snapshot(spark, data_dir)
    return upkeep.audit_sanity_caps(
        snapshot.measurements, snapshot.locations, create_scratch_folder(spark, "audit")
    )


def cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the sanity caps change daily city means and which false breaches they prevent."""
    snapshot = Snapshot(spark, data_dir)
    return quality.cap_impact(
        snapshot.measurements, snapshot.locations, snapshot.thresholds
    )


def unit_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings whose unit differs from that of the thresholds they are compared against."""
    snapshot = Snapshot(spark, data_dir)
    return quality.unit_mismatch_report(
        snapshot.measurements, snapshot.locations, snapshot.thresholds
    )


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-dates whose readings are all duplicated and therefore overweighted in the means."""
    return quality.find_duplicate_loads(Snapshot(spark, data_dir).measurements)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 20 raw readings per city and pollutant for manual review."""
    snapshot = Snapshot(spark, data_dir)
    return quality.review_sample(snapshot.measurements, snapshot.locations)


def cross_station_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that report more than ten times their city's median on the same day."""
    snapshot = Snapshot(spark, data_dir)
    return station_health.cross_station_outliers(
        snapshot.measurements, snapshot.locations
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report an identical value on consecutive days."""
    return station_health.stuck_sensor_runs(Snapshot(spark, data_dir).measurements)


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's outages per pollutant."""
    return station_health.station_completeness(Snapshot(spark, data_dir).measurements)


def station_city_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each station tracks the other stations in its city."""
    snapshot = Snapshot(spark, data_dir)
    return station_health.station_city_agreement(
        snapshot.measurements, snapshot.locations
    )


def particle_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each station's PM2.5 exceeds its PM10, which is physically impossible."""
    snapshot = Snapshot(spark, data_dir)
    return station_health.particle_ratio_check(
        snapshot.measurements, snapshot.locations
    )


def clipped_daily_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily city means after iteratively removing outliers."""
    snapshot = Snapshot(spark, data_dir)
    return clipping.clipped_daily_avg(snapshot.measurements, snapshot.locations)


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of station readings for each city and pollutant."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.approx_reading_percentiles(
        snapshot.measurements, snapshot.locations
    )


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting stations and station-days, per month and overall, from stored sketches."""
    return upkeep.summarise_network_coverage(
        Snapshot(spark, data_dir).measurements, create_scratch_folder(spark, "coverage")
    )


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: stations that supply a disproportionate share of a pollutant's readings."""
    return sketches.approx_heavy_stations(Snapshot(spark, data_dir).measurements)
