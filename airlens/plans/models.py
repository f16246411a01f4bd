"""Queries that fit a model to the readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airlens.models import (
    apportionment,
    clusters,
    faults,
    imputation,
    next_day,
    offsets,
)
from airlens.operators import units
from airlens.plans.reports import city_daily_avg
from airlens.sources.scratch import create_scratch_folder
from airlens.sources.snapshot import Snapshot

# Train/test cutoffs. Models train only on earlier dates and are scored from the cutoff onward.
NEXT_DAY_CUTOFF = date(2026, 7, 1)
FAULT_CUTOFF = date(2026, 6, 1)


def forecast_next_day(
    spark: SparkSession, data_dir: str, *, cutoff: date = NEXT_DAY_CUTOFF
) -> DataFrame:
    """Forecast each city's pollutant levels one day ahead and return the predicted and actual values."""
    return next_day.forecast_next_day(
        city_daily_avg(spark, data_dir), cutoff, create_scratch_folder(spark, "model")
    )


def predict_next_day_breach(
    spark: SparkSession, data_dir: str, *, cutoff: date = NEXT_DAY_CUTOFF
) -> DataFrame:
    """Return the probability that a city breaches a WHO guideline the next day, with the actual outcome."""
    daily_avg_df = city_daily_avg(spark, data_dir)
    thresholds_df = Snapshot(spark, data_dir).thresholds
    return next_day.predict_next_day_breach(
        daily_avg_df, thresholds_df, cutoff, create_scratch_folder(spark, "model")
    )


def classify_sensor_faults(
    spark: SparkSession, data_dir: str, *, cutoff: date = FAULT_CUTOFF
) -> DataFrame:
    """Score each recent reading with a fault classifier trained on analysts' labels for earlier readings."""
    snapshot = Snapshot(spark, data_dir)
    return faults.classify_sensor_faults(
        snapshot.measurements,
        snapshot.locations,
        snapshot.fault_reviews,
        cutoff,
        create_scratch_folder(spark, "model"),
    )


def impute_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute station readings during outages, and on held-out days for validation."""
    snapshot = Snapshot(spark, data_dir)
    return imputation.impute_missing_days(
        snapshot.measurements, snapshot.locations, create_scratch_folder(spark, "gaps")
    )


def station_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's systematic bias relative to its city's daily level."""
    snapshot = Snapshot(spark, data_dir)
    return offsets.station_offsets(snapshot.measurements, snapshot.locations)


def cluster_city_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by pollutant profile."""
    return clusters.cluster_city_profiles(
        city_daily_avg(spark, data_dir), create_scratch_folder(spark, "clusters")
    )


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each city's pollution from traffic, dust, industry and other sources."""
    snapshot = Snapshot(spark, data_dir)
    daily_avg_df = units.unit_converted_daily_avg(
        snapshot.measurements, snapshot.locations
    )
    return apportionment.source_apportionment(
        daily_avg_df, create_scratch_folder(spark, "sources")
    )
