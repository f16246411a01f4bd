"""Join stations, sensors and daily values into flat readings, and identify missing data to backfill."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    least,
    lit,
)

from airlens.functions.dates import count_days_inclusive
from airlens.operators import replies
from airlens.operators.skew import splittable_join
from airlens.operators.sparse_joins import split_candidates
from airlens.schemas import STAGING_COLUMNS
from airlens.standards import CORE_PARAMETERS, LOOKBACK_DAYS, PullScope


def filter_lookback(
    df: DataFrame, run_date: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter to rows dated from ``lookback_days`` before the run date through the run date, inclusive."""
    return df.filter(
        col("date").between(run_date - timedelta(days=lookback_days), run_date)
    )


def join_station_sensors(stations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Inner join sensors to their stations. Stations without sensors are dropped."""
    return splittable_join(sensors, stations, ["location_id"])


def select_target_sensors(
    stations: DataFrame,
    listings: DataFrame,
    parameters: Sequence[str] = CORE_PARAMETERS,
) -> DataFrame:
    """Return the current sensors for the given stations and pollutants, joined to their station columns."""
    return join_station_sensors(
        stations,
        replies.filter_core_parameters(
            replies.get_current_sensors(listings), parameters
        ),
    )


def join_station_sensor_days(
    station_sensors: DataFrame, sensor_days: DataFrame
) -> DataFrame:
    """Inner join daily readings to their sensor and station columns. Sensors without readings are dropped."""
    return splittable_join(sensor_days, station_sensors, ["sensor_id"])


def flatten_readings(joined: DataFrame) -> DataFrame:
    """Select the available staging columns. This drops the sensor id, so co-located sensors may yield duplicates."""
    return joined.select(*(name for name in STAGING_COLUMNS if name in joined.columns))


def pull_readings(
    station_sensors: DataFrame, day_responses: DataFrame, scope: PullScope
) -> DataFrame:
    """Return one flat reading per target sensor and date in the lookback window, from the latest response for it.

    Nearly all responses for other sensors are filtered out at scan time, before they are exploded. The rest are
    dropped by the station join, which runs only after the shuffle that selects each day's latest version.
    """
    candidates, _ = split_candidates(day_responses, station_sensors, ["sensor_id"])
    sensor_days = filter_lookback(
        replies.explode_day_responses(candidates), scope.run_date, scope.lookback_days
    )
    return flatten_readings(
        join_station_sensor_days(
            station_sensors, replies.get_latest_sensor_days(sensor_days)
        )
    )


def find_skipped_entities(
    stations: DataFrame, station_sensors: DataFrame, request_log: DataFrame
) -> DataFrame:
    """Return the stations and sensors in a pull whose requests all failed, with the last request's status."""
    entities = stations.select(
        lit("station").alias("kind"), col("location_id").alias("subject_id")
    ).unionByName(
        station_sensors.select(
            lit("sensor").alias("kind"), col("sensor_id").alias("subject_id")
        )
    )
    failed_entities = replies.summarize_failed_requests(request_log).filter(
        ~col("answered")
    )
    return failed_entities.join(entities, ["kind", "subject_id"], "left_semi").select(
        "kind", "subject_id", "last_status", "failed_replies"
    )


def sensor_backfill_plan(
    listings: DataFrame, day_responses: DataFrame, scope: PullScope
) -> DataFrame:
    """Return each in-scope sensor's date ranges in the lookback window that no successful response covers.

    Ranges are never exploded into dates. They are clipped to the lookback window and deduplicated to the longest per
    start date, so a sensor has at most one per lookback day. A sentinel range just after the run date exposes the
    trailing gap.
    """
    start_date = lit(scope.first_date)
    end_date = lit(scope.run_date)
    sensors = replies.filter_core_parameters(
        replies.get_current_sensors(listings), scope.parameters
    )
    covered_ranges = (
        day_responses.filter(replies.is_successful() & col("body.results").isNotNull())
        .select(
            "sensor_id",
            greatest("date_from", start_date).alias("start"),
            least("date_to", end_date).alias("end"),
        )
        .filter(col("start") <= col("end"))
        .groupBy("sensor_id", "start")
        .agg(F.max("end").alias("end"))
    )
    sentinel_ranges = sensors.select(
        "sensor_id",
        date_add(end_date, 1).alias("start"),
        date_add(end_date, 1).alias("end"),
    )
    preceding_window = (
        Window.partitionBy("sensor_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = covered_ranges.unionByName(sentinel_ranges).select(
        "sensor_id",
        coalesce(date_add(F.max("end").over(preceding_window), 1), start_date).alias(
            "missing_from"
        ),
        date_sub("start", 1).alias("missing_to"),
    )
    return (
        gaps.withColumn("days", count_days_inclusive("missing_from", "missing_to"))
        .filter(col("days") > 0)
        .join(sensors.select("sensor_id", "location_id"), "sensor_id")
    )
