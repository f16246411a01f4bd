"""Base transformations for all reports: reading validation, daily city means and scoring.

Units are ignored. Readings are assumed to be in the same unit as the caps and limits they are compared with.
"""

import functools
import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from airlens.functions import scoring
from airlens.functions.decimals import mean_level, to_thousandths
from airlens.operators.skew import splittable_join
from airlens.operators.weeks import Measure, pack_weeks, rollup_weeks, unpack_weeks
from airlens.schemas import CITY_DAY_KEYS, CITY_SERIES_KEYS, STATION_SERIES_KEYS
from airlens.sources.scratch import materialize
from airlens.standards import SANITY_CAPS, SEVERITY_TIERS

# Partial aggregates for an exact mean: first over each station's readings, then over each city's stations.
READING_SUMS = {"total": ("sum", "value"), "readings": ("count", "value")}
ROLLUP_SUMS = {"total": ("sum", "total"), "readings": ("sum", "readings")}


def within_cap(caps: Mapping[str, int] = SANITY_CAPS) -> Column:
    """Build a predicate matching readings whose pollutant has a cap and whose value does not exceed it.

    An OR of simple comparisons can be pushed down to the Parquet scan, unlike a map lookup.
    """
    conditions = [
        (col("parameter") == parameter) & (col("value") <= cap)
        for parameter, cap in caps.items()
    ]
    return functools.reduce(operator.or_, conditions, lit(False))


def apply_sanity_caps(
    measurements: DataFrame, caps: Mapping[str, int] = SANITY_CAPS
) -> DataFrame:
    """Drop readings that are null, exceed their cap or have no cap for their pollutant. Negative readings are kept."""
    return measurements.filter(within_cap(caps))


def join_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each station's name and city, dropping rows for unknown stations.

    The locations table grows with the data, so there is no broadcast hint. Spark broadcasts it below the auto-broadcast
    threshold and shuffles both sides above it, so callers aggregate by station first where possible. When individual
    readings are needed, adaptive query execution splits the skewed partitions of high-volume stations.
    """
    return df.join(locations, "location_id")


def semi_join_readings(measurements: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter readings to the stations, and optionally pollutants, in ``keys_df`` before any aggregation.

    ``keys_df`` is materialized first so that Spark has accurate size statistics and can broadcast one city's stations
    even when the full locations table is too large.
    """
    return splittable_join(
        measurements, materialize(keys_df), keys_df.columns, "left_semi"
    )


def join_thresholds(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the WHO and CPCB limits, dropping rows for pollutants without a threshold row.

    The thresholds table is configuration with one row per pollutant and does not grow with the data, so it is broadcast.
    """
    limits = thresholds.select("parameter", "who_limit", "cpcb_limit")
    return df.join(broadcast(limits), "parameter").select(
        *df.columns, "who_limit", "cpcb_limit"
    )


def left_join_thresholds(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the WHO and CPCB limits and ``has_threshold``. The limits are null for pollutants without a threshold row."""
    limits = thresholds.select(
        "parameter", "who_limit", "cpcb_limit", lit(True).alias("listed")
    )
    return df.join(broadcast(limits), "parameter", "left").select(
        *df.columns,
        "who_limit",
        "cpcb_limit",
        col("listed").isNotNull().alias("has_threshold"),
    )


def aggregate_station_weeks(readings: DataFrame, /, **measures: Measure) -> DataFrame:
    """Aggregate readings by station, pollutant and date, packed into weekly rows. ``value`` is scaled to thousandths.

    This removes skew: a gateway with thousands of sensors produces no more rows than any other station.
    """
    return pack_weeks(
        readings.withColumn("value", to_thousandths("value")),
        STATION_SERIES_KEYS,
        **measures,
    )


def aggregate_city_days(
    weeks: DataFrame, locations: DataFrame, **measures: Measure
) -> DataFrame:
    """Roll up ``aggregate_station_weeks`` output to one row per city-day where the first measure is not null."""
    return unpack_weeks(
        rollup_weeks(join_locations(weeks, locations), CITY_SERIES_KEYS, **measures),
        *measures,
    )


def city_daily_avg(
    measurements: DataFrame, locations: DataFrame, caps: Mapping[str, int] = SANITY_CAPS
) -> DataFrame:
    """Compute the mean of valid readings (``avg_value``) and ``stations_reporting`` per city, pollutant and date.

    Readings are weighted equally, so a station with two sensors counts twice in the mean and once as a station.
    """
    weeks = aggregate_station_weeks(
        apply_sanity_caps(measurements, caps), **READING_SUMS
    )
    city_days = aggregate_city_days(
        weeks, locations, **ROLLUP_SUMS, stations_reporting=("count", "total")
    )
    return city_days.select(
        *CITY_DAY_KEYS,
        mean_level("total", "readings").alias("avg_value"),
        "stations_reporting",
    )


def city_daily_aqi(
    daily: DataFrame,
    thresholds: DataFrame,
    tiers: Mapping[str, Decimal] = SEVERITY_TIERS,
) -> DataFrame:
    """Add the limits, the WHO limit ratio, the severity tier and the breach flag to daily means.

    Scoring uses the rounded mean: 15.004 rounds to 15.00 and does not breach a limit of 15.
    """
    level = col("avg_value")
    who_limit = col("who_limit")
    return join_thresholds(daily, thresholds).withColumns(
        {
            "times_who_limit": scoring.times_who_limit(level, who_limit),
            "aqi_category": scoring.aqi_category(level, col("cpcb_limit"), tiers),
            "breaches_who_limit": scoring.breaches_who_limit(level, who_limit),
        }
    )


def pivot_parameters(
    df: DataFrame, keys: Sequence[str], value_col: str, parameters: Sequence[str]
) -> DataFrame:
    """Pivot from one row per key and pollutant to one row per key with a column for each pollutant."""
    agg_exprs = [
        F.max(when(col("parameter") == parameter, col(value_col))).alias(parameter)
        for parameter in parameters
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
