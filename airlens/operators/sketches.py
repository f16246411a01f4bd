"""Approximate aggregations using bounded-size sketches that are built in one pass and merged across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from airlens.functions.dates import format_year_month
from airlens.operators.daily import apply_sanity_caps, join_locations
from airlens.schemas import CITY_SERIES_KEYS

PERCENTILES = (50, 90, 98)
ALL_MONTHS = "all"

# 2^14 registers give distinct counts with a standard error of 0.8%.
_REGISTER_BITS = 14
# Tracking this many stations keeps the frequent-items sketch's count error below 0.2% of its input rows.
_TRACKED_STATIONS = 2000


def approx_reading_percentiles(
    measurements: DataFrame, locations: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of the readings within the sanity caps, per city and pollutant.

    The relative rank error is about 1 / ``accuracy``.
    """
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    return (
        join_locations(apply_sanity_caps(measurements), locations)
        .groupBy(*CITY_SERIES_KEYS)
        .agg(
            count("*").alias("readings"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def coverage_sketches(measurements: DataFrame) -> DataFrame:
    """Count non-null readings and build HyperLogLog sketches of stations and station-days per pollutant and month."""
    return (
        measurements.filter(col("value").isNotNull())
        .groupBy("parameter", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("location_id", _REGISTER_BITS).alias("stations"),
            hll_sketch_agg(xxhash64("location_id", "date"), _REGISTER_BITS).alias(
                "station_days"
            ),
        )
        .withColumn("month", format_year_month(col("month")))
    )


def approx_network_coverage(sketches: DataFrame) -> DataFrame:
    """Merge ``coverage_sketches`` output into coverage estimates per pollutant, by month and over all months.

    A month may have several sketches, for example one per load.
    """
    return (
        sketches.withColumn("month", explode(array("month", lit(ALL_MONTHS))))
        .groupBy("parameter", "month")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
            hll_sketch_estimate(hll_union_agg("station_days")).alias(
                "approx_station_days"
            ),
        )
    )


def approx_heavy_stations(
    measurements: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Return the heavy hitters: stations estimated to supply at least ``min_share`` of a pollutant's readings.

    Only one small sketch per pollutant and task is shuffled, regardless of the number of stations. The default
    threshold includes every station with at least 2% and none under 1%.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError(
            f"min_share must be from 0.005, which the sketch can still resolve, to 1; got {min_share}"
        )
    most_frequent = expr(
        f"approx_top_k(location_id, {int(2 / min_share)}, {_TRACKED_STATIONS})"
    )
    return (
        measurements.groupBy("parameter")
        .agg(count("*").alias("total_readings"), most_frequent.alias("stations"))
        .select(
            "parameter",
            "total_readings",
            inline("stations").alias("location_id", "approx_readings"),
        )
        .filter(col("approx_readings") >= col("total_readings") * min_share)
        .select("parameter", "location_id", "total_readings", "approx_readings")
    )
