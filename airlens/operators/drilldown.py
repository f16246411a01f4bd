"""Drill-down aggregations of valid readings below city level, by station and by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    trunc,
)

from airlens.functions.dates import format_year_month
from airlens.functions.decimals import (
    mean_level,
    mean_reading,
    pooled_mean,
    to_thousandths,
)
from airlens.operators.daily import (
    ROLLUP_SUMS,
    READING_SUMS,
    apply_sanity_caps,
    aggregate_city_days,
    join_locations,
    aggregate_station_weeks,
)
from airlens.operators.ordering import top_per_key
from airlens.operators.weeks import unpack_weeks
from airlens.schemas import CITY_DAY_KEYS, CITY_SERIES_KEYS, STATION_SERIES_KEYS

DRILL_PATH = ["parameter", "city", "location_id", "month"]


def drilldown_totals(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute counts, means and maxima at each ``depth`` of the pollutant, city, station, month hierarchy.

    Readings are pre-aggregated by station and month, so the four grouping sets do not replicate the raw rows.
    """
    station_months = (
        apply_sanity_caps(measurements)
        .groupBy(*STATION_SERIES_KEYS, trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("readings"),
            F.sum(to_thousandths("value")).alias("total"),
            F.max("value").alias("max_value"),
        )
        .withColumn("month", format_year_month(col("month")))
    )
    grouping_sets = [DRILL_PATH[:depth] for depth in range(1, len(DRILL_PATH) + 1)]
    totals = (
        join_locations(station_months, locations)
        .groupingSets(grouping_sets, *DRILL_PATH)
        .agg(
            (len(DRILL_PATH) - bit_count(grouping_id())).alias("depth"),
            F.sum("readings").alias("readings"),
            count_distinct("location_id").alias("stations"),
            pooled_mean("total", "readings").alias("mean_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    return totals.select(
        "depth", *DRILL_PATH, "readings", "stations", "mean_value", "max_value"
    )


def worst_stations(
    measurements: DataFrame, locations: DataFrame, k: int = 3, min_days: int = 30
) -> DataFrame:
    """Return the top ``k`` stations by mean of daily means per city and pollutant, breaking ties by lowest ID."""
    station_means = (
        unpack_weeks(
            aggregate_station_weeks(apply_sanity_caps(measurements), **READING_SUMS),
            *READING_SUMS,
        )
        .select(*STATION_SERIES_KEYS, mean_level("total", "readings").alias("day_mean"))
        .groupBy(*STATION_SERIES_KEYS)
        .agg(mean_reading("day_mean").alias("mean_value"), count("*").alias("days"))
        .filter(col("days") >= min_days)
    )
    order_by = [desc("mean_value"), "location_id"]
    return top_per_key(
        join_locations(station_means, locations), CITY_SERIES_KEYS, order_by, k, "place"
    ).select(
        *CITY_SERIES_KEYS, "place", "location_id", "location_name", "mean_value", "days"
    )


def station_weighted_daily_avg(
    measurements: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute the mean of all readings and the equally weighted mean of station means per city, pollutant and date."""
    weeks = aggregate_station_weeks(
        apply_sanity_caps(measurements), **READING_SUMS, mean=("avg", "value")
    )
    return aggregate_city_days(
        weeks,
        locations,
        **ROLLUP_SUMS,
        stations=("count", "mean"),
        mean=("avg", "mean"),
    ).select(
        *CITY_DAY_KEYS,
        "readings",
        "stations",
        (col("total") / (col("readings") * 1000)).alias("reading_mean"),
        (col("mean") / 1000).alias("station_mean"),
    )
