"""Detect station faults that city-level reports hide: outliers, stuck sensors, outages and disagreement with peers.

Readings are aggregated to at most one row per station and day before any window function, so a gateway with thousands
of sensors does not skew the window partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    percentile,
    when,
)

from airlens.functions.dates import count_days_inclusive
from airlens.functions.decimals import (
    READING_TYPE,
    mean_reading,
    percentage,
    rounded_ratio,
)
from airlens.functions.statistics import correlation
from airlens.operators.daily import (
    apply_sanity_caps,
    join_locations,
    aggregate_station_weeks,
)
from airlens.operators.day_sets import day_runs, may_contain_streak, pack_days
from airlens.operators.ordering import doubled_median
from airlens.operators.skew import VALUES_PER_TASK, splittable_join
from airlens.operators.weeks import Measure, rollup_weeks, unpack_weeks
from airlens.schemas import (
    CITY_DAY_KEYS,
    CITY_SERIES_KEYS,
    STATION_DAY_KEYS,
    STATION_SERIES_KEYS,
)
from airlens.sources.scratch import materialize


def _peaks_with_city_stats(
    readings: DataFrame, locations: DataFrame, **city_measures: Measure
) -> DataFrame:
    """Return each station-day's maximum reading as ``peak``, in thousandths, with aggregates of its city-day's peaks."""
    station_weeks = join_locations(
        aggregate_station_weeks(readings, peak=("max", "value")),
        locations.select("location_id", "city"),
    )
    city_weeks = rollup_weeks(station_weeks, CITY_SERIES_KEYS, **city_measures)
    return unpack_weeks(
        splittable_join(station_weeks, city_weeks, [*CITY_SERIES_KEYS, "week"]),
        "peak",
        *city_measures,
    )


def _with_median_per_group(peaks: DataFrame) -> DataFrame:
    """Add ``doubled``, twice the city-day's median peak, using a window. Each city-day must fit in one task."""
    median = percentile("peak", 0.5).over(Window.partitionBy(*CITY_DAY_KEYS))
    return peaks.withColumn("doubled", (median * 2).cast("bigint"))


def _with_median_distributed(peaks: DataFrame) -> DataFrame:
    """Add ``doubled``, twice the city-day's median peak, computed across tasks for city-days of any size."""
    return splittable_join(
        peaks,
        doubled_median(peaks, CITY_DAY_KEYS, "peak", lit(1), "doubled"),
        CITY_DAY_KEYS,
    )


def cross_station_outliers(
    measurements: DataFrame,
    locations: DataFrame,
    factor: int = 10,
    min_stations: int = 3,
    stations_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return the station-days whose raw peak exceeds ``factor`` times the city median, where that median is positive.

    The minimum is a lower bound on the median, so the median is computed only where the maximum exceeds ``factor``
    times the minimum. City-days with more than ``stations_per_task`` stations use an exact, distributed median.
    """
    city_measures = {
        "stations": ("count", "peak"),
        "lowest": ("min", "peak"),
        "highest": ("max", "peak"),
    }
    candidates = (
        _peaks_with_city_stats(
            measurements.filter(col("value").isNotNull()), locations, **city_measures
        )
        .filter(
            (col("stations") >= min_stations)
            & (col("highest") > col("lowest") * factor)
        )
        .drop("lowest", "highest")
    )
    is_large = col("stations") > stations_per_task
    if (
        locations.groupBy("city")
        .agg(count("*").alias("stations"))
        .filter(is_large)
        .isEmpty()
    ):
        with_median = _with_median_per_group(candidates)
    else:
        candidates = materialize(candidates)
        with_median = _with_median_per_group(candidates.filter(~is_large)).unionByName(
            _with_median_distributed(candidates.filter(is_large))
        )
    peak = col("peak")
    twice_median = col("doubled")
    return with_median.filter(
        (twice_median > 0) & (peak * 2 > twice_median * factor)
    ).select(
        *STATION_DAY_KEYS,
        "city",
        rounded_ratio(peak.cast("decimal(11,0)"), lit(1000), READING_TYPE).alias(
            "station_value"
        ),
        rounded_ratio(
            twice_median.cast("decimal(11,0)"), lit(2000), "decimal(11,4)"
        ).alias("city_median"),
        "stations",
        (peak * 2 / twice_median).alias("times_median"),
    )


def stuck_sensor_runs(measurements: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dates on which a station reported an identical raw value.

    Most values occur on a single date, so their day sets are filtered out before sorting.
    """
    value_keys = [*STATION_SERIES_KEYS, "value"]
    day_sets = pack_days(
        measurements.filter(col("value").isNotNull()), value_keys
    ).filter(may_contain_streak(min_days))
    cumulative_missed = F.sum("missed").over(
        Window.partitionBy(*value_keys).orderBy("first_date")
    )
    first_date = F.min("first_date")
    last_date = F.max("last_date")
    return (
        day_runs(day_sets, value_keys)
        .withColumn("run", cumulative_missed)
        .groupBy(*value_keys, "run")
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            count_days_inclusive(first_date, last_date).alias("days"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def station_completeness(measurements: DataFrame) -> DataFrame:
    """Summarize the days reported and the outages between the first and last report, per station and pollutant."""
    day_sets = pack_days(
        measurements.filter(col("value").isNotNull()), STATION_SERIES_KEYS
    )
    first_date = F.min("first_date")
    last_date = F.max("last_date")
    days_reported = F.sum(count_days_inclusive("first_date", "last_date"))
    return (
        day_runs(day_sets, STATION_SERIES_KEYS)
        .groupBy(*STATION_SERIES_KEYS)
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            days_reported.alias("days_reported"),
            count_if(col("missed") > 0).alias("outages"),
            F.max("missed").alias("longest_outage"),
            percentage(
                days_reported, count_days_inclusive(first_date, last_date)
            ).alias("pct_complete"),
        )
    )


def station_city_agreement(
    measurements: DataFrame, locations: DataFrame, min_days: int = 10
) -> DataFrame:
    """Compare each station's daily peaks with its city peers', returning both means and the correlation per pollutant.

    The peer mean is derived from the city total minus the station's own peak, which avoids a pairwise self-join.
    """
    city_measures = {"stations": ("count", "peak"), "total": ("sum", "peak")}
    peaks = _peaks_with_city_stats(
        apply_sanity_caps(measurements), locations, **city_measures
    )
    with_peer_mean = peaks.filter(col("stations") > 1).withColumns(
        {
            "own": col("peak") / 1000,
            "peers": (col("total") - col("peak")) / (col("stations") - 1) / 1000,
        }
    )
    return (
        with_peer_mean.groupBy(*STATION_SERIES_KEYS, "city")
        .agg(
            count("*").alias("days"),
            avg("own").alias("own_mean"),
            avg("peers").alias("peer_mean"),
            correlation("own", "peers").alias("correlation"),
        )
        .filter(col("days") >= min_days)
    )


def particle_ratio_check(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Count the dates on which mean PM2.5 exceeded mean PM10, for each station that reports both.

    PM2.5 is a subset of PM10, so such a date indicates a sensor fault. Unlike the cross-station checks, this also works
    for cities with a single station.
    """
    pm_readings = apply_sanity_caps(measurements).filter(
        col("parameter").isin("pm25", "pm10")
    )
    pm_columns = {
        parameter: when(col("parameter") == parameter, col("value"))
        for parameter in ("pm25", "pm10")
    }
    is_inverted = col("pm25") > col("pm10")
    station_stats = (
        pm_readings.withColumns(pm_columns)
        .groupBy("location_id", "date")
        .agg(*(mean_reading(parameter).alias(parameter) for parameter in pm_columns))
        .dropna()
        .groupBy("location_id")
        .agg(
            count("*").alias("days"),
            count_if(is_inverted).alias("days_inverted"),
            percentage(count_if(is_inverted), count("*")).alias("pct_inverted"),
            F.max(when(is_inverted, col("date"))).alias("last_inverted"),
        )
    )
    return join_locations(station_stats, locations).select(
        "location_id", "city", *station_stats.columns[1:]
    )


def last_report_dates(measurements: DataFrame) -> DataFrame:
    """Return the ``last_date`` on which each station reported a value. Also supports streaming DataFrames."""
    return (
        measurements.filter(col("value").isNotNull())
        .groupBy("location_id")
        .agg(F.max("date").alias("last_date"))
    )


def silent_stations(
    last_dates: DataFrame, locations: DataFrame, silent_after_days: int = 7
) -> DataFrame:
    """Classify each station's ``state`` as active, silent or never reported.

    Inactivity is measured against the latest report date in the data, not wall-clock time.
    """
    stations = locations.select("location_id").join(last_dates, "location_id", "left")
    days_silent = col("days_silent")
    state = (
        when(days_silent.isNull(), "never")
        .when(days_silent > silent_after_days, "silent")
        .otherwise("active")
    )
    latest_date = stations.agg(F.max("last_date")).scalar()
    return stations.withColumn(
        "days_silent", datediff(latest_date, "last_date")
    ).withColumn("state", state)
