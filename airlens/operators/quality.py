"""Data quality checks for stored readings: coverage, sanity cap impact, units, duplicate loads and sampling."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from airlens.functions.dates import count_days_inclusive
from airlens.functions.decimals import mean_level, to_thousandths
from airlens.functions.scoring import breaches_who_limit
from airlens.functions.text import normalize_unit
from airlens.operators.daily import (
    ROLLUP_SUMS,
    READING_SUMS,
    apply_sanity_caps,
    aggregate_city_days,
    join_locations,
    left_join_thresholds,
    aggregate_station_weeks,
    within_cap,
)
from airlens.operators.day_sets import day_runs, pack_days, union_day_sets, unpack_days
from airlens.operators.ordering import top_per_key
from airlens.operators.reports import slice_city_parameter
from airlens.operators.skew import splittable_join
from airlens.schemas import (
    CITY_DAY_KEYS,
    CITY_SERIES_KEYS,
    STATION_DAY_KEYS,
    STATION_SERIES_KEYS,
)
from airlens.sources.scratch import materialize
from airlens.standards import SANITY_CAPS

KEPT_OUTCOMES = ("kept", "kept_negative")
UNIT_VERDICTS = ("missing_unit", "same_unit", "respelt_unit", "other_unit")


def _covered_days(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    return union_day_sets(
        join_locations(pack_days(measurements, STATION_SERIES_KEYS), locations),
        CITY_SERIES_KEYS,
    )


def coverage_report(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the count and range of dates with any reading, valid or not, per city and pollutant."""
    return (
        unpack_days(_covered_days(measurements, locations))
        .groupBy(*CITY_SERIES_KEYS)
        .agg(
            count("*").alias("days_with_data"),
            F.min("date").alias("earliest_date"),
            F.max("date").alias("latest_date"),
        )
    )


def coverage_gaps(
    measurements: DataFrame,
    locations: DataFrame,
    period: tuple[date, date] | None = None,
) -> DataFrame:
    """Return the date ranges with no reading from any station, for each city and each pollutant it measures.

    ``period`` is inclusive and defaults to the date range of all readings. A series that starts late or stops
    reporting has a leading or trailing gap, so its gaps and its days with data add up to the period.
    """
    if period:
        start_date, end_date = (lit(day) for day in period)
    else:
        date_bounds = measurements.agg(array(F.min("date"), F.max("date"))).scalar()
        start_date = date_bounds[0]
        end_date = date_bounds[1]
    series_window = Window.partitionBy(*CITY_SERIES_KEYS).orderBy("first_date")
    gap_before = struct(
        (lag("last_date").over(series_window) + 1).alias("opens"),
        (col("first_date") - 1).alias("closes"),
    )
    gap_after = struct(
        (col("last_date") + 1).alias("opens"), lit(None).cast("date").alias("closes")
    )
    is_last = lead("first_date").over(series_window).isNull()
    return (
        day_runs(_covered_days(measurements, locations), CITY_SERIES_KEYS)
        .select(
            *CITY_SERIES_KEYS,
            when(is_last, array(gap_before, gap_after))
            .otherwise(array(gap_before))
            .alias("gaps"),
        )
        .select(*CITY_SERIES_KEYS, inline("gaps"))
        .withColumns(
            {
                "missing_from": greatest("opens", start_date),
                "missing_to": least("closes", end_date),
            }
        )
        .select(
            *CITY_SERIES_KEYS,
            "missing_from",
            "missing_to",
            count_days_inclusive("missing_from", "missing_to").alias("days"),
        )
        .filter(col("days") > 0)
    )


def outlier_drilldown(
    measurements: DataFrame,
    locations: DataFrame,
    city: str,
    parameter: str,
    dates: Sequence[date],
) -> DataFrame:
    """Return a city's raw readings of a pollutant on the given dates, highest first within each date.

    A sensor fault shows up at a single station, whereas a real pollution event shows up at all of them.
    """
    readings = join_locations(
        measurements.filter(col("date").isin(list(dates))), locations
    )
    return (
        slice_city_parameter(readings, city, parameter)
        .select("location_name", "date", "value")
        .orderBy("date", desc_nulls_last("value"), "location_name")
    )


def cap_status(caps: Mapping[str, int] = SANITY_CAPS) -> Column:
    """Return the reason a reading passes or fails the sanity caps."""
    return (
        when(~col("parameter").isin(list(caps)), "no_cap")
        .when(col("value").isNull(), "null_value")
        .when(~within_cap(caps), "over_cap")
        .when(col("value") < 0, "kept_negative")
        .otherwise("kept")
    )


def sanity_cap_audit(classified_readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the reading count, station count and maximum value per city, pollutant and ``outcome``."""
    station_stats = classified_readings.groupBy(*STATION_SERIES_KEYS, "outcome").agg(
        count("*").alias("readings"), F.max("value").alias("max_value")
    )
    return (
        join_locations(station_stats, locations)
        .groupBy(*CITY_SERIES_KEYS, "outcome")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("stations"),
            F.max("max_value").alias("max_value"),
        )
    )


def cap_impact(
    measurements: DataFrame,
    locations: DataFrame,
    thresholds: DataFrame,
    caps: Mapping[str, int] = SANITY_CAPS,
) -> DataFrame:
    """Compare raw and capped means for city-days with rejected readings, flagging false breaches the caps prevented."""
    readings = measurements.filter(
        col("parameter").isin(list(caps)) & col("value").isNotNull()
    )
    flagged = readings.withColumn(
        "over_cap", when(~within_cap(caps), to_thousandths("value"))
    )
    station_weeks = aggregate_station_weeks(
        flagged,
        excess=("sum", "over_cap"),
        rejected=("count", "over_cap"),
        **READING_SUMS,
    )
    # Days without a rejected reading have a null excess, so they produce no row.
    city_days = aggregate_city_days(
        station_weeks,
        locations,
        excess=("sum", "excess"),
        rejected=("sum", "rejected"),
        **ROLLUP_SUMS,
    ).select(
        *CITY_DAY_KEYS,
        "rejected",
        mean_level("total", "readings").alias("raw_avg"),
        mean_level(
            col("total") - col("excess"), col("readings") - col("rejected")
        ).alias("capped_avg"),
    )
    is_false_breach = (col("raw_avg") > col("who_limit")) & (
        col("capped_avg") <= col("who_limit")
    )
    return left_join_thresholds(city_days, thresholds).select(
        *city_days.columns, coalesce(is_false_breach, lit(False)).alias("false_breach")
    )


def restated_days(
    retracted: DataFrame,
    remaining: DataFrame,
    locations: DataFrame,
    thresholds: DataFrame,
) -> DataFrame:
    """Compare means before and after a retraction for the affected city-days, flagging withdrawn WHO breaches."""
    flagged_retractions = retracted.withColumn("gone", lit(1))
    readings = flagged_retractions.unionByName(
        apply_sanity_caps(remaining), allowMissingColumns=True
    )
    cleaned = readings.withColumn("value", when(within_cap(), col("value")))
    with_retracted_values = cleaned.withColumn(
        "lost", when(col("gone") == 1, to_thousandths("value"))
    )
    station_weeks = aggregate_station_weeks(
        with_retracted_values,
        gone=("sum", "gone"),
        lost=("sum", "lost"),
        fewer=("count", "lost"),
        **READING_SUMS,
    )
    retraction_sums = {name: ("sum", name) for name in ("gone", "lost", "fewer")}
    remaining_totals = col("total") - coalesce("lost", lit(0)), col("readings") - col(
        "fewer"
    )
    city_days = aggregate_city_days(
        station_weeks, locations, **retraction_sums, **ROLLUP_SUMS
    ).select(
        *CITY_DAY_KEYS,
        col("gone").alias("retracted"),
        mean_level("total", "readings").alias("avg_before"),
        mean_level(*remaining_totals).alias("avg_after"),
    )
    breached_before, breached_after = (
        breaches_who_limit(col(name), col("who_limit"))
        for name in ("avg_before", "avg_after")
    )
    return left_join_thresholds(city_days, thresholds).select(
        *city_days.columns, (breached_before > breached_after).alias("breach_withdrawn")
    )


def unit_mismatch_report(
    measurements: DataFrame, locations: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Count readings within the sanity caps by how their unit matches the threshold unit, per city and pollutant."""
    unit = col("unit")
    limit_unit = col("limit_unit")
    unit_status = (
        when(unit.isNull() | (unit == ""), "missing_unit")
        .when(unit == limit_unit, "same_unit")
        .when(normalize_unit(unit) == normalize_unit(limit_unit), "respelt_unit")
        .otherwise("other_unit")
    )
    station_counts = (
        apply_sanity_caps(measurements).groupBy(*STATION_SERIES_KEYS, "unit").count()
    )
    limit_units = broadcast(
        thresholds.select("parameter", unit.alias("limit_unit")).dropna()
    )
    status_counts = [
        F.sum(when(unit_status == name, col("count")).otherwise(0)).alias(name)
        for name in UNIT_VERDICTS
    ]
    return (
        join_locations(station_counts, locations)
        .join(limit_units, "parameter")
        .groupBy(*CITY_SERIES_KEYS)
        .agg(*status_counts)
    )


def find_duplicate_loads(measurements: DataFrame) -> DataFrame:
    """Find station-dates that were likely loaded more than once: every reading appears at least ``copies`` times.

    Readings have no natural key, so an overlapping append can create duplicates that bias the city's mean.
    Co-located sensors may match by chance, but are unlikely to do so for every pollutant on a given day.
    """
    duplicate_counts = measurements.groupBy(*STATION_DAY_KEYS, "value", "unit").count()
    copies = F.min("count")
    station_days = duplicate_counts.groupBy("location_id", "date").agg(
        F.sum("count").alias("readings"),
        copies.alias("copies"),
        ((copies - 1) * count("*")).alias("surplus"),
    )
    return station_days.filter(col("copies") > 1)


def review_sample(
    measurements: DataFrame, locations: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of ``sample_size`` raw readings per city and pollutant for manual review.

    Readings are selected in order of a seeded hash of their id, so the sample does not depend on row order or
    retries. To avoid a full sort, a first pass splits each stratum's hashes into ``sample_size`` buckets. The bucket
    minimums already provide ``sample_size`` candidates, so any hash above the largest of them can be pruned.
    """
    readings = measurements.withColumn("ticket", xxhash64(lit(seed), "id"))
    cities = locations.select("location_id", "city")
    buckets = readings.groupBy(
        *STATION_SERIES_KEYS, pmod("ticket", sample_size).alias("lot")
    ).agg(count("*").alias("readings"), F.min("ticket").alias("lowest"))
    strata = (
        join_locations(buckets, cities)
        .groupBy(*CITY_SERIES_KEYS, "lot")
        .agg(F.sum("readings").alias("readings"), F.min("lowest").alias("lowest"))
        .groupBy(*CITY_SERIES_KEYS)
        .agg(
            F.sum("readings").alias("stratum_size"),
            when(count("*") == sample_size, F.max("lowest")).alias("bar"),
        )
    )
    station_cutoffs = materialize(splittable_join(cities, strata, ["city"]))
    candidates = readings.join(station_cutoffs, STATION_SERIES_KEYS).filter(
        col("ticket") <= coalesce("bar", "ticket")
    )
    return top_per_key(
        candidates, CITY_SERIES_KEYS, ["ticket", "id"], sample_size, "draw_no"
    ).select(
        *CITY_SERIES_KEYS,
        "draw_no",
        "stratum_size",
        "id",
        "location_id",
        "date",
        "value",
    )
