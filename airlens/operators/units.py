"""Convert readings to the unit used by the sanity caps and limits. The standard reports skip this conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, lower, regexp_replace

from airlens.functions.decimals import READING_TYPE, mean_level
from airlens.functions.text import normalize_unit
from airlens.operators.daily import (
    ROLLUP_SUMS,
    READING_SUMS,
    aggregate_city_days,
    aggregate_station_weeks,
    within_cap,
)
from airlens.schemas import CITY_DAY_KEYS
from airlens.sources.literals import literal_rows
from airlens.standards import CORE_PARAMETERS, LIMIT_UNIT, MICROGRAMS_PER_PPB

# Mass concentration units in ug/m3. A missing unit defaults to ug/m3.
_MASS_UNITS = {"": 1, "ug/m3": 1, "mg/m3": 1000}
# Mixing ratios in parts per billion.
_MIXING_RATIOS = {"ppb": 1, "ppm": 1000}


def conversion_factors(spark: SparkSession) -> DataFrame:
    """Build a lookup table of the conversion ``factor`` to ug/m3, by core pollutant and normalized unit ``spelling``."""
    rows = [
        (parameter, unit, multiplier)
        for parameter in CORE_PARAMETERS
        for unit, multiplier in _MASS_UNITS.items()
    ]
    for gas, micrograms_per_ppb in MICROGRAMS_PER_PPB.items():
        rows += [
            (gas, unit, micrograms_per_ppb * multiplier)
            for unit, multiplier in _MIXING_RATIOS.items()
        ]
    return literal_rows(
        spark, "parameter string, spelling string, factor decimal(7,3)", rows
    )


def convert_units(measurements: DataFrame) -> DataFrame:
    """Return the core pollutant readings converted to ug/m3, with a ``was_converted`` flag.

    Unit matching ignores case, whitespace and the notation for "micro" and "cubed". If a unit cannot be converted, such
    as particulates in ppb, both ``value`` and ``was_converted`` are null. On overflow, only ``value`` is null.
    """
    factors = conversion_factors(measurements.sparkSession)
    factor = col("factor")
    normalized_unit = regexp_replace(
        normalize_unit(lower(coalesce("unit", lit("")))), r"[\s^]", ""
    )
    return (
        measurements.filter(col("parameter").isin(*CORE_PARAMETERS))
        .withColumn("spelling", normalized_unit)
        .join(broadcast(factors), ["parameter", "spelling"], "left")
        .withColumns(
            {
                "value": (col("value") * factor).try_cast(READING_TYPE),
                "unit": lit(LIMIT_UNIT),
            }
        )
        .select(*measurements.columns, (factor != 1).alias("was_converted"))
    )


def unit_converted_daily_avg(
    measurements: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute daily city means of the readings that are within the sanity caps after conversion to ug/m3.

    ``readings`` counts the readings used and ``converted`` those that needed conversion. ``unconvertible`` counts the
    readings excluded for an unsupported unit. A day with only unconvertible readings has a null mean.
    """
    converted = convert_units(measurements.filter(col("value").isNotNull()))
    is_unconvertible = col("was_converted").isNull()
    flagged = converted.filter(within_cap() | is_unconvertible).withColumn(
        "left_out", is_unconvertible.cast("int")
    )
    count_measures = {
        "left_out": ("sum", "left_out"),
        "converted": ("count_if", "was_converted"),
    }
    station_weeks = aggregate_station_weeks(flagged, **count_measures, **READING_SUMS)
    city_days = aggregate_city_days(
        station_weeks,
        locations,
        unconvertible=("sum", "left_out"),
        **ROLLUP_SUMS,
        converted=("sum", "converted")
    )
    mean = mean_level("total", "readings").alias("avg_value")
    return city_days.select(
        *CITY_DAY_KEYS, mean, "readings", "converted", "unconvertible"
    )
