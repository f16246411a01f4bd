"""Pollution source analysis: weekend effects, pollutant correlations, and traffic versus industry contributions."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from airlens.functions.dates import is_weekend
from airlens.functions.decimals import unrounded_mean
from airlens.functions.statistics import correlation, has_variation
from airlens.operators.daily import pivot_parameters
from airlens.schemas import CITY_SERIES_KEYS
from airlens.standards import CORE_PARAMETERS

# Sums of squares have up to 32 digits, so they are multiplied in 16-digit limbs to avoid decimal overflow.
_SPLIT_BASE = 10**16


def weekend_effect(daily: DataFrame) -> DataFrame:
    """Compute Welch's t statistic for weekday versus weekend levels per city and pollutant.

    Commuter traffic produces a large positive value. Each sample needs at least two days, and the statistic is null
    if both samples are constant.
    """
    weekend = is_weekend(col("date"))
    samples = {
        "weekday": when(~weekend, col("avg_value")),
        "weekend": when(weekend, col("avg_value")),
    }
    stats = daily.groupBy(*CITY_SERIES_KEYS).agg(
        *(
            count(level).alias(f"{day_type}_days")
            for day_type, level in samples.items()
        ),
        *(
            unrounded_mean(level).alias(f"{day_type}_mean")
            for day_type, level in samples.items()
        ),
        *(
            when(has_variation(level), var_samp(level) / count(level))
            .otherwise(0.0)
            .alias(f"{day_type}_noise")
            for day_type, level in samples.items()
        ),
    )
    standard_error = sqrt(col("weekday_noise") + col("weekend_noise"))
    return (
        stats.filter((col("weekday_days") >= 2) & (col("weekend_days") >= 2))
        .withColumn(
            "t_statistic",
            try_divide(col("weekday_mean") - col("weekend_mean"), standard_error),
        )
        .drop("weekday_noise", "weekend_noise")
    )


def pollutant_correlation(
    daily: DataFrame, parameters: Sequence[str] = CORE_PARAMETERS, min_days: int = 10
) -> DataFrame:
    """Compute the correlation of daily means per city and pollutant pair, using dates where both are present.

    Pollutants are pivoted into columns to avoid a self-join.
    """
    pairs = [
        struct(
            lit(a).alias("parameter_a"),
            lit(b).alias("parameter_b"),
            col(a).alias("a"),
            col(b).alias("b"),
        )
        for a, b in itertools.combinations(sorted(parameters), 2)
    ]
    levels = daily.withColumn("level", col("avg_value").cast("double"))
    return (
        pivot_parameters(levels, ["city", "date"], "level", parameters)
        .select("city", inline(array(*pairs)))
        .dropna(subset=["a", "b"])
        .groupBy("city", "parameter_a", "parameter_b")
        .agg(count("*").alias("days"), correlation("a", "b").alias("correlation"))
        .filter(col("days") >= min_days)
    )


def _split_high_low(number: Column) -> tuple[Column, Column]:
    """Divide by ``_SPLIT_BASE`` and return the quotient, rounded to the nearest integer, and the signed remainder."""
    half = when(number < 0, -_SPLIT_BASE // 2).otherwise(_SPLIT_BASE // 2)
    high = call_function("div", number + half, lit(_SPLIT_BASE)).cast("decimal(17,0)")
    return high, (number - high * _SPLIT_BASE).cast("decimal(17,0)")


def _with_determinants(df: DataFrame, **determinants: Sequence[str]) -> DataFrame:
    """Add the determinant a * b - c * d for each named group of four integer-valued columns.

    The arithmetic is exact until the final cast to double, so zero determinants are detected reliably.
    """
    factor_cols = sorted(
        {name for factors in determinants.values() for name in factors}
    )
    df = df.withColumns(
        {f"{name}_places": array(*_split_high_low(col(name))) for name in factor_cols}
    )

    def compute_determinant_limbs(factors: Sequence[str]) -> Column:
        a, b, c, d = (col(f"{name}_places") for name in factors)
        terms = [[a[i] * b[j] - c[i] * d[j] for j in (0, 1)] for i in (0, 1)]
        return array(terms[0][0], terms[0][1] + terms[1][0], terms[1][1])

    def propagate_carry(number: Column, position: int) -> Column:
        limbs = [number[index] for index in range(3)]
        carry, limbs[position] = _split_high_low(limbs[position])
        limbs[position - 1] += carry
        return array(*limbs)

    def to_double(number: Column) -> Column:
        return aggregate(
            number,
            lit(0.0),
            lambda acc, limb: acc * float(_SPLIT_BASE) + limb.cast("double"),
        )

    df = df.withColumns(
        {
            name: compute_determinant_limbs(factors)
            for name, factors in determinants.items()
        }
    )
    for position in (2, 1):
        df = df.withColumns(
            {name: propagate_carry(col(name), position) for name in determinants}
        )
    return df.withColumns({name: to_double(col(name)) for name in determinants})


def traffic_tracer_regression(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit a least-squares regression of PM2.5 on NO2 (traffic tracer) and SO2 (industry tracer) for each city.

    The normal equations are built from exact sums in one aggregation, so collinear tracers are detected and produce
    nulls instead of inflated slopes.
    """
    variables = {"y": "pm25", "x": "no2", "z": "so2"}
    pollutants = list(variables.values())
    wide = pivot_parameters(
        daily.filter(col("parameter").isin(pollutants)),
        ["city", "date"],
        "avg_value",
        pollutants,
    )
    scaled = wide.dropna(subset=pollutants).select(
        "city",
        *(
            (col(name) * 100).cast("decimal(10,0)").alias(variable)
            for variable, name in variables.items()
        ),
    )
    day_count = count("*")
    moments = scaled.groupBy("city").agg(
        day_count.alias("days"),
        *(
            (unrounded_mean(variable) / 100).alias(f"mean_{variable}")
            for variable in variables
        ),
        *(
            (day_count * F.sum(col(a) * col(b)) - F.sum(a) * F.sum(b)).alias(a + b)
            for a, b in itertools.combinations_with_replacement("xzy", 2)
        ),
    )
    determinants = _with_determinants(
        moments.filter(col("days") >= min_days),
        determinant=("xx", "zz", "xz", "xz"),
        no2_slope=("xy", "zz", "zy", "xz"),
        so2_slope=("zy", "xx", "xy", "xz"),
    )
    fitted = determinants.withColumns(
        {name: try_divide(name, "determinant") for name in ("no2_slope", "so2_slope")}
    )
    no2_slope = col("no2_slope")
    so2_slope = col("so2_slope")
    return fitted.select(
        "city",
        "days",
        (col("mean_y") - no2_slope * col("mean_x") - so2_slope * col("mean_z")).alias(
            "intercept"
        ),
        no2_slope,
        so2_slope,
        try_divide(no2_slope * col("xy") + so2_slope * col("zy"), "yy").alias(
            "r_squared"
        ),
    )
