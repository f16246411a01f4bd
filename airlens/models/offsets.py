"""Estimate each station's systematic bias relative to its city, allowing for stations reporting on different days.

For each city and pollutant, log level = day level + station offset is fitted by ridge regression. Small cities use one
equation per station. For large cities the offsets are eliminated instead, leaving one equation per date, so the size
of the linear system is bounded by the number of dates rather than the number of stations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, exp, ln, pmod, unix_date, xxhash64

from airlens.functions.kernels import (
    build_normal_equations,
    fit_ridge_offsets,
    unpivot_station_weeks,
)
from airlens.operators.daily import (
    apply_sanity_caps,
    join_locations,
    aggregate_station_weeks,
)
from airlens.operators.skew import splittable_join
from airlens.operators.weeks import day_columns, unpack_weeks
from airlens.schemas import CITY_SERIES_KEYS, STATION_SERIES_KEYS
from airlens.sources.scratch import materialize

STATIONS_PER_TASK = 2000

_LOG_LEVELS = day_columns("log_level")
_OFFSETS_SCHEMA = (
    "location_id bigint, parameter string, city string, days bigint, offset double"
)


def _fit_per_group(weeks: DataFrame, penalty: float) -> DataFrame:
    """Fit each city and pollutant in a single task. The caller must check that the cities are small enough."""

    def fit_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        location_ids, days, values = unpivot_station_weeks(table, _LOG_LEVELS)
        unique_ids, station_idx = np.unique(location_ids, return_inverse=True)
        day_idx = np.unique(days, return_inverse=True)[1]
        return pa.table(
            {
                "location_id": unique_ids,
                "parameter": pa.repeat(key[1], len(unique_ids)),
                "city": pa.repeat(key[0], len(unique_ids)),
                "days": np.bincount(station_idx),
                "offset": fit_ridge_offsets(station_idx, day_idx, values, penalty),
            }
        )

    return weeks.groupBy(*CITY_SERIES_KEYS).applyInArrow(fit_group, _OFFSETS_SCHEMA)


def _fit_distributed(weeks: DataFrame, penalty: float) -> DataFrame:
    """Fit cities of any size by summing normal equations over station shards and solving each system in one task."""

    def build_shard_equations(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        location_ids, days, values = unpivot_station_weeks(table, _LOG_LEVELS)
        station_idx = np.unique(location_ids, return_inverse=True)[1]
        unique_days, day_idx = np.unique(days, return_inverse=True)
        matrix, target = build_normal_equations(station_idx, day_idx, values, penalty)
        # The matrix is symmetric, so only its upper triangle is shuffled.
        row, column = np.nonzero(np.triu(matrix))
        return pa.table(
            {
                "city": pa.repeat(key[0], len(row)),
                "parameter": pa.repeat(key[1], len(row)),
                "day": unique_days[row],
                "other_day": unique_days[column],
                "weight": matrix[row, column],
                "target": np.where(row == column, target[row], 0.0),
            }
        )

    def solve_day_levels(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        unique_days, row = np.unique(entries["day"].to_numpy(), return_inverse=True)
        matrix = np.zeros((len(unique_days), len(unique_days)))
        column = np.searchsorted(unique_days, entries["other_day"].to_numpy())
        matrix[row, column] = matrix[column, row] = entries["weight"].to_numpy()
        return pa.table(
            {
                "city": pa.repeat(key[0], len(unique_days)),
                "parameter": pa.repeat(key[1], len(unique_days)),
                "day": unique_days,
                "level": np.linalg.solve(
                    matrix, np.bincount(row, entries["target"].to_numpy())
                ),
            }
        )

    day_levels = (
        weeks.withColumn("shard", pmod(xxhash64("location_id"), "shards"))
        .groupBy(*CITY_SERIES_KEYS, "shard")
        .applyInArrow(
            build_shard_equations,
            "city string, parameter string, day int, other_day int, weight double, target double",
        )
        .groupBy(*CITY_SERIES_KEYS, "day", "other_day")
        .agg(F.sum("weight").alias("weight"), F.sum("target").alias("target"))
        .groupBy(*CITY_SERIES_KEYS)
        .applyInArrow(
            solve_day_levels, "city string, parameter string, day int, level double"
        )
    )
    offset = F.sum(col("log_level") - col("level")) / (count("*") + penalty)
    return (
        unpack_weeks(weeks, "log_level")
        .withColumn("day", unix_date("date"))
        .join(day_levels, [*CITY_SERIES_KEYS, "day"])
        .groupBy(*STATION_SERIES_KEYS, "city")
        .agg(count("*").alias("days"), offset.alias("offset"))
    )


def station_offsets(
    measurements: DataFrame,
    locations: DataFrame,
    penalty: float = 10.0,
    stations_per_task: int = STATIONS_PER_TASK,
) -> DataFrame:
    """Estimate ``bias_factor`` relative to the city for each station and pollutant, using valid, positive readings.

    ``penalty`` shrinks the offsets of stations with few days of data towards zero. Cities with more than
    ``stations_per_task`` stations are sharded, which does not change the result.
    """
    if penalty <= 0:
        raise ValueError(
            f"penalty must be positive for the fit to be unique, got {penalty}"
        )
    means = aggregate_station_weeks(
        apply_sanity_caps(measurements).filter(col("value") > 0), mean=("avg", "value")
    )
    log_levels = [
        ln(col(mean_col) / 1000).alias(log_col)
        for mean_col, log_col in zip(day_columns("mean"), _LOG_LEVELS)
    ]
    weeks = join_locations(means, locations).select(
        *CITY_SERIES_KEYS, "location_id", "week", *log_levels
    )
    shard_counts = locations.groupBy("city").agg(
        ceil(count("*") / stations_per_task).alias("shards")
    )
    large_cities = shard_counts.filter(col("shards") > 1)
    if large_cities.isEmpty():
        offsets = _fit_per_group(weeks, penalty)
    else:
        weeks = materialize(
            splittable_join(weeks, materialize(large_cities), ["city"], "left")
        )
        is_large = col("shards").isNotNull()
        offsets = _fit_per_group(weeks.filter(~is_large), penalty).unionByName(
            _fit_distributed(weeks.filter(is_large), penalty)
        )
    return offsets.select(
        *STATION_SERIES_KEYS, "city", "days", exp("offset").alias("bias_factor")
    )
