"""Daily city means robust to faults below the sanity caps, using iterative median absolute deviation (MAD) clipping."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, lit, sort_array

from airlens.functions.decimals import mean_level, to_thousandths
from airlens.functions.kernels import remove_outliers_by_group
from airlens.operators.daily import (
    apply_sanity_caps,
    aggregate_city_days,
    join_locations,
    aggregate_station_weeks,
)
from airlens.operators.ordering import doubled_median
from airlens.operators.skew import VALUES_PER_TASK, splittable_join
from airlens.schemas import CITY_DAY_KEYS
from airlens.sources.scratch import Workspace, materialize, scratch_freed

_CLIP_RESULT_SCHEMA = "city string, parameter string, date date, readings bigint, kept bigint, total bigint, rounds bigint"


def _clip_per_partition(values: DataFrame, tolerance: int) -> DataFrame:
    """Clip city-days known to fit in one task: shuffle once, then run all iterations on batches of sorted arrays."""
    keys = list(CITY_DAY_KEYS)

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["values"]
            group_sizes = groups.value_lengths().to_numpy().astype("int64")
            stats = remove_outliers_by_group(
                groups.flatten().to_numpy(), group_sizes, tolerance
            )
            yield pa.record_batch(
                [*batch.select(keys).columns, group_sizes, *stats],
                names=[*keys, "readings", "kept", "total", "rounds"],
            )

    return (
        values.groupBy(*keys)
        .agg(sort_array(collect_list("value")).alias("values"))
        .mapInArrow(clip_batches, _CLIP_RESULT_SCHEMA)
    )


def _flag_outliers(histogram: DataFrame, tolerance: int) -> DataFrame:
    """Add the ``is_far`` outlier flag to a histogram. With fewer than three readings, no deviation exceeds the MAD."""
    count = col("count")
    medians = doubled_median(histogram, CITY_DAY_KEYS, "value", count, "median")
    deviation = F.abs(col("value") * 2 - col("median"))
    deviations = materialize(
        splittable_join(histogram, medians, CITY_DAY_KEYS).withColumn(
            "distance", deviation
        )
    )
    scaled_mads = doubled_median(deviations, CITY_DAY_KEYS, "distance", count, "spread")
    is_outlier = (col("spread") > 0) & (col("distance") * 2 > col("spread") * tolerance)
    return splittable_join(deviations, scaled_mads, CITY_DAY_KEYS).select(
        *histogram.columns, is_outlier.alias("is_far")
    )


def _clip_distributed(
    values: DataFrame, group_sizes: DataFrame, tolerance: int
) -> DataFrame:
    """Clip city-days of any size. Each iteration aggregates the value histograms of groups that have not converged."""
    converged, iteration = None, 0
    with Workspace(values.sparkSession, "clipping") as workspace:
        histogram = workspace.table(values.groupBy(*CITY_DAY_KEYS, "value").count())
        while converged is None or not histogram.isEmpty():
            with scratch_freed():
                flagged = workspace.table(_flag_outliers(histogram, tolerance))
            workspace.release(histogram)
            stats = flagged.groupBy(*CITY_DAY_KEYS).agg(
                bool_or("is_far").alias("shrinks"),
                F.sum("count").alias("kept"),
                F.sum(col("value") * col("count")).alias("total"),
            )
            newly_converged = workspace.keep(
                stats.filter(~col("shrinks"))
                .drop("shrinks")
                .withColumn("rounds", lit(iteration))
            )
            converged = (
                newly_converged
                if converged is None
                else converged.unionByName(newly_converged)
            )
            inliers = flagged.filter(~col("is_far")).drop("is_far")
            histogram = workspace.table(
                splittable_join(
                    inliers, stats.filter("shrinks"), CITY_DAY_KEYS, "left_semi"
                )
            )
            workspace.release(flagged)
            iteration += 1
    return group_sizes.join(converged, CITY_DAY_KEYS)


def clipped_daily_avg(
    measurements: DataFrame,
    locations: DataFrame,
    tolerance: int = 5,
    readings_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute the mean of valid readings per city, pollutant and date after removing outliers.

    Each iteration removes values more than ``tolerance`` MADs from the median, until no outliers remain or the MAD is
    zero. City-days with up to ``readings_per_task`` readings are clipped in a single task, and larger ones are
    distributed across tasks. Both paths give identical results.
    """
    if tolerance < 1:
        raise ValueError(f"tolerance must be at least 1, got {tolerance}")
    valid_readings = apply_sanity_caps(measurements)
    values = join_locations(valid_readings, locations).select(
        *CITY_DAY_KEYS, to_thousandths("value").alias("value")
    )
    group_sizes = aggregate_city_days(
        aggregate_station_weeks(valid_readings, readings=("count", "value")),
        locations,
        readings=("sum", "readings"),
    )
    large_groups = materialize(group_sizes.filter(col("readings") > readings_per_task))
    if large_groups.isEmpty():
        clipped = _clip_per_partition(values, tolerance)
    else:
        clipped = _clip_per_partition(
            splittable_join(values, large_groups, CITY_DAY_KEYS, "left_anti"), tolerance
        ).unionByName(
            _clip_distributed(
                splittable_join(values, large_groups, CITY_DAY_KEYS, "left_semi"),
                large_groups,
                tolerance,
            )
        )
    return clipped.select(
        *CITY_DAY_KEYS,
        "readings",
        (col("readings") - col("kept")).alias("removed"),
        col("rounds").cast("int"),
        mean_level(col("total"), col("kept")).alias("clipped_avg"),
    )
