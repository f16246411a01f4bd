"""Imputation of missing daily values during station outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    expm1,
    greatest,
    last,
    lit,
    percentile,
    sequence,
    when,
)

from airlens.functions.statistics import log_level, symmetric_relative_error
from airlens.jobs.reporting import save_metrics
from airlens.operators.daily import (
    apply_sanity_caps,
    join_locations,
    aggregate_station_weeks,
)
from airlens.operators.weeks import unpack_weeks
from airlens.schemas import (
    CITY_DAY_KEYS,
    CITY_SERIES_KEYS,
    STATION_DAY_KEYS,
    STATION_SERIES_KEYS,
)
from airlens.sources.folders import Folder
from airlens.sources.scratch import materialize

# Daily decay factor: the fraction of a station's residual relative to its city that remains a day later.
_PERSISTENCE = 0.8
# Approximate number of readings behind the series that each task sorts.
READINGS_PER_TASK = 1_000_000


def _with_series_history(station_days: DataFrame, is_known: Column) -> DataFrame:
    """Add the ``median`` of the series' known days, and the date and level of the previous known day.

    A series has one row per date, so the window size is bounded by the number of calendar days.
    """
    series_window = Window.partitionBy(*STATION_SERIES_KEYS).orderBy("date")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    known_date = when(is_known, col("date"))
    known_level = when(is_known, col("level"))
    return station_days.withColumns(
        {
            "median": percentile(known_level, 0.5).over(full_window),
            "date_before": F.max(known_date).over(preceding_window),
            "level_before": last(known_level, ignorenulls=True).over(preceding_window),
        }
    )


def _log_deviation_from_median(level: str) -> Column:
    return log_level(col(level)) - log_level(col("median"))


def _missing_dates(known_days: DataFrame, city_deviations: DataFrame) -> DataFrame:
    """Return one row per date inside a gap, with the city's deviation on that date and on the bounding known days."""
    gaps = known_days.filter(datediff("date", "date_before") > 1)
    gaps = gaps.withColumnsRenamed({"date": "date_after", "level": "level_after"})
    for side in ("before", "after"):
        boundary_deviations = city_deviations.withColumnsRenamed(
            {"date": f"date_{side}", "swing": f"swing_{side}"}
        )
        gaps = gaps.join(
            boundary_deviations, [*CITY_SERIES_KEYS, f"date_{side}"], "left"
        ).fillna(0.0, [f"swing_{side}"])
    gap_dates = sequence(date_add("date_before", 1), date_sub("date_after", 1))
    return gaps.withColumn("date", explode(gap_dates)).join(
        city_deviations, CITY_DAY_KEYS, "left"
    )


def _estimate() -> Column:
    days_since = datediff("date", "date_before")
    days_until = datediff("date_after", "date")

    def interpolate(before: Column, after: Column) -> Column:
        return (before * days_until + after * days_since) / (days_since + days_until)

    city_deviation = coalesce(
        "swing", interpolate(col("swing_before"), col("swing_after"))
    )
    residual = interpolate(
        (_log_deviation_from_median("level_before") - col("swing_before"))
        * F.pow(lit(_PERSISTENCE), days_since),
        (_log_deviation_from_median("level_after") - col("swing_after"))
        * F.pow(lit(_PERSISTENCE), days_until),
    )
    return greatest(
        expm1(log_level(col("median")) + city_deviation + residual), lit(0.0)
    )


def impute_missing_days(
    measurements: DataFrame,
    locations: DataFrame,
    output: Folder,
    holdout_day: int | None = 15,
) -> DataFrame:
    """Return an ``estimate`` for every missing date between the first and last valid day of a station's series.

    On a log scale, a day is modelled as the station's median plus its city's deviation on that date plus the station's
    residual. The city deviation comes from the stations that reported, or is interpolated if none did. The residual is
    interpolated from both ends of the gap and decays with distance. Only the gaps are joined to the city deviations.

    For evaluation, day ``holdout_day`` of every month is held out and imputed too, with its true mean in ``actual``.
    The resulting error is saved to ``output``, along with the baseline error of predicting the station's median.
    """
    is_known = ~dayofmonth("date").eqNullSafe(holdout_day)
    weeks = join_locations(
        aggregate_station_weeks(apply_sanity_caps(measurements), mean=("avg", "value")),
        locations,
    )
    # Repartition by series for the window while the data is still packed by week, at a seventh of the rows. Spark would
    # size the partitions by those packed rows, so derive the partition count from the number of readings instead.
    num_partitions = max(
        measurements.count() // READINGS_PER_TASK + 1,
        output.spark.sparkContext.defaultParallelism,
    )
    station_days = unpack_weeks(
        weeks.repartition(num_partitions, *STATION_SERIES_KEYS), "mean"
    ).select(*STATION_DAY_KEYS, "city", (col("mean") / 1000).alias("level"))
    days = materialize(_with_series_history(station_days, is_known))
    known_days = days.filter(is_known)
    positive = known_days.filter(col("level") > 0)
    city_deviations = materialize(
        positive.groupBy(*CITY_DAY_KEYS).agg(
            avg(_log_deviation_from_median("level")).alias("swing")
        )
    )

    actuals = days.filter(~is_known).select(
        *STATION_DAY_KEYS, col("level").alias("actual")
    )
    estimates = materialize(
        _missing_dates(known_days, city_deviations)
        .join(actuals, STATION_DAY_KEYS, "left")
        .select(*STATION_DAY_KEYS, "actual", _estimate().alias("estimate"), "median")
    )
    errors = [
        avg(symmetric_relative_error(col(column), col("actual")))
        for column in ("estimate", "median")
    ]
    error, baseline_error = estimates.agg(*errors).first()
    save_metrics(
        output,
        "mean error on withheld days",
        error=error,
        error_of_the_median=baseline_error,
    )
    return estimates.drop("median")
