"""Streaming jobs over typed readings: city scores, breach alerts and station activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airlens.functions.decimals import pooled_mean
from airlens.operators import daily, day_sets, station_health
from airlens.schemas import (
    CITY_DAY_KEYS,
    CITY_SERIES_KEYS,
    STATION_DAY_KEYS,
    STATION_SERIES_KEYS,
)
from airlens.sources.folders import Folder
from airlens.sources.scratch import cached
from airlens.sources.versioned import VersionedTable
from airlens.streaming.runner import start_aggregate_upsert, start_stream


class _StationDayStore:
    """State table of the dates a stream has seen for each station and pollutant, encoded as day sets.

    Each row also stores its value before the last update, so a replayed batch identifies the same dates as new.
    """

    def __init__(self, folder: Folder):
        schema = "location_id bigint, parameter string, start date, days bigint, known_days bigint"
        self._sets = VersionedTable(
            folder, schema, dated_by="start", bucketed_by="location_id"
        )

    def add(self, readings: DataFrame, batch_label: str, reach: int = 0) -> DataFrame:
        """Merge a batch into the state and return day sets covering its stations within ``reach`` days of its dates."""
        with cached(day_sets.pack_days(readings, STATION_SERIES_KEYS)) as incoming_sets:
            dates_df = day_sets.unpack_days(day_sets.union_day_sets(incoming_sets, []))
            dates = [day for (day,) in dates_df.select("date").collect()]
            months = {
                day_sets.block_start(day, offset).replace(day=1)
                for day in dates
                for offset in (-reach, 0, reach)
            }
            _, buckets = self._sets.partitions_of(incoming_sets)
            merged_sets = day_sets.merge_day_sets(
                self._sets.read(months, buckets), incoming_sets, STATION_SERIES_KEYS
            )
            self._sets.replace(merged_sets, batch_label, months, buckets)
        return self._sets.read(months, buckets)


class CityScoreUpdater:
    """Maintains each city's daily means and AQI categories in ``scores``, updating days with late-arriving readings.

    Each row stores the exact sum and count for its mean, so a batch is merged without rescanning earlier readings.
    A station is counted only in the batch with its first reading of the day, so the station count is also exact.
    """

    def __init__(self, output: Folder, locations: DataFrame, thresholds: DataFrame):
        self._output = output
        self._locations = locations
        self._thresholds = thresholds
        self._reported_days = _StationDayStore(output / "station_days")
        self.scores = VersionedTable(
            output / "scores",
            "city string, parameter string, date date, avg_value decimal(10,2), stations_reporting bigint, "
            "aqi_category string, breaches_who_limit int, total bigint, readings bigint",
            dated_by="date",
            bucketed_by="city",
        )

    def start(
        self, measurements: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        valid_readings = daily.apply_sanity_caps(measurements).select(
            *STATION_DAY_KEYS, "value"
        )
        return start_stream(
            valid_readings, self._apply_batch, self._output, trigger_interval
        )

    def _apply_batch(self, readings: DataFrame, batch_label: str) -> None:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("total", "readings", "stations_reporting")
        ]
        with cached(
            self._increments(readings, self._reported_days.add(readings, batch_label))
        ) as increments:
            partitions = self.scores.partitions_of(increments)
            if any(partitions):
                by_city_day = (
                    self.scores.read(*partitions)
                    .unionByName(increments, allowMissingColumns=True)
                    .groupBy(*CITY_DAY_KEYS)
                )
                means = by_city_day.agg(
                    pooled_mean("total", "readings").alias("avg_value"), *sum_exprs
                )
                self.scores.replace(
                    daily.city_daily_aqi(means, self._thresholds),
                    batch_label,
                    *partitions
                )

    def _increments(
        self, readings: DataFrame, station_day_sets: DataFrame
    ) -> DataFrame:
        """Compute a batch's increments per city-day: reading sums and counts, and newly reporting stations."""
        station_weeks = daily.aggregate_station_weeks(readings, **daily.READING_SUMS)
        totals = daily.aggregate_city_days(
            station_weeks, self._locations, **daily.ROLLUP_SUMS
        )
        new_day_sets = station_day_sets.withColumn(
            "days", day_sets.day_set_difference(col("days"), col("known_days"))
        ).filter(col("days") != 0)
        station_counts = day_sets.count_sets_per_day(
            daily.join_locations(new_day_sets, self._locations),
            CITY_SERIES_KEYS,
            "stations_reporting",
        )
        return totals.unionByName(station_counts, allowMissingColumns=True)


class BreachAlerter:
    """Appends to ``alerts`` whenever a station exceeds the national standard for ``run_days`` consecutive days.

    An alert is emitted by the batch that completes the streak, regardless of the order in which the days arrive.
    """

    def __init__(
        self,
        output: Folder,
        locations: DataFrame,
        thresholds: DataFrame,
        run_days: int = 3,
    ):
        self._output = output
        self._locations = locations
        self._thresholds = thresholds
        self._run_days = run_days
        self._high_days = _StationDayStore(output / "high_days")
        self.alerts = VersionedTable(
            output / "alerts",
            "location_id bigint, parameter string, date date, city string",
        )

    def start(
        self, measurements: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with_thresholds = daily.join_thresholds(
            daily.apply_sanity_caps(measurements), self._thresholds
        )
        exceedances = with_thresholds.filter(col("value") > col("cpcb_limit")).select(
            *STATION_DAY_KEYS
        )
        return start_stream(
            exceedances, self._apply_batch, self._output, trigger_interval
        )

    def _apply_batch(self, exceedances: DataFrame, batch_label: str) -> None:
        streak_ends, already_alerted = (
            day_sets.streak_ends(days_col, STATION_SERIES_KEYS, self._run_days)
            for days_col in ("days", "known_days")
        )
        exceedance_sets = self._high_days.add(
            exceedances, batch_label, reach=self._run_days - 1
        )
        new_alerts = day_sets.unpack_days(
            exceedance_sets, day_sets.day_set_difference(streak_ends, already_alerted)
        )
        self.alerts.append(
            daily.join_locations(new_alerts, self._locations), batch_label
        )


class StationActivityTracker:
    """Maintains each station's latest report date in ``last_dates``. Streaming state holds one date per station."""

    def __init__(self, output: Folder):
        self._output = output
        self.last_dates = VersionedTable(
            output / "last_dates",
            "location_id bigint, last_date date",
            bucketed_by="location_id",
        )

    def start(
        self, measurements: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        last_dates = station_health.last_report_dates(measurements)
        return start_aggregate_upsert(
            last_dates, self.last_dates, ["location_id"], self._output, trigger_interval
        )

    def states(self, locations: DataFrame) -> DataFrame:
        """Classify each station as active, silent or never reported, based on the stored report dates."""
        return station_health.silent_stations(self.last_dates.read(), locations)
