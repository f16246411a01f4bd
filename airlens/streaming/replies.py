"""Streaming jobs over daily measurement API responses."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airlens.functions.dates import utc_date, utc_hour
from airlens.operators import replies
from airlens.operators.pull import join_station_sensor_days
from airlens.schemas import DAY_RESPONSES
from airlens.session import run_concurrently
from airlens.sources.folders import Folder
from airlens.sources.scratch import cached
from airlens.sources.versioned import VersionedTable
from airlens.streaming.runner import start_stream


class _ResponseDeduplicator:
    """Tracks processed response IDs to drop duplicates, no matter how late they arrive.

    Without a watermark, Spark's built-in deduplication would keep every ID in executor state indefinitely. IDs are
    instead stored in a table partitioned by fetch month. Duplicates share that month, so a batch reads only the
    partitions for its own months.
    """

    def __init__(self, folder: Folder):
        self._ids = VersionedTable(
            folder, "response_id bigint, fetched_on date", dated_by="fetched_on"
        )

    @contextmanager
    def admit(self, batch_df: DataFrame, batch_label: str) -> Iterator[DataFrame]:
        """Yield new, deduplicated responses. IDs are saved only after the block succeeds, so a retry gets them again."""
        with_fetch_date = batch_df.withColumn("fetched_on", utc_date(col("fetched_at")))
        with cached(with_fetch_date.dropDuplicates(["response_id"])) as incoming_df:
            seen_ids = self._ids.read(*self._ids.partitions_of(incoming_df))
            # Several writes consume the new responses. Cache the lookup, as the ID table can be far larger than a batch.
            with cached(
                incoming_df.select("response_id").join(
                    seen_ids, "response_id", "left_semi"
                )
            ) as duplicate_ids:
                new_responses = (
                    incoming_df
                    if duplicate_ids.isEmpty()
                    else incoming_df.join(duplicate_ids, "response_id", "left_anti")
                )
                yield new_responses
                self._ids.append(new_responses, batch_label)


class ReadingIngest:
    """Appends daily values from new successful responses to ``readings`` and quarantines failed ones in ``failed``.

    ``station_sensors`` lists the sensors to ingest; a sensor must be listed before its responses arrive.
    """

    def __init__(self, output: Folder, station_sensors: DataFrame):
        self._output = output
        self._station_sensors = station_sensors
        self._seen = _ResponseDeduplicator(output / "seen")
        self.failed = VersionedTable(output / "failed", DAY_RESPONSES)
        self.readings = VersionedTable(
            output / "readings",
            "response_id bigint, position int, sensor_id bigint, location_id bigint, location_name string, "
            "city string, parameter string, date date, value double, unit string",
        )

    def start(
        self, day_responses: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            day_responses, self._apply_batch, self._output, trigger_interval
        )

    def _apply_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        with self._seen.admit(batch_df, batch_label) as new_responses:
            successful_df, failed_df = replies.split_failed_responses(new_responses)
            readings = join_station_sensor_days(
                self._station_sensors, replies.extract_valid_days(successful_df)
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.readings.append(readings, batch_label),
                lambda: self.failed.append(failed_df, batch_label),
            )


class LatestReadingsUpdater:
    """Maintains the latest reading per sensor and date in ``current``, regardless of arrival order.

    Each row stores its fetch time, so a late-arriving older response adds missing dates but never overwrites newer rows.
    """

    def __init__(self, output: Folder):
        self._output = output
        self.current = VersionedTable(
            output / "current",
            "sensor_id bigint, date date, value double, fetched_at timestamp, response_id bigint, position int",
            dated_by="date",
            sorted_by=["sensor_id"],
            bucketed_by="sensor_id",
            dense=True,
        )

    def start(
        self, day_responses: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            replies.extract_valid_days(day_responses),
            self._apply_batch,
            self._output,
            trigger_interval,
        )

    def _apply_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as incoming_df:
            partitions = self.current.partitions_of(incoming_df)
            if any(partitions):
                existing_df = self.current.read(*partitions)
                self.current.replace(
                    replies.get_latest_sensor_days(
                        incoming_df.unionByName(existing_df)
                    ),
                    batch_label,
                    *partitions
                )


class RequestHealthTracker:
    """Counts successful, rate-limited and failed requests, and days delivered, per UTC hour in ``hourly``.

    A late response counts toward the hour it was fetched in. Response bodies are reduced to a count before any shuffle.
    """

    def __init__(self, output: Folder):
        self._output = output
        self._seen = _ResponseDeduplicator(output / "seen")
        self.hourly = VersionedTable(
            output / "hourly",
            "hour_start timestamp, succeeded bigint, rate_limited bigint, failed bigint, days_delivered bigint",
        )

    def start(
        self, day_responses: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            replies.request_outcomes(day_responses),
            self._apply_batch,
            self._output,
            trigger_interval,
        )

    def _apply_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        with self._seen.admit(batch_df, batch_label) as new_responses:
            existing_df = self.hourly.read()
            increments = new_responses.withColumn(
                "hour_start", utc_hour(col("fetched_at"))
            ).select(*existing_df.columns)
            sum_exprs = [
                F.sum(name).alias(name)
                for name in existing_df.drop("hour_start").columns
            ]
            self.hourly.replace(
                existing_df.unionByName(increments)
                .groupBy("hour_start")
                .agg(*sum_exprs),
                batch_label,
            )
