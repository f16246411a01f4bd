"""Continuous loading of staging files into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airlens.jobs.load import Load
from airlens.schemas import LOCATIONS
from airlens.session import run_concurrently
from airlens.sources.file_order import number_records
from airlens.sources.folders import Folder
from airlens.sources.scratch import cached, scratch_freed
from airlens.sources.versioned import VersionedTable, parse_batch_id
from airlens.sources.warehouse import Warehouse
from airlens.streaming.runner import start_stream

# Input without a line_no column is numbered as batch ID * _LINES_PER_BATCH + position in the batch.
_LINES_PER_BATCH = 10**12


class WarehouseLoader:
    """Validates incoming lines, quarantines invalid ones and loads the rest, writing stations before readings.

    A station's name comes from its valid line with the lowest ``line_no``, regardless of arrival order. The earliest
    line so far is stored under ``state_dir``, next to the checkpoint. Files from ``ingest`` are numbered on arrival.
    """

    def __init__(self, state_dir: Folder, warehouse: Warehouse):
        self._state = state_dir
        self._warehouse = warehouse
        self._first_lines = VersionedTable(
            state_dir / "first_lines",
            f"{LOCATIONS}, line_no bigint",
            bucketed_by="location_id",
        )

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(lines, self._apply_batch, self._state, trigger_interval)

    def _apply_batch(self, lines: DataFrame, batch_label: str) -> None:
        with scratch_freed():
            if "line_no" not in lines.columns:
                line_offset = parse_batch_id(batch_label) * _LINES_PER_BATCH
                lines = number_records(lines, "line_no").withColumn(
                    "line_no", col("line_no") + line_offset
                )
            load = Load(lines, self._warehouse, batch_label)
            run_concurrently(
                lines.sparkSession,
                load.quarantine,
                lambda: self._store_stations(load.stations, batch_label),
            )
            load.append_readings()

    def _store_stations(self, incoming_df: DataFrame, batch_label: str) -> None:
        """Upsert stations that are new or have a lower ``line_no``. Write state last so a retry still detects them."""
        existing_df = self._first_lines.read().select(
            "location_id", col("line_no").alias("known_line")
        )
        is_new_or_earlier = col("known_line").isNull() | (
            col("line_no") < col("known_line")
        )
        with cached(
            incoming_df.join(existing_df, "location_id", "left")
            .filter(is_new_or_earlier)
            .drop("known_line")
        ) as updates_df:
            if updates_df.count():
                locations = self._warehouse.locations
                stations = updates_df.drop("line_no")
                if (
                    locations.read()
                    .join(stations, "location_id", "left_semi")
                    .isEmpty()
                ):
                    locations.append(stations, batch_label)
                else:
                    locations.upsert(stations, ["location_id"], batch_label)
                self._first_lines.upsert(updates_df, ["location_id"], batch_label)
