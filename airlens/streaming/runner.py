"""Shared streaming utilities: triggers, checkpointing and exactly-once micro-batch processing.

On restart, Spark replays the last uncommitted micro-batch. Every table write is labelled with its stream and batch
IDs, which makes replays idempotent: committed writes are skipped and the remaining ones are applied.

Backlogs are processed in micro-batches of bounded size. Tables that are updated in place are partitioned by month and
bucketed by key hash, and a batch rewrites only the partitions it affects.

No stream uses a watermark: stations report weeks late and the API revises past days, and none of that may be dropped.
"""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airlens.schemas import MEASUREMENTS
from airlens.sources.folders import Folder
from airlens.sources.scratch import cached
from airlens.sources.versioned import VersionedTable, format_batch_label
from airlens.standards import MICRO_BATCH_BYTES

log = logging.getLogger(__name__)


def stream_measurements(
    input_dir: Folder, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Return a streaming DataFrame of measurements from the Parquet files arriving in ``input_dir``."""
    reader = input_dir.spark.readStream.schema(MEASUREMENTS).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(input_dir.path, recursiveFileLookup=True)


def start_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    state_dir: Folder,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(batch_df, batch_label)`` per micro-batch, checkpointing under ``state_dir``.

    With a ``trigger_interval`` such as "5 minutes", the query runs until stopped. Otherwise it processes all available
    data and terminates, which suits scheduled jobs.
    """
    checkpoint = state_dir / "checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
        apply_batch(batch_df, format_batch_label(stream_id, batch_id))
        log.info("stored batch %d of the stream in %s", batch_id, state_dir.path)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def start_aggregate_upsert(
    aggregate_df: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    state_dir: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the groups updated in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as updates_df:
            # Spark commits state only if the batch is fully evaluated, so count it even if this write is already applied.
            if updates_df.count():
                table.upsert(updates_df, keys, batch_label)

    return start_stream(
        aggregate_df, upsert_batch, state_dir, trigger_interval, output_mode="update"
    )
