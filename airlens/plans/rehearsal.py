"""Job setup helpers that write a snapshot's tables, unchanged, to the files and folders each job expects."""

import itertools
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airlens.session import bounded_tasks, run_concurrently
from airlens.sources.folders import Folder
from airlens.sources.landing import Landing, write_catalog_json
from airlens.sources.snapshot import Snapshot
from airlens.sources.staging import append_readings_csv, scan_staged_lines
from airlens.sources.views import register_views
from airlens.sources.warehouse import Warehouse
from airlens.standards import PullScope

# Default pull scope for the predefined queries.
DEFAULT_SCOPE = PullScope(run_date=date(2026, 8, 9))

# Order in which batches are delivered to a stream. The oldest batch is delayed to simulate late-arriving data.
DELIVERY_ORDER = (1, 0, 2)


def land_pull_inputs(snapshot: Snapshot, work_dir: Folder) -> Landing:
    """Write the catalog, sensor listings and daily responses to a landing area as JSON files."""
    landing = Landing(work_dir / "landing")
    run_concurrently(
        work_dir.spark,
        partial(write_catalog_json, snapshot.station_catalog, landing.catalog_folder),
        partial(landing.land, "sensor_listings", snapshot.sensor_listings),
        partial(landing.land, "day_responses", snapshot.day_responses),
    )
    return landing


def round_trip_staged_lines(snapshot: Snapshot, work_dir: Folder) -> DataFrame:
    """Write the staged lines to a staging CSV in file order and read them back as a load job would."""
    append_readings_csv(
        snapshot.staged_readings.orderBy("line_no"), work_dir / "staging"
    )
    return scan_staged_lines(work_dir / "staging")


def create_temp_warehouse(work_dir: Folder) -> Warehouse:
    """Create a warehouse whose database is named after the scratch folder to avoid name collisions."""
    return Warehouse(work_dir / "warehouse", database=work_dir.name.replace("-", "_"))


def create_published_warehouse(snapshot: Snapshot, work_dir: Folder) -> Warehouse:
    """Load the snapshot's stations, readings and thresholds into a new warehouse and register its tables and views."""
    warehouse = create_temp_warehouse(work_dir)
    file_warehouse = Warehouse(warehouse.folder)
    run_concurrently(
        work_dir.spark,
        partial(file_warehouse.locations.append, snapshot.locations),
        partial(
            file_warehouse.measurements.append, snapshot.measurements, laid_out=True
        ),
        partial(file_warehouse.thresholds.append, snapshot.thresholds),
    )
    warehouse.create_tables()
    register_views(work_dir.spark, warehouse.database)
    return warehouse


def split_into_batches(
    df: DataFrame, key_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` contiguous ranges of an integer column."""
    min_key, max_key = (
        bound or 0 for bound in df.agg(F.min(key_column), F.max(key_column)).first()
    )
    boundaries = [
        min_key + (max_key - min_key + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.filter(col(key_column).between(start, stop - 1))
        for start, stop in itertools.pairwise(boundaries)
    ]


def replay(
    df: DataFrame,
    key_column: str,
    writer: Callable[[DataFrame], DataFrameWriter],
    work_dir: Folder,
    start: Callable[[Folder], StreamingQuery],
) -> None:
    """Replay ``df`` through a file stream, delivering one batch per range of ``key_column``.

    ``start`` takes the input folder and starts the streaming query. The query restarts from its checkpoint for each
    batch, so rows arrive late, out of order and across restarts.
    """
    batches = split_into_batches(df, key_column, len(DELIVERY_ORDER))
    batch_dirs = [work_dir / "waiting" / f"delivery-{i}" for i in range(len(batches))]
    run_concurrently(
        work_dir.spark,
        *(
            partial(writer(batch).save, folder.path)
            for batch, folder in zip(batches, batch_dirs)
        ),
    )
    for i in DELIVERY_ORDER:
        batch_dirs[i].rename_to(work_dir / "inbox" / batch_dirs[i].name)
        with bounded_tasks(work_dir.spark):
            start(work_dir / "inbox").awaitTermination()
