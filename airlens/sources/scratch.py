"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import functools
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airlens.session import bounded_tasks, runs_in_one_process
from airlens.sources.folders import Folder, TemporaryFolder

# Parquet options for tables with one row per reading: IDs, line numbers and dates are delta-encoded. Spark estimates
# table size from file size, so make sure it does not auto-broadcast a table stored this way.
DENSE_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_pending_cleanup: ContextVar[list[TemporaryFolder]] = ContextVar("to_be_freed")


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="airlens-")


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if runs_in_one_process(spark):
        return _get_local_root()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty folder that is accessible to all executors and deleted on application exit."""
    folder = Folder(spark, _get_shared_root(spark)).temporary(f"airlens-{purpose}")
    _pending_cleanup.get([]).append(folder)
    return folder


@contextmanager
def scratch_freed() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so that long-running streams do not accumulate them."""
    created_folders = []
    token = _pending_cleanup.set(created_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in created_folders:
            folder.remove()


def write_and_read(
    rows: DataFrame, folder: Folder, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write rows as Parquet to ``folder``, which must not exist, and read them back."""
    rows.write.options(**(options or {})).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize rows as Parquet in shared scratch storage. ``options`` are passed to the writer.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins actual size statistics.
    """
    with bounded_tasks(rows.sparkSession):
        return write_and_read(
            rows, create_scratch_folder(rows.sparkSession, "table") / "rows", options
        )


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class Workspace:
    """Manage a multi-step job's intermediate tables, limiting peak disk usage to that of the largest step.

    Use as a context manager. Each table gets its own folder in shared scratch storage and is deleted on ``release`` or
    on exit, unless retained with ``keep``. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        purpose: str,
        options: Mapping[str, str] | None = None,
    ):
        self._folder = create_scratch_folder(spark, purpose)
        self._options = options
        self._tables: dict[int, tuple[DataFrame, TemporaryFolder]] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*(table for table, _ in self._tables.values()))

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize rows as an intermediate table scoped to the ``with`` block."""
        folder = self._folder.temporary("table")
        with shuffles_freed(rows.sparkSession):
            table = write_and_read(rows, folder / "rows", self._options)
        self._tables[id(table)] = table, folder
        return table

    def keep(self, rows: DataFrame) -> DataFrame:
        """Retain rows until application exit, materializing them unless ``table`` already has."""
        table = rows if id(rows) in self._tables else self.table(rows)
        del self._tables[id(table)]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete intermediate tables returned by ``table``. They must not be read afterwards."""
        for table in tables:
            self._tables.pop(id(table))[1].remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows in memory or on disk for reuse within the block, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
