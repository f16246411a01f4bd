"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Growing tables have no broadcast hints: AQE broadcasts a join side if it is small at runtime, and otherwise
    # splits the skewed partitions of a hot station or city.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a cached micro-batch keeps all shuffle partitions and writes each one as a small file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Readings compress to a few bytes each, so even a file of a few megabytes benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "16m",
    # Jobs and micro-batches repeat the same plans, so cache the generated code and share it between them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression would triple the calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Limits per write task: input bytes scanned, and output partitions written without falling back to a sort.
SPLIT_BYTES = 16 << 20
MAX_OPEN_FILES = 64

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_settings_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Omit ``master`` under ``spark-submit``, which sets it."""
    builder = SparkSession.builder.appName("airlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's JVM and disk."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size and enable concurrent writers so partitioned writes avoid a sort.

    Readings compress to a few bytes each, so a default split holds tens of millions of rows, too many for a task to
    sort or aggregate in memory. Contexts may overlap; the original settings are restored when the last one exits.
    """
    with _settings_lock:
        if not _active_context_counts[spark]:
            original = {
                name: spark.conf.get(name, None)
                for name in (_SPLIT_SETTING, _OPEN_FILES_SETTING)
            }
            parse_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
            )
            spark.conf.set(
                _SPLIT_SETTING,
                min(
                    parse_bytes(original[_SPLIT_SETTING] or str(SPLIT_BYTES)),
                    SPLIT_BYTES,
                ),
            )
            spark.conf.set(
                _OPEN_FILES_SETTING,
                int(original[_OPEN_FILES_SETTING] or 0) or MAX_OPEN_FILES,
            )
            _original_settings[spark] = original
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for name, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so that small jobs do not underutilize the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
