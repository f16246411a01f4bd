"""Collect Spark input, shuffle, output and memory metrics, and generate synthetic tables large enough to measure."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, floor, lit, pmod, xxhash64

from tests.rows import UNIT, day

DAYS = 56


@dataclass
class CostMetrics:
    read_rows: int = 0
    shuffled_rows: int = 0
    written_bytes: int = 0
    memory_of_writes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[CostMetrics]:
    """Run the block with automatic broadcast joins disabled. The yielded metrics are populated on exit."""
    spark_context = spark._jsc.sc()
    metrics = CostMetrics()
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    tracker = spark.sparkContext.statusTracker()
    original_threshold = spark.conf.get(threshold_key)
    first_job_id = spark_context.dagScheduler().numTotalJobs()
    spark.conf.set(threshold_key, "-1")
    try:
        yield metrics
    finally:
        spark.conf.set(threshold_key, original_threshold)
    spark_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, spark_context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, Spark quickly evicts skipped stages from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = spark_context.statusStore().lastStageAttempt(stage_id)
        metrics.read_rows += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.written_bytes += stage.outputBytes()
        metrics.memory_of_writes += (
            stage.peakExecutionMemory() if stage.outputRecords() else 0
        )


def make_daily_readings(spark: SparkSession, num_stations: int) -> DataFrame:
    """Generate one reading per station per day for ``DAYS`` days. Station IDs start at 0."""
    row_id = col("id")
    return spark.range(num_stations * DAYS, numPartitions=2).select(
        "id",
        floor(row_id / DAYS).alias("location_id"),
        lit("pm25").alias("parameter"),
        date_add(lit(day(0)), (row_id % DAYS).cast("int")).alias("date"),
        (pmod(xxhash64("id"), lit(9000)) / 100 + 1)
        .cast("decimal(10,3)")
        .alias("value"),
        lit(UNIT).alias("unit"),
    )
