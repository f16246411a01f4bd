"""Row numbering for text files, used by order-dependent rules such as keep-first deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from airlens.operators.ordering import preceding_row_count
from airlens.sources.scratch import DENSE_PARQUET, materialize

_SPLIT_COLUMNS = ["_file", "_offset"]


def with_split_metadata(df: DataFrame) -> DataFrame:
    """Add each record's source file path and split offset to a batch or streaming file scan."""
    return df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_offset": col("_metadata.file_block_start"),
        }
    )


def number_records(records: DataFrame, column_name: str) -> DataFrame:
    """Prepend ``column_name`` as a 1-based row number, ordered by file path and then by position in the file.

    ``records`` must have the columns added by ``with_split_metadata``. Each split is read by a single task, which
    assigns sequential IDs. Materializing the result parses the text only once and keeps those IDs stable. A running
    total of per-split row counts then converts them to global row numbers. It uses one row per split, so its input is
    no larger than the split list Spark used to plan the scan.
    """
    columns = records.drop(*_SPLIT_COLUMNS).columns
    records = materialize(
        records.withColumn("_sequence", monotonically_increasing_id()), DENSE_PARQUET
    )
    splits = records.groupBy(*_SPLIT_COLUMNS).agg(
        F.min("_sequence").alias("first"), count("*").alias("count")
    )
    row_offsets = splits.select(
        *_SPLIT_COLUMNS,
        (
            preceding_row_count("count", [], struct(*_SPLIT_COLUMNS)) + 1 - col("first")
        ).alias("_shift")
    )
    row_number = col("_sequence") + col("_shift")
    return records.join(materialize(row_offsets), _SPLIT_COLUMNS).select(
        row_number.alias(column_name), *columns
    )
