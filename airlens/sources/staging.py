"""CSV staging area for flattened readings between the extract and load steps.

Each append adds one subfolder of uncompressed or gzipped files. A single CSV file from another tool can also be read.
All values round-trip unchanged, except that empty strings are read back as null.
"""

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count

from airlens.schemas import STAGED_READINGS, STAGING_COLUMNS, STAGING_CSV
from airlens.session import bounded_tasks
from airlens.sources.file_order import number_records, with_split_metadata
from airlens.sources.folders import Folder
from airlens.sources.literals import literal_rows
from airlens.standards import MICRO_BATCH_BYTES

# RFC 4180: a header row, quotes escaped by doubling, and whitespace and line breaks preserved within fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
    # This defaults to U+0000, which makes the parser drop that character from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
# Multiline CSV is not splittable, so cap files to fit one task.
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "maxRecordsPerFile": "1000000"}

_BATCH_PREFIX = "batch-"


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for the staging CSV dialect."""
    return rows.write.format("csv").options(**_CSV_WRITE_OPTIONS)


def append_readings_csv(
    readings: DataFrame, staging: Folder, compression: str = "gzip"
) -> int:
    """Atomically append the seven staging columns as one batch and return the number of rows written.

    Empty input appends nothing, not even a header. Every record repeats its station's name and city, so files are
    gzipped by default. Set ``compression`` to "none" to disable this.
    """
    observation = Observation()
    records = readings.select(*STAGING_COLUMNS).observe(
        observation, count("*").alias("rows")
    )
    with staging.draft() as draft, bounded_tasks(records.sparkSession):
        csv_writer(records).save(draft.path, compression=compression)
        if observation.get["rows"]:
            draft.rename_to(
                staging / f"{_BATCH_PREFIX}{staging.last_number(_BATCH_PREFIX) + 1:08d}"
            )
    return observation.get["rows"]


def scan_readings_csv(staging: Folder) -> DataFrame:
    """Read all staged records, leaving ``date`` unparsed. The result is empty if nothing has been staged."""
    if not staging.exists():
        return literal_rows(staging.spark, STAGING_CSV)
    return (
        staging.spark.read.schema(STAGING_CSV)
        .options(**_CSV_READ_OPTIONS)
        .csv(staging.path)
    )


def scan_staged_lines(staging: Folder) -> DataFrame:
    """Read staged records and add the ``line_no`` required by the load step. Fails if the folder does not exist."""
    records = (
        staging.spark.read.schema(STAGING_CSV)
        .options(**_CSV_READ_OPTIONS)
        .csv(staging.path)
    )
    return number_records(with_split_metadata(records), "line_no")


def stream_staged_lines(
    source: Folder, numbered: bool = False, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream records from staging files as they arrive.

    If arrival order is not meaningful, the files must be ``numbered``: each record starts with its ``line_no``.
    """
    reader = source.spark.readStream.options(
        **_CSV_READ_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    if numbered:
        return reader.schema(STAGED_READINGS).csv(source.path)
    return with_split_metadata(reader.schema(STAGING_CSV).csv(source.path))
