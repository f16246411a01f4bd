"""The landing zone, where a fetcher writes measurement API responses as JSON Lines::

    station_responses/    pages of the station listing, with the body as a string
    sensor_listings/      one record per listed sensor, or
    sensor_responses/     one record per raw response listing a station's sensors
    day_responses/        one record per response with a sensor's daily means
    station_catalog/      the catalog saved from the station listing

All other bodies are nested JSON, so a non-JSON error page must be omitted from its record. Files may be uncompressed
or gzipped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    struct,
)

from airlens import schemas
from airlens.operators.replies import explode_sensor_responses
from airlens.sources.file_order import number_records, with_split_metadata
from airlens.sources.folders import Folder
from airlens.standards import MICRO_BATCH_BYTES

LANDED_TABLES = (
    "station_responses",
    "station_catalog",
    "sensor_listings",
    "day_responses",
)

# The default format truncates timestamps to milliseconds, which could change which response is the latest.
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Compress because responses repeat field names for every day. Gzip is not splittable, so cap files to fit one task.
_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "20000"}
# Approximate ratio of uncompressed to gzipped response size.
_GZIP_RATIO = 13
_READ_OPTIONS = {"timeZone": "UTC", "mode": "FAILFAST", "recursiveFileLookup": "true"}


def json_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for gzipped JSON Lines in the landing format."""
    return rows.write.format("json").options(**_WRITE_OPTIONS, **_COMPRESSION_OPTIONS)


def scan_json(folder: Folder, schema: str) -> DataFrame:
    """Read all landed records. A corrupt file fails the job, because skipping it would silently drop responses."""
    return folder.spark.read.schema(schema).options(**_READ_OPTIONS).json(folder.path)


def stream_day_responses(
    folder: Folder, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream daily responses in micro-batches of roughly ``batch_bytes`` uncompressed bytes.

    Spark measures on-disk file size, so the limit is scaled down if the folder contains gzipped files at startup.
    """
    gzip_files = folder.spark.read.load(
        folder.path, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    if gzip_files.inputFiles():
        batch_bytes = max(batch_bytes // _GZIP_RATIO, 1)
    reader = folder.spark.readStream.schema(schemas.DAY_RESPONSES).options(
        **_READ_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    return reader.json(folder.path)


def write_catalog_json(catalog: DataFrame, folder: Folder) -> None:
    """Atomically replace the station catalog by writing a new version."""
    with folder.new_version() as draft:
        json_writer(catalog).save(draft.path)


def scan_catalog_json(folder: Folder) -> DataFrame:
    """Read the saved station catalog.

    Accepts the output of ``write_catalog_json`` or stations in the raw API schema, where each file contains JSON Lines
    or one pretty-printed JSON array. Raw entries are numbered in file order.
    """
    if latest := folder.latest_version():
        return scan_json(latest, schemas.STATION_CATALOG)
    lines = folder.spark.read.text(folder.path, recursiveFileLookup=True)
    brackets = with_split_metadata(lines).withColumns(
        {
            "bracket": regexp_substr("value", lit(r"[\[{]")),
            "line": monotonically_increasing_id(),
        }
    )
    starts_with_array = F.min(struct("_offset", "line", "bracket"))["bracket"] == "["
    files = brackets.dropna().groupBy("_file").agg(starts_with_array.alias("is_array"))
    is_array = col("_metadata.file_path").isin(
        [path for path, _ in files.filter("is_array").collect()]
    )
    reader = folder.spark.read.schema(schemas.SERVICE_STATION).options(**_READ_OPTIONS)
    # A predicate on the file path alone prunes files before they are opened.
    array_df = reader.json(folder.path, multiLine=True).filter(is_array)
    jsonl_df = reader.json(folder.path, multiLine=False).filter(~is_array)
    stations = number_records(
        with_split_metadata(array_df).union(with_split_metadata(jsonl_df)), "entry_no"
    )
    return stations.withColumnRenamed("datetimeLast", "datetime_last")


@dataclass(frozen=True)
class Landing:
    """The datasets in a landing zone, exposed under the same names as in ``Snapshot``."""

    folder: Folder

    @property
    def catalog_folder(self) -> Folder:
        return self.folder / "station_catalog"

    @property
    def days_folder(self) -> Folder:
        return self.folder / "day_responses"

    @property
    def station_catalog(self) -> DataFrame:
        return scan_catalog_json(self.catalog_folder)

    @property
    def station_responses(self) -> DataFrame:
        return scan_json(self.folder / "station_responses", schemas.STATION_RESPONSES)

    @property
    def sensor_listings(self) -> DataFrame:
        flat_dir = self.folder / "sensor_listings"
        raw_dir = self.folder / "sensor_responses"
        if not raw_dir.exists():
            return scan_json(flat_dir, schemas.SENSOR_LISTINGS)
        exploded = explode_sensor_responses(
            scan_json(raw_dir, schemas.SENSOR_RESPONSES)
        )
        return (
            exploded.unionByName(scan_json(flat_dir, schemas.SENSOR_LISTINGS))
            if flat_dir.exists()
            else exploded
        )

    @property
    def day_responses(self) -> DataFrame:
        return scan_json(self.days_folder, schemas.DAY_RESPONSES)

    def land(self, name: str, responses: DataFrame) -> None:
        """Atomically append responses to the dataset ``name``."""
        with (self.folder / name).new_version() as draft:
            json_writer(responses).save(draft.path)
