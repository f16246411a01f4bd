"""Input tables for the built-in queries, read from a single data directory."""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airlens import schemas
from airlens.sources.folders import Folder
from airlens.sources.landing import LANDED_TABLES, Landing
from airlens.sources.sql_text import quote_identifier, parquet_relation
from airlens.sources.staging import scan_staged_lines
from airlens.sources.versioned import VersionedTable
from airlens.sources.warehouse import Warehouse


class Snapshot:
    """Lazily loaded tables with their declared schemas, each pinned to its state at first access.

    A table is read from ``<data_dir>/<name>.parquet`` (a file or a folder), falling back to the job output in the
    ``landing``, ``staging`` and ``warehouse`` subfolders. ``data_dir`` may also point directly to a warehouse.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._folder = Folder(spark, str(data_dir))

    def files(self, name: str) -> Folder:
        """Return the expected location of the table's Parquet export."""
        return self._folder / f"{name}.parquet"

    def relation(self, name: str) -> str:
        """Return one of the three core warehouse tables as a SQL relation that reflects later changes."""
        if self.files(name).exists():
            return parquet_relation(self.files(name).uri())
        return quote_identifier(
            f"{Warehouse(self._warehouse_of(name)).in_sql().database}.{name}"
        )

    def measurements_around(self, dates: Collection[date]) -> DataFrame:
        """Return a superset of the readings for ``dates``. Warehouse reads list only the matching month partitions."""
        return self._read(
            "measurements", schemas.MEASUREMENTS, {day.replace(day=1) for day in dates}
        )

    def _warehouse_of(self, name: str) -> Folder:
        for warehouse in (self._folder / "warehouse", self._folder):
            if (warehouse / name).latest_version():
                return warehouse
        raise FileNotFoundError(f"there is no table {name} in {self._folder.path}")

    def _read(
        self, name: str, schema: str, months: Collection[date] | None = None
    ) -> DataFrame:
        landing = self._folder / "landing"
        staging = self._folder / "staging"
        if self.files(name).exists():
            return self._folder.spark.read.schema(schema).parquet(self.files(name).path)
        if name in LANDED_TABLES and landing.exists():
            return getattr(Landing(landing), name)
        if name == "staged_readings" and staging.exists():
            return scan_staged_lines(staging)
        warehouse = self._warehouse_of(name)
        if name == "measurements":
            return Warehouse(warehouse).measurements.read(months)
        return VersionedTable(warehouse / name, schema).read()

    @cached_property
    def station_responses(self) -> DataFrame:
        return self._read("station_responses", schemas.STATION_RESPONSES)

    @cached_property
    def station_catalog(self) -> DataFrame:
        return self._read("station_catalog", schemas.STATION_CATALOG)

    @cached_property
    def sensor_listings(self) -> DataFrame:
        return self._read("sensor_listings", schemas.SENSOR_LISTINGS)

    @cached_property
    def day_responses(self) -> DataFrame:
        return self._read("day_responses", schemas.DAY_RESPONSES)

    @cached_property
    def staged_readings(self) -> DataFrame:
        return self._read("staged_readings", schemas.STAGED_READINGS)

    @cached_property
    def locations(self) -> DataFrame:
        return self._read("locations", schemas.LOCATIONS)

    @cached_property
    def measurements(self) -> DataFrame:
        return self._read("measurements", schemas.MEASUREMENTS)

    @cached_property
    def thresholds(self) -> DataFrame:
        return self._read("pollutant_thresholds", schemas.POLLUTANT_THRESHOLDS)

    @cached_property
    def fault_reviews(self) -> DataFrame:
        return self._read("fault_reviews", schemas.FAULT_REVIEWS)
