"""Star schema of stations, readings and thresholds, plus the supporting tables for load and maintenance jobs."""

import hashlib
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airlens import schemas
from airlens.sources.folders import Folder
from airlens.sources.literals import literal_rows
from airlens.sources.sql_text import quote_identifier, literal
from airlens.sources.versioned import VersionedTable
from airlens.standards import DEFAULT_LIMITS, LIMIT_UNIT

_DATE_PARTITIONED_LAYOUT = {
    "dated_by": "date",
    "sorted_by": ("parameter", "location_id"),
    "dense": True,
}


def pollutant_thresholds(
    spark: SparkSession, limits: Mapping[str, tuple] = DEFAULT_LIMITS
) -> DataFrame:
    """Build the thresholds DataFrame from a mapping of pollutant to (WHO, national) limits."""
    rows = [
        (parameter, who, cpcb, LIMIT_UNIT) for parameter, (who, cpcb) in limits.items()
    ]
    return literal_rows(spark, schemas.POLLUTANT_THRESHOLDS, rows)


class Warehouse:
    """Warehouse tables under one root folder. Set ``database`` to query the three core tables by name in SQL."""

    def __init__(self, folder: Folder, database: str | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.database = database
        self.locations = self._core_table("locations", schemas.LOCATIONS)
        self.measurements = self._core_table(
            "measurements",
            schemas.MEASUREMENTS,
            numbered_by="id",
            **_DATE_PARTITIONED_LAYOUT,
        )
        self.thresholds = self._core_table(
            "pollutant_thresholds", schemas.POLLUTANT_THRESHOLDS
        )
        self.quarantine = VersionedTable(
            folder / "quarantine", schemas.QUARANTINED_LINES
        )
        self.refused_stations = VersionedTable(
            folder / "refused_stations", schemas.REJECTED_STATIONS
        )
        self.archive = VersionedTable(
            folder / "archive", schemas.MEASUREMENTS, **_DATE_PARTITIONED_LAYOUT
        )
        self.retracted = VersionedTable(folder / "retracted", schemas.MEASUREMENTS)
        self.refused_limits = VersionedTable(
            folder / "refused_limits", schemas.REJECTED_LIMITS
        )
        self.daily_means = VersionedTable(
            folder / "daily_means", schemas.STORED_DAILY_MEANS, dated_by="date"
        )

    def _core_table(self, name: str, schema: str, **layout) -> VersionedTable:
        sql_name = f"{self.database}.{name}" if self.database else None
        return VersionedTable(self.folder / name, schema, sql_name=sql_name, **layout)

    def all_readings(self, months: Collection[date] | None = None) -> DataFrame:
        """Return the union of live and archived readings, without duplicates from an interrupted archival run."""
        archived_months = [
            month
            for month in self.archive.months()
            if months is None or month in months
        ]
        if not archived_months:
            return self.measurements.read(months)
        return self.measurements.read(months).unionByName(
            self.no_longer_live(self.archive.read(archived_months), archived_months)
        )

    def no_longer_live(
        self, archived_df: DataFrame, months: Collection[date]
    ) -> DataFrame:
        """Return archived readings for ``months``, excluding any left in the live table by an interrupted archival run."""
        archived_months = [month for month in self.archive.months() if month in months]
        live_df = self.measurements.read(archived_months)
        max_archived_date = self.archive.read(archived_months[-1:]).agg(F.max("date"))
        # After a completed archival run, all live readings are newer than the archive, so the tables cannot overlap.
        if live_df.filter(col("date") <= max_archived_date.scalar()).isEmpty():
            return archived_df
        return archived_df.join(live_df.hint("merge"), "id", "left_anti")

    def in_sql(self) -> "Warehouse":
        """Return this warehouse registered in the folder's catalog database, or in a new one named from its path hash."""
        location = (self.folder / "database").uri()
        existing_names = (
            database.name
            for database in self.spark.catalog.listDatabases()
            if database.locationUri == location
        )
        warehouse = Warehouse(
            self.folder,
            next(
                existing_names,
                f"airlens_{hashlib.sha256(location.encode()).hexdigest()[:12]}",
            ),
        )
        warehouse.create_tables()
        return warehouse

    def create_tables(self, limits: Mapping[str, tuple] = DEFAULT_LIMITS) -> None:
        """Create the database and core tables if they do not exist, and seed the thresholds on first use."""
        if self.database:
            location = literal((self.folder / "database").uri())
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION {location}"
            )
        for table in (self.locations, self.measurements, self.thresholds):
            table.register()
        if not self.thresholds.manifest().version:
            self.thresholds.append(pollutant_thresholds(self.spark, limits))
