"""Build the station catalog from the landed station listing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from airlens.jobs.reporting import log
from airlens.operators import replies
from airlens.sources.folders import Folder
from airlens.sources.landing import scan_catalog_json, write_catalog_json
from airlens.sources.scratch import materialize
from airlens.sources.versioned import save_report


def read_station_listing(station_responses: DataFrame, reports: Folder) -> DataFrame:
    """Return stations from all valid pages. Save failed and malformed pages with their bodies to ``rejected_pages``."""
    is_rejected = col("problem").isNotNull()
    pages = replies.parse_station_pages(station_responses)
    pages = materialize(pages.withColumn("body", when(is_rejected, col("body"))))
    rejected = save_report(
        pages.filter(is_rejected).drop("results"), reports / "rejected_pages"
    )
    log.info(
        "listing pages set aside: %s",
        dict(rejected.groupBy("problem").count().collect()) or "none",
    )
    return replies.explode_station_pages(pages)


def refresh_station_catalog(
    station_responses: DataFrame, catalog: Folder, reports: Folder
) -> DataFrame:
    """Write the latest record for each station as the new catalog, then read it back and return it.

    Each station has one record, so its ID is used as ``entry_no`` and reruns are idempotent.
    """
    stations = replies.get_latest_stations(
        read_station_listing(station_responses, reports)
    )
    write_catalog_json(stations.select(col("id").alias("entry_no"), "*"), catalog)
    return scan_catalog_json(catalog)
