"""Station catalog operations: city resolution, search, summaries and change detection.

A catalog may contain duplicate IDs. Operations that need one row per station keep its first entry.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    desc,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from airlens.functions.text import parameter_names, station_city
from airlens.operators.ordering import first_per_key, preview_rows
from airlens.standards import CITY_ALIASES, TARGET_CITIES

NEVER_UPDATED = "N/A"


def dedup_catalog(catalog: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the catalog by station ``id``, keeping the first entry's ``entry_no`` and the given columns."""
    return first_per_key(
        catalog.select("id", "entry_no", *columns), ["id"], ["entry_no"]
    )


def resolve_city(stations: DataFrame) -> DataFrame:
    """Add ``city`` from the locality, falling back to the station name."""
    return stations.withColumn("city", station_city(col("name"), col("locality")))


def filter_target_cities(
    stations: DataFrame, cities: Sequence[str] = TARGET_CITIES
) -> DataFrame:
    """Keep the stations whose city is in ``cities``. Matching is case- and whitespace-sensitive."""
    return stations.filter(col("city").isin(list(cities)))


def normalize_city(
    stations: DataFrame, aliases: Mapping[str, str] = CITY_ALIASES
) -> DataFrame:
    """Replace city aliases with their canonical names, leaving other cities unchanged."""
    return stations.replace(dict(aliases), subset=["city"]) if aliases else stations


def catalog_stations(catalog: DataFrame) -> DataFrame:
    """Return the ``location_id``, ``location_name`` and ``city`` of every station."""
    stations = resolve_city(dedup_catalog(catalog, "name", "locality"))
    return stations.select(
        col("id").alias("location_id"), col("name").alias("location_name"), "city"
    )


def target_stations(
    catalog: DataFrame,
    cities: Sequence[str] = TARGET_CITIES,
    aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Return the ``catalog_stations`` in the target cities. Aliases are normalized after filtering."""
    return normalize_city(
        filter_target_cities(catalog_stations(catalog), cities), aliases
    )


def search_stations(stations: DataFrame, text: str) -> DataFrame:
    """Keep the stations whose name and locality, concatenated without a separator, contain ``text``, ignoring case."""
    return stations.filter(
        lower(concat_ws("", "name", "locality")).contains(lower(lit(text)))
    )


def station_profile(catalog: DataFrame) -> DataFrame:
    """Return each catalog entry's city, last report time and comma-separated pollutants."""
    return resolve_city(catalog).select(
        "entry_no",
        "id",
        "city",
        coalesce("datetime_last.utc", lit(NEVER_UPDATED)).alias("last_updated"),
        array_join(parameter_names(col("sensors")), ",").alias("parameters"),
    )


def city_station_summary(catalog: DataFrame) -> DataFrame:
    """Return each city's station count, including stations without sensors, and its sorted pollutants.

    Sensor arrays are exploded first, so the aggregation state is one set of pollutant names per city rather than one
    array per station.
    """
    stations = resolve_city(dedup_catalog(catalog, "name", "locality", "sensors"))
    pollutants = array_distinct(parameter_names(col("sensors")))
    exploded = stations.select(
        "city", posexplode_outer(pollutants).alias("place", "parameter")
    )
    return exploded.groupBy("city").agg(
        count_if(coalesce("place", lit(0)) == 0).alias("station_count"),
        array_join(sort_array(collect_set("parameter")), ",").alias("parameters"),
    )


def top_cities_by_stations(summary: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` rows of ``city_station_summary`` by station count, breaking ties by city name."""
    return preview_rows(summary, k, [desc("station_count"), "city"])


def completed_stations(staged: DataFrame) -> DataFrame:
    """Return the ``location_id`` of every station with a staged line, even if its data is incomplete."""
    return staged.select("location_id").dropna().distinct()


def pending_stations(stations: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the stations that a resumed pull still has to fetch."""
    return stations.join(completed_stations(staged), "location_id", "left_anti")


def catalog_changes(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stations added, removed or changed between the stored catalog and a new listing with one row per ID.

    A station has changed if its name, its locality or its set of pollutants differs.
    """
    pollutants = sort_array(array_distinct(parameter_names(col("sensors"))))
    attributes = struct("name", "locality", pollutants.alias("pollutants"))
    stored = dedup_catalog(catalog, "name", "locality", "sensors").select(
        "id", attributes.alias("old")
    )
    joined = stored.join(incoming.select("id", attributes.alias("new")), "id", "full")
    old, new = col("old"), col("new")
    return joined.filter(~old.eqNullSafe(new)).select(
        "id",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        old["name"].alias("old_name"),
        new["name"].alias("new_name"),
    )
