"""Warehouse maintenance jobs: daily means, retention, retractions, limit updates, sanity cap audit and coverage."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, lit, unix_date, when

from airlens.jobs.load import Load
from airlens.jobs.reporting import log
from airlens.operators import daily, quality, sketches, staged
from airlens.operators.skew import splittable_join
from airlens.operators.sparse_joins import sparse_join, split_candidates
from airlens.schemas import CITY_DAY_KEYS, CITY_SERIES_KEYS, STATION_SERIES_KEYS
from airlens.session import run_concurrently
from airlens.sources.folders import Folder
from airlens.sources.scratch import materialize
from airlens.sources.versioned import save_report
from airlens.sources.warehouse import Warehouse
from airlens.standards import LOOKBACK_DAYS

# The dates on either side of the ten days skipped by the Julian-to-Gregorian calendar switch.
_CALENDAR_GAP = date(1582, 10, 4), date(1582, 10, 15)


class EditRefused(ValueError):
    """Raised when a limit edit has null or duplicate pollutant keys, which are also recorded in ``refused_limits``."""

    def __init__(self, keys: list[str | None]):
        super().__init__(f"null or repeated pollutants: {keys}")
        self.keys = keys


def rebuild_daily_means(
    warehouse: Warehouse,
    months: Collection[date] | None = None,
    cities: DataFrame | None = None,
) -> None:
    """Recompute ``city_daily_avg`` from live and archived readings and overwrite the stored daily means.

    Restrict the rebuild to ``months`` or ``cities`` (with a ``city`` column) only if all other means are up to date.
    """
    load_ids = warehouse.measurements.manifest().labels
    applied_ids = warehouse.daily_means.manifest().labels
    label = load_ids[-1] if load_ids and load_ids[-1] not in applied_ids else None
    readings = warehouse.all_readings(months)
    stations = warehouse.locations.read()
    if cities is not None:
        stations = materialize(_filter_by_cities(stations, cities, "left_semi"))
        readings, _ = split_candidates(readings, stations, ["location_id"])
    means_df = daily.city_daily_avg(readings, stations).sortWithinPartitions("date")
    if cities is not None:
        unchanged_df = _filter_by_cities(
            warehouse.daily_means.read(months), cities, "left_anti"
        )
        means_df = means_df.unionByName(unchanged_df.drop("refreshed_by"))
    row_count = warehouse.daily_means.replace(
        means_df.withColumn("refreshed_by", lit(None)), label, months, laid_out=True
    )
    log.info("rebuilt %d daily means", row_count)


def _filter_by_cities(df: DataFrame, cities: DataFrame, how: str) -> DataFrame:
    return df.join(
        cities.select(col("city").alias("_city")),
        col("city").eqNullSafe(col("_city")),
        how,
    )


def daily_means_are_stale(warehouse: Warehouse, load_id: str | None = None) -> bool:
    """Return whether the daily means are missing any load other than ``load_id``.

    Each commit to the daily means is labelled with the latest load it includes.
    """
    means_manifest = warehouse.daily_means.manifest()
    other_load_ids = [
        label for label in warehouse.measurements.manifest().labels if label != load_id
    ]
    return not means_manifest.version or (
        bool(other_load_ids) and other_load_ids[-1] not in means_manifest.labels
    )


def append_and_refresh(raw_df: DataFrame, warehouse: Warehouse, load_id: str) -> None:
    """Append valid readings from known stations and incrementally refresh the affected daily means.

    Only the affected months are read and rewritten, and the result matches a full rebuild. Recomputed rows have
    ``refreshed_by`` set to ``load_id``. Rejected lines are quarantined. The job is idempotent per ``load_id``. If
    readings were loaded by another route since the last refresh, the means are rebuilt first.
    """
    if daily_means_are_stale(warehouse, load_id):
        rebuild_daily_means(warehouse)
    if warehouse.daily_means.has_applied(load_id):
        return
    locations = warehouse.locations.read()
    load = Load(raw_df, warehouse, load_id)
    load.checked.reject_unknown_stations(locations)
    affected_df, _, _ = run_concurrently(
        warehouse.spark,
        lambda: _get_affected_city_days(load.checked.valid, locations),
        load.append_readings,
        load.quarantine,
    )
    _recompute_daily_means(affected_df, warehouse, load_id)


def _get_affected_city_days(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the city-day keys whose means the readings contribute to."""
    weekly_df = daily.aggregate_station_weeks(
        daily.apply_sanity_caps(readings), total=("sum", "value")
    )
    return materialize(
        daily.aggregate_city_days(weekly_df, locations, total=("sum", "total")).select(
            *CITY_DAY_KEYS
        )
    )


def _build_date_filter(epoch_days: dict[date, int]) -> Column:
    """Build a filter on the exact dates, plus a date range for predicate pushdown.

    Bounds inside the calendar gap are widened to its edges, because they would shift when pushed down to the scan.
    """
    start = min(epoch_days, default=date.max)
    end = max(epoch_days, default=date.min)
    gap_start, gap_end = _CALENDAR_GAP
    date_range = (gap_start if gap_start < start < gap_end else start), (
        gap_end if gap_start < end < gap_end else end
    )
    in_range = col("date").between(
        *(lit(day.isoformat()).cast("date") for day in date_range)
    )
    return in_range & unix_date("date").isin(list(epoch_days.values()))


def _recompute_daily_means(
    city_days: DataFrame, warehouse: Warehouse, load_id: str
) -> None:
    """Recompute and overwrite the stored means for the given city-days, using the readings on those dates."""
    epoch_days = dict(city_days.select("date", unix_date("date")).distinct().collect())
    months = {day.replace(day=1) for day in epoch_days}
    locations = warehouse.locations.read()
    series_df = splittable_join(
        locations, city_days.select(*CITY_SERIES_KEYS).distinct(), ["city"]
    ).select(*STATION_SERIES_KEYS)
    readings = daily.semi_join_readings(
        warehouse.all_readings(months).filter(_build_date_filter(epoch_days)), series_df
    )
    recomputed_df = daily.city_daily_avg(readings, locations).join(
        city_days, CITY_DAY_KEYS, "left_semi"
    )
    unchanged_df = warehouse.daily_means.read(months).join(
        city_days, CITY_DAY_KEYS, "left_anti"
    )
    means_df = unchanged_df.unionByName(
        recomputed_df.withColumn("refreshed_by", lit(load_id))
    )
    warehouse.daily_means.replace(means_df, load_id, months)
    log.info("load %s changed the daily means of %d dates", load_id, len(epoch_days))


def archive_old_readings(
    warehouse: Warehouse, run_date: date, lookback_days: int = LOOKBACK_DAYS
) -> int:
    """Move readings older than the lookback window to the archive and return the number newly archived.

    The archive is written first and existing ids are skipped, so a failure between the two steps cannot lose or
    duplicate readings. In the live table, only the month partition containing the cutoff is rewritten.
    """
    cutoff = run_date - timedelta(days=lookback_days)
    months = [month for month in warehouse.measurements.months() if month < cutoff]
    candidates_df = warehouse.measurements.read(months)
    is_expired = col("date") < cutoff
    if candidates_df.filter(is_expired).isEmpty():
        return 0
    unarchived_df = candidates_df.filter(is_expired).join(
        warehouse.archive.read(months).hint("merge"), "id", "left_anti"
    )
    archived_count = warehouse.archive.append(unarchived_df, laid_out=True)
    warehouse.measurements.replace(
        candidates_df.filter(~is_expired), months=months, laid_out=True
    )
    log.info("archived %d readings dated before %s", archived_count, cutoff)
    return archived_count


def retract_faulty_readings(warehouse: Warehouse, reviews: DataFrame) -> int:
    """Move readings that reviews unanimously flag as faulty to ``retracted`` and return the number newly retracted.

    That table is written first and existing ids are skipped, so a failure cannot lose or duplicate readings. Only the
    affected months of the live table and the archive are rewritten. Any stored daily means are refreshed.
    """
    consensus_df = reviews.groupBy(col("measurement_id").alias("id")).agg(
        bool_and("is_fault").alias("is_fault")
    )
    faulty_ids_df = materialize(consensus_df.filter("is_fault").select("id"))
    faulty_df = materialize(
        sparse_join(warehouse.all_readings(), faulty_ids_df, ["id"], "left_semi")
    )
    has_means = warehouse.daily_means.manifest().version > 0
    label = None
    retracted_count = 0
    if not faulty_df.isEmpty():
        label = f"retraction-{warehouse.measurements.manifest().version}"
        retracted_count = warehouse.retracted.append(
            faulty_df.join(warehouse.retracted.read(), "id", "left_anti")
        )
        months, _ = warehouse.measurements.partitions_of(faulty_df)
        candidates_df, unaffected_df = split_candidates(
            warehouse.measurements.read(months), faulty_df, ["id"]
        )
        retained_df = warehouse.measurements.lay_out(
            candidates_df.join(faulty_df, "id", "left_anti")
        )
        warehouse.measurements.replace(
            unaffected_df.unionByName(retained_df), label, months, laid_out=True
        )
        warehouse.archive.delete(faulty_df, ["id", "date"])
    if has_means and daily_means_are_stale(warehouse, label):
        rebuild_daily_means(warehouse)
    elif has_means and label:
        _recompute_daily_means(
            _get_affected_city_days(faulty_df, warehouse.locations.read()),
            warehouse,
            label,
        )
    log.info("retracted %d readings", retracted_count)
    return retracted_count


def upsert_limits(warehouse: Warehouse, edit_df: DataFrame, edit_id: str) -> bool:
    """Atomically upsert the threshold rows in ``edit_df`` and return whether anything changed.

    Raises ``EditRefused``, leaving all limits unchanged, if a pollutant key is null or duplicated.
    """
    existing_df = warehouse.thresholds.read()
    violations_df = staged.check_primary_key(
        edit_df, existing_df.limit(0), "parameter"
    ).orderBy("parameter")
    if invalid_keys := [row.parameter for row in violations_df.collect()]:
        warehouse.refused_limits.append(
            violations_df.withColumn("edit_id", lit(edit_id))
        )
        raise EditRefused(invalid_keys)
    changes_df = edit_df.to(existing_df.schema).subtract(existing_df)
    return (
        not changes_df.isEmpty()
        and warehouse.thresholds.upsert(changes_df, ["parameter"]) > 0
    )


def audit_sanity_caps(
    measurements: DataFrame, locations: DataFrame, output: Folder
) -> DataFrame:
    """Classify readings against the sanity caps in one pass and build the audit from the written output.

    The new version of ``output`` contains the unmodified readings, partitioned by ``verdict`` (``kept`` or
    ``quarantined``) and then by ``outcome``.
    """
    verdict = when(col("outcome").isin(*quality.KEPT_OUTCOMES), "kept").otherwise(
        "quarantined"
    )
    classified_df = measurements.withColumn("outcome", quality.cap_status()).withColumn(
        "verdict", verdict
    )
    return quality.sanity_cap_audit(
        save_report(classified_df, output, partition_by=["verdict", "outcome"]),
        locations,
    )


def summarise_network_coverage(measurements: DataFrame, output: Folder) -> DataFrame:
    """Save compact sketches per pollutant and month, and estimate network coverage from the saved sketches."""
    return sketches.approx_network_coverage(
        save_report(sketches.coverage_sketches(measurements), output)
    )
