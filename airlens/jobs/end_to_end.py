"""Restartable end-to-end pipelines, from landed API responses to published reports.

Each run date and scope has its own folder under ``runs`` for its staging CSV, reports and stage checkpoints.
Restarting a run skips its completed stages.
"""

import hashlib
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airlens.jobs import upkeep
from airlens.jobs.ingest import PullSource, ingest_readings
from airlens.jobs.load import Load, MergePlan
from airlens.jobs.reporting import run_stage_once, reconcile_counts
from airlens.operators import staged
from airlens.session import bounded_tasks
from airlens.sources.folders import Folder
from airlens.sources.scratch import materialize
from airlens.sources.sql_text import quote_identifier
from airlens.sources.staging import scan_staged_lines
from airlens.sources.versioned import read_report, save_report
from airlens.sources.views import register_views
from airlens.sources.warehouse import Warehouse
from airlens.standards import PullScope


def _get_run_folder(runs: Folder, warehouse: Warehouse, scope: PullScope) -> Folder:
    if not warehouse.database:
        raise ValueError("the report views need a warehouse with a database")
    scope_key = repr(
        (scope.lookback_days, sorted(set(scope.cities)), sorted(set(scope.parameters)))
    )
    return (
        runs
        / f"pull-{scope.run_date}-{hashlib.sha256(scope_key.encode()).hexdigest()[:8]}"
    )


def _get_row_counts(**tables: DataFrame) -> dict[str, int]:
    return dict(staged.row_counts(tables).select("table_name", "row_count").collect())


def _count_replaced(warehouse: Warehouse, plan: MergePlan) -> int:
    """Count the stored readings that a merge replaces. A reading that is both live and archived counts once."""
    replaced_count = 0
    if live := plan.live:
        counts = _get_row_counts(candidates=live.candidates, spared=live.spared)
        replaced_count += counts["candidates"] - counts["spared"]
    if archived := plan.archived:
        months, _ = archived.touched
        counts = _get_row_counts(
            candidates=warehouse.no_longer_live(archived.candidates, months),
            spared=warehouse.no_longer_live(archived.spared, months),
        )
        replaced_count += counts["candidates"] - counts["spared"]
    return replaced_count


def run_pipeline(
    source: PullSource,
    runs: Folder,
    warehouse: Warehouse,
    scope: PullScope,
    merge: bool = False,
) -> DataFrame:
    """Ingest, create the schema, load and publish the report views. Returns the ranking, worst city first.

    The initial run appends. Pass ``merge`` for later runs, which overlap the stored data.
    """
    run_folder = _get_run_folder(runs, warehouse, scope)

    def ingest() -> dict:
        return asdict(
            ingest_readings(
                source, run_folder / "staging", run_folder / "reports", scope
            )
        )

    def load() -> dict:
        batch = Load(
            scan_staged_lines(run_folder / "staging"), warehouse, run_folder.name
        )
        batch.run(merge)
        report = batch.report()
        stored_count = (
            warehouse.measurements.read()
            .filter(col("id") > pre_load_state["last_id"])
            .count()
        )
        reconcile_counts(
            staged=report.staged,
            stored_or_quarantined=stored_count + report.quarantined,
        )
        if not ingest_metrics["stations_done"]:
            reconcile_counts(
                pulled=ingest_metrics["rows_appended"], staged=report.staged
            )
        return asdict(report)

    ingest_metrics = run_stage_once(run_folder / "progress", "ingest", ingest)
    # Register tables and views on every start: this reads no data, and the catalog may not persist across sessions.
    warehouse.create_tables()
    pre_load_state = run_stage_once(
        run_folder / "progress",
        "schema",
        lambda: {"last_id": warehouse.measurements.manifest().last_id},
    )
    run_stage_once(run_folder / "progress", "load", load)
    register_views(warehouse.spark, warehouse.database)
    return warehouse.spark.table(
        quote_identifier(f"{warehouse.database}.city_overall_ranking")
    )


def run_incremental_update(
    source: PullSource, runs: Folder, warehouse: Warehouse, scope: PullScope
) -> dict[str, int]:
    """Ingest, merge, archive readings older than the lookback window, and refresh the daily means and views.

    Returns the row counts used for reconciliation: stored - replaced + pulled must equal live + archived. Every failed
    response is listed in the run's ``reports``, and invalid lines are quarantined.
    """
    run_folder = _get_run_folder(runs, warehouse, scope)
    progress = run_folder / "progress"
    changed_cities = run_folder / "reports" / "changed_cities"
    months = {
        (scope.first_date + timedelta(days)).replace(day=1)
        for days in range(scope.lookback_days + 1)
    }

    def ingest() -> dict:
        return asdict(
            ingest_readings(
                source,
                run_folder / "staging",
                run_folder / "reports",
                scope,
                list_failed=True,
            )
        )

    def capture_pre_merge_state(load: Load) -> dict:
        plan = load.plan_merge()
        stations = plan.stations
        existing_stations = warehouse.locations.read()
        previous_cities = existing_stations.join(
            stations, "location_id", "left_semi"
        ).select("city")
        save_report(
            previous_cities.union(stations.select("city")).distinct(), changed_cities
        )
        with bounded_tasks(warehouse.spark):
            counts = _get_row_counts(
                stored=warehouse.all_readings(),
                new_or_moved=stations.join(
                    existing_stations, ["location_id", "city"], "left_anti"
                ),
            )
            return counts | {
                "replaced": _count_replaced(warehouse, plan),
                "pulled": load.checked.within_rules,
            }

    def merge() -> dict:
        load = Load(
            scan_staged_lines(run_folder / "staging"), warehouse, run_folder.name
        )
        counts = run_stage_once(
            progress, "stock", lambda: capture_pre_merge_state(load)
        )
        load.run(merge=True)
        return counts

    def archive() -> dict:
        upkeep.archive_old_readings(warehouse, scope.run_date, scope.lookback_days)
        counts = _get_row_counts(
            live=warehouse.measurements.read(), archived=warehouse.archive.read()
        )
        expected_count = (
            pre_merge_counts["stored"]
            - pre_merge_counts["replaced"]
            + pre_merge_counts["pulled"]
        )
        reconcile_counts(expected=expected_count, live_or_archived=sum(counts.values()))
        return counts

    def refresh_daily_means() -> None:
        if (
            upkeep.daily_means_are_stale(warehouse, run_folder.name)
            or not changed_cities.latest_version()
        ):
            upkeep.rebuild_daily_means(warehouse)
        else:
            # A change of city also applies to the station's readings from before the lookback window.
            changed_months = None if pre_merge_counts["new_or_moved"] else months
            upkeep.rebuild_daily_means(
                warehouse, changed_months, read_report(changed_cities)
            )

    run_stage_once(progress, "ingest", ingest)
    warehouse.create_tables()
    pre_merge_counts = run_stage_once(progress, "merge", merge)
    final_counts = run_stage_once(progress, "archive", archive)
    run_stage_once(progress, "means", refresh_daily_means)
    register_views(warehouse.spark, warehouse.database)
    return {
        name: pre_merge_counts[name] for name in ("stored", "replaced", "pulled")
    } | final_counts
