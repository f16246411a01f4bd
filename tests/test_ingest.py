"""Tests for ingestion, crash recovery and the end-to-end pipeline from API responses to city ranking."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from airlens import schemas
from airlens.jobs import ingest
from airlens.jobs.end_to_end import run_pipeline, run_incremental_update
from airlens.jobs.reporting import read_metrics
from airlens.jobs.upkeep import rebuild_daily_means
from airlens.sources.staging import scan_readings_csv
from airlens.sources.versioned import read_report
from airlens.sources.warehouse import Warehouse
from airlens.standards import PullScope
from tests.crashes import crash_before_publishing
from tests.rows import (
    UNIT,
    collect_multiset,
    day,
    make_day_response,
    make_dataframe,
    make_timestamp,
    collect_rows,
    locations,
    measurements,
)

SCOPE = PullScope(run_date=day(2), lookback_days=2)


@pytest.fixture(scope="module")
def source(spark):
    cities = {1: "New Delhi", 2: "Pune", 3: "Pune", 4: "Noida"}
    catalog = [
        (n, n, f"Site, {city} - X", None, None, None) for n, city in cities.items()
    ]
    sensors = [
        (1, 200, 10, "pm25"),
        (1, 200, 11, "temperature"),
        (1, 200, 12, "no2"),
        (2, 200, 20, "pm25"),
    ]
    sensors += [(3, 503, None, None), (4, 200, 40, "pm25")]
    listings = [
        (n, n, make_timestamp(0), status, sensor_id, (name, UNIT))
        for n, status, sensor_id, name in sensors
    ]
    responses = [
        make_day_response(
            1, 10, 0, {day(-1): 1.0, day(0): 2.0, day(2): 30.0, day(3): 90.0}
        ),
        make_day_response(2, 10, 1, {day(0): 60.0}),
        make_day_response(3, 11, 0, {day(0): 25.0}),
        make_day_response(4, 12, 0, {day(0): 7.0}, status=429),
        make_day_response(5, 20, 0, {}, status=429),
        make_day_response(6, 20, 1, {day(1): 15.0}),
        make_day_response(7, 40, 0, {day(1): 9.0}),
    ]
    return SimpleNamespace(
        station_catalog=make_dataframe(spark, schemas.STATION_CATALOG, catalog),
        sensor_listings=make_dataframe(spark, schemas.SENSOR_LISTINGS, listings),
        day_responses=make_dataframe(spark, schemas.DAY_RESPONSES, responses),
    )


def test_ingest_resumes_per_station_and_is_idempotent(source, work):
    def run_ingest(scope: PullScope) -> ingest.IngestReport:
        return ingest.ingest_readings(source, work / "staging", work / "reports", scope)

    assert run_ingest(replace(SCOPE, cities=["Pune"])) == ingest.IngestReport(0, 2, 1)
    with crash_before_publishing("batch-"):
        run_ingest(SCOPE)
    assert run_ingest(SCOPE) == ingest.IngestReport(1, 2, 2)
    skipped_df = read_report(work / "reports" / "skipped")
    assert sorted(collect_rows(skipped_df, "kind", "subject_id", "last_status")) == [
        ("sensor", 12, 429),
        ("station", 3, 503),
    ]
    assert run_ingest(SCOPE) == ingest.IngestReport(2, 1, 0)
    assert sorted(
        collect_rows(scan_readings_csv(work / "staging"), "city", "date", "value")
    ) == [
        ("Delhi", "2026-05-01", 60),
        ("Delhi", "2026-05-03", 30),
        ("Pune", "2026-05-02", 15),
    ]


def test_trial_pull_includes_all_sensors_and_reports_all_skipped(spark, source, work):
    failing_sensor_ids = range(100, 149)
    listings_df = make_dataframe(
        spark,
        schemas.SENSOR_LISTINGS,
        [(1, 1, make_timestamp(0), 200, n, ("o3", UNIT)) for n in failing_sensor_ids],
    )
    failures_df = make_dataframe(
        spark,
        schemas.DAY_RESPONSES,
        [make_day_response(n, n, 0, {}, status=500) for n in failing_sensor_ids],
    )
    source_with_failures = SimpleNamespace(
        station_catalog=source.station_catalog,
        sensor_listings=source.sensor_listings.union(listings_df),
        day_responses=source.day_responses.union(failures_df),
    )
    readings_df = ingest.trial_pull(source_with_failures, work, SCOPE, "DELHI")
    assert collect_multiset(readings_df, "parameter") == {
        ("pm25",): 2,
        ("temperature",): 1,
    }
    assert read_metrics(work) == {"matching_stations": 1, "records": 3, "skipped": 50}
    skipped = collect_rows(read_report(work / "skipped"), "subject_id", "last_status")
    assert dict(skipped) == {12: 429} | dict.fromkeys(failing_sensor_ids, 500)
    assert collect_multiset(read_report(work / "first_records")) == collect_multiset(
        readings_df
    )


def test_failed_requests_are_written_to_separate_partition(spark, source, work):
    failures_df = ingest.report_failed_requests(source, work)
    assert sorted(collect_rows(failures_df, "subject_id", "recovered")) == [
        (3, False),
        (12, False),
        (20, True),
    ]
    for name, status_counts in {
        "day_responses": {(429,): 2},
        "sensor_listings": {(503,): 1},
    }.items():
        version_dir = (work / name).latest_version()
        failed_df, successful_df = (
            spark.read.parquet((version_dir / f"outcome={outcome}").path)
            for outcome in ("failed", "good")
        )
        assert collect_multiset(failed_df, "status") == status_counts
        assert sorted(
            map(repr, collect_rows(failed_df) + collect_rows(successful_df))
        ) == sorted(map(repr, collect_rows(getattr(source, name))))


def test_restart_skips_completed_stages_and_later_run_merges(source, work):
    warehouse = Warehouse(work / "warehouse", "end_to_end")
    with crash_before_publishing("measurements"):
        run_pipeline(source, work / "runs", warehouse, SCOPE)
    empty_source = SimpleNamespace()
    for _ in range(2):
        ranking_df = run_pipeline(empty_source, work / "runs", warehouse, SCOPE)
        assert collect_rows(ranking_df) == [("Delhi", 3, 100, 1), ("Pune", 1, 0, 1)]

    ranking_df = run_pipeline(
        source, work / "runs", warehouse, replace(SCOPE, run_date=day(3)), merge=True
    )
    assert collect_rows(ranking_df) == [("Delhi", 4, 100, 1), ("Pune", 1, 0, 1)]
    assert warehouse.measurements.read().count() == 4


def test_wider_scope_on_same_date_starts_new_run(source, work):
    warehouse = Warehouse(work / "warehouse", "widened")
    for cities, expected in [
        (["Pune"], [("Pune",)]),
        (["Pune", "New Delhi"], [("Delhi",), ("Pune",)]),
    ]:
        ranking_df = run_pipeline(
            source, work / "runs", warehouse, replace(SCOPE, cities=cities), merge=True
        )
        assert collect_rows(ranking_df, "city") == expected


def test_incremental_update_recovers_from_crashes_and_reassigns_relocated_station_history(
    spark, source, work
):
    warehouse = Warehouse(work / "warehouse", "rolled")
    Warehouse(warehouse.folder).locations.append(locations(spark, {1: "Agra"}))
    existing_rows = [
        (1, "pm25", day(-40), 5),
        (1, "pm25", day(0), 6),
        (1, "pm25", day(0), 7),
        (1, "no2", day(1), 8),
    ]
    Warehouse(warehouse.folder).measurements.append(measurements(spark, existing_rows))
    rebuild_daily_means(warehouse)
    for table in ("measurements", "archive", "daily_means"):
        with crash_before_publishing(f"/{table}/"):
            run_incremental_update(source, work / "runs", warehouse, SCOPE)
    for _ in range(2):
        counts = run_incremental_update(source, work / "runs", warehouse, SCOPE)
        assert counts == {
            "stored": 4,
            "replaced": 2,
            "pulled": 3,
            "live": 4,
            "archived": 1,
        }
    levels = [
        ("Delhi", -40, 5),
        ("Delhi", 0, 60),
        ("Delhi", 1, 8),
        ("Delhi", 2, 30),
        ("Pune", 1, 15),
    ]
    expected_means = [(city, day(offset), level) for city, offset, level in levels]
    assert (
        sorted(collect_rows(warehouse.daily_means.read(), "city", "date", "avg_value"))
        == expected_means
    )
    assert (
        sorted(
            collect_rows(
                spark.table("rolled.city_daily_avg"), "city", "date", "avg_value"
            )
        )
        == expected_means[1:]
    )
    (run_id,) = (work / "runs").names()
    assert collect_multiset(
        read_report(work / "runs" / run_id / "reports" / "failed_replies"), "status"
    ) == {(429,): 2, (503,): 1}

    run_incremental_update(
        source, work / "runs", warehouse, replace(SCOPE, run_date=day(3))
    )
    refreshed_means = collect_rows(
        warehouse.daily_means.read(), "city", "date", "avg_value"
    )
    assert sorted(refreshed_means) == sorted([*expected_means, ("Delhi", day(3), 90)])
