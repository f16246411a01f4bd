"""Tests for late data, duplicates and recovery from crashes during a micro-batch."""

import uuid
from dataclasses import dataclass
from datetime import date

import pytest
from pyspark.sql import DataFrame

from airlens import schemas
from airlens.operators.day_sets import block_start
from airlens.sources.folders import Folder
from airlens.sources.landing import json_writer, stream_day_responses
from airlens.sources.staging import append_readings_csv, csv_writer, stream_staged_lines
from airlens.sources.warehouse import Warehouse, pollutant_thresholds
from airlens.streaming.loading import WarehouseLoader
from airlens.streaming.readings import (
    BreachAlerter,
    CityScoreUpdater,
    StationActivityTracker,
)
from airlens.streaming.replies import (
    LatestReadingsUpdater,
    ReadingIngest,
    RequestHealthTracker,
)
from airlens.streaming.runner import stream_measurements
from tests.crashes import crash_before_publishing
from tests.rows import (
    UNIT,
    collect_multiset,
    day,
    make_day_response,
    make_dataframe,
    make_staged_line,
    collect_rows,
    locations,
    measurements,
    make_staged_df,
)


@dataclass
class Inbox:
    """Writes input files of one record type to a folder and returns a streaming DataFrame over it."""

    folder: Folder

    def _new_path(self) -> str:
        return (self.folder / uuid.uuid4().hex).path

    def replies(self, *responses: tuple) -> DataFrame:
        json_writer(
            make_dataframe(self.folder.spark, schemas.DAY_RESPONSES, responses)
        ).save(self._new_path())
        return stream_day_responses(self.folder)

    def lines(self, *lines: tuple) -> DataFrame:
        csv_writer(make_staged_df(self.folder.spark, *lines)).save(self._new_path())
        return stream_staged_lines(self.folder, numbered=True)

    def readings(self, *readings: tuple) -> DataFrame:
        measurements(self.folder.spark, readings).write.parquet(self._new_path())
        return stream_measurements(self.folder)


@pytest.fixture
def inbox(work):
    return Inbox(work / "inbox")


def run(job, stream_df: DataFrame, crash_at: str | None = None) -> None:
    """Process all available input. With ``crash_at``, crash just before committing to that table, then restart."""
    if crash_at:
        with crash_before_publishing(f"/{crash_at}/"):
            job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()


@pytest.mark.parametrize("crash_at", ["readings", "seen"])
def test_ingests_each_response_exactly_once(spark, work, inbox, crash_at):
    schema = f"sensor_id bigint, {schemas.LOCATIONS}, parameter string, unit string"
    job = ReadingIngest(
        work / "out", make_dataframe(spark, schema, [(7, 1, "A", "Pune", "o3", UNIT)])
    )
    successful = make_day_response(1, 7, 0, {day(0): 1.0})
    failed = make_day_response(2, 7, 1, {day(1): 9.0}, status=None)
    run(job, inbox.replies(successful, successful, failed))
    stream_df = inbox.replies(
        successful,
        failed,
        make_day_response(3, 7, 2, {day(0): 2.0}),
        make_day_response(4, 8, 2, {day(0): 3.0}),
    )
    run(job, stream_df, crash_at)
    run(job, stream_df)
    assert sorted(collect_rows(job.readings.read(), "response_id", "value")) == [
        (1, 1),
        (3, 2),
    ]
    assert collect_rows(job.failed.read(), "response_id") == [(2,)]
    assert job.readings.manifest().version == 2


def test_late_older_response_inserts_new_dates_without_overwriting(work, inbox):
    job = LatestReadingsUpdater(work / "out")
    run(
        job,
        inbox.replies(make_day_response(1, 7, 0.000002, {day(0): None, day(31): 5.0})),
    )
    late_df = inbox.replies(
        make_day_response(2, 7, 0.000001, {day(0): 1.0, day(1): 2.0}),
        make_day_response(3, 7, 9, {day(31): 6.0}),
    )
    run(job, late_df, crash_at="current")
    assert sorted(collect_rows(job.current.read(), "date", "value")) == [
        (day(0), None),
        (day(1), 2),
        (day(31), 6),
    ]


@pytest.mark.parametrize("crash_at", ["hourly", "seen"])
def test_request_health_updates_past_hours_and_ignores_late_duplicates(
    work, inbox, crash_at
):
    job = RequestHealthTracker(work / "out")
    first_response = make_day_response(1, 7, 0, {day(0): 1.0, day(1): 1.0})
    run(
        job,
        inbox.replies(
            first_response, make_day_response(2, 7, 90 * 86400, {}, status=None)
        ),
    )
    run(
        job,
        inbox.replies(
            first_response, make_day_response(3, 7, 3599, {day(0): 1.0}, status=429)
        ),
        crash_at,
    )
    assert collect_rows(job.hourly.read().orderBy("hour_start").drop("hour_start")) == [
        (1, 1, 0, 2),
        (0, 0, 1, 0),
    ]


@pytest.mark.parametrize("crash_at", ["locations", "measurements"])
def test_station_name_uses_lowest_line_number_regardless_of_arrival_order(
    work, inbox, crash_at
):
    warehouse = Warehouse(work / "warehouse")
    job = WarehouseLoader(work / "state", warehouse)
    run(
        job,
        inbox.lines(
            make_staged_line(5, location_name="Middle"),
            make_staged_line(1, date="never"),
        ),
    )
    run(
        job,
        inbox.lines(
            make_staged_line(2, location_name="First"),
            make_staged_line(9, location_name="Last"),
            make_staged_line(3, None),
        ),
        crash_at,
    )
    assert collect_rows(warehouse.locations.read()) == [(1, "First", "Pune")]
    assert list(collect_multiset(warehouse.measurements.read(), "id").values()) == [
        1,
        1,
        1,
    ]
    assert sorted(collect_rows(warehouse.quarantine.read(), "line_no")) == [(1,), (3,)]


@pytest.mark.parametrize("crash_at", ["scores", "station_days"])
def test_late_readings_update_score_and_count_distinct_stations(
    spark, work, inbox, crash_at
):
    job = CityScoreUpdater(
        work / "out",
        locations(spark, {1: "Pune", 2: "Pune"}),
        pollutant_thresholds(spark),
    )
    columns = "avg_value", "stations_reporting", "aqi_category", "breaches_who_limit"
    run(job, inbox.readings((1, "pm25", day(0), 10)))
    assert collect_rows(job.scores.read(), *columns) == [(10, 1, "Good", 0)]
    run(
        job,
        inbox.readings(
            (1, "pm25", day(0), 50), (2, "pm25", day(0), 60), (3, "pm25", day(0), 900)
        ),
        crash_at,
    )
    assert collect_rows(job.scores.read(), *columns) == [(40, 2, "Satisfactory", 1)]


@pytest.mark.parametrize("crash_at", ["alerts", "high_days"])
def test_gap_filling_reading_emits_each_alert_exactly_once(
    spark, work, inbox, crash_at
):
    job = BreachAlerter(
        work / "out", locations(spark, {1: "Pune"}), pollutant_thresholds(spark)
    )
    run(
        job,
        inbox.readings(
            *((1, "pm25", day(n), 60 if n == 0 else 61) for n in range(-2, 3))
        ),
    )
    assert job.alerts.read().count() == 0
    run(job, inbox.readings((1, "pm25", day(0), 60.001)), crash_at)
    assert sorted(collect_rows(job.alerts.read(), "date")) == [
        (day(0),),
        (day(1),),
        (day(2),),
    ]
    run(job, inbox.readings((1, "pm25", day(1), 99), (1, "pm25", day(3), 1001)))
    assert job.alerts.read().count() == 3


def test_detects_consecutive_breaches_across_day_block_boundary(spark, work, inbox):
    job = BreachAlerter(
        work / "out",
        locations(spark, {1: "Pune", 2: "Pune"}),
        pollutant_thresholds(spark),
    )
    boundary = (block_start(day(40)) - day(0)).days
    for station, offsets in [(1, (-2, -1)), (2, (0, 1)), (1, (0,)), (2, (-1,))]:
        run(
            job,
            inbox.readings(
                *((station, "pm25", day(boundary + offset), 61) for offset in offsets)
            ),
        )
    assert sorted(collect_rows(job.alerts.read(), "location_id", "date")) == [
        (1, day(boundary)),
        (2, day(boundary + 1)),
    ]


def test_min_and_max_sentinel_dates_are_treated_as_regular_dates(spark, work, inbox):
    job = BreachAlerter(
        work / "out", locations(spark, {1: "Pune"}), pollutant_thresholds(spark)
    )
    first_days = [date(1, 1, n) for n in (1, 2, 3)]
    last_days = [date(9999, 12, n) for n in (29, 30, 31)]
    for dates in (first_days[:2] + last_days[1:], [first_days[2], last_days[0]]):
        run(
            job,
            inbox.readings(*((1, "pm25", reading_date, 61) for reading_date in dates)),
        )
    assert sorted(collect_rows(job.alerts.read(), "date")) == [
        (first_days[2],),
        (last_days[2],),
    ]


def test_late_reading_does_not_regress_last_seen_date(spark, work, inbox):
    job = StationActivityTracker(work / "out")
    run(
        job,
        inbox.readings(
            (1, "o3", day(8), 1), (2, "o3", day(1), 1), (3, "o3", day(0), 1)
        ),
    )
    late_df = inbox.readings(
        (1, "o3", day(0), 1), (3, "o3", day(9), None), (99, "o3", day(50), 1)
    )
    run(job, late_df, crash_at="last_dates")
    states_df = job.states(
        locations(spark, dict.fromkeys([1, 2, 3, 4], "Pune"))
    ).orderBy("location_id")
    assert collect_rows(states_df, "days_silent", "state") == [
        (0, "active"),
        (7, "active"),
        (8, "silent"),
        (None, "never"),
    ]


def test_backlog_uses_bounded_batches_and_upsert_rewrites_only_affected_files(
    work, inbox
):
    job = LatestReadingsUpdater(work / "out")
    for sensors in (range(20), range(20, 40), range(40, 60)):
        inbox.replies(
            *(make_day_response(n, n, 0, {day(-1): 1.0, day(0): 1.0}) for n in sensors)
        )
    query = job.start(stream_day_responses(inbox.folder, batch_bytes=8000))
    query.awaitTermination()
    assert len(query.recentProgress) >= 3 and len(job.current.manifest().labels) == 1
    assert collect_multiset(job.current.read(), "value") == {(1,): 120}

    files_before = set(job.current.read().inputFiles())
    run(job, inbox.replies(make_day_response(99, 7, 1, {day(-1): 2.0, day(0): 2.0})))
    assert (
        len(files_before) == 16
        and len(files_before - set(job.current.read().inputFiles())) == 2
    )
    assert collect_multiset(job.current.read(), "value") == {(1,): 118, (2,): 2}


def test_loader_reads_staged_csv_without_rewriting_existing_stations(spark, work):
    warehouse = Warehouse(work / "warehouse")
    job = WarehouseLoader(work / "state", warehouse)
    for name in ("First", "Later"):
        append_readings_csv(
            make_staged_df(
                spark,
                make_staged_line(0, location_name=name),
                make_staged_line(0),
                make_staged_line(0, None),
            ),
            work / "staging",
        )
        run(job, stream_staged_lines(work / "staging"), crash_at="measurements")
    assert (
        collect_rows(warehouse.locations.read()) == [(1, "First", "Pune")]
        and warehouse.locations.manifest().version == 1
    )
    assert sorted(collect_rows(warehouse.measurements.read(), "id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert sorted(collect_rows(warehouse.quarantine.read(), "line_no")) == [
        (3,),
        (10**12 + 3,),
    ]


@pytest.mark.parametrize("crash_at", ["locations", "first_lines"])
def test_new_station_is_appended_without_rewriting_existing_files(
    work, inbox, crash_at
):
    warehouse = Warehouse(work / "warehouse")
    job = WarehouseLoader(work / "state", warehouse)
    run(job, inbox.lines(make_staged_line(1, 1)))
    files_before = set(warehouse.locations.read().inputFiles())
    run(job, inbox.lines(make_staged_line(2, 1), make_staged_line(3, 2)), crash_at)
    assert sorted(collect_rows(warehouse.locations.read(), "location_id")) == [
        (1,),
        (2,),
    ]
    assert files_before < set(warehouse.locations.read().inputFiles())
