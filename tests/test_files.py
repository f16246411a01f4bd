"""Tests for staging CSV files, landed JSON and scratch storage."""

import json
import random
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from airlens import schemas
from airlens.operators.replies import (
    explode_station_pages,
    parse_station_pages,
    explode_day_responses,
)
from airlens.session import run_concurrently
from airlens.sources.landing import Landing
from airlens.sources.scratch import (
    Workspace,
    materialize,
    create_scratch_folder,
    scratch_freed,
)
from airlens.sources.snapshot import Snapshot
from airlens.sources.staging import (
    append_readings_csv,
    scan_readings_csv,
    scan_staged_lines,
)
from tests.crashes import crash_before_publishing
from tests.rows import (
    collect_multiset,
    day,
    make_dataframe,
    make_timestamp,
    make_staged_line,
    collect_rows,
    make_staged_df,
)

HEADER = ",".join(schemas.STAGING_COLUMNS)


def test_csv_round_trips_arbitrary_text_and_numbers(spark, work):
    rng = random.Random(0)
    # Generate synthetic fields from characters that commonly break CSV parsers.
    fragments = [
        *",\"\\\n\r\t #'a",
        "\r\n",
        '""',
        "\0",
        "\N{BYTE ORDER MARK}",
        "\N{GRINNING FACE}",
        "null",
        "\x85",
    ]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    lines = [
        make_staged_line(
            n,
            location_name=make_text(),
            city=make_text(),
            date=make_text(),
            unit=make_text(),
            value=rng.random() * 10.0 ** (n % 60 - 30),
        )
        for n in range(3000)
    ]
    append_readings_csv(make_staged_df(spark, *lines), work)
    expected = Counter(
        tuple(None if field == "" else field for field in fields)
        for _, *fields in lines
    )
    assert collect_multiset(scan_readings_csv(work)) == expected


def test_empty_or_interrupted_append_adds_no_rows(spark, work):
    staging = work / "staging"
    assert scan_readings_csv(staging).count() == 0
    assert append_readings_csv(make_staged_df(spark), staging) == 0
    assert staging.names() == []
    with crash_before_publishing("batch-"):
        append_readings_csv(make_staged_df(spark, make_staged_line(1)), staging)
    assert scan_readings_csv(staging).count() == 0


def test_line_numbers_are_sequential_across_appends_and_files(spark, work):
    for batch in range(11):
        lines = [
            make_staged_line(n, value=float(n))
            for n in range(batch * 10 + 1, batch * 10 + 11)
        ]
        append_readings_csv(make_staged_df(spark, *lines), work)
    assert sorted(collect_rows(scan_staged_lines(work), "line_no", "value")) == [
        (n, n) for n in range(1, 111)
    ]


def test_reads_external_csv_file_in_order(work, tmp_path):
    records = [
        HEADER,
        '7,"A, ""B""",Pune,no2,2026-05-01,1.5,ppb',
        HEADER,
        "8,C,Pune,no2,2026-05-02,,ppb",
    ]
    (tmp_path / "daily.csv").write_bytes(
        "".join(f"{record}\r\n" for record in records).encode()
    )
    assert sorted(
        collect_rows(
            scan_staged_lines(work / "daily.csv"),
            "line_no",
            "location_id",
            "location_name",
            "unit",
        )
    ) == [
        (1, 7, 'A, "B"', "ppb"),
        (2, None, "location_name", "unit"),
        (3, 8, "C", "ppb"),
    ]


def test_rejects_csv_with_mismatched_header(work, tmp_path):
    (tmp_path / "daily.csv").write_text(
        "location_id,city,location_name,parameter,date,value,unit\n1,a,b,c,d,1,e\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        scan_readings_csv(work / "daily.csv").collect()


@pytest.mark.parametrize(
    "name", ["station_responses", "sensor_listings", "day_responses"]
)
def test_landing_round_trips_responses_with_microsecond_precision(
    spark, work, awkward_dir, name
):
    responses = getattr(Snapshot(spark, awkward_dir), name)
    landing = Landing(work)
    landing.land(name, responses)
    assert sorted(map(repr, getattr(landing, name).collect())) == sorted(
        map(repr, responses.collect())
    )


def test_flattens_raw_sensor_responses_into_listings(work, tmp_path):
    request_metadata = {"location_id": 5, "fetched_at": "2026-08-01T00:00:00Z"}
    sensors = [{"id": 1, "parameter": {"name": "o3", "units": "ppb"}}, {"id": 2}]
    responses = [
        {"response_id": 1, "status": 200, "body": {"results": sensors}},
        {"response_id": 2, "status": 429},
    ]
    (tmp_path / "sensor_responses").mkdir()
    (tmp_path / "sensor_responses" / "0.json").write_text(
        "\n".join(json.dumps(request_metadata | response) for response in responses)
    )
    listings = collect_rows(
        Landing(work).sensor_listings, "status", "sensor_id", "parameter.name"
    )
    assert listings == [(200, 1, "o3"), (200, 2, None), (429, None, None)]


def test_reads_day_responses_with_camel_case_api_fields(work, tmp_path):
    result = {
        "value": 1.5,
        "period": {
            "label": "1day",
            "datetimeFrom": {"local": "2026-05-01T00:00:00+05:30"},
        },
    }
    response = {
        "response_id": 1,
        "sensor_id": 7,
        "status": 200,
        "body": {"meta": {}, "results": [result]},
    }
    (tmp_path / "day_responses").mkdir()
    (tmp_path / "day_responses" / "0.json").write_text(json.dumps(response))
    assert collect_rows(
        explode_day_responses(Landing(work).day_responses), "sensor_id", "date", "value"
    ) == [(7, day(0), 1.5)]


def test_catalog_folder_supports_mixed_json_arrays_and_json_lines(work, tmp_path):
    stations = [{"id": station_id, "name": "[x]"} for station_id in range(1, 19)]
    folder = tmp_path / "station_catalog"
    folder.mkdir()
    (folder / "a [1].json").write_text("\n" + json.dumps(stations[:10], indent=2))
    (folder / "b.json").write_text("\n".join(map(json.dumps, stations[10:15])))
    (folder / "c.json").write_text(json.dumps(stations[15:]))
    assert sorted(collect_rows(Landing(work).station_catalog, "entry_no", "id")) == [
        (n, n) for n in range(1, 19)
    ]


def test_page_parser_rejects_trailing_text_but_tolerates_invalid_elements(spark):
    # The malformed response bodies are synthetic test data.
    bodies = [
        '{"results":[{"id":1}]}] junk',
        '{"results":[{"id":2,"name":"é"},7,{"id":3}]}',
        '{"results":7}',
    ]
    responses = make_dataframe(
        spark,
        schemas.STATION_RESPONSES,
        [(n, make_timestamp(0), 200, body) for n, body in enumerate(bodies)],
    )
    pages = parse_station_pages(responses)
    assert collect_rows(pages.orderBy("response_id"), "problem") == [
        ("unreadable",),
        (None,),
        ("unreadable",),
    ]
    assert collect_rows(explode_station_pages(pages), "position", "id", "name") == [
        (1, 2, "é"),
        (2, None, None),
        (3, 3, None),
    ]


def _input_files_exist(rows) -> bool:
    return all(Path(uri.removeprefix("file://")).exists() for uri in rows.inputFiles())


def test_scratch_tables_are_deleted_on_context_exit_unless_retained(spark):
    with Workspace(spark, "test") as workspace:
        released_df = workspace.table(spark.range(1))
        temp_df = workspace.table(spark.range(2))
        retained_df = workspace.keep(spark.range(3))
        workspace.release(released_df)
        assert not _input_files_exist(released_df) and _input_files_exist(temp_df)
    with scratch_freed():
        (thread_df,) = run_concurrently(spark, lambda: materialize(spark.range(4)))
    assert list(map(_input_files_exist, [temp_df, thread_df, retained_df])) == [
        False,
        False,
        True,
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    with mock.patch.object(
        spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get
    ):
        materialized_df = materialize(spark.range(3))
    assert all(
        tmp_path in Path(uri.removeprefix("file://")).parents
        for uri in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(conf={"spark.master": "yarn"})
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")
