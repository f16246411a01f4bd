"""End-to-end CLI tests, from landed API responses to query results."""

import shlex
from datetime import date

import pytest

from airlens import cli
from airlens.sources.landing import Landing
from airlens.sources.snapshot import Snapshot
from airlens.sources.warehouse import Warehouse
from tests.rows import collect_multiset, collect_rows


def test_parser_accepts_every_query_name():
    parser = cli.build_parser()
    assert {
        "city_overall_ranking",
        "forecast_next_day",
        "stream_breach_alerts",
    } < cli.QUERIES.keys()
    for name in cli.QUERIES:
        assert parser.parse_args(["query", name, "--data", "tables"]).name == name


def test_end_to_end_workflow(spark, work, small_dir, capsys):
    def run_cli(command: str) -> str:
        cli.main(shlex.split(command.replace("@", f"{work.path}/")), spark.newSession())
        return capsys.readouterr().out

    for name in ("station_responses", "sensor_listings", "day_responses"):
        Landing(work / "landing").land(name, getattr(Snapshot(spark, small_dir), name))
    warehouse_args = "--warehouse @warehouse --database command_line"

    assert "|Delhi" in run_cli("refresh-catalog --landing @landing --reports @reports")
    run_cli(
        "ingest --landing @landing --staging @staging --reports @reports --run-date 2026-08-09 --parameters no2"
    )
    run_cli(f"load --staging @staging {warehouse_args} --load-id first")
    with pytest.raises(SystemExit, match="load refused"):
        run_cli(f"load --staging @staging {warehouse_args} --load-id second")
    run_cli(f"expire {warehouse_args} --run-date 2026-08-09 --lookback-days 39")
    assert Warehouse(work / "warehouse").measurements.months() == [
        date(2026, 7, 1),
        date(2026, 8, 1),
    ]

    run_cli(
        f"sql {warehouse_args} --save @by_sql \"SELECT * FROM monthly_trend WHERE city = 'Delhi'\""
    )
    run_cli(
        "query monthly_series --data @warehouse --city DELHI --parameter no2 --save @by_query"
    )
    sql_rows, query_rows = (
        collect_multiset(spark.read.parquet((work / name).path))
        for name in ("by_sql", "by_query")
    )
    assert len(sql_rows) == 2 and sql_rows == query_rows

    assert "|2026-07|" in run_cli(
        f"sql {warehouse_args} \"SELECT * FROM monthly_series('delhi', 'NO2')\""
    )
    assert "|no2      |NULL     |0.500" in run_cli(
        f"set-limits {warehouse_args} --limit no2 none 0.5"
    )
    with pytest.raises(SystemExit, match="edit refused"):
        run_cli(f"set-limits {warehouse_args} --limit no2 1 2 --limit no2 3 4")

    run_cli("query row_counts --data @ --save @counts")
    counts = dict(
        collect_rows(
            spark.read.parquet((work / "counts").path), "table_name", "row_count"
        )
    )
    assert counts["station_catalog"] > counts["locations"] > 0
    assert counts["staged_readings"] > counts["measurements"] > 0

    with pytest.raises(SystemExit, match="no table staged_readings"):
        run_cli("query check_column_rules --data @warehouse")
    with pytest.raises(SystemExit, match="no warehouse"):
        run_cli("expire --warehouse @mistyped")
