"""Check that incremental updates shuffle only the readings affected by a pull, not the whole warehouse."""

import random
from types import SimpleNamespace
from unittest import mock

import pytest

from airlens import schemas
from airlens.jobs.end_to_end import run_incremental_update
from airlens.jobs.upkeep import archive_old_readings, rebuild_daily_means
from airlens.operators import sparse_joins
from airlens.operators.daily import city_daily_avg
from airlens.operators.day_sets import anti_join_days
from airlens.schemas import STATION_DAY_KEYS
from airlens.session import SPLIT_BYTES, bounded_tasks
from airlens.sources.warehouse import Warehouse
from airlens.standards import PullScope
from tests.costs import DAYS, make_daily_readings, measured
from tests.crashes import crash_before_publishing
from tests.rows import (
    UNIT,
    collect_multiset,
    day,
    make_day_response,
    make_dataframe,
    make_timestamp,
    locations,
    measurements,
)


def make_pull_responses(spark, stations: range, values: dict) -> SimpleNamespace:
    """Build a stub landing source in which one sensor per station reports the given values."""
    listings = [(n, n, make_timestamp(0), 200, n, ("pm25", UNIT)) for n in stations]
    return SimpleNamespace(
        station_catalog=make_dataframe(
            spark,
            schemas.STATION_CATALOG,
            [(n, n, "Site", "Pune", None, None) for n in stations],
        ),
        sensor_listings=make_dataframe(spark, schemas.SENSOR_LISTINGS, listings),
        day_responses=make_dataframe(
            spark,
            schemas.DAY_RESPONSES,
            [make_day_response(n, n, 0, values) for n in stations],
        ),
    )


def test_update_limits_shuffle_and_daily_means_match_full_rebuild(spark, work):
    warehouse = Warehouse(work / "warehouse", "rolled_cheaply")
    warehouse.create_tables()
    warehouse.locations.append(
        locations(spark, {station: f"Town {station // 2}" for station in range(300)})
    )
    warehouse.measurements.append(make_daily_readings(spark, 300))
    rebuild_daily_means(warehouse)
    source = SimpleNamespace(
        station_catalog=make_dataframe(
            spark, schemas.STATION_CATALOG, [(1, 1, "Moved", "Pune", None, None)]
        ),
        sensor_listings=make_dataframe(
            spark,
            schemas.SENSOR_LISTINGS,
            [(1, 1, make_timestamp(0), 200, 10, ("pm25", UNIT))],
        ),
        day_responses=make_dataframe(
            spark,
            schemas.DAY_RESPONSES,
            [make_day_response(1, 10, 0, {day(40): 1.0, day(DAYS): 2.0})],
        ),
    )
    scope = PullScope(run_date=day(DAYS), lookback_days=DAYS - 10)
    with measured(spark) as metrics:
        counts = run_incremental_update(source, work / "runs", warehouse, scope)
    assert counts == {
        "stored": 300 * DAYS,
        "replaced": 1,
        "pulled": 2,
        "live": 300 * (DAYS - 10) + 1,
        "archived": 3000,
    }
    rebuilt = city_daily_avg(warehouse.all_readings(), warehouse.locations.read())
    assert collect_multiset(
        warehouse.daily_means.read(), *rebuilt.columns
    ) == collect_multiset(rebuilt)
    assert metrics.shuffled_rows < 300 * DAYS


def test_update_scans_for_replaced_readings_once(spark, work):
    warehouse = Warehouse(work / "warehouse", "rolled_once")
    stored = 100 * DAYS
    warehouse.create_tables()
    warehouse.measurements.append(make_daily_readings(spark, 100))
    source = make_pull_responses(
        spark, range(50), {day(offset): 1.0 for offset in range(1, DAYS)}
    )
    with measured(spark) as metrics:
        counts = run_incremental_update(
            source, work / "runs", warehouse, PullScope(day(DAYS), DAYS)
        )
    pulled = 50 * (DAYS - 1)
    assert counts == {
        "stored": stored,
        "replaced": pulled,
        "pulled": pulled,
        "live": stored,
        "archived": 0,
    }
    assert metrics.read_rows < 8 * stored + 10 * pulled


@pytest.mark.parametrize(
    "stations, lookback, replaced, pulled",
    [(range(1, 2), 8, 4, 3), (range(0), 3, 0, 0)],
)
def test_update_counts_edge_case_and_partially_archived_readings_once(
    spark, work, stations, lookback, replaced, pulled
):
    warehouse = Warehouse(work / "warehouse", f"rolled_oddly_{pulled}")
    warehouse.create_tables()
    matched_rows = [
        (1, "pm25", day(1), 1),
        (1, "pm25", day(3), 2),
        (1, "pm25", day(3), 2),
        (1, "pm25", day(6), None),
    ]
    unmatched_rows = [
        (1, "pm25", reading_date, 3)
        for reading_date in (day(-40), day(0), day(5), day(7))
    ]
    unmatched_rows += [(None, "pm25", day(1), 4), (1, None, day(6), 5)]
    warehouse.measurements.append(measurements(spark, matched_rows + unmatched_rows))
    archive_old_readings(warehouse, day(2), 0)
    with crash_before_publishing("/measurements/"):
        archive_old_readings(warehouse, day(5), 0)
    expected_unchanged = collect_multiset(
        warehouse.all_readings().filter(f"id > {replaced}")
    )
    source = make_pull_responses(
        spark, stations, {day(1): 9.0, day(3): None, day(6): 9.0, day(7): 1e12}
    )
    counts = run_incremental_update(
        source, work / "runs", warehouse, PullScope(day(8), lookback)
    )
    assert (counts["stored"], counts["replaced"], counts["pulled"]) == (
        10,
        replaced,
        pulled,
    )
    assert (
        collect_multiset(warehouse.all_readings().filter("id <= 10"))
        == expected_unchanged
    )


def test_upsert_never_matches_null_keys_and_replaces_all_duplicate_matches(spark, work):
    table = Warehouse(work).measurements
    null_key_rows = [(None, "o3", day(0), 1), (1, None, day(0), 1), (1, "o3", None, 1)]
    table.append(
        measurements(
            spark,
            [
                *null_key_rows,
                (1, "o3", day(0), 1),
                (1, "o3", day(0), 1),
                (1, "o3", day(40), 1),
            ],
        )
    )
    incoming = measurements(
        spark, [*null_key_rows, (1, "o3", day(0), 2), (1, "o3", day(0), 2)], first_id=10
    )
    expected = collect_multiset(
        table.read().join(incoming, STATION_DAY_KEYS, "left_anti"), *incoming.columns
    ) + collect_multiset(incoming)
    table.upsert(incoming, STATION_DAY_KEYS)
    assert collect_multiset(table.read()) == expected


@pytest.mark.parametrize("words", [1, sparse_joins.FILTER_WORDS])
def test_filtered_joins_are_exact_with_nulls_duplicates_and_saturated_filter(
    spark, words
):
    rng = random.Random(0)
    keys = [None, *range(8)]
    dates = [None, *map(day, range(-40, 40, 3))]

    def make_random_rows(count: int) -> list[tuple]:
        return [(rng.choice(keys), rng.choice(dates), i % 3) for i in range(count)]

    left_df = make_dataframe(
        spark, "key bigint, date date, own int", make_random_rows(400)
    )
    right_df = make_dataframe(
        spark, "key bigint, date date, other int", make_random_rows(150)
    )
    join_keys = ["key", "date"]
    with mock.patch.object(sparse_joins, "FILTER_WORDS", words):
        for how in ("left", "left_semi", "left_anti"):
            assert collect_multiset(
                sparse_joins.sparse_join(left_df, right_df, join_keys, how)
            ) == collect_multiset(left_df.join(right_df, join_keys, how))
        assert collect_multiset(
            anti_join_days(left_df, right_df, ["key"])
        ) == collect_multiset(left_df.join(right_df, join_keys, "left_anti"))


def test_session_config_is_restored_after_overlapping_contexts(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(config_key, "1g")
    first = bounded_tasks(session)
    second = bounded_tasks(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(config_key) == str(SPLIT_BYTES)
    assert session.conf.get(config_key) == "1g"
