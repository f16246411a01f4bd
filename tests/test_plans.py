"""Tests for the physical plan properties needed at scale, such as pushdown, partition pruning and skew handling."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from airlens.functions.decimals import to_thousandths
from airlens.jobs import upkeep
from airlens.operators import daily, ordering, sketches, staged, station_health
from airlens.operators.quality import review_sample
from airlens.plans import quality, reports
from airlens.sources.scratch import materialize
from airlens.sources.versioned import VersionedTable
from airlens.sources.warehouse import Warehouse
from tests.rows import day, make_staged_line, locations, measurements, make_staged_df


def get_query_plan(df: DataFrame, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_cap_filters_and_projections_are_pushed_down(spark, small_dir, capsys):
    plan = get_query_plan(reports.city_overall_ranking(spark, small_dir), capsys)
    assert re.search(
        r"PushedFilters: .*And\(EqualTo\(parameter,o3\),LessThanOrEqual\(value,500",
        plan,
    )
    assert (
        "ReadSchema: struct<location_id:bigint,parameter:string,date:date,value:decimal(10,3)>"
        in plan
    )
    assert "ReadSchema: struct<location_id:bigint,city:string>" in plan


def test_drilldown_date_filter_is_pushed_down(spark, small_dir, capsys):
    assert re.search(
        r"PushedFilters: .*In\(date, ",
        get_query_plan(quality.outlier_drilldown(spark, small_dir), capsys),
    )


@pytest.mark.parametrize("query", [quality.review_sample, reports.worst_stations])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, capsys, query):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(query(spark, small_dir), capsys, "simple"),
    )


@pytest.mark.parametrize(
    "query",
    [reports.monthly_series, reports.weekday_series, reports.slice_city_parameter],
)
def test_city_station_semi_join_runs_before_first_aggregate(
    spark, small_dir, capsys, query
):
    plan = get_query_plan(query(spark, small_dir), capsys, "simple")
    assert re.search(
        r"(?s)HashAggregate\(keys=\[location_id[^\n]*partial_sum.*BroadcastHashJoin [^\n]*LeftSemi",
        plan,
    )


@pytest.fixture
def three_months(spark, work) -> Warehouse:
    warehouse = Warehouse(work)
    warehouse.locations.append(locations(spark, {1: "Mumbai"}))
    warehouse.measurements.append(
        measurements(spark, [(1, "pm25", day(offset), 1) for offset in (-1, 0, 1, 31)])
    )
    return warehouse


def test_single_day_read_prunes_to_one_month_partition(spark, three_months):
    def count_files_read(df: DataFrame) -> int:
        assert len(df.collect()) == 1
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numFiles")
            .value()
        )

    database = three_months.in_sql().database
    assert (
        count_files_read(three_months.measurements.read().filter(col("date") == day(0)))
        == 1
    )
    assert (
        count_files_read(
            spark.sql(f"SELECT * FROM {database}.measurements WHERE date = '{day(0)}'")
        )
        == 1
    )
    drilldown_df = quality.outlier_drilldown(spark, three_months.folder.path)
    assert sum("month=" in path for path in drilldown_df.inputFiles()) == 1


def test_refresh_date_range_is_pushed_down(spark, three_months, capsys):
    upkeep.rebuild_daily_means(three_months)
    with mock.patch.object(VersionedTable, "replace") as mock_replace:
        upkeep.append_and_refresh(
            make_staged_df(spark, make_staged_line(1)), three_months, "late"
        )
    plan = get_query_plan(mock_replace.call_args.args[0], capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,2026-05-01\), LessThanOrEqual\(date,2026-05-01",
        plan,
    )


@pytest.fixture(scope="module")
def crowded(spark) -> tuple[DataFrame, DataFrame]:
    """Return skewed readings and stations in a session with auto-broadcast disabled and a 16 kB skew threshold.

    One station has a third of the readings, and one city a third of the stations. All readings share one pollutant and date.
    """
    skew_session = spark.newSession()
    for setting, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        skew_session.conf.set(setting, value)
    range_df = skew_session.range(90_000, numPartitions=8)
    row_id = col("id")
    readings_df = range_df.select(
        when(row_id % 3 == 0, 0).otherwise(row_id).alias("location_id"),
        lit("pm25").alias("parameter"),
        lit(day(0)).alias("date"),
        (pmod(xxhash64("id"), lit(10**6)) / 1000).cast("decimal(10,3)").alias("value"),
    )
    city = when(row_id % 9 < 3, "Delhi").otherwise((row_id % 5000).cast("string"))
    return materialize(readings_df), materialize(
        range_df.select(row_id.alias("location_id"), city.alias("city"))
    )


def get_skew_join_keys(df: DataFrame, capsys) -> str:
    """Execute the query and return the keys of the joins in which AQE split a skewed partition."""
    df.collect()
    plan = get_query_plan(df, capsys, "simple")
    assert "Broadcast" not in plan
    return " ".join(re.findall(r"Join\(skew=true\) \[(.*?)\]", plan))


def test_percentiles_use_skew_join_on_station_when_broadcast_is_disabled(
    crowded, capsys
):
    assert "location_id" in get_skew_join_keys(
        sketches.approx_reading_percentiles(*crowded), capsys
    )


def test_daily_means_preaggregate_by_station_before_join_in_one_scan(crowded, capsys):
    plan = get_query_plan(daily.city_daily_avg(*crowded), capsys, "simple")
    assert re.search(
        r"SortMergeJoin .*HashAggregate\(keys=\[location_id.*partial_sum",
        plan,
        re.DOTALL,
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*value", plan)) == 1


def test_reconciliation_uses_skew_join_on_station(crowded, capsys):
    readings_df, _ = crowded
    assert "location_id" in get_skew_join_keys(
        staged.reconcile_staged_stored(readings_df, readings_df), capsys
    )


def test_station_city_agreement_uses_skew_join_on_city(crowded, capsys):
    assert "city" in get_skew_join_keys(
        station_health.station_city_agreement(*crowded, min_days=1), capsys
    )


def test_median_uses_skew_join_on_group_key(crowded, capsys):
    values_df = crowded[0].withColumn("value", to_thousandths("value"))
    medians_df = ordering.doubled_median(
        values_df, ["location_id"], "value", lit(1), "doubled"
    )
    assert "location_id" in get_skew_join_keys(medians_df, capsys)


def test_review_sample_shuffles_unaggregated_readings_only_once(crowded, capsys):
    readings_df, stations_df = crowded
    with mock.patch("airlens.operators.quality.materialize", lambda df: df):
        plan = get_query_plan(
            review_sample(
                readings_df.withColumn("id", col("location_id")), stations_df
            ),
            capsys,
            "simple",
        )
    assert len(re.findall(r"FileScan parquet \[[^\]]*parameter", plan)) == 2
    assert re.search(r"HashAggregate\(keys=\[location_id[^\n]*partial_count", plan)
