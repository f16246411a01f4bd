"""Tests for SQL views and dashboard extracts."""

import pytest
from pyspark.sql.functions import col

from airlens.jobs import publish
from airlens.jobs.reporting import ReconciliationError
from airlens.plans import reports, reports_sql
from airlens.sources.snapshot import Snapshot
from airlens.sources.sql_text import parquet_relation
from airlens.sources.views import (
    BASE_TABLES,
    REPORT_VIEWS,
    register_lookups,
    register_views,
)
from airlens.sources.warehouse import pollutant_thresholds
from tests.comparison import assert_matches_sql
from tests.crashes import crash_before_publishing
from tests.rows import collect_multiset, day, collect_rows, locations, measurements


@pytest.mark.parametrize("name", REPORT_VIEWS)
def test_view_matches_reference_sql(spark, awkward_dir, name):
    snapshot = Snapshot(spark, awkward_dir)
    register_views(
        spark,
        tables={
            table: parquet_relation(snapshot.files(table).uri())
            for table in BASE_TABLES
        },
    )
    is_sorted = name in ("monthly_trend", "city_overall_ranking")
    assert_matches_sql(
        spark.table(name),
        getattr(reports_sql, name.upper()),
        awkward_dir,
        ordered=is_sorted,
    )


def test_extracts_are_replaced_atomically(spark, work):
    def publish_extracts(pm25_value: int) -> dict:
        readings_df = measurements(spark, [(1, "pm25", day(0), pm25_value)])
        return publish.write_report_extracts(
            readings_df,
            locations(spark, {1: "Pune"}),
            pollutant_thresholds(spark),
            work,
        )

    publish_extracts(15)
    with crash_before_publishing("version=2"):
        publish_extracts(30)
    assert collect_rows(
        spark.read.parquet((work.latest_version() / "city_daily_avg").path), "avg_value"
    ) == [(15,)]
    extracts = publish_extracts(45)
    assert list(extracts) == list(REPORT_VIEWS)
    assert collect_rows(extracts["city_overall_ranking"]) == [("Pune", 3, 100, 1)]

    undercounted_df = extracts["monthly_trend"].withColumn(
        "days_in_month", col("days_in_month") - 1
    )
    with pytest.raises(ReconciliationError):
        publish.validate_monthly_totals(undercounted_df, extracts["city_summary_stats"])


def test_dashboard_pages_match_reports(spark, awkward_dir):
    metrics_df = reports.dashboard_page_extracts(spark, awkward_dir)

    def collect_metric(page: str, name: str, *dimensions: str):
        return collect_multiset(
            metrics_df.filter((col("page") == page) & (col("metric") == name)),
            *dimensions,
            "value"
        )

    ranking_df = reports.city_overall_ranking(spark, awkward_dir)
    assert collect_metric(
        "overview", "avg_times_who_limit", "city"
    ) == collect_multiset(ranking_df, "city", "avg_times_who_limit")
    monthly_means = collect_multiset(
        reports.monthly_trend(spark, awkward_dir),
        "city",
        "parameter",
        "month",
        "monthly_avg",
    )
    assert (
        collect_metric("city_detail", "monthly_avg", "city", "parameter", "period")
        == monthly_means
    )
    comparison = collect_multiset(
        reports.pollutant_comparison(spark, awkward_dir), "city", "pm25"
    )
    assert comparison <= collect_metric(
        "pollutant_comparison", "times_who_limit", "city"
    )
    reading_counts = collect_multiset(
        reports.lookup_limits(spark, awkward_dir), "city", "parameter", "readings"
    )
    assert (
        collect_metric("data_quality", "readings", "city", "parameter")
        == reading_counts
    )
    assert set(
        collect_multiset(
            metrics_df, "page", "city", "parameter", "period", "metric"
        ).values()
    ) == {1}
