"""Tests that every query with reference SQL returns the same result as running that SQL in DuckDB."""

import pytest

from airlens.plans import (
    ingestion,
    ingestion_sql,
    loading,
    loading_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
)
from tests.comparison import assert_matches_sql

SQL_MODULES = {
    ingestion: ingestion_sql,
    loading: loading_sql,
    maintenance: maintenance_sql,
    quality: quality_sql,
    reports: reports_sql,
    streams: streams_sql,
    trends: trends_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in SQL_MODULES.items()
    for name, query in vars(query_module).items()
    if hasattr(sql_module, name.upper())
    and "data_dir" in getattr(query, "__annotations__", ())
]
ORDERED_QUERIES = {
    ingestion.refresh_station_catalog,
    ingestion.top_cities_by_stations,
    loading.responses_to_ranking,
    loading.staged_profile,
    quality.coverage_report,
    quality.outlier_drilldown,
    reports.city_overall_ranking,
    reports.monthly_series,
    reports.monthly_trend,
    reports.weekday_series,
}


@pytest.mark.parametrize("snapshot", ["awkward_dir", "small_dir"])
@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, request, query, sql, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    assert_matches_sql(
        query(spark, data_dir), sql, data_dir, ordered=query in ORDERED_QUERIES
    )
