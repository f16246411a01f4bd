from pathlib import Path

import duckdb
import pytest

from airlens.llm import queries, queries_sql


@pytest.mark.parametrize("name", ["repeated_passages", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, medium_dir, name):
    connection = duckdb.connect()
    connection.read_parquet(str(Path(medium_dir, "documents.parquet"))).create_view(
        "documents"
    )
    expected = (
        connection.sql(getattr(queries_sql, name.upper()))
        .to_arrow_table()
        .sort_by("doc_id")
    )
    actual = getattr(queries, name)(spark, medium_dir).toArrow().sort_by("doc_id")
    assert (
        actual.schema.types == expected.schema.types
        and actual.to_pydict() == expected.to_pydict()
    )
