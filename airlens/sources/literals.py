"""Small DataFrames of settings and results, embedded as literals in the query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, schema: str, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literal rows.

    Unlike ``createDataFrame``, this starts no Python worker and gives the optimizer a known size.
    """
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows], default=str
    )
    values = from_json(lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.tvf.inline(values).limit(len(rows))
