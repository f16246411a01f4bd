"""Daily aggregates in wide format, with one row per week and one column per weekday.

Most stations send one reading a day, so grouping by station and day barely reduces the number of rows to shuffle and
join. Grouping by station and week reduces it sevenfold. A measure ``total`` is pivoted into the columns
``total_mon`` to ``total_sun``, and ``week`` is the date of the Monday.

A measure is given as ``name=(aggregate function, column)``, such as ``total=("sum", "value")``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, expr, inline

_DAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

Measure = tuple[str, str]


def day_columns(measure: str) -> list[str]:
    """Return a measure's seven column names, starting with Monday."""
    return [f"{measure}_{day}" for day in _DAYS]


def pack_weeks(df: DataFrame, keys: Sequence[str], **measures: Measure) -> DataFrame:
    """Aggregate by key and ``date``, pivoting the results into one row per key and ``week``."""
    agg_exprs = [
        expr(f"{function}(if(_weekday = {weekday}, {column}, NULL)) AS {output_column}")
        for name, (function, column) in measures.items()
        for weekday, output_column in enumerate(day_columns(name))
    ]
    with_weekday = df.withColumn("_weekday", F.weekday("date"))
    return with_weekday.groupBy(*keys, date_sub("date", "_weekday").alias("week")).agg(
        *agg_exprs
    )


def rollup_weeks(
    weeks: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Roll up each weekday's packed measures to coarser keys, such as from station to city."""
    agg_exprs = [
        expr(f"{function}({input_column}) AS {output_column}")
        for name, (function, measure) in measures.items()
        for input_column, output_column in zip(day_columns(measure), day_columns(name))
    ]
    return weeks.groupBy(*keys, "week").agg(*agg_exprs)


def unpack_weeks(weeks: DataFrame, *measures: str) -> DataFrame:
    """Unpivot weeks into one row per ``date`` where the first measure is not null. Other columns are repeated."""
    packed_columns = {column for measure in measures for column in day_columns(measure)}
    passthrough_columns = [
        name for name in weeks.columns if name != "week" and name not in packed_columns
    ]
    day_structs = [
        f"struct(week + {weekday} AS date, {', '.join(f'{measure}_{day} AS {measure}' for measure in measures)})"
        for weekday, day in enumerate(_DAYS)
    ]
    return weeks.select(
        *passthrough_columns, inline(array(*map(expr, day_structs)))
    ).filter(col(measures[0]).isNotNull())
