"""Helpers for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of values per group to process in one task. Larger groups use an exact, distributed algorithm.
VALUES_PER_TASK = 250_000


def splittable_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``rows.join(per_key, keys, how)``, but allow a hot key's rows to be split across tasks.

    Adaptive query execution splits a skewed partition only if no other operator shares the join's shuffle. Spark does
    share it with an adjacent aggregation on the same keys, which sends all rows of a hot key to one task. Adding a hash
    of the keys as an extra join key matches the same rows but gives the join its own partitioning. Spark still
    broadcasts ``per_key`` if it is small enough at runtime.
    """
    key_hash = F.hash(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        per_key.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")
