"""Joins where most rows on the large side have no match and do not need to be shuffled.

A bounded-size Bloom filter is built from the other side's join keys and broadcast. Only rows that pass the filter
enter the exact join. High key cardinality raises the false positive rate but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from airlens.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words, one per row. Three million keys give a false positive rate of about 2%.
FILTER_WORDS = 1 << 19


def split_candidates(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``left_df``, without shuffling it, into rows that may match ``right_df`` and rows that cannot."""
    key_hash = xxhash64(
        *(col(key).try_cast(left_df.schema[key].dataType) for key in keys)
    )
    word_index = pmod(shiftright("_spot", 18), lit(FILTER_WORDS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_spot, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = (
        right_df.select(key_hash.alias("_spot"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    probed = left_df.withColumn("_spot", key_hash).join(
        broadcast(materialize(bloom_filter)), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*left_df.columns), probed.filter(
        ~might_match
    ).select(*left_df.columns)


def sparse_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a "left", "left_semi" or "left_anti" join with Bloom filter pruning. Both sides are read twice."""
    candidates, unmatched = split_candidates(left_df, right_df, keys)
    joined = candidates.join(right_df, list(keys), how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
