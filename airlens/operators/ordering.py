"""Skew-resistant ordering and ranking operators that avoid shuffling an entire group to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    floor,
    greatest,
    least,
    percentile,
    shiftleft,
    shiftright,
    struct,
    when,
)

from airlens.operators.skew import splittable_join
from airlens.sources.scratch import materialize

_BLOCK_BITS = 14
_SECTION_BITS = 25
_BAND_BITS = 18

_Aggregate = Callable[[Column], Column]


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: _Aggregate
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    row_struct = struct(
        *order_by, *(name for name in non_key_cols if name not in order_by)
    )
    return (
        df.groupBy(*keys)
        .agg(agg_func(row_struct).alias("_row"))
        .select(*keys, *(f"_row.{name}" for name in non_key_cols))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Each task shuffles only one row per key."""
    return _pick_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Each task shuffles only one row per key."""
    return _pick_per_key(df, keys, order_by, F.max)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in ``output_col``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def preview_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows in the given order, without a full sort."""
    return df.orderBy(*order_by).limit(n)


def preceding_row_count(
    count_col: str, partition_by: Sequence[Column | str], order_by: Column | str
) -> Column:
    """Return the exclusive running total of ``count_col``. Expects one row per ``order_by`` value in each partition."""
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(count_col).over(running_window) - col(count_col)


def number_rows(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers as ``output_col``, ordered by the unique bigint column ``key``.

    Rows are bucketed into blocks, and blocks into sections, by the key's high bits. A row's number is its position in
    its block plus the row count of all preceding blocks. A block holds at most 2^14 rows and each of the two running
    totals covers at most 2^25 counts, however sparse the keys are. Numbering depends only on the keys, so it is
    deterministic across task retries.
    """
    bucketed = df.withColumn("_block", shiftright(key, _BLOCK_BITS))
    block_counts = materialize(bucketed.groupBy("_block").count())
    block_counts = block_counts.withColumn(
        "_section", shiftright("_block", _SECTION_BITS)
    )
    section_counts = block_counts.groupBy("_section").agg(F.sum("count").alias("count"))
    section_offsets = section_counts.select(
        "_section", preceding_row_count("count", [], "_section").alias("_start")
    )
    block_offsets = block_counts.join(section_offsets, "_section").select(
        "_block",
        (col("_start") + preceding_row_count("count", ["_section"], "_block")).alias(
            "_start"
        ),
    )
    numbered = bucketed.withColumn(
        "_place", F.row_number().over(Window.partitionBy("_block").orderBy(key))
    )
    return numbered.join(block_offsets, "_block", "left").select(
        *df.columns, (col("_start") + col("_place")).alias(output_col)
    )


def rank_by_score(
    df: DataFrame, keys: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Rank each distinct non-null score within its key, as 1 plus the number of rows with a higher score.

    The window runs over distinct scores rather than rows, since rounded concentrations have limited cardinality.
    """
    counts = df.groupBy(*keys, score_col).count()
    return counts.select(
        *keys,
        score_col,
        (preceding_row_count("count", keys, desc(score_col)) + 1).alias(output_col),
    )


def doubled_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column, output_col: str
) -> DataFrame:
    """Compute the exact median of the bigint column ``value_col`` per key, doubled so that it stays an integer.

    ``weight`` is each row's frequency. ``percentile`` keeps one counter per distinct value, so it runs in two passes
    to bound memory. The first finds which bands of 2^18 values contain the two middle elements. The second computes
    the median with all other values clamped to the band boundaries. For values of up to 37 bits, neither pass needs
    more than about 2^19 counters per key. ``df`` is scanned twice.
    """
    weighted = df.select(
        *keys, col(value_col).alias("_value"), weight.cast("bigint").alias("_weight")
    )
    band = shiftright("_value", _BAND_BITS)
    median_bands = weighted.groupBy(*keys).agg(
        percentile(band, 0.5, col("_weight")).alias("_middle")
    )

    value = col("_value")
    median_band = col("_middle")
    band_start = shiftleft(floor(median_band), _BAND_BITS)
    clamped = least(greatest(value, band_start), band_start + (1 << _BAND_BITS))
    within_band = (percentile(clamped, 0.5, col("_weight")) * 2).cast("bigint")
    # If the middle elements lie in different bands, the median band falls between them and contains no rows.
    across_bands = F.max(when(band < median_band, value)) + F.min(
        when(band > median_band, value)
    )
    median = when(bool_or(band == median_band), within_band).otherwise(across_bands)
    return (
        splittable_join(weighted, median_bands, keys)
        .groupBy(*keys)
        .agg(median.alias(output_col))
    )
