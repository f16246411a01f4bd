"""Date sets stored as bitmaps of 32 days per row.

Many queries only need the dates on which a station or city reported. Each row holds the ``start`` of a 32-day block
and a ``days`` bitmap with one bit per date. Packing deduplicates and combines dates before the shuffle, so up to 32
times fewer rows are shuffled, joined and stored than with one row per date. The encoding is lossless.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    getbit,
    lag,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    unix_date,
    when,
)

from airlens.operators.skew import splittable_join
from airlens.operators.sparse_joins import split_candidates

BLOCK_DAYS = 32


def block_start(day: date, shift: int = 0) -> date:
    """Return the start of the block containing ``day`` plus ``shift`` days, clamped to the years 1 to 9999."""
    offset = ((day - date(1970, 1, 1)).days + shift) % BLOCK_DAYS
    return date.fromordinal(
        min(max(day.toordinal() + shift - offset, 1), date.max.toordinal())
    )


def pack_days(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each key's dates into blocks with a ``start`` date and a ``days`` bitmap."""
    offset = pmod(unix_date("date"), lit(BLOCK_DAYS))
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), offset)
    return df.groupBy(*keys, date_sub("date", offset).alias("start")).agg(
        bit_or(day_bit).alias("days")
    )


def union_day_sets(day_sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the day sets that share ``keys``, for example across all stations in a city."""
    return day_sets.groupBy(*keys, "start").agg(bit_or("days").alias("days"))


def merge_day_sets(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the existing and incoming day sets, preserving the existing bitmap in ``known_days``."""
    combined = existing.withColumn("known_days", col("days")).unionByName(
        incoming.withColumn("known_days", lit(0))
    )
    return combined.groupBy(*keys, "start").agg(
        *(bit_or(name).alias(name) for name in ("days", "known_days"))
    )


def day_set_difference(days: Column, other_days: Column) -> Column:
    """Return the set difference of two bitmaps for the same block."""
    return days.bitwiseAND(bitwise_not(other_days))


def unpack_days(day_sets: DataFrame, days: Column | None = None) -> DataFrame:
    """Explode each day set, or the subset given by ``days``, into one row per ``date``."""
    non_empty = day_sets.withColumn(
        "_chosen", col("days") if days is None else days
    ).filter(col("_chosen") != 0)
    return (
        non_empty.withColumn("_offset", explode(sequence(lit(0), lit(BLOCK_DAYS - 1))))
        .filter(getbit("_chosen", "_offset") == 1)
        .select(*day_sets.columns, date_add("start", "_offset").alias("date"))
    )


def anti_join_days(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], packed: bool = False
) -> DataFrame:
    """Left anti join ``df`` against ``other_df`` on ``keys`` and ``date``.

    Unmatched dates are found by comparing the bitmaps of both sides. Only candidate rows for those dates are shuffled
    and checked, so most matched rows are dropped before the shuffle. Both sides are scanned twice, so callers that have
    stored the ``pack_days`` output for ``other_df`` should pass that instead, with ``packed=True``.
    """
    join_keys = [*keys, "start"]
    offset = pmod(unix_date("date"), lit(BLOCK_DAYS))
    covered = (
        (other_df if packed else pack_days(other_df, keys))
        .withColumnRenamed("days", "_covered")
        .hint("merge")
    )
    covered_days = coalesce("_covered", lit(0))
    dated = df.filter(col("date").isNotNull())
    unmatched_dates = unpack_days(
        pack_days(dated, keys).join(covered, join_keys, "left"),
        day_set_difference(col("days"), covered_days),
    )
    candidates, _ = split_candidates(dated, unmatched_dates, [*keys, "date"])
    joined = splittable_join(
        candidates.withColumn("start", date_sub("date", offset)),
        covered,
        join_keys,
        "left",
    )
    unmatched = joined.filter(getbit(covered_days, offset) == 0).select(*df.columns)
    return unmatched.unionByName(df.filter(col("date").isNull()))


def count_sets_per_day(
    day_sets: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count the sets containing each ``date`` per key, omitting zero counts. Aggregation runs before unpacking."""
    counts = expr(
        f"array({', '.join(f'sum(getbit(days, {offset}))' for offset in range(BLOCK_DAYS))})"
    )
    return (
        day_sets.groupBy(*keys, "start")
        .agg(counts.alias("counts"))
        .select(*keys, "start", posexplode("counts").alias("offset", output_col))
        .filter(col(output_col) > 0)
        .select(*keys, date_add("start", "offset").alias("date"), output_col)
    )


def may_contain_streak(length: int) -> Column:
    """Check whether a set could be part of a ``length``-day streak: it has enough dates or touches a block boundary."""
    boundary_mask = 1 | 1 << (BLOCK_DAYS - 1)
    return (bit_count("days") >= length) | (col("days").bitwiseAND(boundary_mask) != 0)


def streak_ends(days_col: str, keys: Sequence[str], length: int) -> Column:
    """Return a bitmap of the dates that end a ``length``-day streak, which may start in the previous block."""
    if not 1 <= length <= BLOCK_DAYS:
        raise ValueError(f"a streak must be 1 to {BLOCK_DAYS} days long, got {length}")
    window = Window.partitionBy(*keys).orderBy("start")
    is_adjacent = datediff("start", lag("start").over(window)) == BLOCK_DAYS
    previous_days = when(is_adjacent, lag(days_col).over(window)).otherwise(0)
    ends = col(days_col)
    for shift in range(1, length):
        ends = ends.bitwiseAND(
            shiftleft(days_col, shift).bitwiseOR(
                shiftright(previous_days, BLOCK_DAYS - shift)
            )
        )
    return ends


def day_runs(day_sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's runs of consecutive dates as ``first_date``, ``last_date`` and the preceding gap, ``missed``.

    Runs are split at block boundaries. ``missed`` is in days, and is zero for a continuation or a key's first run.
    """
    run_starts = unpack_days(
        day_sets, day_set_difference(col("days"), shiftleft("days", 1))
    )
    shifted_days = call_function("shiftright", col("days"), datediff("date", "start"))
    # Adding one clears exactly the trailing run of set bits.
    length = bit_count(day_set_difference(shifted_days, shifted_days + 1))
    runs = run_starts.select(
        *keys,
        col("date").alias("first_date"),
        date_add("date", length - 1).alias("last_date"),
    )
    previous_end = lag("last_date").over(
        Window.partitionBy(*keys).orderBy("first_date")
    )
    return runs.withColumn(
        "missed", coalesce(datediff("first_date", previous_end) - 1, lit(0))
    )
