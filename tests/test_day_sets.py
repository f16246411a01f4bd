"""Check packed date sets against Python's built-in sets."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from airlens.operators import day_sets
from tests.rows import day, make_dataframe, collect_rows

SCHEMA = "key int, date date"


@pytest.fixture(scope="module")
def dates() -> set[tuple[int, date]]:
    """Generate sparse, dense and contiguous date series. Half start before 1970 to cover negative epoch days."""
    rng = random.Random(0)
    series = itertools.product([day(0), date(1969, 11, 1)], [0.02, 0.5, 0.9, 1.0])
    return {
        (key, start + timedelta(days=offset))
        for key, (start, density) in enumerate(series)
        for offset in [*range(130), *range(200, 270)]
        if rng.random() < density
    }


@pytest.fixture(scope="module")
def packed(spark, dates):
    return day_sets.pack_days(make_dataframe(spark, SCHEMA, [*dates, *dates]), ["key"])


def test_packing_deduplicates_and_preserves_all_dates(packed, dates):
    assert packed.count() < len(dates) / 10
    assert sorted(collect_rows(day_sets.unpack_days(packed), "key", "date")) == sorted(
        dates
    )
    union_df = day_sets.unpack_days(day_sets.union_day_sets(packed, []))
    assert sorted(collect_rows(union_df, "date")) == sorted({(dt,) for _, dt in dates})


def test_counts_sets_per_date(packed, dates):
    assert dict(
        collect_rows(day_sets.count_sets_per_day(packed, [], "keys"))
    ) == Counter(dt for _, dt in dates)


def test_merge_distinguishes_new_dates_from_existing_dates(spark, packed, dates):
    incoming = {(key, day(offset)) for key in (1, 99) for offset in range(-40, 40)}
    merged = day_sets.merge_day_sets(
        packed,
        day_sets.pack_days(make_dataframe(spark, SCHEMA, incoming), ["key"]),
        ["key"],
    )
    new_dates = day_sets.unpack_days(
        merged, day_sets.day_set_difference(merged.days, merged.known_days)
    )
    assert sorted(collect_rows(new_dates, "key", "date")) == sorted(incoming - dates)
    assert sorted(collect_rows(day_sets.unpack_days(merged), "key", "date")) == sorted(
        incoming | dates
    )


@pytest.mark.parametrize("length", [1, 3, day_sets.BLOCK_DAYS])
def test_streaks_span_block_boundaries(packed, dates, length):
    expected = [
        (key, end)
        for key, end in dates
        if all((key, end - timedelta(n)) in dates for n in range(length))
    ]
    for sets in (packed, packed.filter(day_sets.may_contain_streak(length))):
        end_dates = day_sets.unpack_days(
            sets, day_sets.streak_ends("days", ["key"], length)
        )
        assert sorted(collect_rows(end_dates, "key", "date")) == sorted(expected)


def test_runs_cover_all_dates_and_report_gap_lengths(packed, dates):
    runs = collect_rows(day_sets.day_runs(packed, ["key"]))
    covered = [
        (key, start + timedelta(n))
        for key, start, end, _ in runs
        for n in range((end - start).days + 1)
    ]
    assert sorted(covered) == sorted(dates)
    gaps = [
        (a[0], b[1], (b[1] - a[1]).days - 1)
        for a, b in itertools.pairwise(sorted(dates))
        if a[0] == b[0]
    ]
    assert sorted(
        (key, start, gap_days) for key, start, _, gap_days in runs if gap_days
    ) == [gap for gap in gaps if gap[2]]
