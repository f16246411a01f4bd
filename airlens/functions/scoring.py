"""Expressions that score pollutant levels against the WHO guideline and the national (CPCB) standard."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from airlens.functions.decimals import rounded_ratio
from airlens.standards import SEVERITY_TIERS, WORST_TIER


def times_who_limit(level: Column, who_limit: Column) -> Column:
    """Return the ratio of the level to the WHO guideline, to two decimal places; null for a null or zero guideline."""
    return rounded_ratio(level, who_limit)


def aqi_category(
    level: Column, cpcb_limit: Column, tiers: Mapping[str, Decimal] = SEVERITY_TIERS
) -> Column:
    """Return the first tier whose upper bound the level does not exceed.

    Falls back to the worst tier if no tier matches or the national standard is null.
    """
    tier_matches = [
        when(level <= cpcb_limit * lit(bound), tier) for tier, bound in tiers.items()
    ]
    return coalesce(*tier_matches, lit(WORST_TIER))


def breaches_who_limit(level: Column, who_limit: Column) -> Column:
    """Return 1 if the level is strictly above the WHO guideline and 0 otherwise, so that breaches can be summed."""
    return when(level > who_limit, 1).otherwise(0)
