"""City air quality reports built from scored daily means (``aqi``, the output of ``city_daily_aqi``).

Each layer consumes the rounded output of the previous one. Means are unweighted means of daily means, and day counts
refer to days with data, not calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc_nulls_last,
    inline,
    lag,
    lit,
    struct,
    when,
)

from airlens.functions import dates, scoring
from airlens.functions.decimals import (
    MULTIPLE_TYPE,
    percentage,
    rounded_mean,
    rounded_ratio,
)
from airlens.functions.text import equals_ignoring_case
from airlens.operators.daily import (
    join_locations,
    join_thresholds,
    left_join_thresholds,
    pivot_parameters,
)
from airlens.operators.ordering import last_per_key, rank_by_score
from airlens.schemas import CITY_DAY_KEYS, CITY_SERIES_KEYS, STATION_SERIES_KEYS
from airlens.sources.scratch import materialize
from airlens.standards import (
    ALLOWED_EXCEEDANCE_PERCENT,
    CORE_PARAMETERS,
    SEVERITY_TIERS,
    WORST_TIER,
)


def _breach_percentage() -> Column:
    return percentage(F.sum("breaches_who_limit"), count("*"))


def city_summary_stats(aqi: DataFrame) -> DataFrame:
    """Return the mean level, maximum daily level and WHO breach frequency per city and pollutant."""
    return aqi.groupBy(*CITY_SERIES_KEYS).agg(
        rounded_mean("avg_value").alias("mean_value"),
        F.max("avg_value").alias("worst_day_value"),
        F.sum("breaches_who_limit").alias("days_breached_who"),
        count("*").alias("total_days"),
        _breach_percentage().alias("pct_days_breached"),
    )


def monthly_trend(aqi: DataFrame) -> DataFrame:
    """Return the mean level, maximum daily level, breach count and days with data per city, pollutant and month."""
    return aqi.groupBy(
        *CITY_SERIES_KEYS, dates.format_year_month(col("date")).alias("month")
    ).agg(
        rounded_mean("avg_value").alias("monthly_avg"),
        F.max("avg_value").alias("monthly_worst"),
        F.sum("breaches_who_limit").alias("days_breached_who"),
        count("*").alias("days_in_month"),
    )


def weekday_pattern(aqi: DataFrame) -> DataFrame:
    """Return the mean level per city, pollutant and day of week. Commuter traffic would show as a weekend dip."""
    date = col("date")
    return aqi.groupBy(
        *CITY_SERIES_KEYS,
        dates.weekday_name(date).alias("day_of_week"),
        when(dates.is_weekend(date), "Weekend").otherwise("Weekday").alias("day_type"),
    ).agg(rounded_mean("avg_value").alias("avg_value"))


def city_overall_ranking(aqi: DataFrame) -> DataFrame:
    """Return each city's mean WHO limit ratio across all pollutants, breach percentage and pollutant count.

    ``pct_days_any_breach`` is a percentage of pollutant-days. For the percentage of dates, see ``any_breach_days``.
    """
    return aqi.groupBy("city").agg(
        rounded_mean("times_who_limit", MULTIPLE_TYPE).alias("avg_times_who_limit"),
        _breach_percentage().alias("pct_days_any_breach"),
        count_distinct("parameter").alias("pollutants_tracked"),
    )


def ranked_cities(ranking: DataFrame) -> DataFrame:
    """Sort the output of ``city_overall_ranking`` with the most polluted city first."""
    return ranking.orderBy(desc_nulls_last("avg_times_who_limit"), "city")


def slice_city_parameter(df: DataFrame, city: str, parameter: str) -> DataFrame:
    """Filter to one city and pollutant, case-insensitively. Stored values that differ in case are not merged."""
    return df.filter(
        equals_ignoring_case(col("city"), city)
        & equals_ignoring_case(col("parameter"), parameter)
    )


def monthly_series(trend: DataFrame, city: str, parameter: str) -> DataFrame:
    """Return the ``monthly_trend`` rows for one city and pollutant, ordered by month."""
    return slice_city_parameter(trend, city, parameter).orderBy("month", "city")


def weekday_series(pattern: DataFrame, city: str, parameter: str) -> DataFrame:
    """Return the ``weekday_pattern`` rows for one city and pollutant, ordered Monday to Sunday."""
    return slice_city_parameter(pattern, city, parameter).orderBy(
        dates.weekday_number(col("day_of_week")), "city"
    )


def current_city_status(aqi: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return the latest level per city and pollutant, with its age and its rank among cities with fresh data.

    Age is measured from the latest date in the data, not from the current date.
    """
    latest = materialize(
        last_per_key(
            aqi.select(*CITY_DAY_KEYS, "avg_value", "aqi_category"),
            CITY_SERIES_KEYS,
            ["date"],
        )
    )
    with_age = latest.withColumn(
        "days_old", datediff(latest.agg(F.max("date")).scalar(), "date")
    )
    is_fresh = col("days_old") <= max_age_days
    ranks = rank_by_score(with_age.filter(is_fresh), ["parameter"], "avg_value", "rank")
    return with_age.join(ranks, ["parameter", "avg_value"], "left").select(
        *CITY_DAY_KEYS,
        "avg_value",
        "days_old",
        "aqi_category",
        when(is_fresh, col("rank")).alias("danger_rank"),
    )


def any_breach_days(aqi: DataFrame) -> DataFrame:
    """Count the dates per city on which at least one, and at least two, pollutants breached their WHO guideline."""
    city_dates = aqi.groupBy("city", "date").agg(
        F.sum("breaches_who_limit").alias("breaches")
    )
    breach_days = count_if(col("breaches") >= 1)
    return city_dates.groupBy("city").agg(
        count("*").alias("city_days"),
        breach_days.alias("days_any_breach"),
        count_if(col("breaches") >= 2).alias("days_multi_breach"),
        percentage(breach_days, count("*")).alias("pct_city_days_breached"),
    )


def national_standard_compliance(
    aqi: DataFrame, allowed_percent: int = ALLOWED_EXCEEDANCE_PERCENT
) -> DataFrame:
    """Return exceedance statistics and compliance status for each city and pollutant with a national standard.

    A city ``complies`` if it exceeds the standard on at most ``allowed_percent`` of days and never on consecutive days.
    """
    level = col("avg_value")
    limit = col("cpcb_limit")
    total_days = count("*")
    exceedance_date = when(level > limit, col("date"))
    is_consecutive = (
        datediff(
            exceedance_date,
            lag(exceedance_date).over(
                Window.partitionBy(*CITY_SERIES_KEYS).orderBy("date")
            ),
        )
        == 1
    )
    exceedance_days = count(exceedance_date)
    consecutive_exceedances = count_if("follows_on")
    return (
        aqi.filter(limit.isNotNull())
        .withColumn("follows_on", is_consecutive)
        .groupBy(*CITY_SERIES_KEYS)
        .agg(
            total_days.alias("days"),
            exceedance_days.alias("days_over"),
            percentage(exceedance_days, total_days).alias("pct_days_over"),
            consecutive_exceedances.alias("days_over_in_a_row"),
            rounded_ratio(F.max(level), F.max(limit)).alias("worst_times_limit"),
            (
                (exceedance_days * 100 <= total_days * allowed_percent)
                & (consecutive_exceedances == 0)
            ).alias("complies"),
        )
    )


def category_distribution(
    aqi: DataFrame, categories: Sequence[str] = (*SEVERITY_TIERS, WORST_TIER)
) -> DataFrame:
    """Count the days in each AQI category per city and pollutant, including categories with zero days."""
    category_counts = [
        struct(
            lit(category).alias("aqi_category"),
            count_if(col("aqi_category") == category).alias("days"),
        )
        for category in categories
    ]
    series = aqi.groupBy(*CITY_SERIES_KEYS).agg(
        array(*category_counts).alias("tallies"), count("*").alias("total")
    )
    return (
        series.select(*CITY_SERIES_KEYS, inline("tallies"), "total")
        .withColumn("pct_days", percentage(col("days"), col("total")))
        .drop("total")
    )


def dominant_pollutant(daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the pollutant with the highest ratio to its national standard, per city and date.

    This pollutant determines the day's overall AQI category.
    """
    with_limits = join_thresholds(daily, thresholds.filter(col("cpcb_limit") > 0))
    # Widening the numerator gives the quotient 23 decimal places, enough to distinguish any two unequal ratios.
    negated_ratio = (-col("avg_value")).cast("decimal(20,12)") / col("cpcb_limit")
    city_dates = with_limits.groupBy("city", "date").agg(
        count("*").alias("pollutants"),
        F.min(struct(negated_ratio, "parameter", "avg_value", "cpcb_limit")).alias(
            "worst"
        ),
    )
    level = col("worst.avg_value")
    limit = col("worst.cpcb_limit")
    return city_dates.select(
        "city",
        "date",
        "pollutants",
        "worst.parameter",
        rounded_ratio(level, limit).alias("times_cpcb_limit"),
        scoring.aqi_category(level, limit).alias("aqi_category"),
    )


def pollutant_comparison(
    daily: DataFrame, thresholds: DataFrame, parameters: Sequence[str] = CORE_PARAMETERS
) -> DataFrame:
    """Pivot the ratio of mean level to WHO guideline into one row per city and one column per pollutant."""
    means = daily.groupBy(*CITY_SERIES_KEYS).agg(
        rounded_mean("avg_value").alias("mean_value")
    )
    who_ratio = scoring.times_who_limit(col("mean_value"), col("who_limit"))
    with_ratios = left_join_thresholds(means, thresholds).withColumn(
        "multiple", who_ratio
    )
    return pivot_parameters(with_ratios, ["city"], "multiple", parameters)


def measured_pollutant_limits(
    measurements: DataFrame, locations: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return the reading count and limits, if any, for each pollutant measured in each city."""
    station_counts = measurements.groupBy(*STATION_SERIES_KEYS).count()
    city_counts = (
        join_locations(station_counts, locations)
        .groupBy(*CITY_SERIES_KEYS)
        .agg(F.sum("count").alias("readings"))
    )
    return left_join_thresholds(city_counts, thresholds)


def threshold_change_impact(
    daily: DataFrame, old_thresholds: DataFrame, new_thresholds: DataFrame
) -> DataFrame:
    """Return each row of ``new_thresholds`` with counts of scored days, old and new breaches, and category changes."""
    old_limits_lookup = old_thresholds.select(
        "parameter", struct("who_limit", "cpcb_limit").alias("old")
    )
    level = col("avg_value")
    old_limits = col("old")
    category_changed = scoring.aqi_category(
        level, old_limits["cpcb_limit"]
    ) != scoring.aqi_category(level, col("cpcb_limit"))
    metrics = {
        "scored_days": count("*"),
        "breaches_before": F.sum(
            scoring.breaches_who_limit(level, old_limits["who_limit"])
        ),
        "breaches_after": F.sum(scoring.breaches_who_limit(level, col("who_limit"))),
        "category_changes": count_if(old_limits.isNotNull() & category_changed),
    }
    with_limits = join_thresholds(daily, new_thresholds).join(
        broadcast(old_limits_lookup), "parameter", "left"
    )
    impact_counts = with_limits.groupBy("parameter").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return new_thresholds.join(impact_counts, "parameter", "left").fillna(
        0, list(metrics)
    )
