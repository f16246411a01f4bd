"""SQL views for the six layered reports.

A DataFrame-backed view would be bound to one session and to the files present at creation. These views are defined in
SQL, so they reflect later table changes and can be persisted in the catalog. They share their cap and tier settings
with the operators of the same names, and tests verify that both return the same rows.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from airlens.functions.dates import WEEKDAYS
from airlens.functions.decimals import LEVEL_TYPE, MULTIPLE_TYPE, PERCENT_TYPE
from airlens.sources.sql_text import quote_identifier, literal
from airlens.standards import SANITY_CAPS, SEVERITY_TIERS, WORST_TIER

BASE_TABLES = ("measurements", "locations", "pollutant_thresholds")

_WITHIN_CAP = " OR ".join(
    f"(parameter = {literal(name)} AND value <= {cap})"
    for name, cap in SANITY_CAPS.items()
)
_SEVERITY_WHEN_CLAUSES = " ".join(
    f"WHEN avg_value <= cpcb_limit * {bound} THEN {literal(tier)}"
    for tier, bound in SEVERITY_TIERS.items()
)
_BREACH_PERCENT = f"CAST(100BD * sum(breaches_who_limit) / count(*) AS {PERCENT_TYPE})"


def _mean_sql(column: str, dtype: str = LEVEL_TYPE) -> str:
    return f"CAST(try_divide(sum({column}), count({column})) AS {dtype})"


# Listed in dependency order. Names in braces are placeholders for base tables or earlier views.
REPORT_VIEWS = {
    "city_daily_avg": f"""
        WITH station_days AS (
            SELECT location_id, parameter, date, sum(value) AS total, count(*) AS readings
            FROM {{measurements}} WHERE {_WITHIN_CAP} GROUP BY ALL)
        SELECT city, parameter, date,
               CAST(CAST(sum(total) AS decimal(23,3)) / sum(readings) AS {LEVEL_TYPE}) AS avg_value,
               count(*) AS stations_reporting
        FROM station_days JOIN {{locations}} USING (location_id) GROUP BY ALL""",
    "city_daily_aqi": f"""
        SELECT city, parameter, date, avg_value, stations_reporting, who_limit, cpcb_limit,
               CAST(try_divide(avg_value, who_limit) AS {MULTIPLE_TYPE}) AS times_who_limit,
               CASE {_SEVERITY_WHEN_CLAUSES} ELSE {literal(WORST_TIER)} END AS aqi_category,
               if(avg_value > who_limit, 1, 0) AS breaches_who_limit
        FROM {{city_daily_avg}} JOIN {{pollutant_thresholds}} USING (parameter)""",
    "city_summary_stats": f"""
        SELECT city, parameter, {_mean_sql("avg_value")} AS mean_value, max(avg_value) AS worst_day_value,
               sum(breaches_who_limit) AS days_breached_who, count(*) AS total_days,
               {_BREACH_PERCENT} AS pct_days_breached
        FROM {{city_daily_aqi}} GROUP BY ALL""",
    "monthly_trend": f"""
        SELECT city, parameter, left(CAST(date AS string), 7) AS month, {_mean_sql("avg_value")} AS monthly_avg,
               max(avg_value) AS monthly_worst, sum(breaches_who_limit) AS days_breached_who, count(*) AS days_in_month
        FROM {{city_daily_aqi}} GROUP BY ALL ORDER BY city, parameter, month""",
    "weekday_pattern": f"""
        SELECT city, parameter, date_format(date, 'EEEE') AS day_of_week,
               if(weekday(date) >= 5, 'Weekend', 'Weekday') AS day_type, {_mean_sql("avg_value")} AS avg_value
        FROM {{city_daily_aqi}} GROUP BY ALL""",
    "city_overall_ranking": f"""
        SELECT city, {_mean_sql("times_who_limit", MULTIPLE_TYPE)} AS avg_times_who_limit,
               {_BREACH_PERCENT} AS pct_days_any_breach, count(DISTINCT parameter) AS pollutants_tracked
        FROM {{city_daily_aqi}} GROUP BY ALL ORDER BY avg_times_who_limit DESC NULLS LAST, city""",
}

WEEKDAY_ORDER = (
    f"array_position(array({', '.join(map(literal, WEEKDAYS))}), day_of_week)"
)

# Maps each lookup function to its source view and sort expression.
LOOKUP_FUNCTIONS = {
    "monthly_series": ("monthly_trend", "month"),
    "weekday_series": ("weekday_pattern", WEEKDAY_ORDER),
}


def register_views(
    spark: SparkSession,
    database: str | None = None,
    tables: Mapping[str, str] | None = None,
) -> None:
    """Create or replace the six views in ``database``, or as temporary views if no database is given.

    Base tables are resolved in the same namespace, unless ``tables`` maps their names to other SQL relations.
    """
    prefix = f"{database}." if database else ""
    relations = {
        name: quote_identifier(prefix + name) for name in (*BASE_TABLES, *REPORT_VIEWS)
    } | dict(tables or {})
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    for name, query in REPORT_VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE {view_type} {relations[name]} AS {query.format_map(relations)}"
        )


def register_lookups(spark: SparkSession, database: str) -> None:
    """Create or replace two table functions over the views in ``database``, e.g. ``monthly_series('delhi', 'pm25')``.

    Each filters a report by city and pollutant. Matching is case-insensitive, whitespace is significant, and null
    matches nothing. Spark resolves table functions only in the current database, so callers must ``USE`` it first.
    """
    for name, (view_name, sort_expr) in LOOKUP_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {quote_identifier(f'{database}.{name}')}"
            "(wanted_city string, wanted_parameter string) RETURNS TABLE "
            f"RETURN SELECT * FROM {quote_identifier(f'{database}.{view_name}')} "
            "WHERE lower(city) = lower(wanted_city) AND lower(parameter) = lower(wanted_parameter) "
            f"ORDER BY {sort_expr}, city"
        )
