"""DuckDB SQL equivalents of the queries in ``reports``."""

from airlens.plans.common_sql import (
    CAP_EXPR,
    DAILY_CTE,
    WITHIN_CAP_CTE,
    MONTH_EXPR,
    READINGS_WITH_LOCATION_CTE,
    SCORED_CTE,
    TIER_EXPR,
    TIERS_SQL,
    divide_half_up,
    mean,
    percent,
    count_if,
)

_BREACHES = count_if("breaches_who_limit = 1")

CITY_DAILY_AVG = f"WITH {DAILY_CTE} SELECT * FROM daily"

CITY_DAILY_AQI = f"WITH {SCORED_CTE} SELECT * FROM scored"

CITY_SUMMARY_STATS = f"""WITH {SCORED_CTE}
SELECT city, parameter, {mean("avg_value")} AS mean_value, max(avg_value) AS worst_day_value,
       {_BREACHES} AS days_breached_who, count(*) AS total_days, {percent(_BREACHES)} AS pct_days_breached
FROM scored GROUP BY 1, 2"""

MONTHLY_TREND = f"""WITH {SCORED_CTE}
SELECT city, parameter, {MONTH_EXPR} AS month, {mean("avg_value")} AS monthly_avg, max(avg_value) AS monthly_worst,
       {_BREACHES} AS days_breached_who, count(*) AS days_in_month
FROM scored GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

WEEKDAY_PATTERN = f"""WITH {SCORED_CTE}
SELECT city, parameter, strftime(date, '%A') AS day_of_week, if(isodow(date) > 5, 'Weekend', 'Weekday') AS day_type,
       {mean("avg_value")} AS avg_value
FROM scored GROUP BY 1, 2, 3, 4"""

CITY_OVERALL_RANKING = f"""WITH {SCORED_CTE}
SELECT city, {mean("times_who_limit", 14)} AS avg_times_who_limit, {percent(_BREACHES)} AS pct_days_any_breach,
       count(DISTINCT parameter) AS pollutants_tracked
FROM scored GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1"""

MONTHLY_SERIES = f"""SELECT * FROM ({MONTHLY_TREND})
WHERE lower(city) = 'delhi' AND lower(parameter) = 'pm25' ORDER BY month, city"""

WEEKDAY_SERIES = f"""SELECT * FROM ({WEEKDAY_PATTERN})
WHERE lower(city) = 'delhi' AND lower(parameter) = 'no2'
ORDER BY strpos('MonTueWedThuFriSatSun', left(day_of_week, 3)), city"""

SLICE_CITY_PARAMETER = (
    f"{CITY_DAILY_AQI} WHERE lower(city) = 'delhi' AND lower(parameter) = 'pm25'"
)

LOOKUP_LIMITS = f"""WITH {READINGS_WITH_LOCATION_CTE}
SELECT city, placed.parameter, count(*) AS readings, who_limit, cpcb_limit, t.parameter IS NOT NULL AS has_threshold
FROM placed LEFT JOIN pollutant_thresholds t ON placed.parameter = t.parameter GROUP BY ALL"""

CURRENT_CITY_STATUS = f"""WITH {SCORED_CTE},
latest AS (
    SELECT DISTINCT ON (city, parameter) city, parameter, date, avg_value,
           CAST(max(date) OVER () - date AS INT) AS days_old, aqi_category
    FROM scored ORDER BY date DESC)
SELECT *, if(days_old <= 7, rank() OVER (PARTITION BY parameter, days_old <= 7 ORDER BY avg_value DESC), NULL)
       AS danger_rank
FROM latest"""

ANY_BREACH_DAYS = f"""WITH {SCORED_CTE}
SELECT city, count(*) AS city_days, {count_if("n >= 1")} AS days_any_breach, {count_if("n >= 2")} AS days_multi_breach,
       {percent(count_if("n >= 1"))} AS pct_city_days_breached
FROM (SELECT city, date, {_BREACHES} AS n FROM scored GROUP BY 1, 2) GROUP BY 1"""

NATIONAL_STANDARD_COMPLIANCE = f"""WITH {SCORED_CTE},
days AS (
    SELECT a.*, a.avg_value > a.cpcb_limit AS exceeds, least(a.avg_value, b.avg_value) > b.cpcb_limit AS again
    FROM scored a LEFT JOIN scored b ON a.city = b.city AND a.parameter = b.parameter AND a.date = b.date + 1
    WHERE a.cpcb_limit IS NOT NULL)
SELECT city, parameter, count(*) AS days, {count_if("exceeds")} AS days_over, {percent(count_if("exceeds"))} AS pct_days_over,
       {count_if("again")} AS days_over_in_a_row, {divide_half_up("max(avg_value)", "max(cpcb_limit)", 14)} AS worst_times_limit,
       days_over * 50 <= count(*) AND days_over_in_a_row = 0 AS complies
FROM days GROUP BY 1, 2"""

CATEGORY_DISTRIBUTION = f"""WITH {SCORED_CTE}
SELECT city, parameter, tier AS aqi_category, {count_if("tier = reached")} AS days,
       {percent(count_if("tier = reached"))} AS pct_days
FROM (SELECT city, parameter, aqi_category AS reached, unnest({TIERS_SQL}) AS tier FROM scored) GROUP BY 1, 2, 3"""

DOMINANT_POLLUTANT = f"""WITH {DAILY_CTE}
SELECT DISTINCT ON (city, date) city, date, count(*) OVER (PARTITION BY city, date) AS pollutants, parameter,
       {divide_half_up("avg_value", "cpcb_limit", 14)} AS times_cpcb_limit, {TIER_EXPR} AS aqi_category
FROM daily JOIN pollutant_thresholds USING (parameter) WHERE cpcb_limit > 0
ORDER BY CAST(avg_value * 100 AS HUGEINT) * {10**24} // CAST(cpcb_limit * 1000 AS HUGEINT) DESC, parameter"""

POLLUTANT_COMPARISON = f"""WITH {DAILY_CTE},
means AS (SELECT city, parameter, {mean("avg_value")} AS level FROM daily GROUP BY 1, 2),
multiples AS (
    SELECT city, parameter, {divide_half_up("level", "who_limit", 14)} AS multiple
    FROM means LEFT JOIN pollutant_thresholds USING (parameter))
SELECT * FROM multiples PIVOT (max(multiple) FOR parameter IN ('pm25', 'pm10', 'no2', 'so2', 'co', 'o3'))"""

DRILLDOWN_TOTALS = f"""WITH {WITHIN_CAP_CTE}
SELECT CAST(4 - grouping(city) - grouping(location_id) - grouping(month) AS INT) AS depth,
       parameter, city, location_id, month, count(*) AS readings, count(DISTINCT location_id) AS stations,
       {mean("value")} AS mean_value, max(value) AS max_value
FROM (SELECT *, {MONTH_EXPR} AS month FROM kept) GROUP BY parameter, ROLLUP (city, location_id, month)"""

WORST_STATIONS = f"""WITH {WITHIN_CAP_CTE},
station_days AS (
    SELECT city, parameter, location_id, location_name, date, {mean("value")} AS level
    FROM kept GROUP BY 1, 2, 3, 4, 5),
stations AS (
    SELECT city, parameter, location_id, location_name, {mean("level")} AS mean_value, count(*) AS days
    FROM station_days GROUP BY 1, 2, 3, 4 HAVING count(*) >= 30)
SELECT city, parameter,
       CAST(row_number() OVER (PARTITION BY city, parameter ORDER BY mean_value DESC, location_id) AS INT) AS place,
       location_id, location_name, mean_value, days
FROM stations QUALIFY place <= 3"""

STATION_WEIGHTED_DAILY_AVG = f"""WITH {WITHIN_CAP_CTE}
SELECT city, parameter, date, count(*) AS readings, count(DISTINCT location_id) AS stations, avg(value) AS reading_mean,
       sum(value / twins) / count(DISTINCT location_id) AS station_mean
FROM (SELECT *, count(*) OVER (PARTITION BY location_id, parameter, date) AS twins FROM kept) GROUP BY 1, 2, 3"""

UNIT_CONVERTED_DAILY_AVG = f"""WITH {READINGS_WITH_LOCATION_CTE},
gases (parameter, per_ppb) AS (VALUES ('no2', 1.88), ('so2', 2.62), ('co', 1.145), ('o3', 1.96)),
converted AS (
    SELECT city, parameter, date, regexp_replace(lower(coalesce(unit, '')), '[[:space:]^]', '', 'g') AS spelt,
           CASE WHEN spelt SIMILAR TO '([uµμ]g/m[3³])?' THEN 1 WHEN spelt SIMILAR TO 'mg/m[3³]' THEN 1000
                WHEN spelt = 'ppb' THEN per_ppb WHEN spelt = 'ppm' THEN per_ppb * 1000 END AS factor,
           TRY_CAST(round(CAST(value AS DECIMAL(20, 3)) * factor, 3) AS DECIMAL(10, 3)) AS level
    FROM placed LEFT JOIN gases USING (parameter) WHERE value IS NOT NULL AND {CAP_EXPR} IS NOT NULL)
SELECT city, parameter, date, {mean("level")} AS avg_value, count(level) AS readings,
       {count_if("factor <> 1")} AS converted, {count_if("factor IS NULL")} AS unconvertible
FROM converted WHERE level <= {CAP_EXPR} OR factor IS NULL GROUP BY 1, 2, 3"""

PUBLISH_REPORT_VIEWS = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count, CAST(sum({measure}) AS DECIMAL(28, 2)) AS measure_sum "
    f"FROM ({report})"
    for name, measure, report in [
        ("city_daily_avg", "avg_value", CITY_DAILY_AVG),
        ("city_daily_aqi", "times_who_limit", CITY_DAILY_AQI),
        ("city_summary_stats", "mean_value", CITY_SUMMARY_STATS),
        ("monthly_trend", "monthly_avg", MONTHLY_TREND),
        ("weekday_pattern", "avg_value", WEEKDAY_PATTERN),
        ("city_overall_ranking", "avg_times_who_limit", CITY_OVERALL_RANKING),
    ]
)
