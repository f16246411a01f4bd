"""DuckDB SQL equivalents of the queries in ``maintenance``."""

from airlens.plans.common_sql import (
    CAP_EXPR,
    READINGS_WITH_LOCATION_CTE,
    PULLED_CTE,
    ROUNDED_VALUE_EXPR,
    TIER_EXPR,
    mean,
    count_if,
)
from airlens.plans.reports_sql import CITY_DAILY_AVG, MONTHLY_TREND, WEEKDAY_PATTERN

PUBLISH_SQL_LOOKUPS = f"""WITH requests (request_no, wanted_city, wanted_parameter) AS (
    VALUES (1, 'delhi', 'pm25'), (2, 'delhi', 'no2'), (3, 'MUMBAI', 'PM25'), (4, 'del%', 'pm25'), (5, NULL, 'no2')),
periods AS (
    SELECT 'monthly' AS series, city, parameter, month AS period, monthly_avg AS mean_value FROM ({MONTHLY_TREND})
    UNION ALL SELECT 'weekday', city, parameter, day_of_week, avg_value FROM ({WEEKDAY_PATTERN}))
SELECT request_no, series, city, parameter, period,
       CAST(row_number() OVER (PARTITION BY request_no, series, city
                               ORDER BY instr('MonTueWedThuFriSatSun', left(period, 3)), period) AS INT) AS position,
       mean_value
FROM requests JOIN periods ON lower(city) = lower(wanted_city) AND lower(parameter) = lower(wanted_parameter)"""

RETRACT_FAULTY_READINGS = f"""WITH {READINGS_WITH_LOCATION_CTE},
faults AS (
    SELECT measurement_id FROM fault_reviews WHERE is_fault
    EXCEPT SELECT measurement_id FROM fault_reviews WHERE NOT is_fault),
marked AS (
    SELECT city, parameter, date, measurement_id IS NOT NULL AS goes, if(value <= {CAP_EXPR}, value, NULL) AS counted,
           if(goes, NULL, counted) AS stays
    FROM placed LEFT JOIN faults ON id = measurement_id),
restated AS (
    SELECT city, parameter, date, {count_if("goes")} AS retracted, {mean("counted")} AS avg_before,
           {mean("stays")} AS avg_after
    FROM marked GROUP BY 1, 2, 3 HAVING bool_or(goes))
SELECT restated.*,
       coalesce(avg_before > who_limit AND (avg_after IS NULL OR avg_after <= who_limit), false) AS breach_withdrawn
FROM restated LEFT JOIN pollutant_thresholds USING (parameter)"""

ROLL_WAREHOUSE_FORWARD = f"""WITH {PULLED_CTE},
merged AS (
    SELECT location_id, location_name, city, parameter, date, {ROUNDED_VALUE_EXPR} AS reading FROM pulled
    WHERE length(location_name) <= 255 AND coalesce(length(unit), 0) <= 20
      AND (value IS NULL OR {ROUNDED_VALUE_EXPR} IS NOT NULL)),
stations AS (
    SELECT DISTINCT location_id, city FROM merged
    UNION ALL SELECT location_id, city FROM locations ANTI JOIN merged USING (location_id)),
readings AS (
    SELECT location_id, parameter, date, reading FROM merged
    UNION ALL SELECT location_id, parameter, date, value
    FROM measurements ANTI JOIN merged USING (location_id, parameter, date)),
means AS (
    SELECT city, parameter, date, {mean("reading")} AS avg_value, count(DISTINCT location_id) AS stations_reporting
    FROM readings JOIN stations USING (location_id) WHERE reading <= {CAP_EXPR} AND date >= DATE '2026-02-10'
    GROUP BY 1, 2, 3),
previous AS (SELECT city, parameter, date, avg_value AS previous_avg FROM ({CITY_DAILY_AVG}))
SELECT means.*, {TIER_EXPR} AS aqi_category, CAST(coalesce(avg_value > who_limit, false) AS INT) AS breaches_who_limit,
       previous_avg
FROM means JOIN pollutant_thresholds USING (parameter) LEFT JOIN previous USING (city, parameter, date)"""
