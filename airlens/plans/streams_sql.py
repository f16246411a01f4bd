"""DuckDB SQL equivalents of the final output of the queries in ``streams``."""

from airlens.plans.common_sql import (
    CORE_PARAMETERS_SQL,
    DAYS_CTE,
    WITHIN_CAP_CTE,
    LATEST_DAYS_CTE,
    LOADED_CTE,
    CURRENT_SENSORS_CTE,
    SCORED_CTE,
    TARGET_STATIONS_CTE,
    count_if,
)
from airlens.plans.loading_sql import READING_TOTALS

STREAM_INGEST_READINGS = f"""WITH {TARGET_STATIONS_CTE}, {CURRENT_SENSORS_CTE}, {DAYS_CTE}
SELECT response_id, position, sensor_id, location_id, location_name, city, parameter, date, value, unit
FROM targets JOIN register USING (location_id) JOIN days USING (sensor_id)
WHERE parameter IN {CORE_PARAMETERS_SQL} AND date IS NOT NULL"""

STREAM_LATEST_READINGS = f"WITH {LATEST_DAYS_CTE} SELECT sensor_id, date, value, response_id FROM latest_days"

STREAM_REQUEST_HEALTH = f"""
SELECT to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start, {count_if("status = 200")} AS succeeded,
       {count_if("status = 429")} AS rate_limited, {count_if("coalesce(status, 0) NOT IN (200, 429)")} AS failed,
       CAST(coalesce(sum(len(body.results)) FILTER (WHERE status = 200), 0) AS BIGINT) AS days_delivered
FROM (SELECT DISTINCT ON (response_id) * FROM day_responses) GROUP BY 1"""

STREAM_LOAD_WAREHOUSE = f"""WITH {LOADED_CTE}
SELECT location_id, parameter, location_name, city, {READING_TOTALS}, max(date) AS latest_date
FROM loaded GROUP BY 1, 2, 3, 4"""

STREAM_CITY_DAILY_AQI = f"WITH {SCORED_CTE} SELECT * EXCLUDE (who_limit, cpcb_limit, times_who_limit) FROM scored"

STREAM_BREACH_ALERTS = f"""WITH {WITHIN_CAP_CTE},
high AS (
    SELECT location_id, parameter, date, city FROM kept JOIN pollutant_thresholds USING (parameter)
    WHERE value > cpcb_limit)
SELECT * FROM high
INTERSECT SELECT * REPLACE (date + 1 AS date) FROM high
INTERSECT SELECT * REPLACE (date + 2 AS date) FROM high"""

STREAM_SILENT_STATIONS = """WITH stations AS (
    SELECT location_id, max(date) FILTER (WHERE value IS NOT NULL) AS last_date
    FROM locations LEFT JOIN measurements USING (location_id) GROUP BY 1)
SELECT *, CAST(max(last_date) OVER () - last_date AS INT) AS days_silent,
       CASE WHEN last_date IS NULL THEN 'never' WHEN days_silent > 7 THEN 'silent' ELSE 'active' END AS state
FROM stations"""
