"""DuckDB SQL equivalents of the queries in ``ingestion``."""

from airlens.plans.common_sql import (
    CITY_EXPR,
    CORE_PARAMETERS_SQL,
    DAYS_CTE,
    CATALOG_ENTRIES_CTE,
    IN_LOOKBACK_EXPR,
    LATEST_DAYS_CTE,
    PULLED_CTE,
    CURRENT_SENSORS_CTE,
    STAGED_CSV_SQL,
    TARGET_STATIONS_CTE,
    count_if,
)

_NAMES = (
    "coalesce([s.parameter.name FOR s IN sensors IF s.parameter.name IS NOT NULL], [])"
)
_MENTIONS_DELHI = "contains(lower(concat(name, locality)), 'delhi')"
_STATION_SHAPE = """[{"id": "BIGINT", "name": "VARCHAR", "locality": "VARCHAR", "datetimeLast": {"utc": "VARCHAR"},
                      "sensors": [{"parameter": {"name": "VARCHAR"}}]}]"""
_LISTED = f"""pages AS (
    SELECT DISTINCT ON (response_id) response_id, fetched_at,
           json_transform(json_extract(if(json_valid(body), body, NULL), '$.results'), '{_STATION_SHAPE}') AS results
    FROM station_responses WHERE status = 200),
listed AS (
    SELECT response_id, fetched_at, position, station.*
    FROM (SELECT *, unnest(results) AS station, CAST(generate_subscripts(results, 1) AS INT) AS position FROM pages)),
fresh AS (
    SELECT DISTINCT ON (id) * FROM listed WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC, position DESC)"""
_CITY_SUMMARY = f"""SELECT {CITY_EXPR} AS city, count(*) AS station_count,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list({_NAMES})))), ','), '') AS parameters"""

SCAN_STATION_RESPONSES = f"""WITH {_LISTED}
SELECT response_id, position, id, name, locality, datetimeLast.utc AS last_utc,
       CAST(coalesce(len(sensors), 0) AS INT) AS sensor_count
FROM listed"""

REFRESH_STATION_CATALOG = (
    f"WITH {_LISTED} {_CITY_SUMMARY} FROM fresh GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15"
)

CATALOG_CHANGES = f"""WITH {_LISTED}, {CATALOG_ENTRIES_CTE},
saved AS (SELECT id, name, locality, list_sort(list_distinct({_NAMES})) AS tracked FROM entries),
current AS (SELECT id, name, locality, list_sort(list_distinct({_NAMES})) AS tracked FROM fresh)
SELECT id, CASE WHEN s.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       s.name AS old_name, c.name AS new_name
FROM saved s FULL JOIN current c USING (id)
WHERE s.name IS DISTINCT FROM c.name OR s.locality IS DISTINCT FROM c.locality
   OR s.tracked IS DISTINCT FROM c.tracked"""

STATION_PROFILES = f"""
SELECT entry_no, id, {CITY_EXPR} AS city, coalesce(datetime_last.utc, 'N/A') AS last_updated,
       coalesce(array_to_string({_NAMES}, ','), '') AS parameters
FROM station_catalog"""

TARGET_STATIONS = f"WITH {TARGET_STATIONS_CTE} SELECT * FROM targets"

SEARCH_STATIONS = (
    f"SELECT entry_no, id, name, locality FROM station_catalog WHERE {_MENTIONS_DELHI}"
)

CITY_STATION_SUMMARY = (
    f"WITH {CATALOG_ENTRIES_CTE} {_CITY_SUMMARY} FROM entries GROUP BY 1"
)

TOP_CITIES_BY_STATIONS = f"{CITY_STATION_SUMMARY} ORDER BY 2 DESC, 1 LIMIT 15"

COMPLETED_STATIONS = (
    "SELECT DISTINCT location_id FROM staged_readings WHERE location_id IS NOT NULL"
)

PENDING_STATIONS = f"WITH {TARGET_STATIONS_CTE} SELECT * FROM targets ANTI JOIN staged_readings USING (location_id)"

SCAN_SENSOR_LISTINGS = f"WITH {CURRENT_SENSORS_CTE} SELECT *, coalesce(parameter IN {CORE_PARAMETERS_SQL}, false) AS is_core FROM register"

SCAN_DAY_RESPONSES = f"WITH {DAYS_CTE} SELECT * EXCLUDE (fetched_at) FROM days"

JOIN_STATION_SENSOR_DAYS = f"""WITH {CATALOG_ENTRIES_CTE}, {CURRENT_SENSORS_CTE}, {LATEST_DAYS_CTE}
SELECT sensor_id, location_id, name AS location_name, {CITY_EXPR} AS city, parameter, date, value, unit
FROM entries JOIN register ON location_id = id JOIN latest_days USING (sensor_id)"""

FAILED_REQUEST_REPORT = """WITH requests AS (
    SELECT 'station' AS kind, location_id AS subject_id, response_id, fetched_at, coalesce(status, 0) AS status
    FROM sensor_listings
    UNION ALL SELECT 'sensor', sensor_id, response_id, fetched_at, coalesce(status, 0) FROM day_responses)
SELECT kind, subject_id, count(DISTINCT response_id) FILTER (WHERE status <> 200) AS failed_replies,
       count(DISTINCT response_id) FILTER (WHERE status = 429) AS rate_limited,
       max(fetched_at) > max(fetched_at) FILTER (WHERE status <> 200) AS recovered
FROM requests GROUP BY 1, 2 HAVING failed_replies > 0"""

READING_REVISIONS = f"""WITH {DAYS_CTE},
history AS (
    SELECT *, row_number() OVER w AS version, lag(value, 1, value) OVER w AS earlier FROM days WHERE date IS NOT NULL
    WINDOW w AS (PARTITION BY sensor_id, date ORDER BY fetched_at, response_id, position))
SELECT sensor_id, date, count(*) AS versions, {count_if("value IS DISTINCT FROM earlier")} AS changes,
       first(value ORDER BY version) AS first_value, first(value ORDER BY version DESC) AS last_value
FROM history GROUP BY 1, 2 HAVING changes > 0"""

SENSOR_BACKFILL_PLAN = f"""WITH {CURRENT_SENSORS_CTE},
wanted AS (
    SELECT sensor_id, location_id, DATE '2026-02-10' + CAST(unnest(range(181)) AS INT) AS date
    FROM register WHERE parameter IN {CORE_PARAMETERS_SQL}),
missing AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY date) AS INT) AS run FROM wanted w
    WHERE NOT EXISTS (
        FROM day_responses r
        WHERE r.sensor_id = w.sensor_id AND status = 200 AND body.results IS NOT NULL
          AND date BETWEEN date_from AND date_to))
SELECT sensor_id, min(date) AS missing_from, max(date) AS missing_to, CAST(count(*) AS INT) AS days, location_id
FROM missing GROUP BY sensor_id, location_id, run"""

TRIAL_PULL = f"""WITH {CATALOG_ENTRIES_CTE}, {CURRENT_SENSORS_CTE}, {LATEST_DAYS_CTE},
chosen AS (
    SELECT id AS location_id, name AS location_name FROM entries WHERE {_MENTIONS_DELHI} ORDER BY entry_no LIMIT 3)
SELECT location_id, location_name, parameter, date, value, unit
FROM chosen JOIN register USING (location_id) JOIN latest_days USING (sensor_id) WHERE {IN_LOOKBACK_EXPR}"""

INGEST_DAILY_READINGS = f"WITH {PULLED_CTE} SELECT * FROM pulled"

RESUME_DAILY_INGEST = f"""WITH {PULLED_CTE}
{STAGED_CSV_SQL}
UNION ALL SELECT * REPLACE (CAST(date AS VARCHAR) AS date) FROM pulled ANTI JOIN staged_readings USING (location_id)"""
