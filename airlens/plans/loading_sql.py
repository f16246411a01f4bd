"""DuckDB SQL equivalents of the queries in ``loading``."""

from airlens.plans.common_sql import (
    CAP_EXPR,
    LOADED_CTE,
    MONTH_EXPR,
    PULLED_CTE,
    ROUNDED_VALUE_EXPR,
    STAGED_CSV_SQL,
    VALID_CTE,
    divide_half_up,
    mean,
    percent,
    try_parse_date,
    count_if,
)

READING_TOTALS = "count(*) AS readings, CAST(sum(value) AS DECIMAL(28, 3)) AS value_sum"

STAGED_CSV_ROUND_TRIP = STAGED_CSV_SQL

STAGED_PROFILE = """
SELECT 'shape' AS section, 'rows' AS item, count(*) AS n FROM staged_readings
UNION ALL SELECT 'shape', 'columns', 7
UNION ALL SELECT 'city', city, count(*) FROM staged_readings WHERE city <> '' GROUP BY city
UNION ALL SELECT 'parameter', parameter, count(*) FROM staged_readings WHERE parameter <> '' GROUP BY parameter
ORDER BY section, n DESC, item"""

ROW_COUNTS = """
SELECT 'station_catalog' AS table_name, count(*) AS row_count, CAST(6 AS BIGINT) AS column_count FROM station_catalog
UNION ALL SELECT 'staged_readings', count(*), 7 FROM staged_readings
UNION ALL SELECT 'locations', count(*), 3 FROM locations
UNION ALL SELECT 'measurements', count(*), 6 FROM measurements"""

CHECK_COLUMN_RULES = " UNION ALL ".join(
    f"SELECT line_no, '{column}' AS column_name, '{reason}' AS reason FROM staged_readings WHERE {condition}"
    for column, reason, condition in [
        ("location_id", "missing", "location_id IS NULL"),
        ("location_name", "missing", "coalesce(location_name, '') = ''"),
        ("city", "missing", "coalesce(city, '') = ''"),
        ("parameter", "missing", "coalesce(parameter, '') = ''"),
        ("date", "missing", "coalesce(date, '') = ''"),
        ("location_name", "too_long", "length(location_name) > 255"),
        ("city", "too_long", "length(city) > 100"),
        ("parameter", "too_long", "length(parameter) > 20"),
        ("unit", "too_long", "length(unit) > 20"),
        ("date", "bad_date", f"date <> '' AND {try_parse_date('date')} IS NULL"),
        (
            "value",
            "out_of_range",
            f"value IS NOT NULL AND {ROUNDED_VALUE_EXPR} IS NULL",
        ),
    ]
)

CHECK_FOREIGN_KEY = """
SELECT * FROM (SELECT 'staged_readings' AS table_name, line_no AS row_id, location_id FROM staged_readings
               UNION ALL SELECT 'measurements', id, location_id FROM measurements)
ANTI JOIN locations USING (location_id) WHERE location_id IS NOT NULL"""

CHECK_PRIMARY_KEY = """WITH keys AS (
    SELECT location_id, count(*) AS incoming_rows,
           (SELECT count(*) FROM locations l WHERE l.location_id = s.location_id) AS stored_rows
    FROM (SELECT DISTINCT location_id, location_name, city FROM staged_readings) s GROUP BY location_id)
SELECT *, CASE WHEN location_id IS NULL THEN 'null_key' WHEN stored_rows = 1 THEN 'already_stored' ELSE 'duplicate' END
       AS problem
FROM keys WHERE location_id IS NULL OR incoming_rows + stored_rows > 1"""

DEDUP_LOCATIONS = """
SELECT DISTINCT ON (location_id) location_id, location_name, city
FROM staged_readings WHERE location_id IS NOT NULL ORDER BY line_no"""

ASSIGN_MEASUREMENT_IDS = f"""WITH {VALID_CTE}
SELECT line_no, (SELECT coalesce(max(id), 0) FROM measurements) + row_number() OVER (ORDER BY line_no) AS id,
       location_id, parameter, date, value, unit
FROM valid"""

RECONCILE_STAGED_STORED = f"""WITH {VALID_CTE},
offered AS (SELECT location_id, parameter, date, list(value ORDER BY value) AS a FROM valid GROUP BY ALL),
held AS (SELECT location_id, parameter, date, list(value ORDER BY value) AS b FROM measurements GROUP BY ALL)
SELECT location_id, parameter, {count_if("b IS NULL")} AS days_only_staged, {count_if("a IS NULL")} AS days_only_stored,
       {count_if("CAST(a AS VARCHAR) = CAST(b AS VARCHAR)")} AS days_equal,
       {count_if("CAST(a AS VARCHAR) <> CAST(b AS VARCHAR)")} AS days_different
FROM offered FULL JOIN held USING (location_id, parameter, date) GROUP BY 1, 2 HAVING count(a) > 0"""

LOAD_WAREHOUSE = f"WITH {LOADED_CTE} SELECT * FROM loaded"

GUARDED_APPEND_LOAD = f"""WITH {VALID_CTE},
offer AS (
    SELECT count(*) AS all_lines, {count_if("NOT known")} AS new_lines,
           count(DISTINCT location_id) FILTER (WHERE known) AS known_stations,
           count(DISTINCT location_id) FILTER (WHERE NOT known) AS new_stations,
           (SELECT count(*) FROM locations) AS stations, (SELECT count(*) FROM measurements) AS readings
    FROM (SELECT *, location_id IN (SELECT location_id FROM locations) AS known FROM valid))
SELECT 1 AS attempt, all_lines AS offered_lines, known_stations AS clashing_stations, known_stations = 0 AS accepted,
       stations + if(accepted, new_stations, 0) AS locations_after,
       readings + if(accepted, new_lines, 0) AS measurements_after
FROM offer
UNION ALL SELECT 2, new_lines, if(known_stations = 0, new_stations, 0) AS clashes, clashes = 0,
                 stations + new_stations, readings + new_lines FROM offer
UNION ALL SELECT 3, new_lines, new_stations, new_stations = 0, stations + new_stations, readings + new_lines
FROM offer"""

RESTART_INTERRUPTED_LOAD = f"""WITH {LOADED_CTE}
SELECT location_id, location_name, city, {READING_TOTALS} FROM loaded GROUP BY 1, 2, 3"""

LOAD_RELATIONAL_DATABASE = f"""WITH {LOADED_CTE}
SELECT city, parameter, count(DISTINCT location_id) AS stations, {READING_TOTALS} FROM loaded GROUP BY 1, 2"""

RESPONSES_TO_RANKING = f"""WITH {PULLED_CTE},
seeded (parameter, who_limit) AS (
    VALUES ('pm25', 15), ('pm10', 45), ('no2', 25), ('so2', 40), ('co', 4000), ('o3', 100)),
stored AS (
    SELECT city, parameter, date, {ROUNDED_VALUE_EXPR} AS reading FROM pulled
    WHERE length(location_name) <= 255 AND coalesce(length(unit), 0) <= 20),
daily AS (SELECT city, parameter, date, {mean("reading")} AS level FROM stored WHERE reading <= {CAP_EXPR} GROUP BY 1, 2, 3),
scored AS (SELECT *, {divide_half_up("level", "who_limit", 14)} AS multiple FROM daily JOIN seeded USING (parameter))
SELECT city, {mean("multiple", 14)} AS avg_times_who_limit,
       {percent(count_if("level > who_limit"))} AS pct_days_any_breach,
       count(DISTINCT parameter) AS pollutants_tracked
FROM scored GROUP BY 1 ORDER BY 2 DESC, 1"""

UPSERT_LOCATIONS = f"""WITH {LOADED_CTE}
SELECT s.*, CASE WHEN l.location_id IS NULL THEN 'inserted'
                 WHEN l.location_name <> s.location_name OR l.city <> s.city THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM staged_stations s LEFT JOIN locations l ON s.location_id = l.location_id
UNION ALL SELECT *, 'unchanged' FROM locations ANTI JOIN staged_stations USING (location_id)"""

UPSERT_MEASUREMENTS = f"""WITH {VALID_CTE}
SELECT location_id, parameter, date, value, unit, 'staged' AS origin FROM valid
UNION ALL SELECT * EXCLUDE (id), 'stored' FROM measurements ANTI JOIN valid USING (location_id, parameter, date)"""

INCREMENTAL_DAILY_REFRESH = f"""WITH {VALID_CTE},
readings AS (
    SELECT location_id, parameter, date, value, false AS is_new FROM measurements
    UNION ALL SELECT location_id, parameter, date, value, true FROM valid)
SELECT city, parameter, date, {mean("value")} AS avg_value, count(DISTINCT location_id) AS stations_reporting,
       bool_or(is_new) AS refreshed
FROM readings JOIN locations USING (location_id) WHERE value <= {CAP_EXPR} GROUP BY 1, 2, 3"""

EXPIRE_OLD_READINGS = f"""
SELECT if(date < DATE '2026-02-10', 'archive', 'live') AS store, parameter, {MONTH_EXPR} AS month, {READING_TOTALS}
FROM measurements GROUP BY 1, 2, 3"""
