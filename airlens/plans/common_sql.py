"""Shared SQL fragments for the DuckDB reference queries.

Constants are hard-coded rather than imported so that the queries verify the library independently.
"""


def divide_half_up(
    numerator: str, denominator: str, precision: int = 10, places: int = 2
) -> str:
    """Build SQL that divides two numbers with up to three decimal places and rounds half up.

    Integer arithmetic keeps the result exact, since DuckDB divides decimals as doubles.
    """
    dividend = f"(CAST(({numerator}) * 1000 AS HUGEINT) * {10**places})"
    divisor = f"nullif(CAST(({denominator}) * 1000 AS HUGEINT), 0)"
    scaled_quotient = f"sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"CAST(CAST({scaled_quotient} AS DECIMAL(16, 0)) * {10**-places} AS DECIMAL({precision}, {places}))"


def mean(column: str, precision: int = 10) -> str:
    return divide_half_up(f"sum({column})", f"count({column})", precision)


def percent(numerator: str, denominator: str = "count(*)") -> str:
    return divide_half_up(f"100 * ({numerator})", denominator, precision=4, places=1)


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def try_parse_date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({expr} AS DATE) END"


CORE_PARAMETERS_SQL = "('pm25', 'pm10', 'no2', 'so2', 'co', 'o3')"
MONTH_EXPR = "strftime(date, '%Y-%m')"
CAP_EXPR = """CASE WHEN parameter IN ('pm25', 'pm10', 'no2') THEN 1000 WHEN parameter = 'so2' THEN 2000
              WHEN parameter = 'co' THEN 30000 WHEN parameter = 'o3' THEN 500 END"""
TIERS_SQL = "['Good', 'Satisfactory', 'Moderate', 'Poor', 'Very Poor', 'Severe']"
TIER_EXPR = f"{TIERS_SQL}[coalesce(list_position([avg_value <= cpcb_limit * m FOR m IN [0.5, 1, 1.5, 2, 3]], true), 6)]"

# Common table expressions. Each includes the CTEs it depends on.
READINGS_WITH_LOCATION_CTE = (
    "placed AS (SELECT * FROM measurements JOIN locations USING (location_id))"
)
WITHIN_CAP_CTE = f"{READINGS_WITH_LOCATION_CTE}, kept AS (SELECT * FROM placed WHERE value <= {CAP_EXPR})"
DAILY_CTE = f"""{WITHIN_CAP_CTE},
daily AS (
    SELECT city, parameter, date, {mean("value")} AS avg_value, count(DISTINCT location_id) AS stations_reporting
    FROM kept GROUP BY city, parameter, date)"""
SCORED_CTE = f"""{DAILY_CTE},
scored AS (
    SELECT daily.*, who_limit, cpcb_limit, {divide_half_up("avg_value", "who_limit", 14)} AS times_who_limit,
           {TIER_EXPR} AS aqi_category, CAST(coalesce(avg_value > who_limit, false) AS INT) AS breaches_who_limit
    FROM daily JOIN pollutant_thresholds USING (parameter))"""

ROUNDED_VALUE_EXPR = "TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(10, 3))"
VALID_CTE = f"""valid AS (
    SELECT line_no, location_id, location_name, city, parameter, {try_parse_date("date")} AS date,
           {ROUNDED_VALUE_EXPR} AS value, nullif(unit, '') AS unit
    FROM staged_readings
    WHERE location_id IS NOT NULL AND length(location_name) BETWEEN 1 AND 255 AND length(city) BETWEEN 1 AND 100
      AND length(parameter) BETWEEN 1 AND 20 AND coalesce(length(unit), 0) <= 20
      AND {try_parse_date("date")} IS NOT NULL AND (value IS NULL OR {ROUNDED_VALUE_EXPR} IS NOT NULL))"""
LOADED_CTE = f"""{VALID_CTE},
staged_stations AS (SELECT DISTINCT ON (location_id) location_id, location_name, city FROM valid ORDER BY line_no),
loaded AS (SELECT s.*, parameter, date, value, unit FROM valid JOIN staged_stations s USING (location_id))"""

CITY_EXPR = r"""CASE WHEN locality <> '' THEN locality
    WHEN regexp_matches(name, ',[^,-]+-') THEN regexp_replace(
        regexp_extract(name, ',([^,-]+)-', 1), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
    ELSE coalesce(name, 'Unknown') END"""
CATALOG_ENTRIES_CTE = (
    "entries AS (SELECT DISTINCT ON (id) * FROM station_catalog ORDER BY entry_no)"
)
TARGET_STATIONS_CTE = f"""{CATALOG_ENTRIES_CTE},
targets AS (
    SELECT id AS location_id, name AS location_name, replace({CITY_EXPR}, 'New Delhi', 'Delhi') AS city
    FROM entries WHERE {CITY_EXPR} IN ('Delhi', 'New Delhi', 'Mumbai', 'Hyderabad', 'Bengaluru', 'Pune'))"""
CURRENT_SENSORS_CTE = """register AS (
    SELECT DISTINCT ON (sensor_id) sensor_id, location_id, l.parameter.name AS parameter, l.parameter.units AS unit
    FROM sensor_listings l WHERE status = 200 AND sensor_id IS NOT NULL ORDER BY fetched_at DESC, response_id DESC)"""
DAYS_CTE = f"""elements AS (
    SELECT response_id, sensor_id, fetched_at, unnest(body.results) AS element,
           CAST(generate_subscripts(body.results, 1) AS INT) AS position
    FROM (SELECT DISTINCT ON (response_id) * FROM day_responses WHERE status = 200)),
days AS (
    SELECT response_id, position, sensor_id, {try_parse_date("left(element.period.datetime_from.local, 10)")} AS date,
           element.value AS value, fetched_at
    FROM elements)"""
LATEST_DAYS_CTE = f"""{DAYS_CTE},
latest_days AS (
    SELECT DISTINCT ON (sensor_id, date) * FROM days WHERE date IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC, position DESC)"""
IN_LOOKBACK_EXPR = "date BETWEEN DATE '2026-02-10' AND DATE '2026-08-09'"
PULLED_CTE = f"""{TARGET_STATIONS_CTE}, {CURRENT_SENSORS_CTE}, {LATEST_DAYS_CTE},
pulled AS (
    SELECT location_id, nullif(location_name, '') AS location_name, city, parameter, date, value,
           nullif(unit, '') AS unit
    FROM targets JOIN register USING (location_id) JOIN latest_days USING (sensor_id)
    WHERE parameter IN {CORE_PARAMETERS_SQL} AND {IN_LOOKBACK_EXPR})"""
STAGED_CSV_SQL = """SELECT location_id, nullif(location_name, '') AS location_name, nullif(city, '') AS city,
       nullif(parameter, '') AS parameter, nullif(date, '') AS date, value, nullif(unit, '') AS unit
FROM staged_readings"""
