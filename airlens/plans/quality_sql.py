"""DuckDB SQL equivalents of the queries in ``quality``."""

from airlens.plans.common_sql import (
    CAP_EXPR,
    WITHIN_CAP_CTE,
    READINGS_WITH_LOCATION_CTE,
    mean,
    percent,
    count_if,
)

COVERAGE_REPORT = f"""WITH {READINGS_WITH_LOCATION_CTE}
SELECT city, parameter, count(*) AS days_with_data, min(date) AS earliest_date, max(date) AS latest_date
FROM (SELECT DISTINCT city, parameter, date FROM placed) GROUP BY 1, 2 ORDER BY 1, 2"""

COVERAGE_GAPS = f"""WITH {READINGS_WITH_LOCATION_CTE},
covered AS (SELECT DISTINCT city, parameter, date FROM placed),
calendar AS (SELECT min(date) + CAST(unnest(range(max(date) - min(date) + 1)) AS INT) AS date FROM measurements),
missing AS (SELECT * FROM (SELECT DISTINCT city, parameter FROM covered), calendar EXCEPT SELECT * FROM covered)
SELECT city, parameter, min(date) AS missing_from, max(date) AS missing_to, CAST(count(*) AS INT) AS days
FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY city, parameter ORDER BY date) AS INT) AS run FROM missing)
GROUP BY city, parameter, run"""

OUTLIER_DRILLDOWN = f"""WITH {READINGS_WITH_LOCATION_CTE}
SELECT location_name, date, value FROM placed
WHERE lower(city) = 'mumbai' AND lower(parameter) = 'pm25' AND date IN ('2026-05-01', '2026-05-02', '2026-05-08')
ORDER BY 2, 3 DESC NULLS LAST, 1"""

APPLY_SANITY_CAPS = f"WITH {WITHIN_CAP_CTE} SELECT * FROM kept"

SANITY_CAP_AUDIT = f"""WITH {READINGS_WITH_LOCATION_CTE}
SELECT city, parameter,
       CASE WHEN {CAP_EXPR} IS NULL THEN 'no_cap' WHEN value IS NULL THEN 'null_value' WHEN value > {CAP_EXPR} THEN 'over_cap'
            WHEN value < 0 THEN 'kept_negative' ELSE 'kept' END AS outcome,
       count(*) AS readings, count(DISTINCT location_id) AS stations, max(value) AS max_value
FROM placed GROUP BY 1, 2, 3"""

CAP_IMPACT = f"""WITH {READINGS_WITH_LOCATION_CTE},
days AS (
    SELECT city, parameter, date, {count_if("value > cap")} AS rejected, {mean("value")} AS raw_avg,
           {mean("if(value <= cap, value, NULL)")} AS capped_avg
    FROM (SELECT *, {CAP_EXPR} AS cap FROM placed) GROUP BY 1, 2, 3)
SELECT days.*, coalesce(raw_avg > who_limit AND capped_avg <= who_limit, false) AS false_breach
FROM days LEFT JOIN pollutant_thresholds USING (parameter) WHERE rejected > 0"""

UNIT_MISMATCH_REPORT = f"""WITH {WITHIN_CAP_CTE},
judged AS (
    SELECT city, parameter,
           CASE WHEN coalesce(k.unit, '') = '' THEN 1 WHEN k.unit = t.unit THEN 2
                WHEN translate(k.unit, 'µμ³', 'uu3') = translate(t.unit, 'µμ³', 'uu3') THEN 3 ELSE 4 END AS verdict
    FROM kept k JOIN pollutant_thresholds t USING (parameter) WHERE t.unit IS NOT NULL)
SELECT city, parameter, {count_if("verdict = 1")} AS missing_unit, {count_if("verdict = 2")} AS same_unit,
       {count_if("verdict = 3")} AS respelt_unit, {count_if("verdict = 4")} AS other_unit
FROM judged GROUP BY 1, 2"""

REPEATED_LOADS = """
SELECT location_id, date, count(*) AS readings, min(stored) AS copies,
       (min(stored) - 1) * count(DISTINCT (parameter, value, unit)) AS surplus
FROM (SELECT *, count(*) OVER (PARTITION BY location_id, date, parameter, value, unit) AS stored FROM measurements)
GROUP BY 1, 2 HAVING min(stored) > 1"""

CROSS_STATION_OUTLIERS = f"""WITH {READINGS_WITH_LOCATION_CTE},
peaks AS (
    SELECT location_id, parameter, date, city, max(value) AS station_value
    FROM placed WHERE value IS NOT NULL GROUP BY ALL)
SELECT *, median(CAST(station_value AS DECIMAL(11, 4))) OVER same_day AS city_median,
       count(*) OVER same_day AS stations, station_value / city_median AS times_median
FROM peaks WINDOW same_day AS (PARTITION BY city, parameter, date)
QUALIFY stations >= 3 AND city_median > 0 AND station_value > 10 * city_median"""

STUCK_SENSOR_RUNS = """
SELECT location_id, parameter, value, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS INT) AS days
FROM (SELECT *, date - CAST(dense_rank() OVER (PARTITION BY location_id, parameter, value ORDER BY date) AS INT) AS run
      FROM measurements WHERE value IS NOT NULL)
GROUP BY location_id, parameter, value, run HAVING count(DISTINCT date) >= 5"""

STATION_COMPLETENESS = f"""
SELECT location_id, parameter, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days_reported,
       {count_if("step > 1")} AS outages, CAST(greatest(max(step) - 1, 0) AS INT) AS longest_outage,
       {percent("count(DISTINCT date)", "max(date) - min(date) + 1")} AS pct_complete
FROM (SELECT *, lead(date) OVER (PARTITION BY location_id, parameter ORDER BY date) - date AS step
      FROM measurements WHERE value IS NOT NULL)
GROUP BY 1, 2"""

STATION_CITY_AGREEMENT = f"""WITH {WITHIN_CAP_CTE},
levels AS (SELECT location_id, parameter, city, date, max(value) AS own FROM kept GROUP BY ALL),
compared AS (
    SELECT *, avg(own) OVER (
        PARTITION BY city, parameter, date ORDER BY location_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS peers
    FROM levels)
SELECT location_id, parameter, city, count(*) AS days, avg(own) AS own_mean, avg(peers) AS peer_mean,
       if(min(own) < max(own) AND max(peers) - min(peers) > 1e-9, corr(own, peers), NULL) AS correlation
FROM compared WHERE peers IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 10"""

PARTICLE_RATIO_CHECK = f"""WITH {WITHIN_CAP_CTE},
levels AS (SELECT location_id, city, parameter, date, {mean("value")} AS level FROM kept GROUP BY 1, 2, 3, 4),
days AS (
    SELECT location_id, city, date, fine.level > coarse.level AS inverted
    FROM levels fine JOIN levels coarse USING (location_id, city, date)
    WHERE fine.parameter = 'pm25' AND coarse.parameter = 'pm10')
SELECT location_id, city, count(*) AS days, {count_if("inverted")} AS days_inverted,
       {percent(count_if("inverted"))} AS pct_inverted, max(date) FILTER (WHERE inverted) AS last_inverted
FROM days GROUP BY 1, 2"""
