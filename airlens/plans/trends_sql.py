"""DuckDB SQL equivalents of the queries in ``trends``."""

from airlens.plans.common_sql import (
    DAILY_CTE,
    MONTH_EXPR,
    SCORED_CTE,
    divide_half_up,
    mean,
    count_if,
)
from airlens.plans.reports_sql import MONTHLY_TREND

_MONTH_NUMBER = "year(date) * 12 + month(date)"

ROLLING_CITY_AVERAGE = f"""WITH {DAILY_CTE}
SELECT city, parameter, date, avg_value,
       {divide_half_up("sum(avg_value) OVER short", "count(*) OVER short")} AS avg_7d, count(*) OVER short AS days_7d,
       {divide_half_up("sum(avg_value) OVER long", "count(*) OVER long")} AS avg_30d, count(*) OVER long AS days_30d
FROM daily
WINDOW short AS (PARTITION BY city, parameter ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
       long AS (PARTITION BY city, parameter ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)"""

MONTH_OVER_MONTH = f"""WITH {DAILY_CTE},
months AS (
    SELECT city, parameter, {MONTH_EXPR} AS month, {_MONTH_NUMBER} AS n, {mean("avg_value")} AS level
    FROM daily GROUP BY 1, 2, 3, 4)
SELECT m.city, m.parameter, m.month, m.level AS monthly_avg, p.level AS previous_avg, m.level - p.level AS change,
       {divide_half_up("100 * (m.level - p.level)", "abs(p.level)", 14, 1)} AS pct_change
FROM months m LEFT JOIN months p ON m.city = p.city AND m.parameter = p.parameter AND m.n = p.n + 1"""

BEST_AND_WORST_MONTH = f"""
SELECT city, parameter, first(month ORDER BY monthly_avg, month) AS best_month, min(monthly_avg) AS best_avg,
       first(month ORDER BY monthly_avg DESC, month) AS worst_month, max(monthly_avg) AS worst_avg, count(*) AS months,
       {count_if("days_breached_who = 0")} AS safe_months,
       {count_if("days_breached_who = days_in_month")} AS always_breached_months
FROM ({MONTHLY_TREND}) GROUP BY 1, 2"""

MONTHLY_CITY_RANKS = f"""WITH {SCORED_CTE},
months AS (
    SELECT city, {MONTH_EXPR} AS month, {_MONTH_NUMBER} AS n, {mean("times_who_limit", 14)} AS multiple
    FROM scored WHERE who_limit <> 0 GROUP BY 1, 2, 3),
ranked AS (SELECT *, rank() OVER (PARTITION BY n ORDER BY multiple DESC) AS place FROM months)
SELECT m.city, m.month, m.multiple AS avg_times_who_limit, m.place AS severity_rank, p.place AS previous_rank
FROM ranked m LEFT JOIN ranked p ON m.city = p.city AND m.n = p.n + 1"""

BREACH_EPISODES = f"""WITH {SCORED_CTE},
breaches AS (
    SELECT *, lag(date) OVER (PARTITION BY city, parameter ORDER BY date) IS DISTINCT FROM date - 1 AS opens
    FROM scored WHERE breaches_who_limit = 1)
SELECT city, parameter, first_date, max(date) AS last_date, CAST(count(*) AS INT) AS days,
       max(avg_value) AS peak_value, first(date ORDER BY avg_value DESC, date) AS peak_date
FROM (SELECT *, max(if(opens, date, NULL)) OVER (PARTITION BY city, parameter ORDER BY date) AS first_date
      FROM breaches)
GROUP BY 1, 2, 3"""

WEEKEND_EFFECT = f"""WITH {DAILY_CTE},
sides AS (
    SELECT city, parameter, isodow(date) > 5 AS weekend, count(*) AS n, avg(avg_value) AS level,
           if(min(avg_value) = max(avg_value), 0, var_samp(avg_value)) / count(*) AS noise
    FROM daily GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT city, parameter, a.n AS weekday_days, b.n AS weekend_days, a.level AS weekday_mean, b.level AS weekend_mean,
       (a.level - b.level) / nullif(sqrt(a.noise + b.noise), 0) AS t_statistic
FROM sides a JOIN sides b USING (city, parameter) WHERE b.weekend AND NOT a.weekend"""

POLLUTANT_CORRELATION = f"""WITH {DAILY_CTE}
SELECT city, a.parameter AS parameter_a, b.parameter AS parameter_b, count(*) AS days,
       if(count(DISTINCT a.avg_value) > 1 AND count(DISTINCT b.avg_value) > 1, corr(a.avg_value, b.avg_value), NULL)
       AS correlation
FROM daily a JOIN daily b USING (city, date) WHERE a.parameter < b.parameter GROUP BY 1, 2, 3 HAVING count(*) >= 10"""

TRAFFIC_TRACER_REGRESSION = f"""WITH {DAILY_CTE},
wide AS (
    SELECT * FROM (SELECT city, date, parameter, CAST(avg_value AS DOUBLE) AS level FROM daily)
    PIVOT (max(level) FOR parameter IN ('pm25' AS y, 'no2' AS x, 'so2' AS z))),
fits AS (
    SELECT city, count(*) AS days, avg(x) AS mx, avg(y) AS my, avg(z) AS mz, var_pop(x) AS xx, var_pop(y) AS yy,
           var_pop(z) AS zz, covar_pop(x, z) AS xz, covar_pop(x, y) AS xy, covar_pop(z, y) AS zy,
           if(xz * xz < xx * zz * (1 - 1e-12), xx * zz - xz * xz, NULL) AS determinant,
           (xy * zz - zy * xz) / determinant AS no2_slope, (zy * xx - xy * xz) / determinant AS so2_slope
    FROM wide WHERE x + y + z IS NOT NULL GROUP BY city HAVING count(*) >= 30)
SELECT city, days, my - no2_slope * mx - so2_slope * mz AS intercept, no2_slope, so2_slope,
       (no2_slope * xy + so2_slope * zy) / nullif(yy, 0) AS r_squared
FROM fits"""
