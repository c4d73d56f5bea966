"""DuckDB SQL equivalents of the queries in ``queries.exploration``."""

from wreckon.operators.profiling import CORRELATED_COLUMNS
from wreckon.queries.cleaning_sql import DERIVE_FEATURES
from wreckon.queries.common_sql import (
    CLEANED_CTE,
    CALENDAR_REPORTS_CTE,
    REPORTS_CTE,
    WEEKDAYS_CTE,
    format_each,
    with_calendar_sql,
)
from wreckon.schema import ROAD_FLAGS


def _count_by_sql(*keys: str) -> str:
    keys_not_null = format_each("{0} IS NOT NULL", keys, " AND ")
    return f"SELECT {', '.join(keys)}, count(*) AS n FROM dated WHERE {keys_not_null} GROUP BY ALL"


def _top_values_sql(key: str, limit: int) -> str:
    return f"""
    SELECT *, (row_number() OVER (ORDER BY n DESC, {key}))::INT AS value_rank
    FROM ({_count_by_sql(key)}) QUALIFY value_rank <= {limit}"""


def _histogram_sql(column: str, bins: int) -> str:
    return f"""(
    WITH extremes AS (SELECT min({column}) AS a, max({column}) AS b FROM dated HAVING a IS NOT NULL),
    span AS (SELECT if(a = b, a - 0.5, a) AS lo, if(a = b, b + 0.5, b) AS hi FROM extremes),
    bins AS (
        SELECT i::INT AS bin_no, lo + i * ((hi - lo) / {bins}) AS bin_start,
            if(i = {bins - 1}, hi, lo + (i + 1) * ((hi - lo) / {bins})) AS bin_end
        FROM span, range({bins}) t(i))
    SELECT '{column}' AS column_name, bin_no, bin_start, bin_end,
        count(*) FILTER ({column} >= bin_start AND ({column} < bin_end OR bin_no = {bins - 1})) AS n
    FROM bins, dated GROUP BY ALL)"""


def _panels_sql(top_n: int) -> str:
    return rf"""
    SELECT 'severity' AS panel, regexp_replace(severity::TEXT, '\.0$', '') AS label, '' AS sublabel, n
    FROM ({_count_by_sql("severity")})
    UNION ALL SELECT 'hour', hour::TEXT, '', n FROM ({_count_by_sql("hour")})
    UNION ALL SELECT 'month', month::TEXT, '', n FROM ({_count_by_sql("month")})
    UNION ALL SELECT 'day_night', sunrise_sunset, '', n FROM ({_count_by_sql("sunrise_sunset")})
    UNION ALL SELECT 'weekday', day_of_week, '', n FROM week LEFT JOIN ({_count_by_sql("day_of_week")}) USING (day_of_week)
    UNION ALL SELECT 'state', state, '', n FROM ({_top_values_sql("state", top_n)})
    UNION ALL SELECT 'city', city, '', n FROM ({_top_values_sql("city", top_n)})
    UNION ALL SELECT 'weather', weather_condition, '', n FROM ({_top_values_sql("weather_condition", top_n)})
    UNION ALL SELECT 'temperature', bin_no::TEXT, '', n FROM {_histogram_sql("temperature_f", 60)}
    UNION ALL SELECT 'weekday_hour', day_of_week, hour::TEXT, n
    FROM (SELECT day_of_week, hour FROM week, ({_count_by_sql("hour")}))
    LEFT JOIN (SELECT day_of_week, hour, count(severity) AS n FROM dated GROUP BY ALL) USING (day_of_week, hour)"""


EXPLORATION_JOB = f"WITH {CLEANED_CTE}, dated AS ({with_calendar_sql('cleaned', 'start_time')}), {WEEKDAYS_CTE} {_panels_sql(15)}"

SUMMARY_REPORT = f"WITH {CALENDAR_REPORTS_CTE}, {WEEKDAYS_CTE} {_panels_sql(10)}"

SEVERITY_SHARES = f"""
WITH {CALENDAR_REPORTS_CTE}
SELECT severity, n, round_even(10000 * n / sum(n) OVER (), 0) / 100 AS share_pct FROM ({_count_by_sql("severity")})"""

DAY_NIGHT_SHARES = f"WITH {CALENDAR_REPORTS_CTE} SELECT *, n / sum(n) OVER () AS share FROM ({_count_by_sql('sunrise_sunset')})"

HOURLY_COUNTS = f"WITH {CALENDAR_REPORTS_CTE} {_count_by_sql('hour')}"

WEEKDAY_COUNTS = f"WITH {CALENDAR_REPORTS_CTE}, {WEEKDAYS_CTE} SELECT * FROM week LEFT JOIN ({_count_by_sql('day_of_week')}) USING (day_of_week)"

MONTHLY_COUNTS = f"WITH {CALENDAR_REPORTS_CTE} {_count_by_sql('month')}"

YEARLY_COUNTS = f"WITH {CALENDAR_REPORTS_CTE} {_count_by_sql('year')}"

SEVERITY_BY_HOUR = f"WITH {CALENDAR_REPORTS_CTE} {_count_by_sql('hour', 'severity')}"

WEEKDAY_HOUR_PIVOT = f"""
WITH {CALENDAR_REPORTS_CTE}, {WEEKDAYS_CTE}
SELECT day_of_week, day_no,
    {format_each("(sum((severity IS NOT NULL)::INT) FILTER (hour = {0}))::BIGINT AS h{0:02d}", range(24))}
FROM week LEFT JOIN dated USING (day_of_week) GROUP BY day_of_week, day_no"""

TOP_STATES = f"WITH {CALENDAR_REPORTS_CTE} {_top_values_sql('state', 15)}"

TOP_CITIES = f"WITH {CALENDAR_REPORTS_CTE} {_top_values_sql('city', 15)}"

TOP_WEATHER = f"WITH {CALENDAR_REPORTS_CTE} {_top_values_sql('weather_condition', 15)}"

TOP_PLACES_BY_STATE = f"""
WITH {CALENDAR_REPORTS_CTE}
SELECT state, place, (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, place))::INT AS place_rank,
    count(*) AS n, count(*) FILTER (severity >= 3) AS n_severe
FROM dated WHERE state IS NOT NULL GROUP BY state, place QUALIFY place_rank <= 15"""

CITY_PEAK_HOURS = f"""
WITH {CALENDAR_REPORTS_CTE},
peaks AS (
    SELECT state, city, hour AS peak_hour, n AS peak_n FROM ({_count_by_sql("state", "city", "hour")})
    QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY n DESC, hour) = 1)
SELECT state, city, count(*) AS n, peak_hour, peak_n, avg(is_weekend) AS weekend_share
FROM dated JOIN peaks USING (state, city) WHERE started IS NOT NULL GROUP BY ALL"""

STATE_MONTHLY_TREND = f"""
WITH {CALENDAR_REPORTS_CTE}, counts AS ({_count_by_sql("state", "year", "month")}),
months AS (
    SELECT unnest(generate_series(min(make_date(year, month, 1)), max(make_date(year, month, 1)), INTERVAL 1 MONTH)) m
    FROM counts),
grid AS (SELECT state, year(m)::INT AS year, month(m)::INT AS month FROM months, (SELECT DISTINCT state FROM counts)),
series AS (SELECT state, year, month, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (state, year, month))
SELECT a.*, b.n AS n_year_before, a.n / nullif(b.n, 0) - 1 AS growth
FROM series a LEFT JOIN series b ON a.state = b.state AND a.month = b.month AND a.year = b.year + 1"""

WEATHER_HISTOGRAMS = f"""
WITH {CALENDAR_REPORTS_CTE}
SELECT * FROM {_histogram_sql("temperature_f", 60)} UNION ALL SELECT * FROM {_histogram_sql("visibility_mi", 40)}"""

WEATHER_CORRELATION = f"""
WITH {REPORTS_CTE},
cells AS ({format_each("SELECT row_id, '{0}' AS name, {0}::DOUBLE AS v FROM reports", CORRELATED_COLUMNS, " UNION ALL ")}),
listed AS (SELECT unnest({list(CORRELATED_COLUMNS)}) AS name),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
        CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
    FROM cells a JOIN cells b USING (row_id) WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY ALL)
SELECT column_a, column_b, coalesce(n, 0) AS n, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM listed a, listed b)
LEFT JOIN pairs USING (column_a, column_b)"""

SEVERE_RATE_BY_HOUR = f"""
WITH {CALENDAR_REPORTS_CTE},
hours AS (
    SELECT is_weekend, hour, count(*) AS n, count(*) FILTER (severity >= 3) AS n_severe,
        n_severe / n AS severe_rate, avg(severity) AS avg_severity
    FROM dated WHERE severity IS NOT NULL AND hour IS NOT NULL GROUP BY is_weekend, hour)
SELECT *, (row_number() OVER (PARTITION BY is_weekend ORDER BY n DESC, hour))::INT AS volume_rank,
    (row_number() OVER (PARTITION BY is_weekend ORDER BY severe_rate DESC, hour))::INT AS severity_rank
FROM hours"""

WEATHER_SEVERITY_LIFT = """
WITH conditions AS (
    SELECT weather_condition, sunrise_sunset, count(*) AS n, count(*) FILTER (severity >= 3) AS n_severe
    FROM accidents WHERE severity IS NOT NULL AND weather_condition IS NOT NULL AND sunrise_sunset IS NOT NULL
    GROUP BY ALL)
SELECT *, n_severe / n AS severe_rate, n_severe / n / nullif(sum(n_severe) OVER w / sum(n) OVER w, 0) AS lift
FROM conditions WINDOW w AS (PARTITION BY sunrise_sunset)"""

_FLAG_RATES_TEMPLATE = """
SELECT '{0}' AS road_feature, count(*) FILTER ({0}) AS n_with, count(*) FILTER (NOT {0}) AS n_without,
    avg((severity >= 3)::INT) FILTER ({0}) AS severe_rate_with,
    avg((severity >= 3)::INT) FILTER (NOT {0}) AS severe_rate_without
FROM accidents WHERE severity IS NOT NULL"""

ROAD_FEATURE_SEVERITY = f"""
SELECT *, severe_rate_with / nullif(severe_rate_without, 0) AS risk_ratio
FROM ({format_each(_FLAG_RATES_TEMPLATE, ROAD_FLAGS, " UNION ALL ")})"""

DURATION_SUMMARY = f"""
SELECT severity, time_of_day, count(*) AS n, avg(duration_min) AS mean_minutes,
    {format_each("quantile_cont(duration_min, 0.{0}) AS q{0}_minutes", (25, 50, 75))}, max(duration_min) AS max_minutes
FROM ({DERIVE_FEATURES}) JOIN accidents USING (row_id)
WHERE severity IS NOT NULL AND duration_min IS NOT NULL GROUP BY ALL"""
