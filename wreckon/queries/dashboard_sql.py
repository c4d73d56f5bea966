"""DuckDB SQL reference queries for ``queries.dashboard``."""

from wreckon.queries.common_sql import (
    CALENDAR_REPORTS_CTE,
    WEEKDAYS_CTE,
    headline_figures,
    join_selections_sql,
)

_SELECTED_CTE = f"{CALENDAR_REPORTS_CTE}, kept AS ({join_selections_sql('dated')})"


def _panel_sql(
    panel_name: str, label_expr: str, sublabel_expr: str = "''", table: str = "kept"
) -> str:
    return f"""
    SELECT filter_id, '{panel_name}' AS panel, {label_expr}::TEXT AS label, {sublabel_expr}::TEXT AS sublabel, count(*) AS n
    FROM {table} WHERE {label_expr} IS NOT NULL GROUP BY ALL"""


def _top_n_panel_sql(panel_name: str, label_expr: str, limit: int = 15) -> str:
    return f"""
    SELECT * FROM ({_panel_sql(panel_name, label_expr)})
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY n DESC, label) <= {limit}"""


DASHBOARD_JOB = f"""
WITH {_SELECTED_CTE}, {WEEKDAYS_CTE},
in_top_weather AS (
    SELECT kept.* FROM kept JOIN ({_top_n_panel_sql("weather", "weather_condition", 10)}) t
    ON kept.filter_id = t.filter_id AND weather_condition = t.label),
day_cells AS (
    SELECT filter_id, 'weekday' AS panel, day_of_week AS label, '' AS sublabel FROM dashboard_filters, week
    UNION ALL SELECT filter_id, 'weekday_hour', day_of_week, label FROM ({_panel_sql("hour", "hour")}), week)
SELECT * FROM day_cells
LEFT JOIN ({_panel_sql("weekday", "day_of_week")} UNION ALL {_panel_sql("weekday_hour", "day_of_week", "hour")})
USING (filter_id, panel, label, sublabel)
UNION ALL {_panel_sql("severity", "severity")}
UNION ALL {_panel_sql("hour", "hour")}
UNION ALL {_panel_sql("month", "month")}
UNION ALL {_panel_sql("year", "year")}
UNION ALL {_panel_sql("day_night", "sunrise_sunset")}
UNION ALL {_panel_sql("hour_severity", "hour", "severity")}
UNION ALL {_panel_sql("weather_severity", "weather_condition", "severity", "in_top_weather")}
UNION ALL {_top_n_panel_sql("state", "state")}
UNION ALL {_top_n_panel_sql("city", "city")}
UNION ALL {_top_n_panel_sql("weather", "weather_condition")}"""

FILTER_DOMAINS = f"""
WITH {CALENDAR_REPORTS_CTE}
SELECT * FROM (
    SELECT 'severity_min' AS dimension, min(severity)::TEXT AS choice FROM dated
    UNION SELECT 'severity_max', max(severity)::TEXT FROM dated
    UNION SELECT 'year', year::TEXT FROM dated
    UNION SELECT 'state', state FROM dated)
WHERE choice IS NOT NULL"""

FILTER_SELECTION = (
    f"WITH {_SELECTED_CTE} SELECT filter_id, row_id, severity, year, state FROM kept"
)

SELECTION_KPIS = f"WITH {CALENDAR_REPORTS_CTE} {headline_figures('dated')}"

# Values and bin widths are scaled by 1e9 to fixed-point integers, so the arithmetic is exact.
SELECTION_HISTOGRAMS = f"""
WITH {_SELECTED_CTE},
readings AS (
    SELECT filter_id, column_name, if(column_name = 'temperature_f', 60, 40) AS target,
        round(reading * 1e9)::HUGEINT AS v
    FROM (SELECT filter_id, temperature_f, visibility_mi, humidity_pct FROM kept)
    UNPIVOT (reading FOR column_name IN (temperature_f, visibility_mi, humidity_pct))),
spans AS (SELECT filter_id, column_name, target, max(v) - min(v) AS span FROM readings GROUP BY ALL),
choices AS (SELECT m * (10 ** p)::HUGEINT AS w FROM (VALUES (1), (2), (5)) a(m), range(19) b(p)),
widths AS (
    SELECT filter_id, column_name, min(if(span = 0, 1000000000, w)) AS w
    FROM spans JOIN choices ON w * target >= span GROUP BY ALL),
binned AS (
    SELECT filter_id, column_name, ((v - (v % w + w) % w) // w)::BIGINT AS bin_no, w
    FROM readings JOIN widths USING (filter_id, column_name))
SELECT filter_id, column_name, bin_no, bin_no * w / 1e9 AS bin_start, w / 1e9 AS bin_width, count(*) AS n
FROM binned GROUP BY ALL"""

SEVERITY_BY_WEATHER = f"""
WITH {CALENDAR_REPORTS_CTE},
kept AS (SELECT * FROM dated WHERE severity IS NOT NULL AND year IS NOT NULL AND weather_condition IS NOT NULL),
ranks AS (
    SELECT weather_condition, (row_number() OVER (ORDER BY count(*) DESC, weather_condition))::INT AS weather_rank
    FROM kept GROUP BY weather_condition)
SELECT weather_condition, severity, count(*) AS n, weather_rank
FROM kept JOIN ranks USING (weather_condition) WHERE weather_rank <= 10 GROUP BY ALL"""

TOP_WEATHER_REPORTS = f"""
WITH {CALENDAR_REPORTS_CTE}
SELECT row_id, weather_condition, severity FROM dated
SEMI JOIN ({SEVERITY_BY_WEATHER}) USING (weather_condition, severity) WHERE year IS NOT NULL"""

DASHBOARD_TOTALS = f"""
WITH {CALENDAR_REPORTS_CTE}
SELECT grouping(year, state, severity)::INT AS total_level, year, state, severity,
    count(*) AS total_accidents, avg(severity) AS avg_severity, count(DISTINCT city) AS n_cities
FROM dated WHERE severity IS NOT NULL AND year IS NOT NULL GROUP BY CUBE (year, state, severity)"""
