"""Shared DuckDB SQL fragments for timestamp parsing, cleaning and filter selections."""

from __future__ import annotations

from collections.abc import Iterable

from wreckon.functions.times import DAY_NAMES
from wreckon.schema import REPORT_TYPES, TIME_COLUMNS, UNUSED_COLUMNS

RETAINED_COLUMNS = [name for name in REPORT_TYPES if name not in UNUSED_COLUMNS]
NUMERIC_COLUMNS = [
    name for name, data_type in REPORT_TYPES.items() if data_type in ("int", "double")
]
_DOUBLE_COLUMNS = [
    name for name, data_type in REPORT_TYPES.items() if data_type == "double"
]


def format_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def parse_timestamp_sql(column: str) -> str:
    """Build an expression that parses a timestamp string, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001'
        THEN try_cast(left({column}, 26) AS TIMESTAMP) END"""


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build an expression for a ratio rounded half to even to two decimals, using integer arithmetic."""
    quotient = f"((100 * {numerator}) // {denominator})"
    twice_remainder = f"(2 * ((100 * {numerator}) % {denominator}))"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > {denominator})::INT) / 100e0"


def fill_value_sql(column: str) -> str:
    """Build an expression for a ``reports`` column's fill value: the median if numeric, otherwise the mode."""
    if column in NUMERIC_COLUMNS:
        return f"(SELECT quantile_cont({column}::DOUBLE, 0.5) FROM reports)"
    mode_sql = f"(SELECT {column} FROM reports WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    return (
        f"coalesce({mode_sql}, 'Unknown')"
        if REPORT_TYPES[column] == "string"
        else mode_sql
    )


def with_calendar_sql(
    table: str, start_time_expr: str = parse_timestamp_sql("start_time")
) -> str:
    """Build a query that adds the parsed start time (``started``), calendar columns and ``place`` to ``table``."""
    return f"""
    SELECT *, hour(started)::INT AS hour, dayname(started) AS day_of_week,
        month(started)::INT AS month, year(started)::INT AS year,
        coalesce(isodow(started) >= 6, false)::INT AS is_weekend,
        concat(street, ', ', city, ', ', state) AS place
    FROM (SELECT *, {start_time_expr} AS started FROM {table})"""


def join_selections_sql(table: str) -> str:
    """Build a query that joins each row of ``table`` to every saved selection it matches."""
    return f"""
    SELECT f.filter_id, r.* FROM {table} r JOIN dashboard_filters f
    ON r.severity IS NOT NULL AND r.year IS NOT NULL
        AND (f.severity_lo IS NULL OR r.severity >= f.severity_lo)
        AND (f.severity_hi IS NULL OR r.severity <= f.severity_hi)
        AND (f.year_list IS NULL OR list_contains(f.year_list, r.year))
        AND (coalesce(len(f.state_list), 0) = 0 OR list_contains(f.state_list, r.state))"""


def headline_figures(table: str) -> str:
    """Build a query that computes each saved selection's KPIs over ``table``."""
    return f"""
    SELECT filter_id, count(severity) AS total_accidents,
        {rounded_ratio_sql("sum(severity)", "nullif(count(severity), 0)")} AS avg_severity,
        count(DISTINCT state) AS n_states, count(DISTINCT city) AS n_cities
    FROM dashboard_filters LEFT JOIN ({join_selections_sql(table)}) USING (filter_id) GROUP BY filter_id"""


_NAN_TO_NULL_EXPRS = format_each(
    "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", _DOUBLE_COLUMNS
)
_PARSE_TIMESTAMP_EXPRS = ", ".join(
    f"{parse_timestamp_sql(name)} AS {name}" for name in TIME_COLUMNS
)
_IMPUTE_EXPRS = ", ".join(
    f"coalesce({name}, {fill_value_sql(name)}) AS {name}"
    for name in RETAINED_COLUMNS
    if name not in TIME_COLUMNS
)

# Common table expressions; each includes the CTEs it depends on.
REPORTS_CTE = f"reports AS (SELECT * REPLACE ({_NAN_TO_NULL_EXPRS}) FROM accidents)"
MESSAGES_CTE = (
    f"messages AS (SELECT DISTINCT * REPLACE ({_NAN_TO_NULL_EXPRS}) FROM accident_feed)"
)
LATEST_MESSAGES_CTE = f"""{MESSAGES_CTE}, newest AS (
    SELECT * FROM messages WHERE accident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY sent_at DESC, message_id DESC) = 1)"""
CALENDAR_REPORTS_CTE = f"{REPORTS_CTE}, dated AS ({with_calendar_sql('reports')})"
WEEKDAYS_CTE = f"week AS (SELECT unnest({list(DAY_NAMES)}) AS day_of_week, unnest(range(1, 8))::INT AS day_no)"
IN_MAINLAND = "start_lat BETWEEN 24 AND 50 AND start_lng BETWEEN -130 AND -65"


def filled(table: str, *extra_columns: str) -> str:
    """Build a query that selects the retained columns and ``extra_columns`` from ``table``.

    Timestamps are parsed, and missing values are imputed with statistics from ``reports``.
    """
    return f"SELECT {', '.join([*extra_columns, *RETAINED_COLUMNS])} FROM (SELECT * REPLACE ({_PARSE_TIMESTAMP_EXPRS}, {_IMPUTE_EXPRS}) FROM {table})"


PARSED_CTE = f"{REPORTS_CTE}, parsed AS (SELECT * REPLACE ({_PARSE_TIMESTAMP_EXPRS}) FROM reports)"
CLEANED_CTE = f"""{PARSED_CTE}, filled AS ({filled("reports", "row_id")}),
cleaned AS (SELECT min(row_id) AS row_id, {", ".join(RETAINED_COLUMNS)} FROM filled GROUP BY ALL)"""
