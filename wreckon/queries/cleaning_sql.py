"""DuckDB SQL reference queries for ``queries.cleaning``."""

from wreckon.queries.common_sql import (
    CLEANED_CTE,
    CALENDAR_REPORTS_CTE,
    IN_MAINLAND,
    RETAINED_COLUMNS,
    NUMERIC_COLUMNS,
    PARSED_CTE,
    REPORTS_CTE,
    format_each,
    fill_value_sql,
    rounded_ratio_sql,
    parse_timestamp_sql,
)
from wreckon.schema import REPORT_COLUMNS, TIME_COLUMNS


def _impute_sql(columns: list[str]) -> str:
    fill_exprs = ", ".join(f"{fill_value_sql(name)} AS {name}" for name in columns)
    return f"""
    WITH {REPORTS_CTE}, fills AS (SELECT {fill_exprs})
    SELECT row_id, {format_each("coalesce(r.{0}, f.{0}) AS {0}", columns)},
        {format_each("(r.{0} IS NULL AND f.{0} IS NOT NULL)::INT", columns, " + ")} AS n_filled
    FROM reports r, fills f"""


def _stage_shape_sql(stage: str, stage_no: int, table: str, columns) -> str:
    return f"""
    SELECT '{stage}' AS stage, {stage_no} AS stage_no, count(*) AS n_rows, {len(columns)} AS n_columns,
        {format_each("(count(*) - count({0}))", columns, " + ")} AS null_cells FROM {table}"""


TABLE_PROFILE = """
SELECT name AS column_name, cid::INT AS column_no,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
    (SELECT count(*) FROM accidents) AS n_rows, (count(*) OVER ())::INT AS n_columns
FROM pragma_table_info('accidents') WHERE name <> 'row_id'"""

_MISSING_COUNT_TEMPLATE = "SELECT '{0}' AS column_name, count(*) - count({0}) AS n_missing, count(*) AS n FROM reports"

MISSING_PROFILE = f"""
WITH {REPORTS_CTE}
SELECT column_name, n_missing, {rounded_ratio_sql("100 * n_missing", "n")} AS missing_pct
FROM ({format_each(_MISSING_COUNT_TEMPLATE, REPORT_COLUMNS, " UNION ALL ")}) WHERE n_missing > 0"""

NUMERIC_SUMMARY = f"""
WITH {REPORTS_CTE}
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
    max(v) AS max_value
FROM (SELECT unnest({NUMERIC_COLUMNS}) AS column_name)
LEFT JOIN ({format_each("SELECT '{0}' AS column_name, {0}::DOUBLE AS v FROM reports", NUMERIC_COLUMNS, " UNION ALL ")})
USING (column_name) GROUP BY column_name"""

PARSE_TIMESTAMPS = f"""
WITH {PARSED_CTE}
SELECT row_id, {format_each("p.{0}", TIME_COLUMNS)},
    {format_each("(r.{0} IS NOT NULL AND p.{0} IS NULL)::INT", TIME_COLUMNS, " + ")} AS n_invalid
FROM reports r JOIN parsed p USING (row_id)"""

DROP_COLUMNS = (
    f"WITH {REPORTS_CTE} SELECT row_id, {', '.join(RETAINED_COLUMNS)} FROM reports"
)

IMPUTE_MEDIAN = _impute_sql(
    [name for name in RETAINED_COLUMNS if name in NUMERIC_COLUMNS]
)

IMPUTE_MODE = _impute_sql(
    [name for name in RETAINED_COLUMNS if name not in (*NUMERIC_COLUMNS, *TIME_COLUMNS)]
)

DEDUPLICATE = f"""
WITH {REPORTS_CTE}
SELECT min(row_id) AS row_id, first(accident_id ORDER BY row_id) AS accident_id,
    max(row_id) AS last_row_id, count(*) AS copies
FROM reports GROUP BY {", ".join(RETAINED_COLUMNS)}"""

COORDINATE_CHECK = f"""
WITH {REPORTS_CTE}
SELECT row_id, start_lat, start_lng,
    CASE WHEN start_lat IS NULL OR start_lng IS NULL THEN 'missing'
        WHEN {IN_MAINLAND} THEN 'inside' ELSE 'outside' END AS status
FROM reports"""

FILTER_BOUNDS = (
    f"SELECT row_id, start_lat, start_lng FROM accidents WHERE {IN_MAINLAND}"
)

CLEAN_ACCIDENTS = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

CLEAN_ACCIDENTS_IN_BOUNDS = f"{CLEAN_ACCIDENTS} WHERE {IN_MAINLAND}"

CLEANING_AUDIT = f"""
WITH {CLEANED_CTE}
{_stage_shape_sql("loaded", 0, "reports", REPORT_COLUMNS)}
UNION ALL {_stage_shape_sql("parsed", 1, "parsed", REPORT_COLUMNS)}
UNION ALL {_stage_shape_sql("dropped", 2, "parsed", RETAINED_COLUMNS)}
UNION ALL {_stage_shape_sql("filled", 3, "filled", RETAINED_COLUMNS)}
UNION ALL {_stage_shape_sql("bounded", 4, f"filled WHERE {IN_MAINLAND}", RETAINED_COLUMNS)}
UNION ALL {_stage_shape_sql("deduplicated", 5, f"cleaned WHERE {IN_MAINLAND}", RETAINED_COLUMNS)}"""

DERIVE_FEATURES = f"""
WITH {CALENDAR_REPORTS_CTE},
timed AS (SELECT *, (epoch_us({parse_timestamp_sql("end_time")}) - epoch_us(started)) / 6e7 AS elapsed FROM dated)
SELECT row_id, hour, day_of_week, month, year, is_weekend,
    CASE WHEN hour BETWEEN 6 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day,
    place, CASE WHEN elapsed < 0 THEN 0 ELSE elapsed END AS duration_min,
    coalesce(severity >= 3, false)::INT AS is_severe
FROM timed"""
