"""DuckDB SQL equivalents of the queries in ``queries.loading``."""

from wreckon.queries.common_sql import (
    CALENDAR_REPORTS_CTE,
    LATEST_MESSAGES_CTE,
    REPORTS_CTE,
    with_calendar_sql,
)
from wreckon.schema import REPORT_COLUMNS

_REPORT_SELECT_LIST = ", ".join(REPORT_COLUMNS)

MERGED_CTE = f"""{REPORTS_CTE}, {LATEST_MESSAGES_CTE},
loaded AS (
    SELECT * FROM reports WHERE accident_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY accident_id)),
merged AS (
    SELECT {_REPORT_SELECT_LIST}, 'kept' AS outcome FROM loaded ANTI JOIN newest USING (accident_id)
    UNION ALL SELECT {_REPORT_SELECT_LIST}, 'updated' FROM newest SEMI JOIN loaded USING (accident_id)
    UNION ALL SELECT {_REPORT_SELECT_LIST}, 'inserted' FROM newest ANTI JOIN loaded USING (accident_id))"""

SCAN_PREFIX = f"""
WITH {REPORTS_CTE}
SELECT row_id, row_number() OVER (ORDER BY row_id) AS row_no, {_REPORT_SELECT_LIST} FROM reports QUALIFY row_no <= 500000"""

FIRST_ROWS = f"WITH {REPORTS_CTE} SELECT * FROM reports ORDER BY row_id LIMIT 5"

PREPARED_TABLE = f"WITH {CALENDAR_REPORTS_CTE} SELECT * EXCLUDE (started) REPLACE (started AS start_time) FROM dated"

MERGE_FEED = f"WITH {MERGED_CTE} SELECT * FROM merged"

REFRESH_DASHBOARD_COUNTS = f"""
WITH {MERGED_CTE},
both_versions AS (
    SELECT {_REPORT_SELECT_LIST}, false AS is_after FROM loaded
    UNION ALL SELECT {_REPORT_SELECT_LIST}, true FROM merged)
SELECT year, state, severity, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after
FROM ({with_calendar_sql("both_versions")})
WHERE year IS NOT NULL AND state IS NOT NULL AND severity IS NOT NULL GROUP BY ALL"""
