"""DuckDB SQL for the final results of ``queries.streams``, treating the feed as a single batch table."""

from wreckon.queries.common_sql import (
    MESSAGES_CTE,
    LATEST_MESSAGES_CTE,
    REPORTS_CTE,
    filled,
    headline_figures,
    with_calendar_sql,
)
from wreckon.queries.maps_sql import WITHIN_RADIUS, HAS_VALID_COORDINATES, dbscan_ctes
from wreckon.queries.models_sql import (
    OVERALL_METRIC_EXPRS,
    class_metrics_sql,
    scoring_ctes,
)
from wreckon.schema import REPORT_COLUMNS

_MESSAGES_WITH_CALENDAR = (
    f"{MESSAGES_CTE}, arrivals AS ({with_calendar_sql('messages')})"
)
_SCORED = f"WITH RECURSIVE {_MESSAGES_WITH_CALENDAR}, {scoring_ctes('arrivals', 'message_id')}"

STREAM_LATEST_REPORTS = f"""
WITH {LATEST_MESSAGES_CTE}, versions AS (SELECT accident_id, count(*) AS n_versions FROM messages GROUP BY accident_id)
SELECT accident_id, message_id, sent_at, n_versions, {", ".join(REPORT_COLUMNS[1:])}
FROM newest JOIN versions USING (accident_id)"""

STREAM_CLEAN_REPORTS = (
    f"WITH {REPORTS_CTE}, {MESSAGES_CTE} SELECT DISTINCT * FROM ({filled('messages')})"
)

STREAM_SELECTION_KPIS = f"WITH {LATEST_MESSAGES_CTE}, dated AS ({with_calendar_sql('newest')}) {headline_figures('dated')}"

STREAM_DAILY_COUNTS = f"""
WITH {_MESSAGES_WITH_CALENDAR}
SELECT state, started::DATE AS accident_date, count(*) AS n_messages, count(DISTINCT accident_id) AS n_accidents,
    count(DISTINCT accident_id) FILTER (severity >= 3) AS n_severe
FROM arrivals WHERE accident_id IS NOT NULL AND state IS NOT NULL AND started IS NOT NULL GROUP BY ALL"""

STREAM_HOTSPOT_MATCHES = f"""
WITH RECURSIVE {MESSAGES_CTE}, {dbscan_ctes("accidents")},
arrivals AS (SELECT * FROM messages WHERE {HAS_VALID_COORDINATES}),
matches AS (
    SELECT message_id, min(cluster_id) AS cluster_id
    FROM arrivals a JOIN labelled b ON {WITHIN_RADIUS} WHERE is_core GROUP BY message_id)
SELECT message_id, accident_id, coalesce(cluster_id, -1) AS cluster_id
FROM arrivals LEFT JOIN matches USING (message_id)"""

STREAM_SEVERITY_SCORES = f"""{_SCORED}
SELECT message_id, accident_id, prediction + 1 AS predicted_severity, p2 + p3 AS p_severe
FROM messages LEFT JOIN chances USING (message_id)"""

STREAM_MODEL_MONITOR = f"""{_SCORED},
days AS (SELECT *, sent_at::DATE AS sent_date FROM scored WHERE label IS NOT NULL),
losses AS (SELECT sent_date, avg(-ln([p0, p1, p2, p3][severity])) AS log_loss FROM days GROUP BY sent_date)
SELECT sent_date, {OVERALL_METRIC_EXPRS}, log_loss
FROM ({class_metrics_sql("days", "sent_date")}) JOIN losses USING (sent_date) GROUP BY sent_date, log_loss"""
