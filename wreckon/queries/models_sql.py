"""DuckDB SQL equivalents of the queries in ``queries.models`` that do not require model training."""

from wreckon.ml.inputs import CATEGORICAL_FEATURE, FEATURES, LABELS
from wreckon.queries.common_sql import (
    CALENDAR_REPORTS_CTE,
    MESSAGES_CTE,
    format_each,
    with_calendar_sql,
)

_NON_CATEGORICAL_FEATURES = [name for name in FEATURES if name != CATEGORICAL_FEATURE]
_CAST_TO_DOUBLE_EXPRS = format_each("{0}::DOUBLE AS {0}", _NON_CATEGORICAL_FEATURES)
_FEATURES_NOT_NULL = format_each("{0} IS NOT NULL", FEATURES, " AND ")

_COMPLETE_CASES_CTE = f"{CALENDAR_REPORTS_CTE}, cases AS (SELECT * FROM dated WHERE severity BETWEEN 1 AND 4 AND {_FEATURES_NOT_NULL})"


def _scorable_rows_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE ({_CAST_TO_DOUBLE_EXPRS}, (sunrise_sunset = 'Night')::DOUBLE AS sunrise_sunset)
    FROM {table} t WHERE {_FEATURES_NOT_NULL} AND t.sunrise_sunset IN ('Day', 'Night')"""


def scoring_ctes(table: str, key: str) -> str:
    """Build recursive CTEs that traverse the saved trees to produce ``leaves`` and ``scored``."""
    return f"""
    complete AS MATERIALIZED ({_scorable_rows_sql(table)}),
    nodes AS MATERIALIZED (SELECT tree_id, boost_round, class_label, unnest(nodes, recursive := true) FROM model_trees),
    cells AS MATERIALIZED (
        SELECT {key}, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS v FROM complete),
    walk({key}, tree_id, node) AS (
        SELECT {key}, tree_id, 0 FROM complete, model_trees
        UNION ALL SELECT {key}, tree_id, if(v <= threshold, left_node, right_node)
        FROM walk JOIN nodes USING (tree_id, node) JOIN cells USING ({key}, feature)),
    leaves AS (SELECT * FROM walk JOIN nodes USING (tree_id, node) WHERE feature IS NULL),
    margins AS (SELECT {key}, class_label, sum(leaf_value) AS margin FROM leaves GROUP BY ALL),
    chances AS (
        SELECT {key}, first(class_label ORDER BY margin DESC, class_label) AS prediction,
            {format_each("sum(exp(margin)) FILTER (class_label = {0}) / sum(exp(margin)) AS p{0}", LABELS)}
        FROM margins GROUP BY {key}),
    scored AS MATERIALIZED (
        SELECT *, CASE WHEN severity BETWEEN 1 AND 4 THEN severity - 1 END AS label
        FROM complete JOIN chances USING ({key}))"""


def class_metrics_sql(table: str, group_by: str) -> str:
    """Build a query for per-class counts, precision, recall and F1 in ``table``, grouped by ``group_by``."""
    return f"""
    SELECT {group_by}, c, count(*) FILTER (label = c) AS support, count(*) FILTER (prediction = c) AS predicted,
        count(*) FILTER (label = c AND prediction = c) AS hits,
        coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM {table}, range(4) t(c) WHERE label IS NOT NULL GROUP BY {group_by}, c HAVING support + predicted > 0"""


OVERALL_METRIC_EXPRS = """coalesce(sum(support), 0)::BIGINT AS n, sum(hits) / sum(support) AS accuracy,
    sum(f * support) / sum(support) AS weighted_f1"""

_SCORED_CTE = (
    f"WITH RECURSIVE {CALENDAR_REPORTS_CTE}, {scoring_ctes('dated', 'row_id')}"
)

FEATURE_MATRIX = f"""
WITH {_COMPLETE_CASES_CTE}
SELECT row_id, severity - 1 AS label, {_CAST_TO_DOUBLE_EXPRS},
    (dense_rank() OVER (ORDER BY cases.sunrise_sunset) - 1)::DOUBLE AS sunrise_sunset
FROM cases"""

LABEL_ENCODE = f"""
WITH {_COMPLETE_CASES_CTE}
SELECT sunrise_sunset, (row_number() OVER (ORDER BY sunrise_sunset) - 1)::INT AS code, count(*) AS n
FROM cases GROUP BY sunrise_sunset"""

SPLIT_SUMMARY = f"""
WITH {_COMPLETE_CASES_CTE},
sizes AS (
    SELECT severity - 1 AS label, count(*) AS c, sum(count(*)) OVER () AS total, (total + 4) // 5 AS t
    FROM cases GROUP BY severity),
quotas AS (
    SELECT label, c, c * t // total
        + (row_number() OVER (ORDER BY c * t % total DESC, label) <= t - sum(c * t // total) OVER ())::INT AS quota
    FROM sizes),
parts AS (SELECT 'test' AS side, label, quota AS k FROM quotas UNION ALL SELECT 'train', label, c - quota FROM quotas),
totals AS (
    SELECT coalesce(side, 'all') AS split, coalesce(parts.label::TEXT, 'all') AS label, coalesce(sum(k), 0)::BIGINT AS n
    FROM parts WHERE k > 0 GROUP BY ROLLUP (side, parts.label))
SELECT *, n / nullif(max(n) OVER (PARTITION BY split), 0) AS share FROM totals"""

_SCALING_STATS = (
    "avg({0}) AS mean_{0}, if(min({0}) = max({0}), 1, stddev_pop({0})) AS deviation_{0}"
)

STANDARDIZE_FEATURES = f"""
WITH {CALENDAR_REPORTS_CTE}, {MESSAGES_CTE}, arrivals AS ({with_calendar_sql("messages")}),
scaling AS (SELECT {format_each(_SCALING_STATS, FEATURES)} FROM ({_scorable_rows_sql("dated")}) HAVING count(*) > 0)
SELECT message_id, {format_each("({0} - mean_{0}) / deviation_{0} AS {0}", FEATURES)}
FROM ({_scorable_rows_sql("arrivals")}), scaling"""

PREDICT_SEVERITY = f"""{_SCORED_CTE}
SELECT row_id, prediction, prediction + 1 AS predicted_severity, p0, p1, p2, p3 FROM scored"""

VALIDATION_CURVE = f"""{_SCORED_CTE},
steps AS (
    SELECT row_id, boost_round, {format_each("coalesce(sum(leaf_value) FILTER (class_label = {0}), 0) AS d{0}", LABELS)}
    FROM leaves GROUP BY row_id, boost_round),
weights AS (
    SELECT row_id, boost_round, [{format_each("exp(sum(d{0}) OVER w)", LABELS)}] AS e
    FROM steps WINDOW w AS (PARTITION BY row_id ORDER BY boost_round))
SELECT boost_round, count(*) AS n, avg(-ln(e[severity] / list_sum(e))) AS log_loss
FROM weights JOIN complete USING (row_id) WHERE severity BETWEEN 1 AND 4 GROUP BY boost_round"""

MODEL_SCORES = f"""{_SCORED_CTE}
SELECT {OVERALL_METRIC_EXPRS} FROM ({class_metrics_sql("(SELECT *, 0 AS whole FROM scored)", "whole")})"""

CONFUSION_MATRIX = f"""{_SCORED_CTE},
outcomes AS (SELECT row_id, label, prediction FROM scored WHERE label IS NOT NULL),
classes AS (SELECT label AS c FROM outcomes UNION SELECT prediction FROM outcomes)
SELECT label, prediction, count(row_id) AS n
FROM (SELECT a.c AS label, b.c AS prediction FROM classes a, classes b)
LEFT JOIN outcomes USING (label, prediction) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""{_SCORED_CTE},
classes AS ({class_metrics_sql("(SELECT *, 0 AS whole FROM scored)", "whole")})
SELECT c::TEXT AS entry, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY whole
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY whole
UNION ALL SELECT 'weighted avg', {format_each("sum({0} * support) / sum(support)", "prf")}, sum(support)::BIGINT
FROM classes GROUP BY whole"""

MODEL_QUALITY_BY_SEGMENT = f"""{_SCORED_CTE},
segments AS (
    SELECT label, prediction, unnest(['all', 'state', 'year', 'weather']) AS dimension,
        unnest(['all', state, year::TEXT, weather_condition]) AS segment
    FROM scored)
SELECT dimension, segment, {OVERALL_METRIC_EXPRS}
FROM ({class_metrics_sql("segments", "dimension, segment")}) WHERE segment IS NOT NULL GROUP BY ALL"""

GAIN_IMPORTANCE = """
SELECT feature, (row_number() OVER (ORDER BY avg(gain) DESC, feature))::INT AS feature_rank,
    count(*) AS n_splits, avg(gain) AS mean_gain
FROM (SELECT unnest(nodes, recursive := true) FROM model_trees)
WHERE feature IS NOT NULL GROUP BY feature QUALIFY feature_rank <= 15"""
