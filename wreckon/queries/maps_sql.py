"""DuckDB SQL equivalents of the queries in ``queries.maps``, using pairwise haversine distances."""

from wreckon.queries.common_sql import CLEANED_CTE, CALENDAR_REPORTS_CTE
from wreckon.queries.loading_sql import MERGED_CTE

HAS_VALID_COORDINATES = (
    "start_lat BETWEEN -90 AND 90 AND start_lng BETWEEN -180 AND 180"
)

DISTANCE_KM = """2 * 6371 * asin(least(1, sqrt(
    sin(radians(a.start_lat - b.start_lat) / 2) ** 2
    + cos(radians(a.start_lat)) * cos(radians(b.start_lat)) * sin(radians(a.start_lng - b.start_lng) / 2) ** 2)))"""

# The latitude prefilter is safe because 0.014 degrees of latitude is more than 1.5 km.
WITHIN_RADIUS = f"b.start_lat BETWEEN a.start_lat - 0.014 AND a.start_lat + 0.014 AND {DISTANCE_KM} <= 1.5"

_LOCATED_CTE = f"{CALENDAR_REPORTS_CTE}, located AS (SELECT * FROM dated WHERE {HAS_VALID_COORDINATES})"


def dbscan_ctes(
    table: str, partition_expr: str = "0", radius_km: float = 1.5, min_samples: int = 50
) -> str:
    """Build recursive DBSCAN CTEs ending in ``labelled``: rows with valid coordinates and their cluster IDs."""
    return f"""
    points AS MATERIALIZED (SELECT row_id, start_lat, start_lng, {partition_expr} AS layer FROM {table} WHERE {HAS_VALID_COORDINATES}),
    spots AS MATERIALIZED (
        SELECT layer, start_lat, start_lng, min(row_id) AS spot, count(*) AS weight FROM points GROUP BY ALL),
    pairs AS MATERIALIZED (
        SELECT a.spot, b.spot AS other, b.weight FROM spots a JOIN spots b ON {WITHIN_RADIUS}
        WHERE a.layer - b.layer = 0 AND {DISTANCE_KM} <= {radius_km}),
    cores AS MATERIALIZED (SELECT spot FROM pairs GROUP BY spot HAVING sum(weight) >= {min_samples}),
    links AS MATERIALIZED (SELECT spot, other FROM pairs WHERE spot IN (FROM cores) AND other IN (FROM cores)),
    reached(spot, seed) AS (
        SELECT spot, spot FROM links GROUP BY spot HAVING spot = min(other)
        UNION SELECT other, seed FROM reached JOIN links USING (spot) WHERE seed < other),
    clusters AS MATERIALIZED (
        SELECT spot AS other, dense_rank() OVER (PARTITION BY layer ORDER BY min(seed)) - 1 AS cluster_id
        FROM reached JOIN spots USING (spot) GROUP BY layer, spot),
    spot_labels AS (SELECT spot, min(cluster_id) AS cluster_id FROM pairs JOIN clusters USING (other) GROUP BY spot),
    labelled AS MATERIALIZED (
        SELECT row_id, layer, start_lat, start_lng, coalesce(cluster_id, -1) AS cluster_id,
            spot IN (FROM cores) AS is_core
        FROM points JOIN spots USING (layer, start_lat, start_lng) LEFT JOIN spot_labels USING (spot))"""


def _cluster_summary_sql(radius_km: float, min_samples: int) -> str:
    return f"""(
    WITH RECURSIVE {dbscan_ctes("accidents", "0", radius_km, min_samples)}
    SELECT {radius_km}::DOUBLE AS eps_km, {min_samples} AS min_samples,
        coalesce(max(cluster_id) + 1, 0) AS n_clusters, count(*) FILTER (is_core) AS core_points,
        count(*) FILTER (cluster_id >= 0) AS clustered_points, count(*) FILTER (cluster_id < 0) AS noise_points
    FROM labelled)"""


HOTSPOT_JOB = f"""
WITH RECURSIVE {CLEANED_CTE}, {dbscan_ctes("cleaned")}
SELECT row_id, start_lat, start_lng, cluster_id FROM labelled WHERE cluster_id >= 0"""

DENSITY_GRID = f"""
SELECT (floor(start_lat * 8) + dy)::INT AS cell_y, (floor(start_lng * 8) + dx)::INT AS cell_x,
    count(*) FILTER (dx = 0 AND dy = 0) AS n, sum((2 - abs(dx)) * (2 - abs(dy))) / 16 AS smoothed
FROM accidents, range(-1, 2) a(dy), range(-1, 2) b(dx) WHERE {HAS_VALID_COORDINATES} GROUP BY ALL"""

HEAT_ZOOM_LEVELS = """
SELECT zoom::INT AS zoom, least(floor(2 ** zoom * (start_lng + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(start_lat))) / pi()) / 2)::INT AS tile_y,
    count(*) AS n, avg(start_lat) AS mean_lat, avg(start_lng) AS mean_lng
FROM accidents, range(4, 14) t(zoom)
WHERE start_lat BETWEEN -85 AND 85 AND start_lng BETWEEN -180 AND 180 GROUP BY ALL"""

RADIUS_NEIGHBORS = f"""
WITH {_LOCATED_CTE}
SELECT a.row_id, count(*) AS n_neighbors, count(*) FILTER (b.severity >= 3) AS n_severe_neighbors
FROM located a JOIN located b ON {WITHIN_RADIUS} GROUP BY a.row_id"""

SAME_DAY_NEIGHBOR_PAIRS = f"""
WITH {_LOCATED_CTE}
SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, {DISTANCE_KM} AS distance_km,
    abs(epoch_us(a.started) - epoch_us(b.started)) / 6e7 AS minutes_apart
FROM located a JOIN located b ON a.started::DATE = b.started::DATE AND a.row_id < b.row_id AND {WITHIN_RADIUS}"""

DBSCAN_HOTSPOTS = f"WITH RECURSIVE {dbscan_ctes('accidents')} SELECT row_id, cluster_id, is_core FROM labelled"

HOTSPOT_MEMBERS = f"""
WITH RECURSIVE {dbscan_ctes("accidents")}
SELECT row_id, start_lat, start_lng, cluster_id FROM labelled WHERE cluster_id >= 0"""

HOTSPOT_RANKING = f"""
WITH RECURSIVE {CALENDAR_REPORTS_CTE}, {dbscan_ctes("dated")},
members AS (SELECT labelled.*, severity, place FROM labelled JOIN dated USING (row_id) WHERE cluster_id >= 0),
top_places AS (
    SELECT cluster_id, place AS top_place FROM members GROUP BY cluster_id, place
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, place) = 1)
SELECT cluster_id, row_number() OVER (ORDER BY count(*) DESC, cluster_id) AS size_rank,
    count(*) AS n_points, count(*) FILTER (is_core) AS n_core, count(*) FILTER (severity >= 3) AS n_severe,
    avg(severity) AS avg_severity, top_place,
    arg_min(start_lat, row_id) FILTER (is_core) AS anchor_lat,
    arg_min(start_lng, row_id) FILTER (is_core) AS anchor_lng
FROM members JOIN top_places USING (cluster_id) GROUP BY cluster_id, top_place"""

HOTSPOTS_BY_YEAR = f"""
WITH RECURSIVE {CALENDAR_REPORTS_CTE}, {dbscan_ctes("dated", "year")},
core_rows AS (SELECT * FROM labelled WHERE is_core),
lasting AS (SELECT a.row_id FROM core_rows a JOIN core_rows b ON {WITHIN_RADIUS} WHERE a.layer - b.layer = 1)
SELECT layer AS year, cluster_id, count(*) AS n_points, count(*) FILTER (is_core) AS n_core,
    bool_or(row_id IN (FROM lasting)) AS persists
FROM labelled WHERE cluster_id >= 0 GROUP BY layer, cluster_id"""

HOTSPOT_SUMMARY = " UNION ALL ".join(
    _cluster_summary_sql(radius_km, min_samples)
    for radius_km in (0.75, 1.5)
    for min_samples in (25, 50, 100)
)


def _cluster_members_sql(version: str, table: str) -> str:
    return f"""(
    WITH RECURSIVE {dbscan_ctes(f"(SELECT accident_id AS row_id, start_lat, start_lng FROM {table})")}
    SELECT '{version}' AS version, row_id, is_core,
        min(row_id) FILTER (is_core) OVER (PARTITION BY cluster_id) AS anchor_id
    FROM labelled WHERE cluster_id >= 0)"""


REFRESH_HOTSPOTS = f"""
WITH {MERGED_CTE}, members AS MATERIALIZED ({_cluster_members_sql("before", "loaded")} UNION ALL {_cluster_members_sql("after", "merged")})
SELECT a.version, a.anchor_id, count(*) AS n_points, count(*) FILTER (a.is_core) AS n_core,
    count(DISTINCT b.anchor_id) FILTER (a.is_core AND b.is_core) AS n_linked
FROM members a LEFT JOIN members b ON a.row_id = b.row_id AND a.version != b.version GROUP BY ALL"""
