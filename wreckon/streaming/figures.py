"""Streaming jobs that maintain daily counts, dashboard KPIs and black-spot matches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.functions.reports import is_severe
from wreckon.functions.times import parse_time
from wreckon.geo.black_spots import known_cores, match_black_spots
from wreckon.geo.dbscan import MIN_SAMPLES, dbscan
from wreckon.geo.neighborhoods import RADIUS_KM, located
from wreckon.geo.radius_search import TILE
from wreckon.operators.columns import all_not_null
from wreckon.operators.selections import CUBE_DIMENSIONS, headline_figures
from wreckon.operators.versions import ACCIDENT_KEY, VERSION_COLUMNS
from wreckon.plans.dashboard import KPI_TABLE
from wreckon.plans.merge import write_counts
from wreckon.runtime import materialize, create_local_df
from wreckon.schema import LAT, LNG
from wreckon.sources.store import PendingCommit, ResultStore
from wreckon.streaming.runner import (
    StreamJob,
    first_sightings,
    load_or_fit_tables,
    deduplicate_messages,
)

DAILY_COUNTS_TABLE = "daily_counts"
HOTSPOT_MATCHES_TABLE = "hotspot_matches"
BLACK_SPOT_CORES_TABLE = "black_spot_cores"
BLACK_SPOT_RADIUS_TABLE = "black_spot_radius"


def count_by_day(messages: DataFrame, store: ResultStore) -> StreamJob:
    """Maintain ``daily_counts``: distinct messages, accidents and severe accidents by state and day.

    Structured Streaming does not support exact distinct counts, so each message is unpivoted into
    (measure, ID) rows, which are deduplicated across batches and then counted.
    """
    group_keys = ["state", "accident_date"]
    id_by_measure = {
        "n_messages": F.col("message_id").cast("string"),
        "n_accidents": F.col(ACCIDENT_KEY),
        "n_severe": F.when(is_severe(), F.col(ACCIDENT_KEY)),
    }
    distinct_ids = (
        messages.withColumn(
            "accident_date", parse_time(F.col("start_time")).cast("date")
        )
        .filter(all_not_null(ACCIDENT_KEY, *group_keys))
        .withColumns(id_by_measure)
        .unpivot(group_keys, list(id_by_measure), "measure", "member")
        .filter(F.col("member").isNotNull())
        .transform(first_sightings)
    )
    count_exprs = [
        F.count_if(F.col("measure") == measure).alias(measure)
        for measure in id_by_measure
    ]

    def write_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        commit.add_up(
            DAILY_COUNTS_TABLE,
            batch_df.groupBy(*group_keys).agg(*count_exprs),
            group_keys,
        )

    return StreamJob(distinct_ids, store, DAILY_COUNTS_TABLE, write_batch)


def track_selections(
    messages: DataFrame, selections: DataFrame, store: ResultStore
) -> StreamJob:
    """Maintain the ``headline_figures`` KPIs for each selection, using the latest version of every accident."""

    def write_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        commit.write(
            KPI_TABLE,
            headline_figures(
                write_counts(commit, batch_df, [*CUBE_DIMENSIONS, "city"]), selections
            ),
        )

    kpi_inputs = messages.select(
        ACCIDENT_KEY, *VERSION_COLUMNS, "start_time", "state", "severity", "city"
    )
    return StreamJob(kpi_inputs, store, KPI_TABLE, write_batch)


def match_arrivals(
    messages: DataFrame,
    history: DataFrame,
    store: ResultStore,
    radius_km: float = RADIUS_KM,
    min_samples: int = MIN_SAMPLES,
) -> StreamJob:
    """Match each message with coordinates to a black spot in ``history`` and append it to ``hotspot_matches``.

    Unmatched messages get cluster ID -1. The core points are written once, bucketed by tile, so a
    batch reads only the buckets for the tiles it searches.
    """

    def fit_black_spots(commit: PendingCommit) -> None:
        core_points = materialize(known_cores(dbscan(history, radius_km, min_samples)))
        commit.write_keyed(
            BLACK_SPOT_CORES_TABLE, core_points, TILE, core_points.count()
        )
        commit.write(
            BLACK_SPOT_RADIUS_TABLE,
            create_local_df(store.spark, [[float(radius_km)]], "radius_km double"),
        )

    fitted = load_or_fit_tables(store, fit_black_spots)
    id_columns = ["message_id", ACCIDENT_KEY]
    fitted_radius = fitted.read(BLACK_SPOT_RADIUS_TABLE).first().radius_km

    def write_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        matches = match_black_spots(
            materialize(batch_df),
            partial(fitted.look_up, BLACK_SPOT_CORES_TABLE),
            "message_id",
            fitted_radius,
        )
        commit.append(HOTSPOT_MATCHES_TABLE, matches.select(*id_columns, "cluster_id"))

    message_locations = deduplicate_messages(
        located(messages).select(*id_columns, LAT, LNG)
    )
    return StreamJob(message_locations, store, HOTSPOT_MATCHES_TABLE, write_batch)
