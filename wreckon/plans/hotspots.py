"""Jobs that build black spot clusters and update them incrementally from new and corrected reports."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.geo.neighborhoods import unlocated
from wreckon.geo.reclustering import (
    ANCHOR_COLUMN,
    MEMBERSHIP_COLUMNS,
    SpotRule,
    mark_as_noise,
)
from wreckon.operators.skew import broadcast_if_small
from wreckon.operators.versions import (
    ACCIDENT_KEY,
    VERSION_COLUMNS,
    compute_count_deltas,
    get_latest_reports,
)
from wreckon.plans.merge import find_changes
from wreckon.runtime import materialize, create_local_df
from wreckon.schema import LAT, LNG, ROW_ID
from wreckon.sources.store import Commit, ResultStore

RULE_TABLE = "black_spot_rule"
MEMBERS_TABLE = "black_spot_members"
BLACK_SPOTS_TABLE = "black_spots"
CHANGES_TABLE = "black_spot_changes"


def _compute_cluster_sizes(membership_counts: DataFrame) -> DataFrame:
    """Aggregate the membership counts ``n`` into ``n_points`` and ``n_core`` per cluster."""
    by_cluster = membership_counts.filter(F.col(ANCHOR_COLUMN).isNotNull()).groupBy(
        ANCHOR_COLUMN
    )
    return by_cluster.agg(
        F.sum("n").alias("n_points"),
        F.sum(F.col("n") * F.col("is_core").cast("int")).alias("n_core"),
    )


def load_black_spots(
    reports: DataFrame, store: ResultStore, params: SpotRule = SpotRule()
) -> Commit:
    """Cluster the last loaded report of each accident and publish ``black_spots`` and ``black_spot_members``.

    The members table holds every accident's coordinates and version, with a null anchor for noise points.
    """
    with store.run() as run:
        accidents = materialize(
            get_latest_reports(reports.select(ROW_ID, ACCIDENT_KEY, LAT, LNG))
        )
        members = mark_as_noise(unlocated(accidents)).unionByName(
            params.label(accidents)
        )
        members = run.write_keyed(
            MEMBERS_TABLE, members, [ACCIDENT_KEY], accidents.count()
        )
        params_df = create_local_df(
            store.spark, [astuple(params)], "radius_km double, min_samples int"
        )
        run.write_all(
            {
                BLACK_SPOTS_TABLE: _compute_cluster_sizes(
                    members.withColumn("n", F.lit(1))
                ),
                RULE_TABLE: params_df,
            }
        )
    return run


def _find_member_updates(
    store: ResultStore, messages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate member updates, with previous values in ``replaced``, and the affected clusters."""
    changes = find_changes(
        store,
        MEMBERS_TABLE,
        messages.select(ACCIDENT_KEY, *VERSION_COLUMNS, LAT, LNG),
        [LAT, LNG, *MEMBERSHIP_COLUMNS],
    )
    is_same_location = F.struct(LAT, LNG) == F.struct(
        *[F.col("replaced")[name].alias(name) for name in (LAT, LNG)]
    )
    moved = changes.filter(~is_same_location)
    unmoved = changes.filter(is_same_location).withColumns(
        {name: F.col("replaced")[name] for name in MEMBERSHIP_COLUMNS}
    )
    previous_row = F.struct(
        *[
            F.col("replaced")[name].alias(name)
            for name in (*VERSION_COLUMNS, *MEMBERSHIP_COLUMNS)
        ]
    )
    upserts = mark_as_noise(moved).unionByName(unmoved.fillna({"is_core": False}))
    upserts = upserts.withColumn(
        "replaced", F.when(F.col("replaced").isNotNull(), previous_row)
    )

    previous_members = store.read(MEMBERS_TABLE)
    params = SpotRule(*store.read(RULE_TABLE).first())
    changed_locations = moved.select(LAT, LNG).unionByName(
        moved.select(f"replaced.{LAT}", f"replaced.{LNG}")
    )
    updated_keys = changes.filter(F.col("replaced").isNotNull()).select(ACCIDENT_KEY)
    retained_members = previous_members.join(
        broadcast_if_small(updated_keys), ACCIDENT_KEY, "left_anti"
    )
    return params.relabel(
        previous_members,
        retained_members.withColumn(
            "replaced", F.struct(*VERSION_COLUMNS, *MEMBERSHIP_COLUMNS)
        ),
        upserts,
        changed_locations,
    )


def _with_link_counts(clusters: DataFrame, links: DataFrame, version: str) -> DataFrame:
    link_counts = links.groupBy(F.col(version).alias(ANCHOR_COLUMN)).agg(
        F.count("*").alias("n_linked")
    )
    return (
        clusters.join(link_counts, ANCHOR_COLUMN, "left")
        .fillna(0)
        .select(F.lit(version).alias("version"), "*")
    )


def refresh_black_spots(messages: DataFrame, store: ResultStore) -> Commit:
    """Update the tables written by ``load_black_spots``, reclustering only around changed locations.

    ``black_spot_changes`` lists the clusters ``before`` and ``after`` the update. ``n_linked`` counts the
    clusters in the other version that share a core point with each one: zero means it was created or
    removed, and more than one means a merge or a split. Stale and replayed messages are ignored.
    """
    with store.run() as run:
        updates, affected_clusters = _find_member_updates(store, messages)
        changed_members = updates.filter(
            ~F.struct(*VERSION_COLUMNS, *MEMBERSHIP_COLUMNS).eqNullSafe(
                F.col("replaced")
            )
        )
        run.upsert(MEMBERS_TABLE, changed_members.drop("replaced"), [ACCIDENT_KEY])
        run.keep(RULE_TABLE)

        clusters_before = store.read(BLACK_SPOTS_TABLE)
        cluster_sizes = (
            clusters_before.unionByName(
                _compute_cluster_sizes(
                    compute_count_deltas(changed_members, MEMBERSHIP_COLUMNS)
                )
            )
            .groupBy(ANCHOR_COLUMN)
            .sum()
        )
        clusters_after = run.write(
            BLACK_SPOTS_TABLE,
            cluster_sizes.toDF(*clusters_before.columns).filter("n_points > 0"),
        )
        core_links = updates.filter("is_core AND replaced.is_core").select(
            f"replaced.{ANCHOR_COLUMN}", ANCHOR_COLUMN
        )
        identity_links = clusters_before.join(
            affected_clusters, ANCHOR_COLUMN, "left_anti"
        ).select(ANCHOR_COLUMN, ANCHOR_COLUMN)
        links = materialize(
            core_links.toDF("before", "after").union(identity_links).distinct()
        )
        run.write(
            CHANGES_TABLE,
            _with_link_counts(clusters_before, links, "before").union(
                _with_link_counts(clusters_after, links, "after")
            ),
        )
    return run
