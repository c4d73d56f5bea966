"""Stable black spot IDs and incremental reclustering around accidents whose location changed.

A black spot is identified by its *anchor*, the smallest ``accident_id`` among its core points. A location
change affects core status only within one radius, so it can merge or split only clusters with a core point
within two radii. Those clusters and their surroundings are reclustered. Every other cluster keeps its core
points and its anchor, so only the part of it that overlaps a buffer around that area needs to be read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.functions.sphere import position
from wreckon.geo.dbscan import MIN_SAMPLES, dbscan
from wreckon.geo.neighborhoods import RADIUS_KM, located, unlocated
from wreckon.geo.radius_search import TILE, tiles_around, with_tile, within_tiles
from wreckon.operators.skew import broadcast_if_small
from wreckon.operators.versions import ACCIDENT_KEY
from wreckon.runtime import materialize
from wreckon.schema import LAT, LNG, ROW_ID

ANCHOR_COLUMN = "anchor_id"
MEMBERSHIP_COLUMNS = (ANCHOR_COLUMN, "is_core")


def mark_as_noise(accidents: DataFrame) -> DataFrame:
    """Set ``MEMBERSHIP_COLUMNS`` to mark the accidents as noise, belonging to no black spot."""
    return accidents.withColumns(
        {ANCHOR_COLUMN: F.lit(None).cast("string"), "is_core": F.lit(False)}
    )


@dataclass(frozen=True)
class SpotRule:
    """DBSCAN parameters: a core point has at least ``min_samples`` accidents, itself included, within ``radius_km``."""

    radius_km: float = RADIUS_KM
    min_samples: int = MIN_SAMPLES

    def label(
        self, accidents: DataFrame, anchor_candidate: Column | None = None
    ) -> DataFrame:
        """Cluster the located accidents and add ``MEMBERSHIP_COLUMNS``.

        A cluster's anchor is the smallest ``anchor_candidate`` among its core points.
        """
        anchor_candidate = (
            F.col(ACCIDENT_KEY) if anchor_candidate is None else anchor_candidate
        )
        sort_key = F.struct(
            anchor_candidate.alias("claim"),
            F.nullif(F.col(ACCIDENT_KEY), anchor_candidate).alias("claimant"),
        )
        clustering = dbscan(
            accidents.withColumn(ROW_ID, sort_key).drop(*MEMBERSHIP_COLUMNS),
            self.radius_km,
            self.min_samples,
        )
        anchors = materialize(
            clustering.first_rows().select(
                "cluster_id", F.col("first_row.claim").alias(ANCHOR_COLUMN)
            )
        )
        with_anchors = clustering.labelled_rows().join(
            broadcast_if_small(anchors), "cluster_id", "left"
        )
        return with_anchors.drop("cluster_id", ROW_ID)

    def _tiled(self, accidents: DataFrame) -> DataFrame:
        return with_tile(
            located(accidents).withColumns(position(self.radius_km))
        ).select(*accidents.columns, *TILE)

    def relabel(
        self,
        previous: DataFrame,
        unchanged: DataFrame,
        upserts: DataFrame,
        changed_locations: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Recluster around changed locations and return the relabelled rows and the affected clusters' anchors.

        ``upserts`` and ``unchanged`` together form the current snapshot of all accidents; ``previous`` is the
        prior snapshot. All carry their old membership, which is noise for upserts whose location changed.
        ``changed_locations`` holds the old and new coordinates. The relabelled rows are materialized with their
        new membership and comprise all ``upserts`` plus the ``unchanged`` rows whose membership may differ.
        """
        current = unchanged.unionByName(upserts)
        changed_tiles = materialize(
            self._tiled(changed_locations.select(LAT, LNG)).select(*TILE).distinct()
        )
        previous_tiled = self._tiled(previous)
        nearby_core_points = within_tiles(
            previous_tiled.filter("is_core"),
            materialize(tiles_around(changed_tiles, self.radius_km)),
        )
        affected_anchors = materialize(
            nearby_core_points.select(
                ANCHOR_COLUMN, F.lit(True).alias("is_hit")
            ).distinct()
        )
        affected_tiles = previous_tiled.join(
            broadcast_if_small(affected_anchors), ANCHOR_COLUMN, "left_semi"
        ).select(*TILE)
        relabel_tiles = materialize(
            tiles_around(affected_tiles.union(changed_tiles).distinct(), self.radius_km)
        )

        region = within_tiles(
            self._tiled(current),
            materialize(tiles_around(relabel_tiles, self.radius_km)),
        )
        region = materialize(
            region.drop(*TILE).join(
                broadcast_if_small(affected_anchors), ANCHOR_COLUMN, "left"
            )
        )
        anchor_candidate = F.when(
            F.col("is_core") & F.col("is_hit").isNull(), F.col(ANCHOR_COLUMN)
        ).otherwise(F.col(ACCIDENT_KEY))
        relabelled = within_tiles(
            self._tiled(self.label(region, anchor_candidate)), relabel_tiles
        )
        unaffected_upserts = self._tiled(upserts).join(
            broadcast_if_small(relabel_tiles), list(TILE), "left_anti"
        )
        result_dfs = [
            df.select(current.columns)
            for df in (relabelled, unaffected_upserts, unlocated(upserts))
        ]
        return materialize(
            reduce(DataFrame.union, result_dfs)
        ), affected_anchors.select(ANCHOR_COLUMN)
