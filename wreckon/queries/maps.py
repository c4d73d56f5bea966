"""Geospatial queries: heat maps, radius searches and hotspot clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckon.geo.black_spots import (
    black_spots_by_year,
    compare_settings,
    members,
    rank_black_spots,
)
from wreckon.geo.dbscan import dbscan
from wreckon.geo.heat import map_sample, smoothed_grid, tile_pyramid
from wreckon.geo.neighborhoods import count_neighbors, same_day_pairs
from wreckon.operators.features import with_calendar
from wreckon.plans.hotspots import CHANGES_TABLE, load_black_spots, refresh_black_spots
from wreckon.plans.maps import MEMBERS, run_maps
from wreckon.plans.risk import RISK_TABLE, run_risk
from wreckon.queries.models import saved_model
from wreckon.schema import ROW_ID
from wreckon.sources.store import ResultStore
from wreckon.sources.tables import read_accidents, read_feed, read_table


def _read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reports without replacing NaN, so coordinate range filters push down to the Parquet scan."""
    return read_table(spark, data_dir, "accidents")


def hotspot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the reports, write their heat-map sample, and return the stored hotspot members."""
    return run_maps(
        read_accidents(spark, data_dir), ResultStore.scratch(spark, "maps")
    ).read(MEMBERS)


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 50,000 accident locations."""
    return map_sample(_read_raw_reports(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and smoothed accident density on a 1/8-degree grid."""
    return smoothed_grid(_read_raw_reports(spark, data_dir))


def heat_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted heat-map points for every zoom level, from country to street level."""
    return tile_pyramid(_read_raw_reports(spark, data_dir))


def radius_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and severe reports within 1.5 km of each report with valid coordinates."""
    return count_neighbors(_read_raw_reports(spark, data_dir))


def same_day_neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day report pairs within 1.5 km, which may be secondary crashes or duplicates."""
    return same_day_pairs(_read_raw_reports(spark, data_dir))


def dbscan_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports with valid coordinates using DBSCAN (eps 1.5 km, min_samples 50); noise is -1."""
    return (
        dbscan(_read_raw_reports(spark, data_dir))
        .labelled_rows()
        .select(ROW_ID, "cluster_id", "is_core")
    )


def hotspot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspot map's points, using raw coordinates so imputation cannot create a false hotspot."""
    return members(dbscan(_read_raw_reports(spark, data_dir)))


def approx_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``dbscan_hotspots`` with a 10% radius tolerance, so cost does not grow with density."""
    return (
        dbscan(_read_raw_reports(spark, data_dir), slack=0.1)
        .labelled_rows()
        .select(ROW_ID, "cluster_id", "is_core")
    )


def hotspot_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hotspots by size, each with its severity, most frequent place and map anchor point."""
    return rank_black_spots(dbscan(_read_raw_reports(spark, data_dir)))


def hotspots_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's hotspots and flag those that persist from the previous year."""
    return black_spots_by_year(with_calendar(_read_raw_reports(spark, data_dir)))


def hotspot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters and core, clustered and noise points for the default and five nearby DBSCAN settings."""
    return compare_settings(_read_raw_reports(spark, data_dir))


def hotspot_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotspot's severity counts with the saved model's expected counts and give its top feature."""
    store = ResultStore.scratch(spark, "risk")
    return run_risk(
        read_accidents(spark, data_dir), saved_model(spark, data_dir), store
    ).read(RISK_TABLE)


def refresh_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hotspots before and after the feed, with link counts to identify new, merged, split and removed ones."""
    store = ResultStore.scratch(spark, "black-spots")
    load_black_spots(read_accidents(spark, data_dir), store)
    return refresh_black_spots(read_feed(spark, data_dir), store).read(CHANGES_TABLE)
