"""Loading queries: CSV ingestion, working sets and upserts from the correction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckon.operators.columns import all_not_null
from wreckon.operators.sampling import take_first_numbered, preview
from wreckon.operators.selections import CUBE_DIMENSIONS
from wreckon.plans.dashboard import PREPARED_TABLE_NAME, run_preparation
from wreckon.plans.ingest import REPORTS_TABLE, read_csv, run_ingest
from wreckon.plans.merge import (
    ACCIDENTS_TABLE,
    COUNTS_TABLE,
    load_accidents,
    load_counts,
    merge_messages,
    refresh_counts,
)
from wreckon.runtime import new_scratch_path, ensure_min_partitions
from wreckon.schema import REPORT_COLUMNS, ROW_ID
from wreckon.sources.csv_reports import audit_files, infer_column_types
from wreckon.sources.deliveries import land_files
from wreckon.sources.store import ResultStore
from wreckon.sources.tables import read_accidents, read_feed, read_table


def stage_source_files(spark: SparkSession, data_dir: str) -> str:
    """Write the files in the ``accident_files`` table to a staging directory and return its path."""
    staging_dir = new_scratch_path(spark, "deliveries")
    land_files(
        ensure_min_partitions(read_table(spark, data_dir, "accident_files")),
        staging_dir,
    )
    return staging_dir


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source CSV files as typed reports, quarantining malformed records."""
    run = run_ingest(
        stage_source_files(spark, data_dir), ResultStore.scratch(spark, "ingest")
    )
    return run.read(REPORTS_TABLE).drop(ROW_ID, "file_path")


def csv_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns in the source files with their inferred types."""
    return infer_column_types(read_csv(spark, stage_source_files(spark, data_dir)))


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each source file for deviations from the declared schema."""
    return audit_files(read_csv(spark, stage_source_files(spark, data_dir))).drop(
        "file_path"
    )


def scan_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default working set: the first 500,000 reports in load order, numbered from 1."""
    return take_first_numbered(read_accidents(spark, data_dir)).select(
        ROW_ID, "row_no", *REPORT_COLUMNS
    )


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five reports in load order."""
    return preview(read_accidents(spark, data_dir))


def prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table: every report with its parsed start time, calendar columns and place."""
    return run_preparation(
        read_accidents(spark, data_dir), ResultStore.scratch(spark, "prepared")
    ).read(PREPARED_TABLE_NAME)


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return each accident's report, marked as kept, updated or inserted."""
    store = ResultStore.scratch(spark, "accidents")
    load_accidents(read_accidents(spark, data_dir), store)
    return (
        merge_messages(read_feed(spark, data_dir), store)
        .read(ACCIDENTS_TABLE)
        .select(*REPORT_COLUMNS, "outcome")
    )


def refresh_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored counts by year, state and severity, before and after applying the feed."""
    store = ResultStore.scratch(spark, "counts")
    before_df = (
        load_counts(read_accidents(spark, data_dir), store)
        .read(COUNTS_TABLE)
        .withColumnRenamed("n", "n_before")
    )
    after_df = (
        refresh_counts(read_feed(spark, data_dir), store)
        .read(COUNTS_TABLE)
        .withColumnRenamed("n", "n_after")
    )
    return (
        before_df.join(after_df, list(CUBE_DIMENSIONS), "full")
        .filter(all_not_null(*CUBE_DIMENSIONS))
        .fillna(0, ["n_before", "n_after"])
    )
