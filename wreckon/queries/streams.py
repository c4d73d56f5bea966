"""Streaming queries: each processes all available input and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckon.queries.loading import stage_source_files
from wreckon.queries.models import saved_model
from wreckon.sources.store import ResultStore
from wreckon.sources.tables import read_accidents, read_selections
from wreckon.streaming.figures import count_by_day, match_arrivals, track_selections
from wreckon.streaming.models import monitor_model, score_arrivals
from wreckon.streaming.reports import (
    clean_arrivals,
    ingest_deliveries,
    keep_latest,
    summarize_deliveries,
)
from wreckon.streaming.runner import read_feed_stream


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # The file stream source requires a directory or glob. The braces make the path a glob, even for a single file.
    return read_feed_stream(spark, f"{data_dir}/{{accident_feed}}.parquet")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source files into the dashboard's prepared table and summarize what each file added."""
    job = ingest_deliveries(
        stage_source_files(spark, data_dir), ResultStore.scratch(spark, "prepared")
    )
    return summarize_deliveries(job.catch_up())


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each accident in the feed."""
    return keep_latest(
        _read_feed(spark, data_dir), ResultStore.scratch(spark, "latest")
    ).catch_up()


def stream_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the feed's reports, imputing missing values from the stored reports."""
    store = ResultStore.scratch(spark, "cleaned")
    return clean_arrivals(
        _read_feed(spark, data_dir), read_accidents(spark, data_dir), store
    ).catch_up()


def stream_selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved selection's KPIs over the latest version of each accident in the feed."""
    store = ResultStore.scratch(spark, "headlines")
    return track_selections(
        _read_feed(spark, data_dir), read_selections(spark, data_dir), store
    ).catch_up()


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, accidents and severe accidents by state and accident date."""
    return count_by_day(
        _read_feed(spark, data_dir), ResultStore.scratch(spark, "daily")
    ).catch_up()


def stream_hotspot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each message with valid coordinates to a hotspot in the stored reports, or -1 if none matches."""
    store = ResultStore.scratch(spark, "matches")
    return match_arrivals(
        _read_feed(spark, data_dir), read_accidents(spark, data_dir), store
    ).catch_up()


def stream_severity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity for each message with the saved model."""
    store = ResultStore.scratch(spark, "scores")
    return score_arrivals(
        _read_feed(spark, data_dir), saved_model(spark, data_dir), store
    ).catch_up()


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy, weighted F1 and log loss on each day's messages."""
    store = ResultStore.scratch(spark, "monitor")
    return monitor_model(
        _read_feed(spark, data_dir), saved_model(spark, data_dir), store
    ).catch_up()
