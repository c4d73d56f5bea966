"""Derived report features: calendar columns, place label, duration and severe flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.functions.reports import is_severe, place_label
from wreckon.functions.times import day_name, duration_minutes, is_weekend, time_of_day
from wreckon.operators.cleaning import parse_times


def with_calendar(reports: DataFrame) -> DataFrame:
    """Parse ``start_time`` and add ``hour``, ``day_of_week``, ``month``, ``year``, ``is_weekend``."""
    start_time = F.col("start_time")
    return parse_times(reports, ["start_time"]).withColumns(
        {
            "hour": F.hour(start_time),
            "day_of_week": day_name(start_time),
            "month": F.month(start_time),
            "year": F.year(start_time),
            "is_weekend": is_weekend(start_time),
        }
    )


def prepare_for_dashboard(reports: DataFrame) -> DataFrame:
    """Add the calendar columns and ``place`` without imputing, dropping or deduplicating data."""
    return with_calendar(reports).withColumn("place", place_label())


def with_derived_features(reports: DataFrame) -> DataFrame:
    """Add all derived columns, including ``duration_min`` only if there is an ``end_time`` column."""
    features = {
        "time_of_day": time_of_day(F.col("hour")),
        "is_severe": is_severe().cast("int"),
    }
    if "end_time" in reports.columns:
        features["duration_min"] = duration_minutes(
            F.col("start_time"), F.col("end_time")
        )
    return parse_times(prepare_for_dashboard(reports), ["end_time"]).withColumns(
        features
    )
