"""Queries for profiling raw reports and running individual cleaning steps or the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from wreckon.functions.reports import MAINLAND_BOUNDS, coordinate_status
from wreckon.operators.cleaning import (
    audit_cleaning,
    audit_timestamps,
    group_duplicates,
    drop_unused,
    parse_times,
    filter_by_bounding_box,
)
from wreckon.operators.columns import get_data_columns
from wreckon.operators.features import with_derived_features
from wreckon.operators.imputation import impute
from wreckon.operators.profiling import column_types, describe_numbers, missing_shares
from wreckon.operators.sketches import approximate_quartiles, frequent_values
from wreckon.plans.cleaning import CLEANED, run_cleaning
from wreckon.schema import LAT, LNG, ROW_ID
from wreckon.sources.store import ResultStore
from wreckon.sources.tables import read_accidents, read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and each report column's position and data type."""
    return column_types(read_accidents(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    return missing_shares(read_accidents(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return describe_numbers(read_accidents(spark, data_dir))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's quartiles in a single pass, with a rank error of at most 0.1%."""
    return approximate_quartiles(read_accidents(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the cities, streets and weather conditions in at least 0.2% of reports."""
    return frequent_values(read_accidents(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three timestamp columns and count the invalid values in each report."""
    return audit_timestamps(read_accidents(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the report columns that no analysis uses."""
    return drop_unused(read_accidents(spark, data_dir))


def _impute_by_type(
    spark: SparkSession, data_dir: str, *data_types: type[DataType]
) -> DataFrame:
    reports = drop_unused(parse_times(read_accidents(spark, data_dir)))
    return impute(reports.select(ROW_ID, *get_data_columns(reports, *data_types)))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained numeric columns, imputing missing values with each column's exact median."""
    return _impute_by_type(spark, data_dir, NumericType)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained string and boolean columns, imputing missing values with each column's mode."""
    return _impute_by_type(spark, data_dir, StringType, BooleanType)


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each distinct report, with its last row id and occurrence count."""
    return group_duplicates(read_accidents(spark, data_dir))


def coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report's raw coordinates as missing, or inside or outside the mainland bounding box."""
    return read_accidents(spark, data_dir).select(
        ROW_ID, LAT, LNG, coordinate_status().alias("status")
    )


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row ids and raw coordinates of reports inside the mainland bounding box."""
    return filter_by_bounding_box(
        read_table(spark, data_dir, "accidents"), MAINLAND_BOUNDS
    ).select(ROW_ID, LAT, LNG)


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the reports: parse timestamps, drop unused columns, impute missing values and deduplicate."""
    return run_cleaning(
        read_accidents(spark, data_dir), ResultStore.scratch(spark, "cleaning")
    ).read(CLEANED)


def clean_accidents_in_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reports that fall inside the mainland bounding box after imputation."""
    store = ResultStore.scratch(spark, "cleaning")
    return run_cleaning(read_accidents(spark, data_dir), store, MAINLAND_BOUNDS).read(
        CLEANED
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and null counts after each cleaning stage, including the mainland bounds filter."""
    return audit_cleaning(read_accidents(spark, data_dir), MAINLAND_BOUNDS)


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar, time-of-day, place, duration and ``is_severe`` features for each report."""
    calendar_columns = (
        "hour",
        "day_of_week",
        "month",
        "year",
        "is_weekend",
        "time_of_day",
    )
    features = with_derived_features(read_accidents(spark, data_dir))
    return features.select(
        ROW_ID, *calendar_columns, "place", "duration_min", "is_severe"
    )
