"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckon.operators.columns import nan_to_null


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, from a single file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested, uncleaned reports, converting NaN to null."""
    return nan_to_null(read_table(spark, data_dir, "accidents"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed messages for new or corrected reports, converting NaN to null."""
    return nan_to_null(read_table(spark, data_dir, "accident_feed"))


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard filter selections."""
    return read_table(spark, data_dir, "dashboard_filters")
