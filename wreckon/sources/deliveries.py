"""Write a table of CSV deliveries to a landing folder as individual files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def land_files(deliveries: DataFrame, landing_dir: str) -> None:
    """Write each row's ``csv_text`` as a file on shared storage, under a ``file_id=<id>`` partition."""
    deliveries.select("file_id", "csv_text").write.mode("append").partitionBy(
        "file_id"
    ).text(landing_dir)


def file_id(file_path: Column) -> Column:
    """Extract the file ID from a landed file's path, or return null for any other file."""
    return F.regexp_extract(file_path, r"/file_id=(-?\d+)/[^/]*\z", 1).try_cast(
        "bigint"
    )
