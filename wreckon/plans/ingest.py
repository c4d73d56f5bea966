"""Ingestion job: load source CSV files into one typed table and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wreckon.runtime import run_in_parallel
from wreckon.sources.csv_records import (
    CsvRecords,
    parse_records,
    pin_split_sizes,
    read_lines,
)
from wreckon.sources.csv_reports import (
    exported_reports,
    rejected_records,
    reports_in_load_order,
)
from wreckon.sources.store import Commit, ResultStore

REPORTS_TABLE = "reports"
REJECTED_TABLE = "rejected_records"


def read_csv(spark: SparkSession, path: str) -> CsvRecords:
    """Read records from a CSV file with a header row, or from all files under a directory."""
    pin_split_sizes(spark)
    return parse_records(read_lines(spark.read, path))


def run_ingest(csv_path: str, store: ResultStore, keep_row_ids: bool = False) -> Commit:
    """Publish ``reports`` and ``rejected_records``, both including the source file and record number.

    ``row_id`` is assigned in load order, or read from the files if ``keep_row_ids`` is set.
    """
    parse_reports = exported_reports if keep_row_ids else reports_in_load_order
    with store.run() as run:
        records = read_csv(store.spark, csv_path)
        run_in_parallel(
            store.spark,
            lambda: run.write(REPORTS_TABLE, parse_reports(records)),
            lambda: run.write(REJECTED_TABLE, rejected_records(records)),
        )
    return run
