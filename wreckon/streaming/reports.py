"""Streaming jobs that ingest report files, maintain each report's latest version, and clean reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wreckon.functions.numbers import total
from wreckon.functions.reports import is_severe
from wreckon.operators.cleaning import clean_rows, fit_cleaning
from wreckon.operators.columns import get_data_columns
from wreckon.operators.features import prepare_for_dashboard
from wreckon.operators.versions import (
    ACCIDENT_KEY,
    VERSION_COLUMNS,
    get_latest_messages,
    get_null_key_rows,
)
from wreckon.plans.dashboard import PREPARED_TABLE_NAME
from wreckon.plans.ingest import REJECTED_TABLE
from wreckon.plans.merge import QUARANTINED_MESSAGES_TABLE
from wreckon.runtime import run_in_parallel, materialize, create_local_df
from wreckon.schema import REPORT_COLUMNS, ROW_ID
from wreckon.sources.csv_records import parse_records, read_lines
from wreckon.sources.csv_reports import rejected_records, reports_in_load_order
from wreckon.sources.store import PendingCommit, ResultStore
from wreckon.streaming.runner import (
    MAX_BATCH_BYTES,
    StreamJob,
    create_append_job,
    create_file_stream_reader,
    first_sightings,
    load_or_fit_tables,
    deduplicate_messages,
)

LATEST_REPORTS_TABLE = "latest_reports"
LAST_ROW_ID_TABLE = "last_row_id"


def _get_last_row_id(store: ResultStore) -> int:
    """Return the highest ``row_id`` assigned by the last micro-batch, falling back to the prepared table, then 0."""
    table = next(
        (
            name
            for name in (LAST_ROW_ID_TABLE, PREPARED_TABLE_NAME)
            if name in store.tables()
        ),
        None,
    )
    return (store.read(table).agg(F.max(ROW_ID)).first()[0] if table else None) or 0


def ingest_deliveries(
    csv_path: str, store: ResultStore, batch_bytes: int = MAX_BATCH_BYTES
) -> StreamJob:
    """Watch a directory and ingest each new CSV file into ``prepared_reports`` and ``rejected_records``.

    The store may be the one that ``run_preparation`` wrote. New reports continue its ``row_id``
    sequence and are also partitioned by year, so the dashboard reads both as one table.
    """

    def write_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        parsed_csv = parse_records(batch_df)
        last_row_id = _get_last_row_id(store)
        prepared_df = prepare_for_dashboard(
            reports_in_load_order(parsed_csv, last_row_id)
        )
        run_in_parallel(
            store.spark,
            lambda: commit.append(
                PREPARED_TABLE_NAME, prepared_df, partition_by=["year"]
            ),
            lambda: commit.append(REJECTED_TABLE, rejected_records(parsed_csv)),
            lambda: commit.write(
                LAST_ROW_ID_TABLE,
                parsed_csv.files.agg((last_row_id + total("n_records")).alias(ROW_ID)),
            ),
        )

    lines = read_lines(create_file_stream_reader(store.spark, batch_bytes), csv_path)
    return StreamJob(lines, store, PREPARED_TABLE_NAME, write_batch, extends=True)


def summarize_deliveries(
    prepared_df: DataFrame, file_column: str = "file_id"
) -> DataFrame:
    """Summarize the prepared table by source file: row counts, distinct places and the range of start times."""
    return prepared_df.groupBy(file_column).agg(
        F.count("*").alias("n_rows"),
        F.count("start_time").alias("n_timed"),
        F.sum("is_weekend").alias("n_weekend"),
        F.count_if(is_severe()).alias("n_severe"),
        F.count_distinct("place").alias("n_places"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def keep_latest(messages: DataFrame, store: ResultStore) -> StreamJob:
    """Maintain ``latest_reports``: each accident's latest message and its version count.

    Messages with a null accident key are deduplicated and appended to ``quarantined_messages``.
    Duplicates cannot change which message is latest, so the state store only holds the IDs needed
    to count versions.
    """
    columns = [
        ACCIDENT_KEY,
        "message_id",
        "sent_at",
        "n_versions",
        *[name for name in REPORT_COLUMNS if name != ACCIDENT_KEY],
    ]
    new_ids = deduplicate_messages(
        messages.select("message_id", ACCIDENT_KEY)
    ).withColumn("n_versions", F.lit(1))

    def upsert_latest(
        commit: PendingCommit, reports: DataFrame, version_counts: DataFrame
    ) -> None:
        if LATEST_REPORTS_TABLE in store.tables():
            existing_df = store.latest.look_up(LATEST_REPORTS_TABLE, version_counts)
            reports = reports.unionByName(existing_df)
            version_counts = version_counts.unionByName(
                existing_df.select(version_counts.columns)
            )
        version_totals = version_counts.groupBy(ACCIDENT_KEY).agg(
            F.sum("n_versions").alias("n_versions")
        )
        changes = get_latest_messages(reports.drop("n_versions")).join(
            version_totals, ACCIDENT_KEY
        )
        commit.upsert(
            LATEST_REPORTS_TABLE, materialize(changes.select(columns)), [ACCIDENT_KEY]
        )

    def write_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        reports = batch_df.filter("n_versions IS NULL")
        version_counts = batch_df.filter("n_versions = 1").select(new_ids.columns)
        quarantined_df = (
            get_null_key_rows(reports)
            .distinct()
            .join(get_null_key_rows(version_counts), "message_id", "left_semi")
        )
        run_in_parallel(
            store.spark,
            lambda: upsert_latest(
                commit, reports, version_counts.filter(F.col(ACCIDENT_KEY).isNotNull())
            ),
            lambda: commit.append(
                QUARANTINED_MESSAGES_TABLE, quarantined_df.drop("n_versions")
            ),
        )

    return StreamJob(
        messages.unionByName(new_ids, allowMissingColumns=True),
        store,
        LATEST_REPORTS_TABLE,
        write_batch,
    )


def clean_arrivals(
    messages: DataFrame, history: DataFrame, store: ResultStore
) -> StreamJob:
    """Append deduplicated reports to ``cleaned_reports``, imputing nulls with values fitted on ``history``."""

    def fit_fill_values(commit: PendingCommit) -> None:
        values = fit_cleaning(history)
        schema = clean_rows(history, values).select(*values).schema
        commit.write(
            "fill_values", create_local_df(store.spark, [values.values()], schema)
        )

    fill_values = (
        load_or_fit_tables(store, fit_fill_values).read("fill_values").first().asDict()
    )
    cleaned_df = clean_rows(messages.drop(*VERSION_COLUMNS), fill_values)
    # The state store compares keys bytewise; adding zero normalizes -0.0 to 0.0.
    cleaned_df = cleaned_df.withColumns(
        {name: F.col(name) + 0.0 for name in get_data_columns(cleaned_df, DoubleType)}
    )
    return create_append_job(first_sightings(cleaned_df), store, "cleaned_reports")
