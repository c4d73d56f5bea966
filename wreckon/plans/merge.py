"""Jobs that upsert new and corrected reports into stored tables, touching only the affected buckets.

Each stored row records the version of its source message, so merges are idempotent: applying a
replayed or stale message is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.operators.features import with_calendar
from wreckon.operators.selections import CUBE_DIMENSIONS
from wreckon.operators.versions import (
    ACCIDENT_KEY,
    VERSION_COLUMNS,
    compute_count_deltas,
    get_latest_reports,
    select_upserts,
    get_latest_messages,
    deduplicate_hot_keys,
    get_null_key_rows,
)
from wreckon.runtime import run_in_parallel, materialize
from wreckon.schema import ROW_ID
from wreckon.sources.store import Commit, PendingCommit, ResultStore

ACCIDENTS_TABLE = "accidents"
QUARANTINED_REPORTS_TABLE = "quarantined_reports"
QUARANTINED_MESSAGES_TABLE = "quarantined_messages"
COUNTS_TABLE = "counts"
COUNTED_ACCIDENTS_TABLE = "counted_accidents"


def find_changes(
    store: ResultStore, table: str, messages: DataFrame, remember: Sequence[str]
) -> DataFrame:
    """Return the upserts from ``messages`` for a table keyed by accident id, materialized for reuse.

    ``remember`` lists the columns whose previous values are kept in ``replaced``; see ``select_upserts``.
    """
    latest_messages = materialize(get_latest_messages(messages))
    target = (
        store.latest.look_up(table, latest_messages)
        if table in store.tables()
        else latest_messages.filter(F.lit(False))
    )
    return materialize(select_upserts(target, latest_messages, remember))


def load_accidents(reports: DataFrame, store: ResultStore) -> Commit:
    """Publish the last loaded report per accident to ``accidents``, and quarantine reports without an id."""

    def build_initial_snapshot(
        bucketed_reports: DataFrame, bucket_column: str
    ) -> DataFrame:
        return get_latest_reports(bucketed_reports, [bucket_column]).withColumn(
            "outcome", F.lit("kept")
        )

    with store.run() as run:
        run_in_parallel(
            store.spark,
            lambda: run.write_keyed(
                ACCIDENTS_TABLE,
                deduplicate_hot_keys(reports),
                [ACCIDENT_KEY],
                reports.count(),
                build_initial_snapshot,
            ),
            lambda: run.write(QUARANTINED_REPORTS_TABLE, get_null_key_rows(reports)),
        )
    return run


def merge_messages(messages: DataFrame, store: ResultStore) -> Commit:
    """Upsert the messages that are newer than their stored report; quarantine those without an id.

    An accident's ``outcome`` becomes ``updated`` if it was in the initial load, otherwise ``inserted``.
    """
    in_initial_load = F.col("replaced.outcome").isin("kept", "updated")

    def upsert_accidents(run: PendingCommit) -> None:
        changes = find_changes(store, ACCIDENTS_TABLE, messages, remember=["outcome"])
        changes = changes.withColumn(
            "outcome", F.when(in_initial_load, "updated").otherwise("inserted")
        )
        run.upsert(ACCIDENTS_TABLE, changes.drop("replaced"), [ACCIDENT_KEY])

    with store.run() as run:
        run.keep(QUARANTINED_REPORTS_TABLE)
        run_in_parallel(
            store.spark,
            lambda: upsert_accidents(run),
            lambda: run.upsert(
                QUARANTINED_MESSAGES_TABLE,
                materialize(get_null_key_rows(messages).distinct()),
                ["message_id"],
            ),
        )
    return run


def load_counts(reports: DataFrame, store: ResultStore) -> Commit:
    """Publish ``counts`` of accidents by year, state and severity, including null groups.

    The narrow table ``counted_accidents`` records each accident's group, so that a correction can
    decrement the previous group's count without a full recomputation.
    """
    with store.run() as run:
        accident_groups = get_latest_reports(
            with_calendar(reports).select(ROW_ID, ACCIDENT_KEY, *CUBE_DIMENSIONS)
        )
        accident_groups = run.write_keyed(
            COUNTED_ACCIDENTS_TABLE, accident_groups, [ACCIDENT_KEY], reports.count()
        )
        run.write(
            COUNTS_TABLE,
            accident_groups.groupBy(*CUBE_DIMENSIONS).agg(F.count("*").alias("n")),
        )
    return run


def write_counts(
    run: PendingCommit, messages: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Apply ``messages`` to the stored ``counts`` by ``group_columns``, then write and return the result."""
    store = run.store
    is_first_run = COUNTED_ACCIDENTS_TABLE not in run.store.tables()
    changes = find_changes(
        store,
        COUNTED_ACCIDENTS_TABLE,
        with_calendar(messages).select(ACCIDENT_KEY, *VERSION_COLUMNS, *group_columns),
        remember=group_columns,
    )
    run.upsert(COUNTED_ACCIDENTS_TABLE, changes.drop("replaced"), [ACCIDENT_KEY])
    deltas = compute_count_deltas(changes, group_columns)
    counts = (
        deltas
        if is_first_run
        else deltas.unionByName(store.read(COUNTS_TABLE))
        .groupBy(*group_columns)
        .agg(F.sum("n").alias("n"))
    )
    return run.write(COUNTS_TABLE, counts.filter(F.col("n") > 0))


def refresh_counts(messages: DataFrame, store: ResultStore) -> Commit:
    """Incrementally update the counts written by ``load_counts`` with the changes in ``messages``."""
    with store.run() as run:
        write_counts(run, messages, CUBE_DIMENSIONS)
    return run
