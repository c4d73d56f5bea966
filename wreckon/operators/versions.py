"""Report versioning: deduplicate to the latest version per accident and compute changes from corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.operators.ranking import get_latest_per_key
from wreckon.operators.skew import broadcast_if_small
from wreckon.runtime import materialize_small
from wreckon.schema import FEED_TYPES, ROW_ID

ACCIDENT_KEY = "accident_id"

# Versions are ordered by send time, with ties broken by message id. Both are null for batch-loaded
# reports, so any message supersedes them.
VERSION_COLUMNS = ("sent_at", "message_id")

_HOT_KEY_THRESHOLD = 1_000


def get_null_key_rows(reports: DataFrame) -> DataFrame:
    """Return the rows with a null accident id, which cannot be versioned."""
    return reports.filter(F.col(ACCIDENT_KEY).isNull())


def deduplicate_hot_keys(reports: DataFrame) -> DataFrame:
    """Drop rows with a null accident id and keep only the last loaded report for each hot key.

    The result can be shuffled by accident id without skew overloading a task.
    """
    reports = reports.filter(F.col(ACCIDENT_KEY).isNotNull())
    counts = reports.groupBy(ACCIDENT_KEY).agg(
        F.count("*").alias("n"), F.max(ROW_ID).alias("_last")
    )
    hot_keys = materialize_small(
        counts.filter(F.col("n") > _HOT_KEY_THRESHOLD).drop("n")
    )
    joined = reports.join(broadcast_if_small(hot_keys), ACCIDENT_KEY, "left")
    return joined.filter(
        F.col("_last").isNull() | (F.col(ROW_ID) == F.col("_last"))
    ).select(reports.columns)


def get_latest_reports(
    reports: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the last loaded report per accident, replacing ``row_id`` with null ``VERSION_COLUMNS``.

    Input already partitioned by ``partition_columns`` is not reshuffled. Those columns must be
    functionally dependent on the accident id.
    """
    latest = get_latest_per_key(
        reports.filter(F.col(ACCIDENT_KEY).isNotNull()),
        [*partition_columns, ACCIDENT_KEY],
        [ROW_ID],
    )
    return latest.drop(ROW_ID).withColumns(
        {name: F.lit(None).cast(FEED_TYPES[name]) for name in VERSION_COLUMNS}
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each accident."""
    return get_latest_per_key(
        messages.filter(F.col(ACCIDENT_KEY).isNotNull()),
        [ACCIDENT_KEY],
        VERSION_COLUMNS,
    )


def select_upserts(
    target: DataFrame, latest_messages: DataFrame, tracked_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the messages that update or insert a row in ``target``, dropping stale and replayed ones.

    ``latest_messages`` is the output of ``get_latest_messages``. The ``replaced`` struct holds the
    existing row's version and ``tracked_columns``, and is null for inserts.
    """
    existing = target.select(
        ACCIDENT_KEY, F.struct(*VERSION_COLUMNS, *tracked_columns).alias("replaced")
    )
    existing_version = F.struct(
        *[F.col("replaced")[name].alias(name) for name in VERSION_COLUMNS]
    )
    return latest_messages.join(existing, ACCIDENT_KEY, "left").filter(
        F.struct(*VERSION_COLUMNS) > existing_version
    )


def compute_count_deltas(changes: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the net change ``n`` in each group's count, omitting unchanged groups.

    ``changes`` is the output of ``select_upserts``, with ``group_columns`` tracked in ``replaced``.
    """
    increment = F.struct(*group_columns, F.lit(1).alias("n"))
    previous_group = [F.col("replaced")[name].alias(name) for name in group_columns]
    decrement = F.struct(
        *previous_group, (-F.col("replaced").isNotNull().cast("int")).alias("n")
    )
    deltas = changes.select(F.inline(F.array(increment, decrement)))
    return (
        deltas.groupBy(*group_columns)
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") != 0)
    )
