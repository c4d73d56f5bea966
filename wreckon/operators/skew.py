"""Joins on skewed keys: broadcast the other side if it is small, otherwise salt the hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.runtime import materialize, create_local_df

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 1_000_000

# Maximum number of hot keys to broadcast. Any other key has less than 1 / MAX_HOT_KEYS of
# the rows, so its salt count can safely be looked up with a shuffle join.
MAX_HOT_KEYS = 50_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether a materialized DataFrame has at most ``max_rows`` rows."""
    return df.select().offset(max_rows).isEmpty()


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``max_rows`` rows.

    Larger ones fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(lookup) if is_small(lookup, max_rows) else lookup


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    salt_by: Sequence[str],
    how: str = "inner",
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a salted inner or left equi-join, limiting each task to about ``task_rows`` rows per key.

    ``key_counts`` has the join keys and ``size``, the key's row count in ``left``. Rows of a hot key
    are salted by a hash of ``salt_by``, and only that key's rows in ``right`` are replicated.
    """
    keys = [name for name in key_counts.columns if name != "size"]
    hot = key_counts.filter(F.col("size") > task_rows)
    hot = hot.select(
        *keys,
        F.lit(0).alias("_salt"),
        F.ceil(F.col("size") / task_rows).cast("int").alias("_salts"),
    )
    hottest_keys = hot.orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS).collect()
    if not hottest_keys:
        return left.join(right, keys, how)
    salt_lookups = [
        F.broadcast(create_local_df(left.sparkSession, hottest_keys, hot.schema))
    ]
    if len(hottest_keys) == MAX_HOT_KEYS:
        salt_lookups.append(materialize(hot.join(salt_lookups[0], keys, "left_anti")))

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        df = df.withColumn("_salt", F.lit(0))
        for lookup in salt_lookups:
            df = df.join(lookup, [*keys, "_salt"], "left").withColumn(
                "_pick", salt_fn(F.coalesce("_salts", F.lit(1)))
            )
            df = df.withColumn("_salt", F.col("_salt") + F.col("_pick")).drop(
                "_salts", "_pick"
            )
        return df

    salted_left = add_salt(left, lambda n_salts: F.pmod(F.hash(*salt_by), n_salts))
    replicated_right = add_salt(
        right, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")
