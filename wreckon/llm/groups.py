"""Skew-safe operations on duplicate groups, where one group may hold a large part of the corpus.

Every step salts the rows of a group, using as many salt values as there are shuffle partitions.
Only one row per group and salt is shuffled to the task that combines a group's results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.llm.frames import get_unique_column_name
from wreckon.operators.columns import named
from wreckon.operators.ranking import get_top_n_per_group
from wreckon.operators.skew import is_small
from wreckon.runtime import materialize

MAX_BROADCAST_KEYS = 500_000


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the document id and a text digest, since ids may be null or duplicated."""
    digest = F.unhex(F.md5(named(text_column).cast("string")))
    return F.struct(named(id_column).alias("id"), digest.alias("digest"))


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique row id, ``serial``, and materialize the rows so that it is stable across retries."""
    return materialize(rows.withColumn("serial", F.monotonically_increasing_id()))


def _add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))


def relabel(
    rows: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each value of ``column`` that matches a ``node`` in ``labels`` with that node's ``label``."""
    salted = _add_salt(rows, spread_by)
    salted_labels = (
        salted.select(column, "salt")
        .distinct()
        .join(labels.withColumnRenamed("node", column), column)
    )
    joined = salted.join(salted_labels, [column, "salt"], "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(rows.columns)


def mark_canonical_rows(rows: DataFrame, group_column: str) -> DataFrame:
    """Add ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` to rows with a ``row_key`` and a ``serial``.

    Exactly one row per group is marked as kept: one with the smallest id, with nulls sorted last.
    """
    sort_key = F.struct(
        F.col("row_key.id").isNull().alias("nameless"), "row_key", "serial"
    )
    salted = _add_salt(rows, "serial")
    partials = salted.groupBy(group_column, "salt").agg(
        F.min(sort_key).alias("senior"), F.count("*").alias("size")
    )
    window = Window.partitionBy(group_column)
    totals = partials.select(
        group_column,
        "salt",
        F.min("senior").over(window).alias("keeper"),
        F.sum("size").over(window).alias("group_size"),
    )
    output_columns = {
        "doc_id": F.col("row_key.id"),
        "keep_id": F.col("keeper.row_key.id"),
        "kept": F.col("serial") == F.col("keeper.serial"),
    }
    return (
        salted.join(totals, [group_column, "salt"])
        .withColumns(output_columns)
        .drop("salt", "keeper")
    )


def filter_canonical_rows(
    docs: DataFrame, marked_rows: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_canonical_rows`` marked as kept, with all their columns.

    If at most ``MAX_BROADCAST_KEYS`` keys have a row to drop, they are broadcast to avoid shuffling the
    corpus. Otherwise the documents are shuffled once; the result is the same. Ties between rows with
    the same id and text are broken by a hash of the other columns.
    """
    key = get_unique_column_name(docs, "row_key")
    rank_column = get_unique_column_name(docs, "place")
    other_columns = [named(name) for name in docs.columns if name != text_column]
    tie_breaker = F.xxhash64(F.struct(*other_columns).cast("string"))

    def deduplicate_by_key(rows: DataFrame) -> DataFrame:
        return get_top_n_per_group(rows, [tie_breaker], 1, rank_column, [key]).drop(
            rank_column
        )

    keyed = docs.withColumn(key, row_key(id_column, text_column))
    by_key = marked_rows.groupBy(F.col("row_key").alias(key))
    key_flags = materialize(
        by_key.agg(
            F.bool_or("kept").alias("keeps"), F.bool_or(~F.col("kept")).alias("loses")
        )
    )
    drop_keys = key_flags.filter("loses").select(key)
    duplicate_keys = key_flags.filter("keeps AND loses").select(key)
    if not is_small(drop_keys, MAX_BROADCAST_KEYS):
        return (
            deduplicate_by_key(keyed)
            .join(key_flags.filter("keeps"), key, "left_semi")
            .drop(key)
        )
    canonical = keyed.join(F.broadcast(drop_keys), key, "left_anti")
    if not duplicate_keys.isEmpty():
        canonical = canonical.union(
            deduplicate_by_key(
                keyed.join(F.broadcast(duplicate_keys), key, "left_semi")
            )
        )
    return canonical.drop(key)
