"""Deterministic, bounded-size sampling for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.operators.columns import named
from wreckon.operators.ranking import get_top_n_per_group
from wreckon.runtime import materialize

_HASH_RANGE = 1 << 52
_OVERSAMPLE_ROWS = 100


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    group_size: Column,
    seed: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per group using a hash of their values.

    ``group_size`` is the row count of each row's group. It lets each task prefilter nearly all
    unselected rows, so the ranking step processes only slightly more rows than it returns.
    """
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_HASH_RANGE))
    candidates_df = df.filter(
        row_hash / _HASH_RANGE * group_size < 1.25 * max_rows + _OVERSAMPLE_ROWS
    ).distinct()
    return get_top_n_per_group(
        candidates_df.withColumn("_ticket", row_hash),
        ["_ticket"],
        max_rows,
        "_draw",
        within,
    ).select(df.columns)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_labels: int,
    seed: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``max_labels`` labels and return ``doc_id``, ``text`` and ``label`` for their documents.

    Labels with a null id or a value other than 0 or 1 are ignored, and the rest are deduplicated.
    The sample is broadcast to avoid shuffling the corpus.
    """
    valid_labels = labels.select(
        named(id_column).alias("doc_id"), named(label_column).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sample = materialize(
        bounded_sample(valid_labels, max_labels, F.lit(valid_labels.count()), seed)
    )
    texts = docs.select(
        named(id_column).alias("doc_id"), named(text_column).alias("text")
    )
    return texts.join(F.broadcast(sample), "doc_id")
