"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Texts are scanned once, and only their fingerprints are shuffled. Fingerprints are deduplicated
first, so exact duplicates count once. They are then bucketed so that any pair within the Hamming
distance threshold shares a bucket, and are compared within each bucket by ``bit_slices``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wreckon.arrays import Batches, to_column_matrix, register_pickle_by_value
from wreckon.geo.components import find_component_roots
from wreckon.llm.bit_slices import BITS, find_pairs_within_radius, unpack_bits
from wreckon.llm.components import connected_components
from wreckon.llm.groups import (
    mark_canonical_rows,
    filter_canonical_rows,
    relabel,
    row_key,
    materialize_with_row_ids,
)
from wreckon.llm.tasks import map_bytes, pieces
from wreckon.operators.columns import named
from wreckon.operators.skew import broadcast_if_small
from wreckon.runtime import materialize, create_local_df

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_ROWS = 2048


def _hash_shingles(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield shingle hashes chunk by chunk. A text with too few words yields one shorter shingle."""
    words, is_short = [], True
    for chunk in pieces(text):
        words += chunk.lower().split()
        if (num_shingles := len(words) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
                np.uint64,
                num_shingles,
            )
            words, is_short = words[num_shingles:], False
    if is_short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_hashes = 0
    for hashes in _hash_shingles(text, shingle_words):
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        num_hashes += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a bigint: the bitwise strict majority of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_bytes(
        text, partial(_compute_simhash, shingle_words=shingle_words), "bigint"
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return finer masks, so that any pair within ``radius`` matching on ``mask`` matches on at least one.

    The unmasked bits are split round-robin into ``radius + 2`` blocks, so at least two blocks must match.
    Masks are signed, like Spark's bigint.
    """
    free_bits = [
        1 << bit if bit < BITS - 1 else -1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    blocks = [sum(free_bits[block :: radius + 2]) for block in range(radius + 2)]
    return [mask | first | second for first, second in combinations(blocks, 2)]


def _bucket_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Bucket fingerprints by their masked bits, returning ``mask``, ``key`` and ``fingerprint``.

    Buckets larger than ``bucket_rows`` are split again on their unmasked bits without losing any pairs.
    This terminates after a few iterations, since n unmasked bits allow at most 2 ** n distinct fingerprints.
    """
    pending_df, masks, finished_dfs = (
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")),
        {0},
        [],
    )
    while True:
        refinements = [
            (mask, refined_mask)
            for mask in masks
            for refined_mask in _refine_mask(mask, radius)
        ]
        masks = {refined_mask for _, refined_mask in refinements}
        refinements_df = create_local_df(
            fingerprints.sparkSession, refinements, "mask bigint, finer bigint"
        )
        bucketed_df = pending_df.join(broadcast_if_small(refinements_df), "mask")
        bucketed_df = bucketed_df.selectExpr(
            "finer AS mask", "fingerprint & finer AS key", "fingerprint"
        )
        max_free_bits = max((~mask % (1 << BITS)).bit_count() for mask in masks)
        if 1 << max_free_bits <= bucket_rows or max_free_bits < radius + 2:
            break
        oversized_df = materialize(
            bucketed_df.groupBy("mask", "key")
            .count()
            .filter(F.col("count") > bucket_rows)
        )
        if oversized_df.isEmpty():
            break
        oversized_df = broadcast_if_small(oversized_df)
        finished_dfs.append(
            bucketed_df.join(oversized_df, ["mask", "key"], "left_anti")
        )
        pending_df = materialize(
            bucketed_df.join(oversized_df, ["mask", "key"], "left_semi").distinct()
        )
    return reduce(DataFrame.unionByName, finished_dfs, bucketed_df)


def _iter_complete_buckets(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches at bucket boundaries, yielding fingerprints and each one's bucket end offset."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [carryover, to_column_matrix(batch, ["mask", "key", "fingerprint"])]
        )
        bucket_ends = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        last_boundary = bucket_ends.max(initial=0)
        yield rows[2, :last_boundary], np.repeat(
            bucket_ends, np.diff(bucket_ends, prepend=0)
        )
        carryover = rows[:, last_boundary:]
    yield carryover[2], np.full(carryover.shape[1], carryover.shape[1])


def build_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values that span each near-duplicate group.

    The connected components are the same as for all pairs within ``radius``. Each task reduces its
    pairs to star graphs, so it emits fewer edges than it reads rows.
    """
    if not 0 <= radius <= BITS - 2:
        raise ValueError(f"The distance must lie between 0 and {BITS - 2} bits.")

    def emit_edges(batches: Batches) -> Batches:
        for values, ends in _iter_complete_buckets(batches):
            nodes, roots = find_component_roots(
                values[find_pairs_within_radius(values.view(np.uint64), ends, radius)]
            )
            yield pa.record_batch(
                {"a": roots[nodes != roots], "b": nodes[nodes != roots]}
            )

    buckets_df = _bucket_fingerprints(fingerprints, radius, bucket_rows).repartition(
        "mask", "key"
    )
    return (
        buckets_df.sortWithinPartitions("mask", "key")
        .mapInArrow(emit_edges, "a bigint, b bigint")
        .distinct()
    )


def _select_representatives(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    hashed_df = docs.select(
        row_key(id_column, text_column).alias("row_key"),
        fingerprint(named(text_column), shingle_words).alias("fingerprint"),
    )
    hashed_df = materialize_with_row_ids(hashed_df)
    components_df = connected_components(
        build_spanning_edges(hashed_df.select("fingerprint").distinct(), max_distance)
    )
    grouped_df = relabel(
        hashed_df.withColumn("component", F.col("fingerprint")),
        "component",
        components_df,
        spread_by="serial",
    )
    return mark_canonical_rows(materialize(grouped_df), "component")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Exactly one row with that id is kept, even if the id is
    duplicated. Null and empty texts have fingerprint zero and are matched like any other. Null ids
    sort last. Other columns are not read, and empty input produces empty output.
    """
    marked_df = _select_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return marked_df.select(
        "doc_id",
        "fingerprint",
        F.col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to the one row per group that ``find_near_duplicates`` keeps, preserving all columns."""
    return filter_canonical_rows(
        docs,
        _select_representatives(
            docs, shingle_words, max_distance, id_column, text_column
        ),
        id_column,
        text_column,
    )


register_pickle_by_value(__name__)
