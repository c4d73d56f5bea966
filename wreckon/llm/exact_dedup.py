"""Exact deduplication using content-defined chunking.

Text is split wherever a sliding-window hash falls below a threshold (Muthitacharoen et al., 2001),
so a passage produces the same chunks regardless of its offset. Chunks are shuffled once and compared
byte by byte with others of the same digest. Each document is then represented by its manifest, the
ordered list of its chunk ids. Two texts are equal if and only if their manifests are.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.arrays import register_pickle_by_value
from wreckon.llm.groups import (
    mark_canonical_rows,
    filter_canonical_rows,
    row_key,
    materialize_with_row_ids,
)
from wreckon.llm.tasks import CHUNK_LENGTH, map_bytes, text_or_empty
from wreckon.operators.columns import named
from wreckon.operators.skew import broadcast_if_small
from wreckon.runtime import materialize

MAX_BROADCAST_BYTES = 32 << 20

_WINDOW_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Match any whitespace run except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and digest settings. They do not affect which texts are considered duplicates."""

    min_bytes: int = 256
    mean_gap: int = 1024
    max_bytes: int = 8192
    digest_bits: int = 64

    def __post_init__(self):
        if not (
            1 <= self.min_bytes <= self.max_bytes
            and self.mean_gap > 1
            and 1 <= self.digest_bits <= 64
        ):
            raise ValueError(f"Impossible settings: {self}")

    def _landmarks(self, data: bytes) -> list[int]:
        """Return candidate boundaries: the end of each low-hash window (about 1 in ``mean_gap``) and of the text."""
        windows = np.ndarray(
            max(len(data) - _WINDOW_BYTES + 1, 0), "<u8", data, strides=1
        )
        candidates = []
        for start in range(0, len(windows), CHUNK_LENGTH):
            is_candidate = (
                windows[start : start + CHUNK_LENGTH] * _GOLDEN_RATIO
                < (1 << 64) // self.mean_gap
            )
            candidates += (
                np.flatnonzero(is_candidate) + start + _WINDOW_BYTES
            ).tolist()
        return [*candidates, len(data)]

    def split(self, data: bytes) -> list[bytes]:
        """Split the data into ordered chunks. Empty input produces one empty chunk."""
        candidates = self._landmarks(data)
        boundaries = [0]
        while len(boundaries) == 1 or boundaries[-1] < len(data):
            candidate = candidates[
                bisect_left(
                    candidates, boundaries[-1] + self.min_bytes, hi=len(candidates) - 1
                )
            ]
            boundaries.append(min(candidate, boundaries[-1] + self.max_bytes))
        return [data[start:end] for start, end in pairwise(boundaries)]


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space; null becomes an empty string."""
    return F.regexp_replace(text_or_empty(text), _WHITESPACE_PATTERN, " ")


def _split_into_chunks(
    docs: DataFrame, chunking: ChunkingConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return one row per chunk of each normalized text, with its ``position`` and ``digest``."""
    texts = docs.select(
        row_key(id_column, text_column).alias("row_key"),
        normalize_whitespace(named(text_column)).alias("text"),
    )
    chunk_array = map_bytes(F.col("text"), chunking.split, "array<binary>")
    chunked_docs = texts.select(
        "row_key", F.sha2("text", 256).alias("text_sha256"), chunk_array.alias("chunks")
    )
    chunks = chunked_docs.select(
        "row_key",
        "text_sha256",
        F.posexplode_outer("chunks").alias("position", "chunk"),
    )
    return chunks.withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - chunking.digest_bits)
    )


def _rank_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Deduplicate and sort the chunks of each digest, and return all but the first, numbered from 1."""
    distinct = chunks.groupBy("digest").agg(
        F.sort_array(F.collect_set("chunk")).alias("contents")
    )
    return distinct.select(
        "digest", F.posexplode("contents").alias("variant", "chunk")
    ).filter("variant > 0")


def build_chunk_manifests(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``row_key``, ``text_sha256`` and the chunk manifest (``recipe``) for every input row.

    Each chunk id consists of a digest and a variant. It uniquely identifies a byte string within
    this corpus, even when digests collide.
    """
    chunks = _split_into_chunks(docs, chunking, id_column, text_column)
    collisions = broadcast_if_small(
        materialize(_rank_hash_collisions(chunks)),
        MAX_BROADCAST_BYTES // chunking.max_bytes,
    )
    chunk_id = F.struct("digest", F.coalesce("variant", F.lit(0)).alias("variant"))
    # Identical rows are merged and counted only within their partition, which bounds the count.
    resolved_chunks = chunks.withColumn("split", F.spark_partition_id()).join(
        collisions, ["digest", "chunk"], "left"
    )
    manifests = resolved_chunks.groupBy("row_key", "text_sha256", "split").agg(
        F.sort_array(F.collect_set(F.struct("position", chunk_id.alias("id"))))[
            "id"
        ].alias("recipe"),
        F.count_if(F.col("position") == 0).cast("int").alias("repeats"),
    )
    exploded = manifests.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    return exploded.select("row_key", "text_sha256", "recipe")


def _mark_duplicates(
    docs: DataFrame, chunking: ChunkingConfig, id_column: str, text_column: str
) -> DataFrame:
    return mark_canonical_rows(
        materialize_with_row_ids(
            build_chunk_manifests(docs, chunking, id_column, text_column)
        ),
        "recipe",
    )


def exact_duplicates(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are duplicates if they are identical after ``normalize_whitespace``, so null equals empty.
    Each group keeps exactly one row with the smallest id, even if that row is repeated. Null ids sort
    last. Other columns are not read, and empty input returns an empty DataFrame.
    """
    marked = _mark_duplicates(docs, chunking, id_column, text_column)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, one per distinct text, with all columns unchanged."""
    return filter_canonical_rows(
        docs,
        _mark_duplicates(docs, chunking, id_column, text_column),
        id_column,
        text_column,
    )


register_pickle_by_value(__name__)
