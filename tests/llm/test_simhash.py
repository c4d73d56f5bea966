"""Tests for SimHash near-duplicate detection against a brute-force reference implementation."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    awkward,
    collect_ordered,
    make_empty_documents,
    generate_text,
    texts,
)
from wreckon.llm import queries
from wreckon.llm.bit_slices import find_pairs_within_radius
from wreckon.llm.components import connected_components
from wreckon.llm.simhash import (
    _bucket_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
    build_spanning_edges,
)
from wreckon.runtime import create_local_df
from wreckon.sources.tables import read_table


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def distance(a: int, b: int) -> int:
    return ((a ^ b) % (1 << 64)).bit_count()


def make_clustered_fingerprints(
    count: int, bits: list[int], seed: int = 0
) -> list[int]:
    """Generate signed fingerprints by flipping a few of the given bits in one of three cluster centers."""
    rng = random.Random(seed)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flips = [rng.sample(bits, rng.randint(0, 6)) for _ in range(count)]
    fingerprints = {
        rng.choice(centers) ^ sum(1 << bit for bit in flipped_bits)
        for flipped_bits in flips
    }
    return sorted(np.array(list(fingerprints), np.uint64).view(np.int64).tolist())


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 40])
def test_bit_slices_find_exactly_the_pairs_within_radius_per_bucket(radius):
    fingerprints = make_clustered_fingerprints(400, list(range(0, 64, 3))) + [5, 5]
    boundaries = np.array([1, 2, 64, 65, 200, len(fingerprints)])
    bucket_ends = np.repeat(boundaries, np.diff(boundaries, prepend=0))
    actual = find_pairs_within_radius(
        np.array(fingerprints, np.int64).view(np.uint64), bucket_ends, radius
    )
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i] and distance(fingerprints[i], fingerprints[j]) <= radius
    ]
    assert expected and sorted(map(tuple, actual.T.tolist())) == expected


@pytest.mark.parametrize(
    ("radius", "bucket_rows"), [(2, 2048), (2, 8), (1, 8), (3, 32)]
)
def test_splitting_oversized_buckets_preserves_connectivity(spark, radius, bucket_rows):
    fingerprints = make_clustered_fingerprints(
        700, [*range(0, 64, 4), *range(3, 64, 12)]
    )
    df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = build_spanning_edges(df, radius, bucket_rows).collect()
    expected = reference_components(
        fingerprints,
        [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius],
    )
    assert 3 < len(set(expected.values())) < len(fingerprints)
    assert reference_components(fingerprints, edges) == expected


def test_bucket_sizes_do_not_exceed_limit(spark):
    df = create_local_df(
        spark,
        zip(make_clustered_fingerprints(700, list(range(0, 64, 4)))),
        "fingerprint bigint",
    )
    sizes_df = _bucket_fingerprints(df, 2, 32).groupBy("mask", "key").count()
    assert max(row["count"] for row in sizes_df.collect()) <= 32


def test_connected_components_labels_chains_stars_and_pairs(spark):
    nodes = random.Random(1).sample(range(-1000, 1000), 260)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[101:200]),
    ]
    edges += zip(nodes[200::2], nodes[201::2])
    labels = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), task_edges=20
        ).collect()
    )
    assert set(labels) == set(nodes)
    assert reference_components(nodes, labels.items()) == reference_components(
        nodes, edges
    )
    assert len(set(labels.values())) == 32


def test_query_matches_brute_force(spark, data_dir, tmp_path):
    similar_docs = texts(
        spark, [generate_text(5, num_words) for num_words in range(600, 1200, 6)]
    ).selectExpr("-1 - doc_id", "text")
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .union(similar_docs)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {
        doc.doc_id: reference_fingerprint(doc.text) for doc in docs.collect()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints, edges).items()
    ]
    assert sorted(
        row[:3] for row in queries.simhash_near_dedup(spark, str(tmp_path)).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_edge_case_fingerprints_match_reference(spark, size):
    rows = find_near_duplicates(awkward(spark), shingle_words=size).collect()
    expected = [
        (doc_id, reference_fingerprint(text, size))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(
        ((row.doc_id, row.fingerprint % (1 << 64)) for row in rows), key=str
    ) == sorted(expected, key=str)


def test_normalizes_only_ascii_case_and_whitespace(spark):
    docs = texts(
        spark,
        ["Two WORDS", "\ttwo\v\fwords ", "two\u00a0words", "É a", "é a", None, " "],
    )
    assert collect_ordered(find_near_duplicates(docs), "component_id") == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = awkward(spark, "fingerprint", "row_key", "place", "kept", "salt", "serial")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    assert sorted((row.doc_id for row in rows), key=str) == [-9, 1, 4, 5, 6, 7, 8, None]
    assert [row.text for row in rows if row.doc_id == 7] == [generate_text(3)]
    assert {row[-6:] for row in rows} == {("mine",) * 6}


def test_empty_input(spark):
    assert find_near_duplicates(make_empty_documents(spark)).count() == 0
