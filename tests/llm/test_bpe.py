"""Test BPE encoding and decoding against the tokenizers library, and backtracking against naive merging."""

from __future__ import annotations

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    awkward,
    make_empty_documents,
    get_physical_plan,
)
from wreckon.llm import queries
from wreckon.llm.backtracking import BacktrackingEncoder
from wreckon.llm.bpe import Codec
from wreckon.llm.memo import BoundedCache
from wreckon.runtime import create_local_df
from wreckon.sources.tables import read_table

FRAGMENTS = [
    *"aAsS'’ \t\n\x00\x1c\x85\xa0\u2003\u0301\u212aΣςİßéñ中🙂1٣½.,!<>/|_",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'ll",
        "'RE",
        "the",
        "ing",
        "aaaaaaa",
        "  ",
    ],
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(st.characters(codec="utf-8"), max_size=3)
).map("".join)


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[Codec, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return Codec(path), Tokenizer.from_file(str(path))


def library_round_trip(reference: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def apply_merges_naive(word: str, merges: list[tuple[str, str]]) -> list[str]:
    parts = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(parts, parts[1:]))
        if pair in merges
    ]:
        _, pos = min(candidates)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            merges.append((left, right))
            tokens.append(left + right)
    encoder = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for _ in range(200):
        word = "".join(rng.choices(tokens, k=rng.randint(1, 8)))
        assert [
            tokens[token_id] for token_id in encoder.encode(word)
        ] == apply_merges_naive(word, merges)


@given(TEXTS)
@settings(max_examples=1500, deadline=None)
def test_arbitrary_text_matches_reference(pair, text):
    codec, reference = pair
    ids, decoded = library_round_trip(reference, text)
    assert codec.encoder.encode(text.encode()) == pack_ids(ids)
    assert codec.decoder.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        decoded
    ]


def test_all_latin1_character_pairs_match_reference(pair):
    codec, reference = pair
    text = " ".join(f"{a:c}{b:c} s{a:c}{b:c}" for a in range(256) for b in range(256))
    assert codec.encoder.encode(text.encode()) == pack_ids(
        library_round_trip(reference, text)[0]
    )


def test_bounded_cache_respects_size_limits():
    cache = BoundedCache(len, max_entries=8)
    assert [cache["x" * size] for size in [*range(30), 999]] == [*range(30), 999]
    assert len(cache) <= 8 and "" in cache and "x" * 999 not in cache


def test_very_long_word_matches_reference(pair):
    codec, reference = pair
    for word in "a" * 100_001, "thequick" * 20_000:
        assert codec.encoder.encode(word.encode()) == pack_ids(
            library_round_trip(reference, word)[0]
        )


@pytest.mark.parametrize("is_packed", [False, True])
def test_edge_case_rows_round_trip_without_truncation(spark, pair, is_packed):
    codec, reference = pair
    encoded = codec.encode(
        awkward(spark, "token_ids", "n_tokens", "_source"), packed=is_packed
    )
    result = codec.decode(encoded.withColumn("ids", encoded.token_ids))
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids, decoded = library_round_trip(reference, text)
        expected.append(
            (doc_id, "mine", pack_ids(ids) if is_packed else ids, len(ids), decoded)
        )
    actual = result.select("doc_id", "_source", "ids", "n_tokens", "decoded").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert codec.encode(make_empty_documents(spark), round_trip=True).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, pair):
    codec, reference = pair
    df = create_local_df(
        spark,
        [(0, None), (1, [600, None, -1, 10**6, 700]), (2, [])],
        "n int, token_ids array<int>",
    )
    assert [text for _, text in sorted(codec.decode(df).collect())] == [
        "",
        reference.decode([600, 700]),
        "",
    ]


def test_unsupported_tokenizer_is_rejected(tmp_path):
    spec = json.loads(
        get_tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps({**spec, "pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        Codec(tmp_path / "other.json")


def test_query_matches_reference(spark, data_dir):
    reference = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    expected = []
    for doc in read_table(spark, data_dir, "documents").collect():
        ids, decoded = library_round_trip(reference, doc.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(ids), decoded.encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    result = queries.bpe_round_trip(spark, data_dir)
    assert get_physical_plan(result).count("MapInArrow") == 1
    assert sorted(map(tuple, result.collect())) == sorted(expected)
