"""Test token budgets against hand-computed values, and per-leaf sampling against a sort-based reference."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import awkward, make_empty_documents, get_physical_plan
from wreckon.llm import queries
from wreckon.llm.mixing import Level, Mixture, compute_leaf_budgets, mix
from wreckon.runtime import create_local_df
from wreckon.sources.tables import read_table

LEVELS = (
    Level("domain", {"web": 3, "books": 1, "spam": 0}),
    Level("lang", {"en": 2}),
    Level("source"),
)
LEAVES = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 50,
    ("web", "de", "c"): 1000,
    ("books", "en", "d"): 30,
    ("books", None, "e"): 100,
    ("spam", "en", "f"): 820,
}


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"tokens": 120}, {"a": 30, "b": 30, "c": 30, "d": 20, "e": 10}),
        # The shortfall in b and d is reallocated to their siblings a and e; the domain ratio stays 3:1.
        ({"tokens": 400}, {"a": 150, "b": 50, "c": 100, "d": 30, "e": 70}),
        # The books domain is exhausted, so web gets the remaining 870 tokens, split 2:1 by language.
        ({"tokens": 1000}, {"a": 530, "b": 50, "c": 290, "d": 30, "e": 100}),
        (
            {"tokens": 1000, "max_epochs": 2},
            {"a": 400, "b": 100, "c": 250, "d": 60, "e": 190},
        ),
        ({"share": 1.0}, {"a": 1000, "b": 50, "c": 1000, "d": 30, "e": 100}),
        ({"tokens": 7}, {"a": 2, "b": 1, "c": 2, "d": 1, "e": 1}),
        ({"tokens": 0}, dict.fromkeys("abcde", 0)),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, options, expected
):
    leaves = create_local_df(spark, LEAVES.items(), "path array<string>, tokens bigint")
    assert {
        row.path[2]: row.budget
        for row in compute_leaf_budgets(leaves, Mixture(LEVELS, **options)).collect()
    } == expected


@pytest.mark.parametrize("documents", [200, 70_000])
def test_each_leaf_samples_shortest_seeded_prefix_that_meets_budget(spark, documents):
    docs = spark.range(documents).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(1 + id % 7)) AS text",
        "if(id % 40 = 0, 'small', 'hot') AS source",
    )
    mixture = Mixture(
        [Level("source", {"hot": 9, "small": 1})],
        tokens=documents * 5 // 2,
        max_epochs=3,
        seed=7,
    )
    sort_keys = [
        F.xxhash64(F.xxhash64(F.lit(7), "doc_id", "text"), F.lit(epoch))
        for epoch in range(3)
    ]
    rows = docs.withColumn("places", F.array(*sort_keys)).collect()
    expected = set()
    for source, remaining_tokens in ("hot", mixture.tokens * 9 // 10), (
        "small",
        mixture.tokens // 10,
    ):
        candidates = sorted(
            (n, row.places[n], row.doc_id)
            for row in rows
            if row.source == source
            for n in range(3)
        )
        for epoch, _, doc_id in candidates:
            if remaining_tokens > 0:
                expected.add((doc_id, epoch))
                remaining_tokens -= 1 + doc_id % 7
    actual = mix(docs.repartition(5), mixture).select("doc_id", "epoch").collect()
    assert sorted(map(tuple, actual)) == sorted(expected) and {
        epoch for _, epoch in actual
    } == {0, 1, 2}


def test_handles_edge_case_rows(spark):
    docs = awkward(spark, "path", "tokens", "epoch", "_plan", "_size", "ticket")
    two_epoch_mixture = Mixture([Level("lang"), Level("source")], share=5, max_epochs=2)
    unannotated_df = mix(docs, two_epoch_mixture, annotate=False)
    assert Counter(unannotated_df.collect()) == Counter(
        2 * [row for row in docs.collect() if (row.text or "").strip()]
    )
    char_count_rows = (
        mix(docs, two_epoch_mixture, tokens=F.col("n_chars"))
        .filter("doc_id = 4")
        .collect()
    )
    assert sorted((row.epoch, row.n_tokens, row.path) for row in char_count_rows) == [
        (0, 3, "mine"),
        (1, 3, "mine"),
    ]
    assert mix(make_empty_documents(spark), two_epoch_mixture).collect() == []


def test_invalid_config_is_rejected():
    with pytest.raises(ValueError, match="weights"):
        Level("source", {"a": -1})
    with pytest.raises(ValueError, match="epoch"):
        Mixture(LEVELS, max_epochs=0)


def test_query_matches_target_weights_without_python_udfs_or_shuffle(spark, data_dir):
    result = queries.source_mixture(spark, data_dir)
    assert not re.search(r"Python|Arrow|\bExchange", get_physical_plan(result))
    corpus_tokens = sum(
        len(doc.text.split())
        for doc in read_table(spark, data_dir, "documents").collect()
    )
    shares = {
        domain: tokens / (0.8 * corpus_tokens)
        for domain, tokens in result.groupBy("domain").sum("n_tokens").collect()
    }
    for domain, weight in {
        "web": 0.45,
        "books": 0.2,
        "news": 0.15,
        "science": 0.2,
    }.items():
        assert weight - 1e-5 <= shares[domain] < weight + 0.06
