"""Tests for lexicon-based toxicity scoring. The insults and their obfuscated variants are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    awkward,
    collect_ordered,
    make_empty_documents,
    generate_text,
    texts,
)
from wreckon.llm import queries
from wreckon.llm.folding import FoldingTables
from wreckon.llm.lexicon import ALLOWLIST_PHRASES, INSULTS, Matcher, Term
from wreckon.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from wreckon.runtime import create_local_df
from wreckon.sources.tables import read_table


@pytest.fixture(scope="module")
def folding():
    return FoldingTables()


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You IDIOTS!!", ["idiot"]),
        ("1d10t, id!ot, іdіоt, ｉｄｉｏｔ, id\u200biot, ídíöt, 𝐢𝐝𝐢𝐨𝐭", ["idiot"] * 7),
        ("$tup1d 1oser l0s3r", ["stupid", "loser", "loser"]),
        ("loser$$$ worthle$$", ["loser", "worthless"]),
        ("shut\n  up", ["shut up"]),
        ("closer to the oxymoron, 1000 of 5 dumbbells", []),
        ("The TRASH can, pond-scum and an idiot-proof lid", []),
        ("trash trash can trash", ["trash", "trash"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_uses(folding, text, expected):
    matches, _ = Matcher(folding, INSULTS, ALLOWLIST_PHRASES).scan(text)
    assert [term.text for term in matches] == expected


def test_strict_terms_are_accent_sensitive_and_highest_weight_takes_precedence(folding):
    terms = [Term("pé", 0.5, stem=True, strict=True), Term("péri", 0.9, strict=True)]
    matches, word_count = Matcher(folding, terms).scan("peri PÉRI péril pe\u0301ri")
    assert ([term.weight for term in matches], word_count) == ([0.9, 0.5, 0.9], 4)
    assert Matcher(folding, []).scan("no terms") == ([], 2)


def test_score_is_normalized_by_length(spark):
    model = ToxicityModel([Term("bad", 1.0), Term("meh", 0.5)], [], threshold=0.015)
    docs = texts(
        spark,
        ["bad meh " + "ok " * 48, "bad meh " + "ok " * 148, f"{LONG_TEXT} bad", None],
    )
    scored_df = score_toxicity(docs, model)
    assert collect_ordered(scored_df, "density") == pytest.approx(
        [1.5 / 100, 1.5 / 200, 1 / 150_051, 0]
    )
    assert collect_ordered(scored_df, "score")[:2] == pytest.approx([0.7, 1 - 0.3**0.5])
    assert collect_ordered(scored_df, "matches") == [
        ["bad", "meh"],
        ["bad", "meh"],
        ["bad"],
        [],
    ]


def test_fit_learns_stems_and_ignores_rare_words_from_near_duplicates(spark):
    rare_words = [
        f"{generate_text(seed, 1)}{generate_text(seed + 1, 1)}q" for seed in range(60)
    ]
    toxic = [
        f"{generate_text(seed)} grox{generate_text(seed, 1)} grox{generate_text(seed + 500, 1)}"
        for seed in range(30)
    ]
    toxic += [
        f"groxa groxo {' '.join(rare_words)} {generate_text(seed, 1)}"
        for seed in range(20)
    ]
    clean = [generate_text(seed) for seed in range(100, 400)]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))],
    )
    model = fit_toxicity(texts(spark, toxic + clean), labels_df)
    assert len(model.terms) - len(INSULTS) < 10
    unseen = [
        f"gr0xnew {generate_text(900)} groxing",
        generate_text(901),
        f"{' '.join(rare_words)} {generate_text(902, 600)}",
    ]
    assert collect_ordered(drop_toxic(texts(spark, unseen), model), "doc_id") == [1, 2]


def test_held_out_recall_meets_threshold_per_class(spark, data_dir):
    result_df = queries.toxicity_scores(spark, data_dir)
    rows = result_df.join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in (0, 0.98), (1, 0.85):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.toxic == label
                ]
            )
            >= min_recall
        )


def test_handles_edge_case_rows_and_labels(spark):
    docs = awkward(spark, "score", "label", "result")
    labels_df = labels(
        spark,
        [(1, 1), (2, 0), (2, 0), (5, 0), (6, 0), (7, 1), (7, 0), (None, 1), (8, None)],
    )
    model = fit_toxicity(docs, labels_df)
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {(row.score, row.label, row.result) for row in rows} == {(0, "mine", "mine")}
    assert sorted(drop_toxic(docs, model).collect(), key=str) == sorted(
        docs.collect(), key=str
    )


def test_fit_falls_back_to_default_lexicon_when_a_class_is_missing(spark):
    assert fit_toxicity(texts(spark, ["a"]), labels(spark, [(0, 1)])) == ToxicityModel()
    assert (
        fit_toxicity(make_empty_documents(spark), labels(spark, [])) == ToxicityModel()
    )
    assert score_toxicity(make_empty_documents(spark)).collect() == []
