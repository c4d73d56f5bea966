"""Tests for the quality rule ensemble: text statistics, compiled rules and held-out accuracy."""

from __future__ import annotations

import math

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
from wreckon.llm.quality import Condition, RuleEnsemble, fit_quality, score_quality
from wreckon.runtime import create_local_df
from wreckon.sources.tables import read_table

EMPTY_ENSEMBLE = RuleEnsemble(0.0, {})


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_statistics_match_hand_computed_values(spark):
    docs = texts(
        spark,
        ["Go go 42 ##\nGo go 42 ##\n\nÉtés fin.", None, LONG_TEXT, "no " * 200_000],
    )
    short, empty, long, repetitive = collect_ordered(
        score_quality(docs, EMPTY_ENSEMBLE), "statistics"
    )
    assert short.asDict() == pytest.approx(
        {
            "words": 10,
            "mean_word_length": 24 / 10,
            "words_per_line": 10 / 3,
            "letter_share": 15 / 24,
            "digit_share": 4 / 24,
            "punctuation_share": 1 / 24,
            "symbol_share": 4 / 24,
            "upper_case_letter_share": 3 / 15,
            "short_word_share": 4 / 10,
            "letterless_word_share": 4 / 10,
            "distinct_word_share": 6 / 10,
            "commonest_word_share": 2 / 10,
            "doubled_word_share": 0,
            "word_variety": math.log(7) / math.log(11),
            "repeated_line_share": 1 / 3,
            "repeated_line_text_share": 11 / 34,
            "unfinished_line_share": 2 / 3,
        }
    )
    assert (
        set(empty) == {0}
        and long.words == 150_000
        and repetitive.doubled_word_share == 199_999 / 200_000
    )


def test_compiled_rule_weights_sum_to_log_odds(spark):
    few_words = Condition("words", False, 2)
    mostly_uppercase = Condition("upper_case_letter_share", True, 0.5)
    model = RuleEnsemble(1.0, {(few_words,): -0.5, (mostly_uppercase, few_words): -2.0})
    scores = collect_ordered(
        score_quality(texts(spark, ["a b c", "A B C", "a b", "A B", "A b", ""]), model),
        "score",
    )
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-log_odds)) for log_odds in (1, 1, 0.5, -1.5, 0.5, 0.5)]
    )
    assert (
        str(model).splitlines()[1]
        == "-2.000 if upper_case_letter_share > 0.5 and words <= 2"
    )


def test_fit_learns_conjunction_with_few_rules(spark):
    cases = [(seed % 2, seed // 2 % 2) for seed in range(240)]
    values = [
        (str.upper if is_upper else str)(generate_text(i, 8 if is_short else 90))
        for i, (is_upper, is_short) in enumerate(cases)
    ]
    expected = [int(not (is_upper and is_short)) for is_upper, is_short in cases]
    docs = texts(spark, values)
    labels_df = labels(spark, enumerate(expected[:200]))
    model = fit_quality(docs, labels_df, max_labels=150)
    assert [
        int(score >= 0.7)
        for score in collect_ordered(score_quality(docs, model), "score")
    ] == expected
    assert len(model.weights) < 40 and any(len(rule) > 1 for rule in model.weights)
    assert (
        fit_quality(docs.repartition(7), labels_df.repartition(2), max_labels=150)
        == model
    )


def test_held_out_recall_meets_threshold_per_class(spark, data_dir):
    result_df = queries.quality_scores(spark, data_dir)
    rows = result_df.join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in 0, 1:
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.85
        )


def test_handles_edge_case_rows_and_labels(spark):
    docs = awkward(spark, "score", "statistics", "label", "features")
    labels_df = labels(
        spark,
        [
            (1, 0),
            (2, 0),
            (2, 0),
            (5, 1),
            (6, 1),
            (7, 1),
            (7, 0),
            (None, 1),
            (8, None),
            (99, 7),
        ],
    )
    rows = score_quality(docs, fit_quality(docs, labels_df)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 1 and row.label == "mine" for row in rows
    )


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4), ([(0, 1), (1, 0)], 1 / 2)],
)
def test_uninformative_training_data_falls_back_to_base_rate(spark, known, score):
    docs = texts(spark, ["the same", "the same"])
    model = fit_quality(docs, labels(spark, known))
    assert collect_ordered(score_quality(docs, model), "score") == pytest.approx(
        [score, score]
    )


def test_empty_input(spark):
    docs = make_empty_documents(spark)
    assert (
        score_quality(
            docs, fit_quality(docs, labels(spark, [(1, 1), (2, 0)]))
        ).collect()
        == []
    )
