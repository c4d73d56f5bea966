"""Test language identification: held-out accuracy and rejection of unknown languages."""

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
from wreckon.llm.language import fit_languages, identify_languages
from wreckon.runtime import create_local_df
from wreckon.sources.tables import read_table

LATIN = "abdehiklmnoprstuvz"


def transliterate(text: str, alphabet: str) -> str:
    return text.translate(str.maketrans(LATIN, alphabet))


def cyrillic(text: str) -> str:
    return transliterate(text, "абдехиклмнопрстувз")


@pytest.fixture(scope="module")
def examples(spark):
    """Build training examples for two synthetic languages, the first of which uses two scripts."""
    rows = [
        (to_script(generate_text(seed)), "twin")
        for seed in range(30)
        for to_script in (str, cyrillic)
    ]
    rows += [
        (transliterate(generate_text(seed), LATIN[::-1]), "other") for seed in range(30)
    ]
    return create_local_df(
        spark,
        [*rows, (None, "ghost"), ("123", "ghost"), ("text", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples, centroids_per_language=2, sample_per_language=20)


def test_held_out_accuracy_meets_target(spark, data_dir):
    rows = (
        queries.language_id(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == 1000 and 200 < len(held_out) < 300
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_each_script_of_a_language_has_its_own_centroid(spark, model):
    assert model.languages == ("other", "other", "twin", "twin")
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)
    unseen = generate_text(99, 300)
    result = identify_languages(
        texts(
            spark,
            [unseen.upper(), cyrillic(unseen), transliterate(unseen, LATIN[::-1])],
        ),
        model,
    )
    assert collect_ordered(result, "language") == ["twin", "twin", "other"]
    assert min(collect_ordered(result, "score")) > 0.85


def test_unknown_language_is_rejected_but_reports_nearest_language(model):
    language, nearest, score = model.assess("Ταχίστη αλώπηξ βαφής ψημένη γη")
    assert language == "und" and nearest in model.languages and score < 0.3


def test_vectorizer_does_not_truncate_long_text(model):
    counts = model.vectorizer.counts(f"{LONG_TEXT} я")
    assert (counts >= model.vectorizer.counts("я")).all()
    assert (counts > model.vectorizer.counts(LONG_TEXT)).any()


def test_model_does_not_depend_on_partitioning(examples, model):
    refit_model = fit_languages(
        examples.repartition(5), centroids_per_language=2, sample_per_language=20
    )
    assert (
        np.array_equal(refit_model.centroids, model.centroids)
        and refit_model.max_distances == model.max_distances
    )


def test_handles_edge_case_rows(spark):
    docs = awkward(spark, "score", "language", "result")
    rows = identify_languages(docs, fit_languages(docs)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.result for row in rows} == {"mine"}
    assert {row.doc_id for row in rows if row.nearest_language == "und"} == {1, 2, 3, 8}
    assert all((row.score == 0) == (row.nearest_language == "und") for row in rows)


def test_empty_training_set_yields_undetermined_language(spark):
    model = fit_languages(make_empty_documents(spark))
    assert collect_ordered(
        identify_languages(texts(spark, ["words"]), model), "language"
    ) == ["und"]
    assert identify_languages(make_empty_documents(spark), model).collect() == []
