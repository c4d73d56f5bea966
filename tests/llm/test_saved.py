"""Tests that models and indexes give the same results after a save/load round trip."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import make_empty_documents
from wreckon.llm import saved
from wreckon.llm.language import fit_languages, identify_languages
from wreckon.llm.lexicon import INSULTS, Term
from wreckon.llm.neighbors import nearest_neighbors
from wreckon.llm.quality import Condition, RuleEnsemble
from wreckon.llm.toxicity import ToxicityModel
from wreckon.llm.vector_index import build_index
from wreckon.runtime import create_local_df
from wreckon.sources.tables import read_table


@pytest.mark.parametrize(
    "model",
    [
        ToxicityModel((*INSULTS, Term("blöd", 0.3, True, True)), threshold=0.0123),
        ToxicityModel((), ()),
    ],
)
def test_toxicity_model_round_trips_and_rejects_overwrite(spark, tmp_path, model):
    path = str(tmp_path / "model")
    saved.save_toxicity(spark, model, path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        saved.save_toxicity(spark, ToxicityModel(), path)
    assert saved.load_toxicity(spark, path) == model


@pytest.mark.parametrize(
    "weights",
    [
        {},
        {
            (
                Condition("distinct_word_share", True, 0.5),
                Condition("symbol_share", False, 0.04),
            ): 1.6
        },
    ],
)
def test_quality_model_round_trips(spark, tmp_path, weights):
    path = str(tmp_path / "model")
    model = RuleEnsemble(-0.7, weights)
    saved.save_quality(spark, model, path)
    assert saved.load_quality(spark, path) == model


@pytest.mark.parametrize("has_examples", [True, False])
def test_loaded_centroids_give_the_same_languages_and_scores(
    spark, small_data_dir, tmp_path, has_examples
):
    docs = read_table(spark, small_data_dir, "documents")
    model = fit_languages(docs if has_examples else make_empty_documents(spark))
    saved.save_languages(spark, model, str(tmp_path))
    loaded = saved.load_languages(spark, str(tmp_path))
    assert loaded.max_distances == model.max_distances
    assert (
        identify_languages(docs, loaded).collect()
        == identify_languages(docs, model).collect()
    )


def test_loaded_index_finds_the_same_neighbors(spark, tmp_path):
    embeddings = np.random.default_rng(1).standard_normal((300, 24))
    vectors_df = create_local_df(
        spark, enumerate(embeddings), "vec_id bigint, embedding array<double>"
    )
    index = build_index(vectors_df, block_values=1000)
    queries_df = vectors_df.filter("vec_id < 5")
    saved.save_index(spark, index, str(tmp_path))
    neighbors = sorted(
        nearest_neighbors(saved.load_index(spark, str(tmp_path)), queries_df).collect()
    )
    assert len(neighbors) == 50 and neighbors == sorted(
        nearest_neighbors(index, queries_df).collect()
    )
