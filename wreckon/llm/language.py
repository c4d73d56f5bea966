"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Each language has several
centroids, fitted with spherical k-means, to cover its different scripts and registers.
A text is assigned the language of the centroid with the highest cosine similarity, unless it is
much farther from that centroid than the language's training texts are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.arrays import Batches, from_binary, register_pickle_by_value
from wreckon.llm.characters import build_character_table, look_up
from wreckon.llm.clustering import k_means
from wreckon.llm.frames import with_struct_fields
from wreckon.llm.samples import bounded_sample
from wreckon.llm.tasks import broadcast_model, map_text, pieces
from wreckon.operators.columns import named
from wreckon.operators.vector_sum import sum_vectors

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
MAX_CENTROIDS = 1024
DISTANCE_BINS = 1000

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _fold_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


@dataclass(frozen=True)
class Vectorizer:
    """A hashing TF-IDF vectorizer. ``alphabet`` lowercases letters and maps other characters to spaces."""

    alphabet: np.ndarray
    idf: np.ndarray

    @classmethod
    def with_idf(cls, idf: ArrayLike) -> Vectorizer:
        """Create a vectorizer with the given IDF weights, one per feature."""
        return cls(
            build_character_table(_fold_character, np.uint32),
            np.asarray(idf, np.float32),
        )

    def counts(self, text: str) -> np.ndarray:
        """Count hashed character n-grams, with each word delimited by a single space on both sides."""
        counts = np.zeros(NUM_FEATURES, np.int32)
        for chunk in pieces(text):
            letters = look_up(self.alphabet, f"  {chunk} ")
            is_letter = letters != _SPACE
            letters = letters[1:][is_letter[1:] | is_letter[:-1]]
            hashes = [letters * _HASH_MULTIPLIER]
            for offset in range(1, MAX_NGRAM_LENGTH):
                prefix_hashes = hashes[-1][:-1]
                hashes.append(
                    (prefix_hashes ^ prefix_hashes >> 15 ^ letters[offset:])
                    * _HASH_MULTIPLIER
                )
            np.add.at(counts, np.concatenate(hashes) >> 32 - FEATURE_BITS, np.int32(1))
        return counts

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and their L2-normalized TF-IDF weights."""
        counts = self.counts(text)
        features = np.flatnonzero(counts > 0)
        weights = (1 + np.log(counts[features], dtype=np.float32)) * self.idf[features]
        return features, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one ``centroids`` column per entry of ``languages``, and per-language rejection thresholds."""

    vectorizer: Vectorizer
    languages: tuple[str, ...]
    centroids: np.ndarray
    max_distances: dict[str, float]

    def assess(self, text: str) -> tuple[str, str, float]:
        """Return the predicted language (``und`` if rejected), the nearest language, and its cosine similarity."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0
        features, weights = self.vectorizer.vector(text)
        similarities = weights @ self.centroids.take(features, axis=0)
        nearest = self.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        return (
            (
                nearest
                if 1 - score <= self.max_distances.get(nearest, 1.0)
                else UNDETERMINED
            ),
            nearest,
            score,
        )

    def assessment(self, spark: SparkSession, text: Column) -> Column:
        """Apply ``assess`` to a text column and return a struct column."""
        broadcast = broadcast_model(spark, self)
        schema = "struct<language: string, nearest_language: string, score: double>"
        return map_text(text, lambda value: broadcast.value.assess(value), schema)


def _iter_texts(batch: pa.RecordBatch | pa.Table) -> Iterator[str]:
    return (
        cell.as_buffer().to_pybytes().decode(errors="replace")
        for cell in batch.column("text")
    )


def _fit_vectorizer(examples: DataFrame, num_docs: int) -> Vectorizer:
    unweighted = Vectorizer.with_idf(np.ones(NUM_FEATURES))
    broadcast = broadcast_model(examples.sparkSession, unweighted)

    def count_doc_frequencies(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            doc_frequencies = np.zeros(NUM_FEATURES, np.int32)
            for text in _iter_texts(batch):
                doc_frequencies += broadcast.value.counts(text) > 0
            yield doc_frequencies

    doc_frequencies = sum_vectors(
        examples.select("text"), count_doc_frequencies, NUM_FEATURES
    )
    return replace(
        unweighted,
        idf=(1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32),
    )


def _fit_centroids(
    sample: DataFrame, vectorizer: Vectorizer, num_clusters: int, seed: int
) -> LanguageModel:
    broadcast = broadcast_model(sample.sparkSession, vectorizer)

    def cluster_texts(texts: pa.Table) -> pa.Table:
        points = np.zeros((texts.num_rows, NUM_FEATURES), np.float32)
        for point, text in zip(points, _iter_texts(texts.sort_by("text")), strict=True):
            features, weights = broadcast.value.vector(text)
            point[features] = weights
        centroids = [
            centroid.tobytes()
            for centroid in k_means(points, num_clusters, seed, on_sphere=True)
        ]
        return pa.table(
            {"language": texts["language"][: len(centroids)], "centroid": centroids}
        )

    fitted = (
        sample.groupBy("language")
        .applyInArrow(cluster_texts, "language string, centroid binary")
        .toArrow()
    )
    fitted = fitted.sort_by("language")
    centroids = np.stack(
        [from_binary(cell, np.float32) for cell in fitted["centroid"]], axis=1
    )
    return LanguageModel(
        vectorizer, tuple(fitted["language"].to_pylist()), centroids, {}
    )


def _fit_distances(
    examples: DataFrame, model: LanguageModel, rejection_rate: float
) -> dict[str, float]:
    """Fit per-language distance thresholds that reject at most ``rejection_rate`` of correctly classified texts."""
    scored = examples.select(
        "language",
        model.assessment(examples.sparkSession, F.col("text")).alias("assessment"),
    )
    distance_bin = F.ceil((1 - F.col("assessment.score")) * DISTANCE_BINS)
    bin_if_correct = F.when(
        F.col("language") == F.col("assessment.nearest_language"), distance_bin
    )
    histograms = {language: np.zeros(DISTANCE_BINS + 1) for language in model.languages}
    for language, bin_index, count in (
        scored.groupBy("language", bin_if_correct).count().collect()
    ):
        if bin_index is not None:
            histograms[language][bin_index] = count
    return {
        language: float(
            np.searchsorted(counts.cumsum(), (1 - rejection_rate) * counts.sum())
            / DISTANCE_BINS
        )
        for language, counts in histograms.items()
    }


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 400,
    rejection_rate: float = 0.002,
    seed: int = 42,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on labeled rows whose text contains a letter. With no such rows, it always predicts ``und``.

    Document frequencies and rejection thresholds use all of those rows. Only the centroids are
    fitted on a sample, of at most ``sample_per_language`` distinct texts, in one task per language.
    """
    examples = docs.select(
        named(language_column).cast("string"), named(text_column).cast("string")
    )
    examples = examples.toDF("language", "text").filter(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    doc_counts = dict(
        examples.groupBy("language").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"A model holds at most {MAX_CENTROIDS} centroids; ask for fewer per language."
        )
    vectorizer = _fit_vectorizer(examples, sum(doc_counts.values()))
    if not doc_counts:
        return LanguageModel(
            vectorizer, (), np.zeros((NUM_FEATURES, 0), np.float32), {}
        )

    population = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("language")]
    sample = bounded_sample(
        examples, sample_per_language, population, seed, within=["language"]
    )
    model = _fit_centroids(sample, vectorizer, centroids_per_language, seed)
    return replace(model, max_distances=_fit_distances(examples, model, rejection_rate))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``nearest_language``, its cosine similarity ``score``, and ``language`` (``und`` if too distant).

    Only the text column is used, in full and with no shuffle. Texts that are null or have no letters
    get ``und`` in both language columns and a score of 0. Ties go to the language that sorts first.
    Returns one row per input row, including duplicates; empty input gives empty output. Other columns
    are preserved, but any with the same name as an output column are overwritten.
    """
    return with_struct_fields(
        docs, model.assessment(docs.sparkSession, named(text_column))
    )


register_pickle_by_value(__name__)
