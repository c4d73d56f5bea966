"""Lexicon-based toxicity scoring, using the total weight of a text's matches per word.

The default lexicon is a short list of English insults. Fitting on labelled documents, in any
language, adds the words and stems that distinguish toxic texts and tunes the density threshold at
which a text is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.arrays import Batches, register_pickle_by_value
from wreckon.llm.folding import FoldingTables
from wreckon.llm.frames import with_struct_fields
from wreckon.llm.lexicon import ALLOWLIST_PHRASES, INSULTS, Matcher, Term
from wreckon.llm.samples import sample_labelled_texts
from wreckon.llm.tasks import broadcast_model, map_text, pieces, text_or_empty
from wreckon.operators.columns import named
from wreckon.runtime import materialize, scratch_scope

REJECTION_SCORE = 0.7

# Smoothing term added to the word count, so that one match in a short text does not give a high density.
PADDING_WORDS = 50

STEM_LENGTHS = range(3, 9)
MAX_WORD_LENGTH = 40
CONFIDENCE_Z_SCORE = 2.0
MIN_EVIDENCE = 0.3
VOTES_PER_TEXT = 2
WORDS_PER_TASK = 300_000
STEPS_PER_DOUBLING = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the density ``threshold`` (weight per word) at which the score reaches ``REJECTION_SCORE``."""

    terms: Sequence[Term] = INSULTS
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    threshold: float = 0.008


def _build_toxicity_column(
    docs: DataFrame, model: ToxicityModel, text_column: str, folding: FoldingTables
) -> Column:
    """Return a struct column of ``score``, the underlying ``density`` and the distinct ``matches``."""
    matcher = broadcast_model(
        docs.sparkSession, Matcher(folding, model.terms, model.exceptions)
    )
    threshold = model.threshold

    def score_text(text: str) -> tuple[float, float, list[str]]:
        matches, num_words = matcher.value.scan(text)
        density = sum(term.weight for term in matches) / (num_words + PADDING_WORDS)
        return (
            1 - (1 - REJECTION_SCORE) ** (density / threshold),
            density,
            sorted({term.text for term in matches}),
        )

    return map_text(
        named(text_column),
        score_text,
        "struct<score: double, density: double, matches: array<string>>",
    )


def _count_document_frequencies(
    examples: DataFrame, folding: FoldingTables
) -> DataFrame:
    """Count the ``toxic`` texts and total ``texts`` that contain each normalized ``word``."""
    broadcast_folding = broadcast_model(examples.sparkSession, folding)

    def flush_counts(counts: Counter, label: int) -> pa.RecordBatch:
        words = pa.array(counts, pa.string())
        doc_counts = np.fromiter(counts.values(), np.int64)
        counts.clear()
        return pa.record_batch(
            {"word": words, "toxic": doc_counts * label, "texts": doc_counts}
        )

    def count_partition(batches: Batches) -> Batches:
        counts_by_label = Counter(), Counter()
        for batch in batches:
            for text, label in zip(
                batch.column("text"), batch.column("label").to_pylist(), strict=True
            ):
                normalized = broadcast_folding.value.fold(
                    text.as_py().decode(errors="replace")
                )
                counts_by_label[label].update(
                    set().union(*map(set, map(str.split, pieces(normalized))))
                )
                if len(counts_by_label[label]) > WORDS_PER_TASK:
                    yield flush_counts(counts_by_label[label], label)
        yield from (
            flush_counts(counts, label) for label, counts in enumerate(counts_by_label)
        )

    texts_df = examples.select(
        text_or_empty(F.col("text")).cast("binary").alias("text"), "label"
    )
    counts_df = texts_df.mapInArrow(
        count_partition, "word string, toxic bigint, texts bigint"
    )
    counts_df = counts_df.filter(F.length("word") <= MAX_WORD_LENGTH)
    return counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )


def _find_candidate_terms(
    doc_frequencies: DataFrame, max_terms: int
) -> dict[Term, float]:
    """Return the words and stems most associated with toxicity, mapped to their evidence scores.

    A term's weight is the excess of its toxic rate over the base rate of all words, scaled from 0 to 1.
    Its evidence applies the same formula to the rate's Wilson lower bound. Ties go to the more specific
    term, so a stem is preferred only when it covers more than one word.
    """
    toxic_count, total_count = doc_frequencies.agg(
        F.sum("toxic"), F.sum("texts")
    ).first()
    if not toxic_count or toxic_count == total_count:
        return {}
    stem_lengths = F.filter(
        F.lit(list(STEM_LENGTHS)), lambda length: length <= F.length("word")
    )
    forms_df = doc_frequencies.withColumn(
        "length", F.explode(F.array_append(stem_lengths, F.lit(None).cast("int")))
    )
    counts_df = forms_df.groupBy(
        F.coalesce(F.left("word", "length"), "word").alias("text"),
        F.col("length").isNotNull().alias("stem"),
    ).agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("uses"))

    base_rate = toxic_count / total_count
    rate = F.col("toxic") / F.col("uses")
    z2_over_n = CONFIDENCE_Z_SCORE**2 / F.col("uses")
    lower_bound = (
        rate + z2_over_n / 2 - F.sqrt(rate * (1 - rate) * z2_over_n + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)
    scored_df = counts_df.withColumns(
        {
            "weight": (rate - base_rate) / (1 - base_rate),
            "evidence": (lower_bound - base_rate) / (1 - base_rate),
        }
    )
    sort_keys = F.desc("evidence"), "stem", -F.length("text"), "text"
    top_terms_df = (
        scored_df.filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(*sort_keys)
        .limit(max_terms)
    )
    return {
        Term(row.text, row.weight, row.stem, strict=True): row.evidence
        for row in top_terms_df.collect()
    }


def _select_terms_by_vote(
    toxic_examples: DataFrame, candidates: dict[Term, float], folding: FoldingTables
) -> list[Term]:
    """Return the candidates that are among the top ``VOTES_PER_TEXT`` matches of at least one toxic text.

    Rare words in a heavily duplicated text appear as toxic as its insults. Voting limits how many of
    them are selected, regardless of the number of duplicates.
    """
    ranked_terms = list(candidates)
    rank_weighted_terms = [
        term._replace(weight=-rank) for rank, term in enumerate(ranked_terms)
    ]
    matcher = broadcast_model(
        toxic_examples.sparkSession, Matcher(folding, rank_weighted_terms)
    )

    def get_top_ranks(text: str) -> list[int]:
        return sorted(-term.weight for term in matcher.value.scan(text)[0])[
            :VOTES_PER_TEXT
        ]

    selected_ranks = (
        toxic_examples.select(
            F.explode_outer(map_text(F.col("text"), get_top_ranks, "array<int>"))
        )
        .distinct()
        .collect()
    )
    return [
        ranked_terms[rank]
        for rank in sorted(rank for (rank,) in selected_ranks if rank is not None)
    ]


def _find_best_threshold(
    examples: DataFrame, model: ToxicityModel, folding: FoldingTables
) -> float:
    """Search a logarithmic grid and return the median of the thresholds that misclassify the fewest examples."""
    scored_df = examples.select(
        "label",
        _build_toxicity_column(examples, model, "text", folding).alias("assessment"),
    )
    density_bin = F.floor(F.log2("assessment.density") * STEPS_PER_DOUBLING)
    net_toxic_by_bin = dict(
        scored_df.groupBy(density_bin).agg(F.sum(2 * F.col("label") - 1)).collect()
    )
    net_toxic_by_bin.pop(None, None)
    if not net_toxic_by_bin:
        return model.threshold
    bins = np.arange(
        min(net_toxic_by_bin) - 2 * STEPS_PER_DOUBLING, max(net_toxic_by_bin) + 2
    )
    cumulative_gain = np.cumsum(
        [net_toxic_by_bin.get(bin_id, 0) for bin_id in bins[::-1]]
    )[::-1]
    best_bins = bins[cumulative_gain == cumulative_gain.max()]
    return float(2 ** (best_bins[len(best_bins) // 2] / STEPS_PER_DOUBLING))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    base_model: ToxicityModel = ToxicityModel(),
    max_labels: int = 500_000,
    max_terms: int = 50_000,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Extend ``base_model`` with up to ``max_terms`` terms learned from the documents of up to ``max_labels`` labels.

    Label 1 is toxic and 0 is clean. If either class is missing, ``base_model`` is returned unchanged.
    """
    with scratch_scope(docs.sparkSession):
        sample_df = sample_labelled_texts(
            docs, labels, label_column, max_labels, seed, id_column, text_column
        )
        # The sample is read three times; materialize it so that the full corpus is scanned only once.
        examples_df = materialize(sample_df.hint("rebalance"))
        if examples_df.select("label").distinct().count() < 2:
            return base_model
        folding = FoldingTables()
        candidates = _find_candidate_terms(
            materialize(_count_document_frequencies(examples_df, folding)), max_terms
        )
        model = replace(
            base_model,
            terms=(
                *base_model.terms,
                *_select_terms_by_vote(
                    examples_df.filter("label = 1"), candidates, folding
                ),
            ),
        )
        return replace(
            model, threshold=_find_best_threshold(examples_df, model, folding)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), the underlying ``density`` (weight per word), and the terms found in ``matches``.

    Reads only the text column, in full and without a shuffle. Texts with no matches, including null and
    empty ones, score 0. Returns one row per input row, duplicates included, so empty input produces empty
    output. Other columns pass through, except that those named like an output column are overwritten.
    """
    return with_struct_fields(
        docs, _build_toxicity_column(docs, model, text_column, FoldingTables())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), text_column: str = "text"
) -> DataFrame:
    """Return the rows that score below ``REJECTION_SCORE``, preserving all columns."""
    return docs.filter(
        _build_toxicity_column(docs, model, text_column, FoldingTables())["score"]
        < REJECTION_SCORE
    )


register_pickle_by_value(__name__)
