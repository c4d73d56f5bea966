"""Queries that run each corpus operator on a full table, all with the signature ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm import presets
from wreckon.llm.exact_dedup import exact_duplicates
from wreckon.llm.html_text import extract_main_text
from wreckon.llm.language import fit_languages, identify_languages
from wreckon.llm.mixing import mix
from wreckon.llm.neighbors import nearest_neighbors
from wreckon.llm.pii import pseudonymize
from wreckon.llm.quality import fit_quality, score_quality
from wreckon.llm.simhash import find_near_duplicates
from wreckon.llm.toxicity import REJECTION_SCORE, fit_toxicity, score_toxicity
from wreckon.llm.vector_index import build_index
from wreckon.runtime import ensure_min_partitions
from wreckon.sources.tables import read_table

GOOD_QUALITY_SCORE = 0.7
QUERY_SPACING = 100


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    )


def _is_held_out(fold: int, num_folds: int) -> Column:
    """Return whether a row is in the holdout fold, which is excluded from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicates(_load_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced, along with the inserted pseudonyms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, presets.get_pseudonym_key(spark)).withColumn(
        "n_pseudonyms", F.size("pseudonyms")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions, training on 75% of the documents."""
    docs = _load_documents(spark, data_dir, "lang")
    held_out = _is_held_out(2, 4)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        "score",
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a rule ensemble trained on 75% of the labels."""
    docs = _load_documents(spark, data_dir)
    held_out = _is_held_out(2, 4)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out, GOOD_QUALITY_SCORE)


def approximate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbors for every 100th embedding, with Euclidean distance as ``score``."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbors_df = nearest_neighbors(
        build_index(vectors), vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    )
    return neighbors_df.withColumnRenamed("distance", "score")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = presets.load_training_codec().encode(
        _load_documents(spark, data_dir), packed=True, round_trip=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, with one row per document for each epoch that includes it."""
    return mix(
        presets.with_domain(read_table(spark, data_dir, "documents")),
        presets.training_mixture(),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    pages = ensure_min_partitions(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among those with identical whitespace-normalized text."""
    return exact_duplicates(_load_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on two thirds of the labels."""
    docs = _load_documents(spark, data_dir)
    held_out = _is_held_out(1, 3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, REJECTION_SCORE)
