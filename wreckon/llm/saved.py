"""Save and load fitted models and vector indexes as Parquet tables for reuse across runs.

The tables contain only data, no pickled code, and can be inspected with any Parquet reader. Saving
never overwrites: it fails if the table already exists.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from wreckon.llm.language import NUM_FEATURES, LanguageModel, Vectorizer
from wreckon.llm.lexicon import Term
from wreckon.llm.quality import Condition, RuleEnsemble
from wreckon.llm.toxicity import ToxicityModel
from wreckon.llm.vector_index import IndexLayout, VectorIndex, as_matrix
from wreckon.runtime import create_local_df

_LEXICON_SCHEMA = (
    "terms array<struct<text: string, weight: double, stem: boolean, strict: boolean>>, "
    "exceptions array<string>, threshold double"
)
_RULES_SCHEMA = (
    "intercept double, "
    "rules array<struct<conditions: array<struct<statistic: string, above: boolean, limit: double>>, weight: double>>"
)
_LANGUAGES_SCHEMA = (
    "languages array<string>, max_distances map<string, double>, idf array<float>"
)
_CENTROIDS_SCHEMA = "position int, centroid array<float>"
_LAYOUT_SCHEMA = (
    "centroids array<array<double>>, rotation array<array<double>>, block_width int, "
    "list_sizes map<int, bigint>, block_rows int, probes int"
)

# Keep row groups small: each index block is a multi-megabyte row, and readers load a whole row group into memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def save_toxicity(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the lexicon, its exception phrases and its threshold as one row."""
    create_local_df(
        spark, [(model.terms, model.exceptions, model.threshold)], _LEXICON_SCHEMA
    ).write.parquet(path)


def load_toxicity(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_toxicity``."""
    terms, exceptions, threshold = spark.read.parquet(path).first()
    return ToxicityModel(tuple(map(Term._make, terms)), tuple(exceptions), threshold)


def save_quality(spark: SparkSession, model: RuleEnsemble, path: str) -> None:
    """Write the intercept and the weighted rules as one row."""
    create_local_df(
        spark, [(model.intercept, list(model.weights.items()))], _RULES_SCHEMA
    ).write.parquet(path)


def load_quality(spark: SparkSession, path: str) -> RuleEnsemble:
    """Load a model written by ``save_quality``."""
    intercept, rules = spark.read.parquet(path).first()
    return RuleEnsemble(
        intercept,
        {
            tuple(map(Condition._make, conditions)): weight
            for conditions, weight in rules
        },
    )


def save_languages(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the ``centroids`` table, then the ``languages`` table with the rejection distances and IDF weights."""
    create_local_df(
        spark, enumerate(model.centroids.T.copy()), _CENTROIDS_SCHEMA
    ).write.parquet(f"{path}/centroids")
    metadata = model.languages, list(model.max_distances.items()), model.vectorizer.idf
    create_local_df(spark, [metadata], _LANGUAGES_SCHEMA).write.parquet(
        f"{path}/languages"
    )


def load_languages(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_languages``."""
    languages, max_distances, idf = spark.read.parquet(f"{path}/languages").first()
    centroid_table = (
        spark.read.parquet(f"{path}/centroids").toArrow().sort_by("position")
    )
    centroids = np.ascontiguousarray(
        as_matrix(centroid_table["centroid"], NUM_FEATURES).T, np.float32
    )
    return LanguageModel(
        Vectorizer.with_idf(idf), tuple(languages), centroids, max_distances
    )


def save_index(spark: SparkSession, index: VectorIndex, path: str) -> None:
    """Write the ``blocks`` table from the executors, then ``layout``, so a partial save cannot be loaded."""
    index.blocks.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{path}/blocks")
    layout = (
        index.layout.centroids.tolist(),
        index.layout.rotation.tolist(),
        index.layout.block_width,
    )
    metadata = *layout, list(index.list_sizes.items()), index.block_rows, index.probes
    create_local_df(spark, [metadata], _LAYOUT_SCHEMA).write.parquet(f"{path}/layout")


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by ``save_index``. Its blocks are read lazily at search time."""
    centroids, rotation, block_width, list_sizes, block_rows, probes = (
        spark.read.parquet(f"{path}/layout").first()
    )
    layout = IndexLayout(np.array(centroids), np.array(rotation), block_width)
    return VectorIndex(
        spark.read.parquet(f"{path}/blocks"), layout, list_sizes, block_rows, probes
    )
