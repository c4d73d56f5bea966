"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.runtime import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha ve dor pel ni zu bar".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Several times the length threshold at which texts are processed in chunks.
LONG_TEXT = generate_text(1, 150_000)

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "src1", 0),
    (3, " \t\n", "en", None, 3),
    (4, "one", None, "src1", 3),
    (5, LONG_TEXT, "de", "src9", len(LONG_TEXT)),
    (6, generate_text(2), "fr", "src2", None),
    (6, generate_text(2), "fr", "src2", None),
    (7, generate_text(2), "fr", "src3", 1),
    (7, generate_text(3), "es", "src3", 1),
    (None, generate_text(4), "en", "src17", 1),
    (None, generate_text(3), "en", "src17", 1),
    (8, "12 345 !!! \x00 🙂", "en", "src12", 1),
    (-9, "Ünïcödé\u00a0ΣΟΦΟΣ İstanbul 中文 e\u0301", "en", "src12", 1),
]


def texts(spark: SparkSession, values) -> DataFrame:
    """Build a multi-partition DataFrame of ``text`` values with a zero-based ``doc_id``."""
    return create_local_df(
        spark, enumerate(values), "doc_id bigint, text string"
    ).repartition(3)


def awkward(spark: SparkSession, *extra_columns: str) -> DataFrame:
    """Build documents with nulls, empty and very long texts, duplicate rows and ids, and ``extra_columns``."""
    docs = create_local_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).repartition(3)
    return docs.withColumns({name: F.lit("mine") for name in extra_columns})


def make_empty_documents(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, [], DOCUMENTS_SCHEMA)


def collect_ordered(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
