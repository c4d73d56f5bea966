"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.bpe import Codec
from wreckon.llm.mixing import Level, Mixture

TOKENIZER_FILE = "word_bpe_49k.json"

PSEUDONYM_KEY_SETTING = "spark.wreckon.pseudonym.secret"
TRIAL_PSEUDONYM_KEY = "a public key, for trials only"

# Sources by domain. Unlisted sources default to "web".
DOMAINS = {
    "books": ("src8", "src9", "src10", "src11"),
    "news": ("src12", "src13", "src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}


def with_domain(docs: DataFrame, column: str = "domain") -> DataFrame:
    """Add the domain of each document's ``source``."""
    domain_exprs = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return docs.withColumn(column, F.coalesce(*domain_exprs, F.lit("web")))


def training_mixture(domain_column: str = "domain") -> Mixture:
    """Return a mixture sized at 80% of the corpus, with equally weighted sources and at most two epochs."""
    levels = (
        Level(domain_column, {"web": 0.45, "books": 0.2, "news": 0.15, "science": 0.2}),
        Level("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.02),
        Level("source"),
    )
    return Mixture(levels, share=0.8, max_epochs=2)


def load_training_codec(tokenizer_dir: str | None = None) -> Codec:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Codec(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's secret key. If unset, fall back to the hardcoded trial key, which is not secret."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_PSEUDONYM_KEY)
