"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables, and
processes the full output of the previous stage. All stages except the last preserve their input columns.
Null and empty texts pass the toxicity filter, count as duplicates of each other, and are dropped during mixing.
Nulls in other columns, duplicate rows and extra columns are supported, and empty input yields empty output.

Executors are reused across stages, so stages that pass text to Python configure a small Arrow batch size.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wreckon.llm import presets
from wreckon.llm.exact_dedup import drop_exact_duplicates
from wreckon.llm.frames import get_unique_column_name
from wreckon.llm.mixing import mix
from wreckon.llm.simhash import drop_near_duplicates
from wreckon.llm.tasks import configure_arrow_batch_size
from wreckon.llm.toxicity import drop_toxic, fit_toxicity
from wreckon.runtime import (
    build_session,
    new_scratch_path,
    scratch_scope,
    ensure_min_partitions,
)
from wreckon.sources.store import ResultStore
from wreckon.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon fitted on the labelled ``documents`` table in ``sf_dir``."""
    configure_arrow_batch_size(spark)
    model = fit_toxicity(
        ensure_min_partitions(read_table(spark, sf_dir, "documents")),
        read_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(ensure_min_partitions(docs), model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id per group."""
    configure_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per connected component."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. A document is returned once for each epoch in which it is sampled."""
    domain_col = get_unique_column_name(docs, "domain")
    return mix(
        presets.with_domain(docs, domain_col),
        presets.training_mixture(domain_col),
        annotate=False,
    ).drop(domain_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids``, their count ``n_tokens``, and the round-tripped ``decoded`` text."""
    configure_arrow_batch_size(spark)
    return presets.load_training_codec().encode(docs, round_trip=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixture", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(stage_path)
        docs = spark.read.schema(stage_df.schema).parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to a tokenized training mixture."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "store", help="the output folder, which gets the table training_tokens"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with ResultStore(spark, args.store).run() as store_run:
        store_run.write("training_tokens", run(spark, args.data_dir))


if __name__ == "__main__":
    main()
