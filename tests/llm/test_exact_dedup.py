"""Test exact deduplication against reference SQL, including chunk digest collisions."""

from __future__ import annotations

import duckdb
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    awkward,
    collect_ordered,
    make_empty_documents,
    get_physical_plan,
    generate_text,
    texts,
)
from wreckon.llm import groups, queries
from wreckon.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    exact_duplicates,
    build_chunk_manifests,
)
from wreckon.llm.queries_sql import EXACT_DEDUP
from wreckon.sources.tables import read_table


def assert_matches_sql(result, docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = connection.sql(EXACT_DEDUP)
        assert result.columns == expected.columns
        assert sorted(map(tuple, result.collect()), key=str) == sorted(
            expected.fetchall(), key=str
        )


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), read_table(spark, data_dir, "documents")
    )


def test_edge_case_and_empty_tables_match_sql(spark):
    for docs in awkward(
        spark, "chunk", "digest", "recipe", "keep_id"
    ), make_empty_documents(spark):
        assert_matches_sql(exact_duplicates(docs), docs)


def test_only_ascii_whitespace_runs_are_normalized(spark):
    docs = texts(
        spark,
        [
            "a b",
            "a \t\r\n b",
            "a\vb",
            " a b",
            "a b ",
            "A b",
            "a\u00a0b",
            "\n\na b",
            None,
            "",
        ],
    )
    assert collect_ordered(exact_duplicates(docs), "keep_id") == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        3,
        8,
        8,
    ]


def test_colliding_digests_do_not_merge_different_texts(spark):
    docs = texts(
        spark,
        [generate_text(seed % 40, 2) for seed in range(100)]
        + ["abcdefgh", "efghabcd", "abcdabcd", "abcd"],
    )
    collision_config = ChunkingConfig(min_bytes=4, max_bytes=4, digest_bits=1)
    max_variant = (
        build_chunk_manifests(docs, collision_config)
        .select(F.max(F.array_max("recipe.variant")))
        .first()[0]
    )
    assert max_variant > 10
    assert_matches_sql(exact_duplicates(docs, collision_config), docs)


@given(st.binary(max_size=600))
def test_chunks_cover_input_and_respect_size_limits(data):
    chunks = ChunkingConfig(min_bytes=8, mean_gap=16, max_bytes=64).split(data)
    sizes = list(map(len, chunks))
    assert b"".join(chunks) == data
    assert all(8 <= size <= 64 for size in sizes[:-1]) and sizes[-1] <= 64


def test_chunk_boundaries_are_shift_resistant(spark):
    passage = generate_text(7, 5000)
    first, second = (
        set(row.recipe)
        for row in build_chunk_manifests(
            texts(spark, [passage, f"new start {passage}"])
        ).collect()
    )
    assert len(first) > 15 and len(first - second) <= 2


def test_multi_megabyte_texts_are_compared_in_full(spark):
    large_text = LONG_TEXT * 20
    assert collect_ordered(
        exact_duplicates(
            texts(spark, [f"{large_text} a", f"{large_text} b", f"{large_text}\na"])
        ),
        "keep_id",
    ) == [0, 1, 0]


def test_skewed_group_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("the same").alias("text")
    )
    result = exact_duplicates(docs).withColumn("task", F.spark_partition_id()).collect()
    assert {(row.keep_id, row.group_size) for row in result} == {(0, 6000)}
    assert (
        sum(row.kept for row in result) == 1 and len({row.task for row in result}) > 3
    )


def test_broadcast_and_shuffle_dedup_keep_same_input_rows(spark, monkeypatch):
    docs = awkward(spark, "row_key", "place", "kept", "keeps", "loses")
    docs = docs.union(docs.filter("doc_id = 4").withColumn("source", F.lit("another")))
    rows = drop_exact_duplicates(docs).collect()
    assert sorted((row.doc_id for row in rows), key=str) == [
        -9,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        None,
    ]
    assert set(rows) <= set(docs.collect())

    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", 0)
    assert sorted(drop_exact_duplicates(docs).collect(), key=str) == sorted(
        rows, key=str
    )


def test_dedup_below_broadcast_limit_does_not_shuffle_documents(spark, data_dir):
    deduped_df = drop_exact_duplicates(read_table(spark, data_dir, "documents"))
    assert 900 < len(deduped_df.collect()) < 1000
    final_plan = get_physical_plan(deduped_df).partition("== Initial Plan ==")[0]
    assert (
        "hashpartitioning" not in final_plan
        and final_plan.count("FileScan parquet [doc_id") == 1
    )


def test_dedup_above_broadcast_limit_shuffles_documents_once(
    spark, settings, monkeypatch, data_dir
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        drop_exact_duplicates(read_table(spark, data_dir, "documents"))
    )
    assert plan.count("Exchange") == 2
