"""Tests that loads and upserts into bucketed tables avoid redundant shuffles."""

from __future__ import annotations

import re

from pyspark.sql import DataFrameWriter

from tests.builders import messages, reports
from tests.comparing import get_physical_plan
from wreckon.operators.versions import deduplicate_hot_keys
from wreckon.plans.merge import load_accidents, merge_messages


def test_reports_are_shuffled_once_on_load_and_never_on_merge(
    spark, store, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    shuffle_counts = []

    def parquet_spy(writer, path, **options):
        if path.startswith(store.folder.path) and "/accidents" in path:
            shuffle_counts.append(
                len(re.findall(r"\(\d+\) Exchange", get_physical_plan(writer._df)))
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr("wreckon.sources.store.BUCKET_ROWS", 4)
    initial_rows = [{"accident_id": f"A-{n % 7}", "severity": n} for n in range(14)]
    load_accidents(reports(spark, initial_rows), store)
    assert shuffle_counts == [1]

    upsert_rows = [
        {"message_id": n, "accident_id": f"A-{n}", "severity": None}
        for n in range(2, 20)
    ]
    merged_df = merge_messages(messages(spark, upsert_rows), store).read("accidents")
    assert len(shuffle_counts) > 2 and not any(shuffle_counts[1:])
    expected = [(f"A-{n}", n + 7, "kept") for n in range(2)]
    expected += [
        (f"A-{n}", None, "updated" if n < 7 else "inserted") for n in range(2, 20)
    ]
    assert sorted(
        map(tuple, merged_df.select("accident_id", "severity", "outcome").collect())
    ) == sorted(expected)
    assert sum(part.rows for part in store.tables()["accidents"].parts) == 20


def test_hot_keys_are_deduplicated_before_shuffle(spark):
    df = spark.range(3000).selectExpr(
        "id AS row_id", "if(id < 2, 'rare', 'frequent') AS accident_id"
    )
    assert sorted(map(tuple, deduplicate_hot_keys(df).collect())) == [
        (0, "rare"),
        (1, "rare"),
        (2999, "frequent"),
    ]
