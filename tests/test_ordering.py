"""Test order statistics, row numbering and exact sampling against results sorted in Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import column, reports
from tests.comparing import get_physical_plan
from wreckon.operators.quantiles import exact_quantiles, order_statistics
from wreckon.operators.ranking import (
    get_latest_per_key,
    with_row_number,
    with_running_total,
)
from wreckon.operators.sampling import (
    take_first_reports,
    take_first_numbered,
    sample_exact,
)
from wreckon.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small, salted_join
from wreckon.operators.vector_sum import FAN_IN, sum_vectors


def make_edge_case_groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "one value": np.array([7.0]),
        "mostly one value": np.concatenate([np.zeros(3000), rng.normal(size=500)]),
        "last bits differ": 1 + rng.permutation(3000) * 2.0**-52,
        "every magnitude": rng.choice([-1, 1], 3000)
        * 10.0 ** rng.uniform(-320, 308, 3000),
        "near overflow": rng.uniform(1e300, 1.7e308, 500),
        "coordinates": rng.normal(35, 0.001, 3000).round(6),
    }


def groups_to_dataframe(spark, groups: dict[str, np.ndarray]):
    names = [name for name, values in groups.items() for _ in values]
    return spark.createDataFrame(
        pa.table({"name": names, "value": np.concatenate(list(groups.values()))})
    )


def test_order_statistics_are_exact_on_edge_case_distributions(spark):
    groups = make_edge_case_groups()
    actual_df = order_statistics(
        groups_to_dataframe(spark, groups),
        ["name"],
        lambda n: F.array(*[F.floor(n * k / 7) for k in range(7)], n - 1, n),
    )
    expected = {
        (name, len(values), rank, np.sort(values)[rank])
        for name, values in groups.items()
        for rank in [*[len(values) * k // 7 for k in range(7)], len(values) - 1]
    }
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_order_statistics_preserve_int64_precision(spark):
    values = [2**63 - 1 - i for i in range(100)] + [-(2**63) + i for i in range(100)]
    df = spark.createDataFrame(pa.table({"value": values}))
    actual_df = order_statistics(df, [], lambda n: F.lit([40, 150]))
    assert column(actual_df, "value", "rank") == [
        sorted(values)[40],
        sorted(values)[150],
    ]


def test_quantiles_with_high_cardinality_group_key(spark):
    df = spark.range(72_000).selectExpr(
        "id % 12000 AS name", "1e6 + id * 1e-3 AS value"
    )
    medians = dict(exact_quantiles(df, ["name"], {"median": 0.5}).collect())
    assert medians == pytest.approx(
        {name: 1e6 + (name + 30_000) * 1e-3 for name in range(12_000)}, rel=1e-14
    )


def test_row_numbers_are_consecutive_per_group_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(30_000).selectExpr(
        "id * 7919 % 30011 AS key", "least(id % 5, 2) AS part"
    )
    numbered_rows = with_row_number(
        df, [F.desc("key")], "position", start=0, within=["part"]
    ).collect()
    for part in range(3):
        sorted_rows = sorted(
            (row for row in numbered_rows if row.part == part), key=lambda row: -row.key
        )
        assert [row.position for row in sorted_rows] == list(range(len(sorted_rows)))


def test_running_total_sums_preceding_rows(spark):
    totals_df = with_running_total(spark.range(200), ["id"], F.col("id"), "before")
    assert column(totals_df, "before", "id") == [sum(range(i)) for i in range(200)]


def test_take_first_uses_row_id_order_not_storage_order(spark):
    df = reports(spark, [{"row_id": row_id} for row_id in (50, -3, 7, 1000, 8)])
    assert column(take_first_numbered(df, 3), "row_id", "row_no") == [-3, 7, 8]
    assert column(take_first_numbered(df, 99), "row_no") == [1, 2, 3, 4, 5]
    assert take_first_reports(df, 0).isEmpty()


def test_sample_has_exact_size_regardless_of_partitioning(spark):
    df = spark.range(20_000).toDF("row_id")
    sampled_ids = column(sample_exact(df, 777), "row_id")
    assert len(sampled_ids) == 777
    assert column(sample_exact(df.repartition(13), 777), "row_id") == sampled_ids
    assert column(sample_exact(df, 777, seed=1), "row_id") != sampled_ids


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_keys", [50_000, 1])
def test_salted_join_distributes_hot_keys_and_matches_plain_join(
    spark, settings, monkeypatch, how, broadcast_keys
):
    monkeypatch.setattr("wreckon.operators.skew.MAX_HOT_KEYS", broadcast_keys)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    left_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 < 2, id % 3, id % 40) AS key"
    )
    right_df = spark.range(60).selectExpr("id % 30 AS key", "id AS payload")
    key_counts_df = left_df.groupBy("key").agg(F.count("*").alias("size"))
    joined_df = salted_join(
        left_df, right_df, key_counts_df, ["id"], how, task_rows=100
    )
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )
    key_partitions = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).collect()
    assert all(
        len({row.task for row in key_partitions if row.key == hot_key}) > 3
        for hot_key in (0, 1)
    )


@pytest.mark.parametrize("size", [MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1])
def test_lookup_is_broadcast_only_within_row_limit(spark, settings, size):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.range(10).join(broadcast_if_small(spark.range(size)), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
        size <= MAX_BROADCAST_ROWS
    )


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    latest_df = get_latest_per_key(
        spark.range(1000).selectExpr("id % 2 AS key", "id AS version"),
        ["key"],
        ["version"],
    )
    assert "1, Partial" in get_physical_plan(latest_df)
    assert sorted(map(tuple, latest_df.collect())) == [(0, 998), (1, 999)]


def test_sums_vectors_with_tree_aggregation(spark):
    def count_last_digits(batches):
        return (
            np.bincount(np.asarray(batch["id"]) % 10, minlength=10) for batch in batches
        )

    assert (
        sum_vectors(spark.range(0, 500, 1, FAN_IN + 5), count_last_digits, 10).tolist()
        == [50] * 10
    )
