"""Test result stores and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.builders import column
from tests.comparing import get_physical_plan
from wreckon.runtime import (
    CHECKPOINT_SETTING,
    MAX_LOCAL_ROWS,
    run_in_parallel,
    materialize,
    materialize_small,
    scratch_scope,
    get_shared_dir,
    create_local_df,
)
from wreckon.sources.store import SEGMENTS_PER_TIER, ResultStore


def reopen_store(store: ResultStore) -> ResultStore:
    return ResultStore(store.spark, store.folder.path)


def test_new_run_replaces_all_tables_from_previous_run(spark, store):
    with store.publish() as run:
        run.write_all({"kept": spark.range(3), "dropped": spark.range(4)})
    with reopen_store(store).publish() as run:
        run.write("kept", spark.range(1))
    assert reopen_store(store).read("kept").count() == 1
    with pytest.raises(LookupError, match="dropped"):
        reopen_store(store).read("dropped")


def test_aborted_run_is_not_visible_and_preserves_unrelated_files(spark, store):
    with store.publish() as run:
        run.write("numbers", spark.range(3))
    unrelated_file = Path(store.folder.path, "notes.txt")
    unrelated_file.write_text("mine")
    with pytest.raises(InterruptedError), store.publish() as run:
        run.write("numbers", spark.range(99))
        raise InterruptedError
    assert reopen_store(store).read("numbers").count() == 3
    with reopen_store(store).publish() as run:
        run.write("numbers", spark.range(5))
    assert (
        reopen_store(store).read("numbers").count() == 5
        and unrelated_file.read_text() == "mine"
    )


@pytest.mark.parametrize("rows", [[], [(2020, "a"), (None, "b")]])
def test_partitioned_table_preserves_schema_and_null_partition(spark, store, rows):
    df = create_local_df(spark, rows, "year int, name string")
    with store.publish() as run:
        run.write("names", df, partition_by=["year"])
    stored_df = reopen_store(store).read("names")
    assert (
        stored_df.dtypes == df.dtypes
        and [tuple(row) for row in stored_df.orderBy("name").collect()] == rows
    )


def get_input_dirs(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles()}


def test_upserts_match_dict_updates_as_bucket_count_grows(spark, store, monkeypatch):
    monkeypatch.setattr("wreckon.sources.store.BUCKET_ROWS", 2)
    expected = {}
    for step in range(8):
        updates = {key % 37: step for key in range(step * 5, step * 5 + 4 * (step % 4))}
        expected.update(updates)
        store = reopen_store(store)
        with store.publish() as run:
            run.upsert(
                "steps",
                create_local_df(spark, updates.items(), "key int, step int"),
                ["key"],
            )
        assert sorted(
            map(tuple, reopen_store(store).read("steps").collect())
        ) == sorted(expected.items())
    assert (
        store.tables()["steps"].buckets > 2 * store.commits[0].tables["steps"].buckets
    )


def test_small_update_reads_and_rewrites_only_affected_buckets(spark, store, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with store.publish() as run:
        before_df = run.write_keyed(
            "sums",
            spark.range(1000).selectExpr("id", "1L AS n"),
            ["id"],
            about_rows=5_000_000,
        )
    update_df = create_local_df(spark, [(7, 5)], "id int, n bigint")
    matched_df = store.latest.look_up("sums", update_df)
    assert matched_df.collect() == [(7, 1)] and len(
        get_input_dirs(matched_df)
    ) == 1 < 20 < len(get_input_dirs(before_df))

    with store.publish() as run:
        run.add_up("sums", update_df, ["id"])
    after_df = reopen_store(store).read("sums")
    assert get_input_dirs(before_df) - get_input_dirs(after_df) == get_input_dirs(
        matched_df
    ) and len(get_input_dirs(after_df)) == len(get_input_dirs(before_df))
    assert dict(after_df.collect()) == dict.fromkeys(range(1000), 1) | {7: 6}
    assert "Exchange" not in get_physical_plan(
        after_df
    ) and "Join" not in get_physical_plan(after_df)


def test_appends_are_compacted_into_few_segments(spark, store):
    with store.publish() as run:
        initial_dirs = get_input_dirs(run.write("numbers", spark.range(2)))
    for start in range(2, 102, 2):
        with store.publish() as run:
            run.append("numbers", spark.range(start, start + 2, 1, 1))
        assert len(store.tables()["numbers"].parts) <= 2 * SEGMENTS_PER_TIER
    numbers_df = reopen_store(store).read("numbers")
    assert column(numbers_df, "id", "id") == list(range(102))
    assert (
        initial_dirs < get_input_dirs(numbers_df)
        and len(get_input_dirs(numbers_df)) == 6
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(5))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, lambda: materialize(spark.range(5)))
        files = [Path(urlparse(file).path) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and unscoped_df.count() == 5


@pytest.mark.parametrize("size", [0, MAX_LOCAL_ROWS, MAX_LOCAL_ROWS + 1])
def test_materialize_small_falls_back_to_disk_above_row_limit(spark, size):
    result_df = materialize_small(spark.range(size))
    assert result_df.count() == size and bool(result_df.inputFiles()) == (
        size > MAX_LOCAL_ROWS
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_parallel_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_in_parallel(spark, spark.range(10**6).count, spark.range(1).count) == [
        10**6,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(1).count, lambda: 1 / 0)
