"""Applying the feed, in batches and as streams: in any order, more than once, and across stops."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import FIRST_SENT_AT, column, messages, reports, write_data_folder
from tests.comparing import assert_same_table, run_sql
from wreckon.geo.reclustering import SpotRule
from wreckon.plans.hotspots import load_black_spots, refresh_black_spots
from wreckon.plans.merge import (
    load_accidents,
    load_counts,
    merge_messages,
    refresh_counts,
)
from wreckon.queries import streams_sql
from wreckon.queries.models import saved_model
from wreckon.sources.folders import Folder
from wreckon.sources.store import ResultStore
from wreckon.sources.tables import read_accidents, read_selections
from wreckon.streaming.figures import count_by_day, match_arrivals, track_selections
from wreckon.streaming.models import monitor_model, score_arrivals
from wreckon.streaming.reports import (
    clean_arrivals,
    ingest_deliveries,
    keep_latest,
    summarize_deliveries,
)
from wreckon.streaming.runner import read_feed_stream

LATER = FIRST_SENT_AT + timedelta(days=1)

# Each stream, what it reads beside the feed, and SQL for its final result.
STREAMS = [
    (keep_latest, [], streams_sql.STREAM_LATEST_REPORTS),
    (clean_arrivals, [read_accidents], streams_sql.STREAM_CLEAN_REPORTS),
    (track_selections, [read_selections], streams_sql.STREAM_SELECTION_KPIS),
    (count_by_day, [], streams_sql.STREAM_DAILY_COUNTS),
    (match_arrivals, [read_accidents], streams_sql.STREAM_HOTSPOT_MATCHES),
    (score_arrivals, [saved_model], streams_sql.STREAM_SEVERITY_SCORES),
    (monitor_model, [saved_model], streams_sql.STREAM_MODEL_MONITOR),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_data_folder(spark, tmp_path_factory.mktemp("tables"), 600, 450)


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    """Every start of a stream opens one state store per shuffle partition."""
    settings({"spark.sql.shuffle.partitions": "3"})


def crash_at_commit(job, after_marker: bool) -> None:
    """Run a stream that stops just before or just after it marks its next batch as published."""
    create = Folder.create

    def failing(folder: Folder, name: str, text: str = "") -> None:
        is_marker = name.startswith("_commits")
        if after_marker or not is_marker:
            create(folder, name, text)
        if is_marker:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Folder, "create", failing)
        job.catch_up()


@pytest.mark.parametrize(
    ("stream", "readers", "sql"),
    STREAMS,
    ids=[stream.__name__ for stream, *_ in STREAMS],
)
def test_arrival_order_batches_and_stops_do_not_change_a_stream(
    spark, tables, tmp_path, stream, readers, sql
):
    feed = pq.read_table(f"{tables}/accident_feed.parquet")
    inbox = tmp_path / "inbox"
    parts = np.array_split(np.random.default_rng(0).permutation(feed.num_rows), 4)
    inbox.mkdir()

    def job_after_delivery(*numbers: int):
        for number in numbers:
            pq.write_table(feed.take(parts[number]), inbox / f"{number}.parquet")
        arrivals = read_feed_stream(spark, str(inbox), batch_bytes=1)
        return stream(
            arrivals,
            *[read(spark, tables) for read in readers],
            ResultStore(spark, f"{tmp_path}/store"),
        )

    crash_at_commit(job_after_delivery(0), after_marker=True)
    crash_at_commit(job_after_delivery(1), after_marker=False)
    job = job_after_delivery(2, 3)
    assert_same_table(job.catch_up(), run_sql(sql, tables))
    assert len(job.store.commits) == 4


def test_messages_without_an_accident_are_quarantined_once(spark, store, tmp_path):
    strays = messages(spark, [{"message_id": 1}, {"message_id": 2}, {"message_id": 1}])
    for _ in range(2):
        strays.write.mode("append").parquet(f"{tmp_path}/inbox")
        assert (
            keep_latest(read_feed_stream(spark, f"{tmp_path}/inbox"), store)
            .catch_up()
            .isEmpty()
        )
    assert column(store.read("quarantined_messages"), "message_id", "message_id") == [
        1,
        2,
    ]


def test_copies_of_one_message_are_thinned_before_they_reach_the_state(
    spark, store, tmp_path
):
    message = messages(spark, [{"message_id": 1, "accident_id": "A"}])
    message.selectExpr("*", "explode(sequence(1, 50000))").write.parquet(
        f"{tmp_path}/inbox"
    )
    query = keep_latest(read_feed_stream(spark, f"{tmp_path}/inbox"), store).start()
    query.awaitTermination()
    steps = [
        line.strip(" :+-*()0123456789")
        for line in query._jsq.explainInternal(False).splitlines()
    ]
    (shuffle,) = [at for at, step in enumerate(steps) if step.startswith("Exchange")]
    assert "partial_" in steps[shuffle + 1] and not any(
        "Arrow" in step or "Python" in step for step in steps
    )
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]
    assert column(store.read("latest_reports"), "n_versions", "accident_id") == [1]


def test_a_stream_refuses_a_store_that_a_batch_job_wrote(spark, store, tmp_path):
    load_accidents(reports(spark, [{}]), store)
    with pytest.raises(ValueError, match="no stream to resume"):
        keep_latest(read_feed_stream(spark, str(tmp_path)), store).start()


def test_a_restart_keeps_the_fill_values_of_the_first_start(spark, store, tmp_path):
    for number, usual_city in enumerate(["Oldham", "Newham"]):
        arrival = messages(
            spark, [{"message_id": number, "severity": number, "city": None}]
        )
        arrival.write.mode("append").parquet(f"{tmp_path}/inbox")
        history = reports(spark, [{"city": usual_city}])
        cleaned = clean_arrivals(
            read_feed_stream(spark, f"{tmp_path}/inbox"), history, store
        ).catch_up()
    assert column(cleaned, "city", "severity") == ["Oldham", "Oldham"]


def test_delivered_files_are_appended_once_across_stops(spark, tmp_path):
    # A made-up file with one timed report, one untimed and one malformed record.
    text = (
        'Severity,Start_Time,Street\n3,2021-06-05 10:00:00,"A\nB"\n2,never,C\n1,2,3,4\n'
    )
    Path(tmp_path, "inbox").mkdir()

    def job_after_delivery(name: str):
        Path(tmp_path, "inbox", name).write_text(text)
        return ingest_deliveries(
            f"{tmp_path}/inbox", ResultStore(spark, f"{tmp_path}/store")
        )

    crash_at_commit(job_after_delivery("b.csv"), after_marker=True)
    crash_at_commit(job_after_delivery("c.csv"), after_marker=False)
    job = job_after_delivery("a.csv")
    summaries = summarize_deliveries(job.catch_up(), "file_path").collect()
    assert [summary[1:6] for summary in summaries] == [(2, 1, 1, 1, 2)] * 3
    assert {str(time) for summary in summaries for time in summary[6:]} == {
        "2021-06-05 10:00:00"
    }
    assert (
        column(job.store.read("rejected_records"), "record_no", "file_path") == [3] * 3
    )


@pytest.fixture(scope="module")
def history_and_feeds(spark):
    loaded = [
        {"accident_id": "A", "state": "XX"},
        {"accident_id": "A"},
        {"accident_id": "B"},
        {},
    ]
    newer = [
        {"message_id": 1, "sent_at": LATER, "accident_id": "B", "state": "XX"},
        {"message_id": 2, "sent_at": LATER, "accident_id": "B", "state": None},
        {"message_id": 3, "accident_id": "C"},
        {"message_id": 4},
    ]
    mixed = [
        {"message_id": 9, "accident_id": "B", "state": "XX"},
        {"message_id": 5, "sent_at": LATER, "accident_id": "C", "state": "CC"},
    ]
    return reports(spark, loaded), [
        messages(spark, rows) for rows in (newer + newer, mixed, newer + mixed)
    ]


def test_merging_ignores_older_and_repeated_messages(store, history_and_feeds):
    history, feeds = history_and_feeds
    load_accidents(history, store)
    for feed in feeds:
        merge_messages(feed, store)
    merged = store.read("accidents").select("accident_id", "state", "outcome").collect()
    assert sorted(map(tuple, merged)) == [
        ("A", "AA", "kept"),
        ("B", None, "updated"),
        ("C", "CC", "inserted"),
    ]
    assert column(store.read("quarantined_reports"), "row_id") == [4]
    assert column(store.read("quarantined_messages"), "message_id", "message_id") == [4]


def test_corrections_are_taken_back_out_of_running_counts(store, history_and_feeds):
    history, feeds = history_and_feeds
    runs = [
        load_counts(history, store),
        *[refresh_counts(feed, store) for feed in feeds],
    ]
    seen = [dict(run.read("counts").select("state", "n").collect()) for run in runs]
    assert seen == [{"AA": 2}, {"AA": 2, None: 1}] + [{"AA": 1, None: 1, "CC": 1}] * 2


def test_a_small_feed_leaves_the_other_buckets_as_they_are(spark, store):
    before = load_accidents(
        reports(spark, [{"accident_id": f"A-{n}"} for n in range(200)]), store
    ).read("accidents")
    after = merge_messages(
        messages(spark, [{"message_id": 1, "accident_id": "A-5"}]), store
    ).read("accidents")
    assert (
        len(set(after.inputFiles()) - set(before.inputFiles()))
        == 1
        < len(after.inputFiles())
    )
    assert after.count() == 200


def make_reports_at_distances(
    kilometers: dict[str, float | None], first_message: int = 0
) -> list[dict]:
    """Reports or messages for accidents at these distances east of the point (0, 0)."""
    return [
        {
            "message_id": number,
            "accident_id": name,
            "start_lat": 0.0,
            "start_lng": None if km is None else km / 111.195,
        }
        for number, (name, km) in enumerate(kilometers.items(), start=first_message)
    ]


def test_black_spots_appear_merge_split_and_vanish(spark, store):
    merging = {"a1": 0, "a2": 0.1, "b1": 1.9, "b2": 2}
    splitting = {"c1": 50, "c2": 50.1, "c3": 51, "c4": 51.9, "c5": 52}
    history = make_reports_at_distances(
        {
            **merging,
            **splitting,
            "d1": 100,
            "d2": 100,
            "e1": 150,
            "f1": 200,
            "f2": 200.5,
        }
    )
    feed = messages(
        spark,
        make_reports_at_distances(
            {"a0": 1, "c3": None, "d2": 300, "e2": 150.5, "f2": 200.5}
        ),
    )
    load_black_spots(
        reports(spark, history), store, SpotRule(radius_km=1.0, min_samples=2)
    )
    changes = refresh_black_spots(feed, store).read("black_spot_changes")
    assert sorted(map(tuple, changes.drop("n_core").collect())) == [
        *[
            ("after", *spot)
            for spot in [
                ("a0", 5, 2),
                ("c1", 2, 1),
                ("c4", 2, 1),
                ("e1", 2, 0),
                ("f1", 2, 1),
            ]
        ],
        *[
            ("before", *spot)
            for spot in [
                ("a1", 2, 1),
                ("b1", 2, 1),
                ("c1", 5, 2),
                ("d1", 2, 0),
                ("f1", 2, 1),
            ]
        ],
    ]
    once = store.latest
    twice = refresh_black_spots(feed, store)
    assert_same_table(twice.read("black_spots"), once.read("black_spots"))
    assert set(twice.read("black_spot_members").inputFiles()) == set(
        once.read("black_spot_members").inputFiles()
    )


def test_clustering_around_the_changes_equals_clustering_everything(
    spark, store, tmp_path
):
    chance = random.Random(3)
    rule = SpotRule(radius_km=1.0, min_samples=7)
    places = {f"A-{number}": chance.uniform(0, 500) for number in range(1500)}
    load_black_spots(reports(spark, make_reports_at_distances(places)), store, rule)
    for step in range(2):
        moves = {
            f"A-{chance.randrange(1800)}": chance.uniform(0, 500) for _ in range(12)
        }
        refresh_black_spots(
            messages(spark, make_reports_at_distances(moves, first_message=100 * step)),
            store,
        )
        places |= moves
    afresh = load_black_spots(
        reports(spark, make_reports_at_distances(places)),
        ResultStore(spark, f"{tmp_path}/afresh"),
        rule,
    )
    assert afresh.read("black_spots").count() > 40
    for table in "black_spots", "black_spot_members":
        assert_same_table(
            *[run.read(table).drop("sent_at", "message_id") for run in (store, afresh)]
        )
