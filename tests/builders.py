"""Builders for small test tables. All reports, messages and files are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wreckon.ml.inputs import LABELS
from wreckon.ml.model_table import TREE_SCHEMA
from wreckon.operators.selections import Selection, selections_to_table
from wreckon.runtime import create_local_df
from wreckon.schema import FEED_TYPES, REPORT_TYPES, ROAD_FLAGS, to_ddl

NAN = float("nan")
FIRST_SENT_AT = datetime(2023, 4, 1)

DEFAULT_REPORT = {
    **dict.fromkeys(REPORT_TYPES),
    **dict.fromkeys(ROAD_FLAGS, False),
    "severity": 2,
    "start_time": "2021-06-07 08:30:00",
    "end_time": "2021-06-07 09:00:00",
    "start_lat": 40.0,
    "start_lng": -100.0,
    "distance_mi": 0.1,
    "street": "Elm St",
    "city": "Northam",
    "state": "AA",
    "temperature_f": 60.0,
    "humidity_pct": 50.0,
    "pressure_in": 29.9,
    "visibility_mi": 10.0,
    "wind_speed_mph": 5.0,
    "weather_condition": "Fair",
    "sunrise_sunset": "Day",
}

# Edge-case values per column; some timestamp strings are deliberately malformed.
EDGE_CASE_VALUES = {
    "accident_id": [None, "", "a-1", *[f"A-{i}" for i in range(150)]],
    "severity": [None, 0, 1, 2, 2, 2, 3, 4, 9],
    "start_time": [
        None,
        "",
        "soon",
        "2021-02-30 10:00:00",
        "2021-03-14 02:30:00",
        "2021-11-07 01:30:00.123456789",
        "2020-02-29 23:59:59.9",
        "2020-12-31 00:00:00",
        "2020-07-04 12:00:00",
        "2021-07-05 17:00:00",
        " 2021-07-05 17:00:00",
        "2021-07-05T17:00:00",
    ],
    "end_time": [
        None,
        "2021-03-14 03:30:00",
        "2021-11-07 02:00:00",
        "2019-01-01 00:00:00",
        "never",
    ],
    "street": [
        None,
        "",
        "Elm St",
        "elm st",
        "Élan Rd",
        "\N{AUTOMOBILE} Way",
        "\N{FULLWIDTH DIGIT ONE} Way",
    ],
    "city": [None, "", "Northam", "Northam ", "Zed", *[f"Town {i}" for i in range(20)]],
    "state": [None, "", "AA", "AA", "aa", "BB", "*"],
    "temperature_f": [None, NAN, -40.0, -0.3, 0.0, 32.0, 60.1, 200.0],
    "humidity_pct": [NAN, *[55.0] * 9],
    "visibility_mi": [None, 0.0, 0.2, 0.6, 1.4, 7.9, 8.0],
    "distance_mi": [0.0, 0.0, 0.25, 3.5],
    "weather_condition": [None, "", "Fair", "fair", *[f"Rain {i}" for i in range(14)]],
    "junction": [None, True, True, False, False, False],
    "sunrise_sunset": [None, "Day", "Day", "Day", "Night", "Night", "Dusk", ""],
}
EDGE_CASE_POINTS = [
    (None, 1.0),
    (NAN, NAN),
    (0.0, 0.0),
    (-0.0, 0.0),
    (90.0, 10.0),
    (-100.0, 40.0),
    (24.0, -130.0),
]
CLUSTER_CENTERS = [(40.0, -100.0), (40.0, -100.0), (10.0, 179.998), (10.0, -180.0)]

SELECTIONS = [
    Selection(1),
    Selection(2, year_list=[]),
    Selection(3, 3, None, [2021, 2021, None, 0], [], 5),
    Selection(4, None, 2, None, ["AA", "AA", None, "ZZ"], 0),
    Selection(5, 4, 1),
    Selection(6, state_list=["*", ""], map_points=-3),
    Selection(7, state_list=[None]),
]


def reports(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build reports from the defaults and per-row overrides. ``row_id`` defaults to the 1-based position."""
    types = {"row_id": "bigint", **REPORT_TYPES}
    records = [
        {"row_id": row_id, **DEFAULT_REPORT, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return create_local_df(
        spark, [[row[name] for name in types] for row in records], to_ddl(types)
    )


def make_reports(spark: SparkSession, **columns: list) -> DataFrame:
    """Build reports from the defaults, overriding the given columns with the listed values."""
    return reports(
        spark,
        [dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)],
    )


def messages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build feed messages from the defaults and per-row overrides. Each row must set ``message_id``."""
    records = [{"sent_at": FIRST_SENT_AT, **DEFAULT_REPORT, **row} for row in rows]
    return create_local_df(
        spark,
        [[row[name] for name in FEED_TYPES] for row in records],
        to_ddl(FEED_TYPES),
    )


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    """Collect the values of one column, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def make_edge_case_rows(count: int, seed: int) -> list[dict]:
    """Generate edge-case reports in a few dense spatial clusters. The last third are identical rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count - count // 3):
        row = {name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()}
        if rng.random() < 0.15:
            lat, lng = rng.choice(EDGE_CASE_POINTS)
        else:
            lat, lng = rng.choice(CLUSTER_CENTERS)
            lat = round(rng.gauss(lat, 0.008), 4)
        rows.append({**row, "start_lat": lat, "start_lng": lng})
    return rows + [{"accident_id": "A-7"}] * (count // 3)


def make_random_tree(
    rng: random.Random, thresholds: dict[str, list[float]], max_depth: int
) -> list[tuple]:
    """Generate the node list of an unbalanced tree. A feature may appear several times on one path."""
    nodes: list = []

    def build_subtree(remaining_depth: int, cover: float) -> int:
        node_id = len(nodes)
        nodes.append((node_id, None, None, None, None, rng.uniform(-1, 1), None, cover))
        if remaining_depth and (node_id == 0 or rng.random() < 0.7):
            feature = rng.choice(list(thresholds))
            fraction = rng.uniform(0.1, 0.9)
            left = build_subtree(remaining_depth - 1, cover * fraction)
            right = build_subtree(remaining_depth - 1, cover * (1 - fraction))
            split = feature, rng.choice(thresholds[feature]), left, right
            nodes[node_id] = (node_id, *split, None, rng.uniform(1, 9), cover)
        return node_id

    build_subtree(max_depth, 100.0)
    return nodes


SPLIT_POINTS = {
    "hour": [1.0, 8.0, 12.5],
    "is_weekend": [0.0],
    "temperature_f": [-0.3, 32.0, 60.0],
    "visibility_mi": [0.6, 8.0],
    "distance_mi": [0.0, 0.25],
    "junction": [0.5],
    "sunrise_sunset": [0.0],
}


def make_random_model_table(spark: SparkSession, seed: int = 5) -> DataFrame:
    """Build a model table with three trees per class (max depths 6, 3 and 0), stored in reverse order."""
    rng = random.Random(seed)
    tree_specs = [
        (n, label, depth) for n, depth in enumerate((6, 3, 0)) for label in LABELS
    ]
    trees = [
        (i, n, label, make_random_tree(rng, SPLIT_POINTS, depth))
        for i, (n, label, depth) in enumerate(tree_specs)
    ]
    return create_local_df(spark, trees[::-1], TREE_SCHEMA)


def write_data_folder(
    spark: SparkSession, data_dir: Path, report_count: int, message_count: int
) -> str:
    """Write edge-case reports, messages and selections plus a random model to ``data_dir``, and return its path."""
    message_rows = [
        {**row, "message_id": i, "sent_at": FIRST_SENT_AT + timedelta(hours=i * 7 % 60)}
        for i, row in enumerate(make_edge_case_rows(message_count, seed=2))
    ]
    report_rows = [
        {**row, "row_id": 1000 - 3 * i}
        for i, row in enumerate(make_edge_case_rows(report_count, seed=1))
    ]
    tables = {
        "accidents": reports(spark, report_rows),
        "accident_feed": messages(spark, message_rows + message_rows[::5]),
        "dashboard_filters": selections_to_table(spark, SELECTIONS),
        "model_trees": make_random_model_table(spark),
        "accident_files": create_local_df(
            spark, [], "file_id bigint, file_name string, csv_text string"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)
