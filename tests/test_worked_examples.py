"""Query tests on small synthetic datasets with hand-computed results, including ties and nulls."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.builders import NAN, reports
from wreckon.ml.inputs import FEATURES
from wreckon.ml.model_table import TREE_SCHEMA
from wreckon.queries import cleaning, dashboard, exploration, maps, models
from wreckon.runtime import create_local_df
from wreckon.schema import ROAD_FLAGS

# The default report starts on this Monday at 08:30.
MONDAY, SATURDAY = "2021-06-07", "2021-06-05"
DEGREES_PER_KM = 1 / 111.195


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query on reports and asserts the expected rows, ignoring order."""

    def assert_query_result(query, rows: list[dict], expected: list[tuple]) -> None:
        pq.write_table(reports(spark, rows).toArrow(), tmp_path / "accidents.parquet")
        actual = [tuple(row) for row in query(spark, str(tmp_path)).collect()]
        missing = [row for row in expected if pytest.approx(row) not in actual]
        assert not missing and len(actual) == len(expected), actual

    return assert_query_result


def make_report_at(day: str, hour: int, **overrides) -> dict:
    return {"start_time": f"{day} {hour:02d}:00:00", **overrides}


def north(km: float, **overrides) -> dict:
    return {"start_lat": 40 + km * DEGREES_PER_KM, **overrides}


def test_cleaning_audit(check):
    # The default report has 18 nulls: 11 in dropped columns, and 7 in string columns filled with "Unknown".
    rows = [
        {},
        {"accident_id": "A"},
        {"temperature_f": NAN},
        {"start_time": "soon"},
        {"start_lat": 60.0, "city": ""},
    ]
    stages = [
        ("loaded", 0, 5, 46, 90),
        ("parsed", 1, 5, 46, 91),
        ("dropped", 2, 5, 35, 37),
        ("filled", 3, 5, 35, 1),
        ("bounded", 4, 4, 35, 1),
        ("deduplicated", 5, 2, 35, 1),
    ]
    check(cleaning.cleaning_audit, rows, stages)


def test_filter_domains(check):
    rows = [{}, make_report_at("2019-02-28", 0, severity=None, state="")]
    rows += [make_report_at("2018-02-30", 0, severity=10, state="aa"), {"state": None}]
    choices = {
        "severity_min": ["2"],
        "severity_max": ["10"],
        "year": ["2019", "2021"],
        "state": ["", "AA", "aa"],
    }
    check(
        dashboard.filter_domains,
        rows,
        [(name, choice) for name in choices for choice in choices[name]],
    )


def test_dashboard_totals(check):
    rows = [
        {},
        {"city": None},
        {"state": None, "severity": 4, "city": "Zed"},
        {"severity": None},
        {"start_time": None},
    ]
    default_totals = (2, 2.0, 1)
    null_state_totals = (1, 4.0, 1)
    overall_totals = (3, 8 / 3, 2)
    yearly_totals = [
        (0, "AA", 2, *default_totals),
        (0, None, 4, *null_state_totals),
        (1, "AA", None, *default_totals),
        (1, None, None, *null_state_totals),
        (2, None, 2, *default_totals),
        (2, None, 4, *null_state_totals),
        (3, None, None, *overall_totals),
    ]
    expected = [(level, 2021, *rest) for level, *rest in yearly_totals]
    expected += [(level + 4, None, *rest) for level, *rest in yearly_totals]
    check(dashboard.dashboard_totals, rows, expected)


def test_severity_by_weather(check):
    rows = [
        {"weather_condition": name}
        for name in [*"jihgfedcba", "", "Z", "rain", None, None, None]
    ]
    rows += [{"weather_condition": "rain", "severity": 4}]
    rows += [
        {"weather_condition": "j", "severity": None},
        {"weather_condition": "j", "start_time": "soon"},
    ]
    ties = [
        (name, 2, 1, rank) for rank, name in enumerate(["", "Z", *"abcdefg"], start=2)
    ]
    check(
        dashboard.severity_by_weather,
        rows,
        [("rain", 2, 1, 1), ("rain", 4, 1, 1), *ties],
    )


def test_weekday_hour_pivot(check):
    rows = [
        make_report_at(MONDAY, 0),
        make_report_at(MONDAY, 0),
        make_report_at(MONDAY, 0, severity=None),
        make_report_at(SATURDAY, 23, severity=None),
        make_report_at("", 5),
    ]
    counts = {("Monday", 0): 2, ("Saturday", 23): 0}
    week = enumerate(
        "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split(), start=1
    )
    check(
        exploration.weekday_hour_pivot,
        rows,
        [(d, n, *[counts.get((d, h)) for h in range(24)]) for n, d in week],
    )


def test_top_places_by_state(check):
    rows = [{"street": street} for street in "ponmlkjihgfedcba"] + [
        {"street": "p", "severity": 3},
        {"state": None},
    ]
    rows += [
        {"state": "BB", "street": None, "city": None, "severity": severity}
        for severity in (None, 4)
    ]
    ties = [
        ("AA", f"{street}, Northam, AA", rank, 1, 0)
        for rank, street in enumerate("abcdefghijklmn", start=2)
    ]
    check(
        exploration.top_places_by_state,
        rows,
        [("AA", "p, Northam, AA", 1, 2, 1), *ties, ("BB", ", , BB", 1, 2, 1)],
    )


def test_city_peak_hours(check):
    rows = [
        make_report_at(MONDAY, 17),
        make_report_at(MONDAY, 17),
        make_report_at(MONDAY, 9),
        make_report_at(SATURDAY, 9),
        make_report_at(SATURDAY, 3),
    ]
    rows += [
        make_report_at(SATURDAY, 1, state="BB"),
        {"city": None},
        {"state": None},
        {"start_time": None},
    ]
    check(
        exploration.city_peak_hours,
        rows,
        [("AA", "Northam", 5, 9, 2, 0.4), ("BB", "Northam", 1, 1, 1, 1.0)],
    )


def test_state_monthly_trend(check):
    rows = (
        [make_report_at("2020-01-31", 0)] * 2
        + [make_report_at("2021-01-01", 0)] * 3
        + [make_report_at("2021-01-09", 0, state="BB")]
    )
    rows += [
        make_report_at("2022-05-01", 0, state=None),
        make_report_at("", 0, state="CC"),
    ]
    empty_months = [
        (state, 2020, month, 0, None, None)
        for state in ("AA", "BB")
        for month in range(2, 13)
    ]
    january_rows = [("AA", 2020, 1, 2, None, None), ("AA", 2021, 1, 3, 2, 0.5)]
    january_rows += [("BB", 2020, 1, 0, None, None), ("BB", 2021, 1, 1, 0, None)]
    check(exploration.state_monthly_trend, rows, january_rows + empty_months)


def test_severe_rate_by_hour(check):
    severities = {7: [2, 3], 9: [1, 1, 4, 4], 22: [4, 3, None]}
    rows = [
        make_report_at(MONDAY, hour, severity=s)
        for hour in severities
        for s in severities[hour]
    ]
    rows += [make_report_at(SATURDAY, 9), make_report_at("", 9)]
    weekdays = [
        (0, 7, 2, 1, 0.5, 2.5, 2, 2),
        (0, 9, 4, 2, 0.5, 2.5, 1, 3),
        (0, 22, 2, 2, 1.0, 3.5, 3, 1),
    ]
    check(
        exploration.severe_rate_by_hour, rows, [*weekdays, (1, 9, 1, 0, 0.0, 2.0, 1, 1)]
    )


def test_weather_severity_lift(check):
    rows = [
        {},
        {},
        {"weather_condition": "Fog"},
        {"weather_condition": "Fog", "severity": 3},
    ]
    rows += [{"sunrise_sunset": "Night"}]
    rows += [
        {"weather_condition": None, "severity": 4},
        {"sunrise_sunset": None},
        {"severity": None},
    ]
    expected = [
        ("Fair", "Day", 2, 0, 0.0, 0.0),
        ("Fog", "Day", 2, 1, 0.5, 2.0),
        ("Fair", "Night", 1, 0, 0.0, None),
    ]
    check(exploration.weather_severity_lift, rows, expected)


def test_road_feature_severity(check):
    rows = [
        {"severity": 3, "junction": True, "stop": True, "bump": None},
        {"severity": 4, "stop": True, "bump": None},
        *[{"bump": None}] * 3,
        {"severity": None, "amenity": True},
    ]
    overrides = {
        "junction": (1, 4, 1.0, 0.25, 4.0),
        "stop": (2, 3, 1.0, 0.0, None),
        "bump": (0, 0, None, None, None),
    }
    check(
        exploration.road_feature_severity,
        rows,
        [(f, *overrides.get(f, (0, 5, None, 0.4, None))) for f in ROAD_FLAGS],
    )


def test_duration_summary(check):
    rows = [
        make_report_at(MONDAY, 6, end_time=f"{MONDAY} {end}")
        for end in ("05:00:00", "06:10:00", "06:20:00", "06:50:00")
    ]
    rows += [
        make_report_at(MONDAY, 21, end_time=f"{MONDAY} 21:01:30"),
        {"end_time": "never"},
        {"severity": None},
    ]
    check(
        exploration.duration_summary,
        rows,
        [(2, "Morning", 4, 20, 7.5, 15, 27.5, 50), (2, "Night", 1, *[1.5] * 5)],
    )


def test_density_grid(check):
    points = [
        (0.0, -0.01),
        (0.124, -0.125),
        (0.1, 0.0),
        (None, 0.0),
        (NAN, 0.0),
        (91.0, 0.0),
    ]
    column_weights = {-2: 2, -1: 5, 0: 4, 1: 1}
    counts = {(0, -1): 2, (0, 0): 1}
    cells = [(y, x) for y in (-1, 0, 1) for x in column_weights]
    expected = [
        (y, x, counts.get((y, x), 0), (2 - abs(y)) * column_weights[x] / 16)
        for y, x in cells
    ]
    check(
        maps.density_grid,
        [{"start_lat": lat, "start_lng": lng} for lat, lng in points],
        expected,
    )


def test_heat_zoom_levels(check):
    # A tile at zoom 13 is 0.044 degrees wide, so the first two points fall in different tiles only at that zoom.
    points = [(-0.01, 0.01), (-0.03, 0.05), (0.01, 180.0), (85.1, 0.0), (None, 0.0)]
    shared_tiles = [
        (zoom, 2**zoom // 2, 2**zoom // 2, 2, -0.02, 0.03) for zoom in range(4, 13)
    ]
    separate_tiles = [
        (13, 4096, 4096, 1, -0.01, 0.01),
        (13, 4097, 4096, 1, -0.03, 0.05),
    ]
    antimeridian_tiles = [
        (zoom, 2**zoom - 1, 2**zoom // 2 - 1, 1, 0.01, 180.0) for zoom in range(4, 14)
    ]
    rows = [{"start_lat": lat, "start_lng": lng} for lat, lng in points]
    check(
        maps.heat_zoom_levels, rows, shared_tiles + separate_tiles + antimeridian_tiles
    )


def test_hotspot_ranking(check):
    null_severity = [north(100, severity=None, street=street) for street in "ba" * 25]
    # The first report is a border point: its only neighbor is the second, which neighbors all the others.
    with_border = [north(2.4, severity=4), north(1, severity=3), *[north(0)] * 49]
    null_street = [north(200, street=None)] * 50
    expected = [
        (1, 1, 51, 50, 2, 105 / 51, "Elm St, Northam, AA", 40 + DEGREES_PER_KM, -100),
        (0, 2, 50, 50, 0, None, "a, Northam, AA", 40 + 100 * DEGREES_PER_KM, -100),
        (2, 3, 50, 50, 0, 2.0, ", Northam, AA", 40 + 200 * DEGREES_PER_KM, -100),
    ]
    check(
        maps.hotspot_ranking,
        [*null_severity, *with_border, *null_street, north(300)],
        expected,
    )


def test_hotspot_summary(check):
    rows = (
        [north(0)] * 30
        + [north(1)] * 25
        + [north(2.4)]
        + [north(50)] * 24
        + [{"start_lat": None}]
    )
    expected = [
        (0.75, 25, 2, 55, 55, 25),
        (0.75, 50, 0, 0, 0, 80),
        (0.75, 100, 0, 0, 0, 80),
        (1.5, 25, 1, 56, 56, 24),
        (1.5, 50, 1, 55, 56, 24),
        (1.5, 100, 0, 0, 0, 80),
    ]
    check(maps.hotspot_summary, rows, expected)


def test_label_encode(check):
    rows = [
        {"sunrise_sunset": value}
        for value in ("day", "Night", "Night", "Night", "Day", "", None)
    ]
    rows += [
        {"sunrise_sunset": "Dusk", **invalid}
        for invalid in ({"severity": 5}, {"pressure_in": NAN}, {"start_time": ""})
    ]
    check(
        models.label_encode,
        rows,
        [("", 0, 1), ("Day", 1, 1), ("Night", 2, 3), ("day", 3, 1)],
    )


def test_gain_importance(spark, tmp_path, check):
    def make_stump(feature: str, gain: float) -> list[tuple]:
        leaves = [(node, None, None, None, None, 0.1, None, gain) for node in (1, 2)]
        return [(0, feature, 0.5, 1, 2, None, gain, 2 * gain), *leaves]

    gains = [("month", 9.0), ("month", 1.0), ("hour", 5.0), ("is_weekend", 6.0)]
    gains += [(name, 2.0) for name in FEATURES[3:17]]
    trees = [
        (tree_id, tree_id // 4, tree_id % 4, make_stump(*split))
        for tree_id, split in enumerate(gains)
    ]
    pq.write_table(
        create_local_df(spark, trees, TREE_SCHEMA).toArrow(),
        tmp_path / "model_trees.parquet",
    )
    ties = [
        (name, rank, 1, 2.0)
        for rank, name in enumerate(sorted(FEATURES[3:17])[:12], start=4)
    ]
    check(
        models.gain_importance,
        [],
        [("is_weekend", 1, 1, 6.0), ("hour", 2, 1, 5.0), ("month", 3, 2, 5.0), *ties],
    )
