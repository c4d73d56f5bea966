"""Tests for data cleaning, derived columns and profiling on small datasets."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.builders import column, reports, make_reports
from wreckon.functions.reports import MAINLAND_BOUNDS
from wreckon.operators.cleaning import (
    audit_timestamps,
    clean,
    group_duplicates,
    filter_by_bounding_box,
)
from wreckon.operators.features import with_derived_features
from wreckon.runtime import create_local_df

# Synthetic timestamp strings, most of them intentionally malformed.
TIMESTAMP_CASES = {
    "2016-02-08 05:46:00": datetime(2016, 2, 8, 5, 46),
    "2016-02-08 05:46:00.999999999": datetime(2016, 2, 8, 5, 46, 0, 999999),
    "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    "1500-03-01 00:00:00.5": datetime(1500, 3, 1, 0, 0, 0, 500000),
    "2016-02-30 01:00:00": None,
    "2016-02-08 24:00:00": None,
    "2016-02-08 05:46:60": None,
    "2016-02-08 05:46:00.": None,
    "2016-02-08 05:46:00.0123456789": None,
    "2016-02-08 05:46:00\n": None,
    "2016-02-08 05:46:00Z": None,
    "2016-2-8 5:46:00": None,
    "0000-01-01 00:00:00": None,
    "2016-02-08": None,
    "": None,
}


def test_parses_only_valid_timestamps_in_strict_format(spark):
    audited_df = audit_timestamps(
        make_reports(spark, start_time=[*TIMESTAMP_CASES, None])
    )
    assert column(audited_df, "start_time") == [*TIMESTAMP_CASES.values(), None]
    assert column(audited_df, "n_invalid") == [
        int(timestamp is None) for timestamp in TIMESTAMP_CASES.values()
    ] + [0]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_derived_columns_ignore_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    dst_gap_row = {
        "start_time": "2021-03-14 02:30:00",
        "end_time": "2021-03-14 03:31:30",
    }
    skipped_day_row = {
        "start_time": "2011-12-30 12:00:00",
        "end_time": "2011-12-30 11:00:00",
    }
    null_start_row = {"start_time": None, "street": None, "severity": None}
    derived_df = with_derived_features(
        reports(spark, [dst_gap_row, skipped_day_row, null_start_row])
    )
    result_df = derived_df.orderBy("row_id").select(
        "hour", "day_of_week", "is_weekend", "time_of_day", "duration_min"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (2, "Sunday", 1, "Night", 61.5),
        (12, "Friday", 0, "Afternoon", 0.0),
        (None, None, 0, "Night", None),
    ]
    assert column(derived_df, "place")[2] == ", Northam, AA"
    assert column(derived_df, "is_severe") == [0, 0, 0]


def test_time_of_day_boundaries(spark):
    hours = [5, 6, 11, 12, 16, 17, 20, 21]
    derived_df = with_derived_features(
        make_reports(spark, start_time=[f"2020-01-01 {h:02d}:00:00" for h in hours])
    )
    assert (
        "".join(period[0] for period in column(derived_df, "time_of_day")) == "NMMAAEEN"
    )


def test_clean_deduplicates_after_imputation(spark):
    rows = [
        {"row_id": 9, "accident_id": "A"},
        {"row_id": 4, "humidity_pct": None},
        {"row_id": 5, "city": "Else"},
    ]
    assert column(clean(reports(spark, rows)), "row_id") == [4, 5]
    assert sorted(
        row.copies for row in group_duplicates(reports(spark, rows)).collect()
    ) == [1, 1, 1]


def test_duplicate_group_uses_first_accident_id_even_if_null(spark):
    (group,) = group_duplicates(
        make_reports(spark, accident_id=[None, "A-2", "A-3"])
    ).collect()
    assert tuple(group) == (1, None, 3, 3)


def test_clean_accepts_arbitrary_schema_and_skips_missing_columns(spark):
    rows = [(1, "12", 3, None), (2, "14", None, "x")]
    cleaned_df = clean(
        create_local_df(
            spark, rows, "row_id bigint, number string, `Lanes (no.)` int, note string"
        )
    )
    assert [row.asDict() for row in cleaned_df.collect()] == [
        {"row_id": 1, "Lanes (no.)": 3.0, "note": "x"}
    ]
    assert (
        "duration_min"
        not in with_derived_features(reports(spark, [{}]).drop("end_time")).columns
    )


def test_bounding_box_filter_is_inclusive_and_applied_after_imputation(spark):
    df = make_reports(
        spark,
        start_lat=[24.0, 50.0, 23.999, None],
        start_lng=[-130.0, -65.0, -100.0, -90.0],
    )
    assert column(filter_by_bounding_box(df, MAINLAND_BOUNDS), "row_id") == [1, 2]
    assert column(clean(df, MAINLAND_BOUNDS), "row_id") == [1, 2, 4]
    assert column(
        clean(df, MAINLAND_BOUNDS, unfilled=["start_lat", "start_lng"]), "row_id"
    ) == [1, 2]
