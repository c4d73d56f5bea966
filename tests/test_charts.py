"""Tests for counts, histograms, dashboard panels and sketches on small datasets."""

from __future__ import annotations

import re
from math import floor

import numpy as np
import pytest

from tests.builders import (
    SELECTIONS,
    make_edge_case_rows,
    column,
    reports,
    make_reports,
)
from tests.comparing import get_physical_plan
from wreckon.operators.counts import (
    keep_top_categories,
    get_top_values,
    count_by_weekday,
)
from wreckon.operators.features import prepare_for_dashboard, with_calendar
from wreckon.operators.selections import (
    Selection,
    join_selections,
    prune_unselected_years,
    selections_to_table,
)
from wreckon.operators.sketches import (
    approximate_quartiles,
    coverage_summaries,
    estimate_coverage,
    frequent_values,
)
from wreckon.plans.dashboard import run_preparation
from wreckon.queries import dashboard, exploration, maps
from wreckon.sources.tables import read_accidents, read_selections


def test_top_values_skip_nulls_and_break_ties_alphabetically(spark):
    df = make_reports(spark, state=["CA", "CA", "TX", "FL", None, None, None])
    assert column(get_top_values(df, "state", 2), "state", "value_rank") == ["CA", "FL"]
    assert column(keep_top_categories(df, "state", 2), "row_id") == [1, 2, 4]


def test_weekday_without_reports_has_null_count(spark):
    assert (
        column(count_by_weekday(with_calendar(reports(spark, [{}, {}]))), "n", "day_no")
        == [2] + [None] * 6
    )


def test_selections_reject_duplicate_ids(spark):
    with pytest.raises(ValueError, match="filter_id"):
        selections_to_table(spark, [Selection(1), Selection(1, severity_lo=3)])


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (exploration.top_cities, "city:string", "IsNotNull(city)"),
        (
            dashboard.selection_kpis,
            "severity:int,start_time:string,city:string,state:string",
            "IsNotNull(severity)",
        ),
        (
            maps.density_grid,
            "start_lat:double,start_lng:double",
            "LessThanOrEqual(start_lat,90.0)",
        ),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, data_dir, query, columns, pushed
):
    plan = get_physical_plan(query(spark, data_dir))
    assert f"ReadSchema: struct<{columns}>" in plan and pushed in plan


def test_selection_prunes_year_partitions(spark, store):
    prepared_df = run_preparation(
        reports(spark, make_edge_case_rows(90, seed=5)), store
    ).read("prepared_reports")
    pruned_df = prune_unselected_years(
        prepared_df,
        selections_to_table(spark, [Selection(year_list=[2020, 2020, None])]),
    )
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2020", get_physical_plan(pruned_df)
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "id * 7919 % 200000 AS spread", "double(NULL) AS blank"
    )
    quartiles = {row.column_name: row for row in approximate_quartiles(df).collect()}
    assert quartiles["spread"][2:] == pytest.approx((50_000, 100_000, 150_000), abs=101)
    assert tuple(quartiles["blank"]) == ("blank", 0, None, None, None)


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    street_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 450 = 1 THEN 'in' WHEN id % 1200 = 2 THEN 'out' ELSE string(id) END"
    df = spark.range(0, 360_000, 1, 9).selectExpr(
        f"{street_expr} AS street", "string(NULL) AS city"
    )
    counts = {
        row.frequent_value: row.approx_n
        for row in frequent_values(df, ["street", "city"]).collect()
    }
    assert counts == pytest.approx({"": 120_000, "in": 800}, abs=360)


@pytest.mark.parametrize("awkward", [False, True])
def test_coverage_estimates_are_close_to_exact_counts(spark, data_dir, awkward):
    df = (
        reports(spark, make_edge_case_rows(600, seed=4))
        if awkward
        else read_accidents(spark, data_dir)
    )
    selections_df = (
        selections_to_table(spark, SELECTIONS)
        if awkward
        else read_selections(spark, data_dir)
    )
    matched_rows = (
        join_selections(prepare_for_dashboard(df), selections_df)
        .select("filter_id", "city", "place")
        .collect()
    )
    estimates = estimate_coverage(
        coverage_summaries(with_calendar(df)), selections_df
    ).collect()
    assert len(estimates) == selections_df.count()
    for estimate in estimates:
        selection_rows = [
            row for row in matched_rows if row.filter_id == estimate.filter_id
        ]
        assert estimate.total_accidents == len(selection_rows)
        assert estimate.approx_cities == pytest.approx(
            len({row.city for row in selection_rows} - {None}), rel=0.03
        )
        assert estimate.approx_places == pytest.approx(
            len({row.place for row in selection_rows}), rel=0.03
        )
