"""Test that sampling, approximate and model-fitting queries meet their documented bounds on the default dataset."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql
from wreckon.queries import cleaning, dashboard, maps, models
from wreckon.queries.common_sql import CALENDAR_REPORTS_CTE, NUMERIC_COLUMNS
from wreckon.queries.dashboard_sql import FILTER_SELECTION
from wreckon.queries.models_sql import FEATURE_MATRIX, SPLIT_SUMMARY


@pytest.fixture(scope="module")
def table(data_dir) -> pd.DataFrame:
    """Return the reports with their calendar columns, indexed by ``row_id``."""
    return (
        run_sql(f"WITH {CALENDAR_REPORTS_CTE} SELECT * FROM dated", data_dir)
        .to_pandas()
        .set_index("row_id")
    )


def assert_representative_sample(
    population: pd.DataFrame, sampled_ids: pd.Series, size: int
) -> None:
    """Check the sample size and that counts by state and year are within five standard deviations of expected."""
    assert sampled_ids.is_unique and len(sampled_ids) == min(size, len(population))
    for key in ("state", "year"):
        expected_counts = (
            population[key].value_counts() * len(sampled_ids) / len(population)
        )
        counts = (
            population.loc[sampled_ids, key]
            .value_counts()
            .reindex(expected_counts.index, fill_value=0)
        )
        assert (
            (counts - expected_counts).abs() <= 5 * np.sqrt(expected_counts) + 5
        ).all()


def test_heatmap_samples_are_representative(spark, data_dir, table):
    eligible = table.dropna(subset=["start_lat", "start_lng"])
    assert_representative_sample(
        eligible, maps.heat_points(spark, data_dir).toPandas().row_id, 50_000
    )

    sample = dashboard.selection_heat_points(spark, data_dir).toPandas()
    filter_matches = run_sql(FILTER_SELECTION, data_dir).to_pandas()
    sizes = run_sql(
        "SELECT filter_id, coalesce(map_points, 10000) FROM dashboard_filters", data_dir
    ).to_pandas()
    for filter_id, size in sizes.itertuples(index=False):
        population = eligible[
            eligible.index.isin(
                filter_matches.row_id[filter_matches.filter_id == filter_id]
            )
        ]
        assert_representative_sample(
            population, sample.row_id[sample.filter_id == filter_id], size
        )


def test_stratified_split_has_expected_sizes_and_is_representative(
    spark, data_dir, table
):
    split = models.stratified_split(spark, data_dir).toPandas()
    expected = run_sql(
        f"SELECT split, label, n FROM ({SPLIT_SUMMARY}) WHERE label <> 'all'", data_dir
    ).to_pylist()
    sizes = split.groupby(["split", "label"]).size()
    assert sizes.to_dict() == {
        (row["split"], int(row["label"])): row["n"] for row in expected
    }
    assert sorted(split.row_id) == sorted(
        run_sql(FEATURE_MATRIX, data_dir)["row_id"].to_pylist()
    )
    assert_representative_sample(
        table.loc[split.row_id],
        split.row_id[split.split == "test"],
        -(-len(split) // 5),
    )


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_dir, table):
    actual = cleaning.approx_numeric_quartiles(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(NUMERIC_COLUMNS)
    for name, n, *quartiles in actual:
        values = table[name].dropna()
        assert n == len(values) and quartiles == sorted(quartiles)
        for p, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (values == quartile).any()
            assert (values < quartile).sum() <= (p + 0.001) * n + 1
            assert (values <= quartile).sum() >= (p - 0.001) * n - 1


def test_frequent_values_are_within_count_tolerance(spark, data_dir, table):
    actual = cleaning.approx_frequent_values(spark, data_dir).toPandas()
    for name in ("city", "street", "weather_condition"):
        counts = table[name].value_counts()
        estimates = actual[actual.column_name == name].set_index("frequent_value")
        tolerance = 0.001 * counts.sum()
        assert (
            set(counts.index[counts >= 2 * tolerance])
            <= set(estimates.index)
            <= set(counts.index[counts >= tolerance])
        )
        assert (estimates.n_values == counts.sum()).all() and (
            (estimates.approx_n - counts[estimates.index]).abs() <= tolerance
        ).all()


def test_all_models_outperform_baseline_on_test_set(spark, data_dir):
    f1_gains = {
        row.model: row.weighted_f1 - row.baseline_f1
        for row in models.model_comparison(spark, data_dir).collect()
    }
    assert (
        f1_gains["logistic_regression"] >= 0.02
        and f1_gains["random_forest"] >= 0.04
        and f1_gains["boosted_trees"] >= 0.05
    )
