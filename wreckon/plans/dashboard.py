"""Dashboard jobs: persist the prepared reports once, then query them for any set of filter selections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wreckon.geo.heat import selection_map_samples
from wreckon.operators.features import prepare_for_dashboard
from wreckon.operators.histograms import round_width_histograms
from wreckon.operators.panels import dashboard_panels
from wreckon.operators.selections import (
    count_by_cell_and_city,
    headline_figures,
    prune_unselected_years,
)
from wreckon.runtime import run_in_parallel
from wreckon.sources.store import Commit, ResultStore

PREPARED_TABLE_NAME = "prepared_reports"
PANELS_TABLE = "panels"
KPI_TABLE = "headline_figures"


def run_preparation(reports: DataFrame, store: ResultStore) -> Commit:
    """Publish ``prepared_reports``, partitioned by year so that selections benefit from partition pruning."""
    with store.run() as run:
        run.write(
            PREPARED_TABLE_NAME, prepare_for_dashboard(reports), partition_by=["year"]
        )
    return run


def run_dashboard(
    prepared_reports: DataFrame, selections: DataFrame, store: ResultStore
) -> Commit:
    """Publish ``panels``, ``headline_figures``, ``histograms`` and ``map_points`` by ``filter_id``.

    The number of scans does not depend on the number of selections.
    """
    prepared_reports = prune_unselected_years(prepared_reports, selections)
    with store.run() as run:
        run_in_parallel(
            store.spark,
            lambda: run.write(
                PANELS_TABLE, dashboard_panels(prepared_reports, selections)
            ),
            lambda: run.write(
                KPI_TABLE,
                headline_figures(count_by_cell_and_city(prepared_reports), selections),
            ),
            lambda: run.write(
                "histograms", round_width_histograms(prepared_reports, selections)
            ),
            lambda: run.write(
                "map_points", selection_map_samples(prepared_reports, selections)
            ),
        )
    return run
