"""Dashboard queries: filter options, and the KPIs and chart data for each saved selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckon.geo.heat import selection_map_samples
from wreckon.operators.counts import keep_top_categories
from wreckon.operators.features import with_calendar
from wreckon.operators.histograms import round_width_histograms
from wreckon.operators.selections import (
    count_by_cell_and_city,
    get_filter_options,
    build_kpi_cube,
    headline_figures,
    join_selections,
    filter_selectable,
)
from wreckon.operators.severity import TOP_CONDITIONS, count_by_top_weather
from wreckon.operators.sketches import coverage_summaries, estimate_coverage
from wreckon.plans.dashboard import PANELS_TABLE, run_dashboard
from wreckon.queries.loading import prepared_table
from wreckon.schema import ROW_ID
from wreckon.sources.store import ResultStore
from wreckon.sources.tables import read_accidents, read_selections


def _read_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_calendar(read_accidents(spark, data_dir))


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the whole dashboard for every saved selection, and return the stored count panels."""
    store = ResultStore.scratch(spark, "dashboard")
    return run_dashboard(
        prepared_table(spark, data_dir), read_selections(spark, data_dir), store
    ).read(PANELS_TABLE)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available filter options: severity range, years and states."""
    return get_filter_options(_read_with_calendar(spark, data_dir))


def filter_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that match each saved selection."""
    matched = join_selections(
        _read_with_calendar(spark, data_dir), read_selections(spark, data_dir)
    )
    return matched.select("filter_id", ROW_ID, "severity", "year", "state")


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs for each saved selection."""
    return headline_figures(
        count_by_cell_and_city(_read_with_calendar(spark, data_dir)),
        read_selections(spark, data_dir),
    )


def selection_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature, visibility and humidity histograms per selection, with round-number bin widths."""
    return round_width_histograms(
        _read_with_calendar(spark, data_dir), read_selections(spark, data_dir)
    )


def selection_heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample heatmap points for each saved selection, using its configured sample size."""
    return selection_map_samples(
        _read_with_calendar(spark, data_dir), read_selections(spark, data_dir)
    )


def top_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports aggregated by ``severity_by_weather``: those in the ten most frequent conditions."""
    selectable_reports = filter_selectable(_read_with_calendar(spark, data_dir)).select(
        ROW_ID, "weather_condition", "severity"
    )
    return keep_top_categories(selectable_reports, "weather_condition", TOP_CONDITIONS)


def severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by severity for the ten most frequent weather conditions, under the default selection."""
    return count_by_top_weather(filter_selectable(_read_with_calendar(spark, data_dir)))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI cube over year, state and severity, including all subtotals."""
    return build_kpi_cube(count_by_cell_and_city(_read_with_calendar(spark, data_dir)))


def approx_selection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each selection's distinct city and place counts from compact stored sketches."""
    with ResultStore.scratch(spark, "coverage").publish() as run:
        summaries = run.write(
            "coverage_summaries",
            coverage_summaries(_read_with_calendar(spark, data_dir)),
        )
    return estimate_coverage(summaries, read_selections(spark, data_dir))
