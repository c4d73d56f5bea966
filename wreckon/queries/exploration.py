"""Exploratory queries: accidents by time, location and weather, and factors associated with severity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckon.operators import counts, severity
from wreckon.operators.features import with_calendar, with_derived_features
from wreckon.operators.histograms import equal_width_histograms
from wreckon.operators.panels import SUMMARY_TOP_LIST, overview_panels
from wreckon.operators.profiling import correlation_matrix
from wreckon.plans.exploration import read_panels, run_exploration
from wreckon.sources.store import ResultStore
from wreckon.sources.tables import read_accidents


def _read_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_calendar(read_accidents(spark, data_dir))


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten exploration panels for the cleaned reports, one table each, and return their rows."""
    return read_panels(
        run_exploration(
            read_accidents(spark, data_dir), ResultStore.scratch(spark, "exploration")
        )
    )


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten-panel overview of the raw reports, limiting rankings to the top ten."""
    return overview_panels(_read_with_calendar(spark, data_dir), SUMMARY_TOP_LIST)


def severity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution: the count and percentage of reports for each severity."""
    return counts.compute_shares(read_accidents(spark, data_dir), "severity").drop(
        "share"
    )


def day_night_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of daytime and nighttime reports."""
    return counts.compute_shares(
        read_accidents(spark, data_dir), "sunrise_sunset"
    ).drop("share_pct")


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by hour of day."""
    return counts.count_by(_read_with_calendar(spark, data_dir), "hour").orderBy("hour")


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by day of week, starting with Monday."""
    return counts.count_by_weekday(_read_with_calendar(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by calendar month, aggregated across all years."""
    return counts.count_by(_read_with_calendar(spark, data_dir), "month").orderBy(
        "month"
    )


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by year."""
    return counts.count_by(_read_with_calendar(spark, data_dir), "year").orderBy("year")


def severity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by hour of day and severity."""
    return counts.count_by(
        _read_with_calendar(spark, data_dir), "hour", "severity"
    ).orderBy("hour", "severity")


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot report counts into one row per day of week and one column per hour."""
    return counts.pivot_weekday_by_hour(_read_with_calendar(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states by report count."""
    return counts.get_top_values(read_accidents(spark, data_dir), "state")


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cities by report count; cities with the same name in different states are combined."""
    return counts.get_top_values(read_accidents(spark, data_dir), "city")


def top_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 weather conditions by report count."""
    return counts.get_top_values(read_accidents(spark, data_dir), "weather_condition")


def top_places_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 places by report count in each state."""
    return counts.top_places(read_accidents(spark, data_dir))


def city_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's peak hour and proportion of weekend reports."""
    return counts.find_peak_hours(_read_with_calendar(spark, data_dir), "state", "city")


def state_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's monthly report count and year-over-year growth."""
    return counts.compute_monthly_trend(_read_with_calendar(spark, data_dir), "state")


def weather_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of temperature (60 bins) and visibility (40 bins)."""
    return equal_width_histograms(read_accidents(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of five weather measurements and severity."""
    return correlation_matrix(read_accidents(spark, data_dir))


def severe_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accident volume and severe accident rate by hour, separately for weekdays and weekends."""
    return severity.severe_rate_by_hour(_read_with_calendar(spark, data_dir))


def weather_severity_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in severe accident rate for each weather condition, by day and night."""
    return severity.compute_weather_lift(read_accidents(spark, data_dir))


def road_feature_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severe accident rate with and without each of the 12 road features."""
    return severity.compute_road_feature_risk(read_accidents(spark, data_dir))


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic impact duration by severity and time of day."""
    return severity.summarize_durations(
        with_derived_features(read_accidents(spark, data_dir))
    )
