"""Accident severity analysis by hour, weather, road feature and duration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.functions.reports import is_severe
from wreckon.operators.columns import all_not_null, aggregate_per_column
from wreckon.operators.quantiles import QUARTILES, exact_quantiles
from wreckon.operators.ranking import get_top_n_per_group
from wreckon.runtime import materialize
from wreckon.schema import ROAD_FLAGS

TOP_CONDITIONS = 10


def _compute_severe_rates(reports: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's size, severe count, severe rate and mean severity, excluding null severities."""
    return (
        reports.filter(all_not_null("severity", *keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_severe()).alias("n_severe"),
            (F.count_if(is_severe()) / F.count("*")).alias("severe_rate"),
            F.avg("severity").alias("avg_severity"),
        )
    )


def count_by_top_weather(reports: DataFrame, limit: int = TOP_CONDITIONS) -> DataFrame:
    """Count reports by severity for the most frequent weather conditions, with each condition's rank."""
    weather_col = "weather_condition"
    with_weather = reports.filter(F.col(weather_col).isNotNull())
    counts = with_weather.groupBy(weather_col, "severity").agg(F.count("*").alias("n"))
    totals = counts.groupBy(weather_col).agg(F.sum("n").alias("total"))
    top_conditions = get_top_n_per_group(
        totals, [F.desc("total"), weather_col], limit, "weather_rank"
    )
    return counts.join(top_conditions.drop("total"), weather_col).filter(
        F.col("severity").isNotNull()
    )


def severe_rate_by_hour(reports: DataFrame) -> DataFrame:
    """Compute and rank each hour's volume and severe rate, separately for weekdays and weekends."""

    def rank_by(metric: str) -> Column:
        return F.row_number().over(
            Window.partitionBy("is_weekend").orderBy(F.desc(metric), "hour")
        )

    hourly_rates = _compute_severe_rates(reports, "is_weekend", "hour")
    return hourly_rates.withColumns(
        {"volume_rank": rank_by("n"), "severity_rank": rank_by("severe_rate")}
    )


def compute_weather_lift(reports: DataFrame) -> DataFrame:
    """Compute each weather condition's severe rate as a multiple of the baseline for the same light condition."""
    light_col = "sunrise_sunset"
    weather_rates = _compute_severe_rates(reports, "weather_condition", light_col).drop(
        "avg_severity"
    )
    baseline = weather_rates.groupBy(light_col).agg(
        (F.sum("n_severe") / F.sum("n")).alias("usual_rate")
    )
    lift = F.try_divide("severe_rate", "usual_rate").alias("lift")
    return weather_rates.join(baseline, light_col).select(*weather_rates.columns, lift)


def compute_road_feature_risk(reports: DataFrame) -> DataFrame:
    """Compute the severe rate with and without each road feature, and the resulting risk ratio."""

    def build_count_exprs(flag: Column) -> dict[str, Column]:
        return {
            "n_with": F.count_if(flag),
            "n_without": F.count_if(~flag),
            "severe_with": F.count_if(flag & is_severe()),
            "severe_without": F.count_if(~flag & is_severe()),
        }

    with_severity = reports.filter(F.col("severity").isNotNull())
    rate_with = F.try_divide("severe_with", "n_with")
    rate_without = F.try_divide("severe_without", "n_without")
    return aggregate_per_column(
        with_severity, {flag: build_count_exprs(F.col(flag)) for flag in ROAD_FLAGS}
    ).select(
        F.col("column_name").alias("road_feature"),
        "n_with",
        "n_without",
        rate_with.alias("severe_rate_with"),
        rate_without.alias("severe_rate_without"),
        F.try_divide(rate_with, rate_without).alias("risk_ratio"),
    )


def summarize_durations(reports: DataFrame) -> DataFrame:
    """Compute the mean, exact quartiles and maximum of ``duration_min`` by severity and time of day."""
    keys = ["severity", "time_of_day"]
    durations = materialize(
        reports.select(*keys, F.col("duration_min").alias("value"))
    ).dropna()
    quartiles = {f"{name}_minutes": p for name, p in QUARTILES.items()}
    summary = durations.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean_minutes"),
        F.max("value").alias("max_minutes"),
    )
    return summary.join(exact_quantiles(durations, keys, quartiles), keys).select(
        *keys, "n", "mean_minutes", *quartiles, "max_minutes"
    )
