"""Accident counts by time, place and category. Null grouping keys are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckon.functions.numbers import percent
from wreckon.functions.reports import is_severe, place_label
from wreckon.functions.times import DAY_NAMES
from wreckon.operators.columns import all_not_null
from wreckon.operators.ranking import get_top_n_per_group
from wreckon.operators.skew import broadcast_if_small
from wreckon.runtime import materialize, materialize_small, create_local_df

DEFAULT_TOP_N = 15
HOURS = range(24)


def count_by(reports: DataFrame, *keys: str) -> DataFrame:
    """Return the report count ``n`` for each observed combination of ``keys``."""
    return (
        reports.filter(all_not_null(*keys)).groupBy(*keys).agg(F.count("*").alias("n"))
    )


def compute_shares(reports: DataFrame, key: str) -> DataFrame:
    """Return each value's count and its fraction (``share``) and percentage (``share_pct``) of non-null rows."""
    counts = count_by(reports, key)
    total_count = counts.agg(F.sum("n")).scalar()
    return counts.withColumns(
        {
            "share": F.col("n") / total_count,
            "share_pct": percent(F.col("n"), total_count),
        }
    )


def get_top_values(
    reports: DataFrame, key: str, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most frequent values of ``key`` with ``n`` and ``value_rank``, breaking ties by ascending value."""
    return get_top_n_per_group(
        count_by(reports, key), [F.desc("n"), key], limit, "value_rank"
    )


def keep_top_categories(reports: DataFrame, key: str, limit: int) -> DataFrame:
    """Filter reports to the ``limit`` most frequent values of ``key``."""
    top_values = materialize_small(get_top_values(reports, key, limit).select(key))
    return reports.join(broadcast_if_small(top_values), key, "left_semi").select(
        *reports.columns
    )


def _add_missing_weekdays(counts: DataFrame) -> DataFrame:
    days = [(name, day_no) for day_no, name in enumerate(DAY_NAMES, start=1)]
    days_df = create_local_df(
        counts.sparkSession, days, "day_of_week string, day_no int"
    )
    return days_df.join(counts, "day_of_week", "left").orderBy("day_no")


def count_by_weekday(reports: DataFrame) -> DataFrame:
    """Count reports for each day from Monday to Sunday. Days without reports have a null count."""
    return _add_missing_weekdays(count_by(reports, "day_of_week"))


def pivot_weekday_by_hour(reports: DataFrame) -> DataFrame:
    """Pivot counts of reports with a non-null severity into 7 days by 24 hours. Cells without reports are null."""
    counts = reports.groupBy("day_of_week", "hour").agg(F.count("severity").alias("n"))
    hour_columns = [
        F.sum(F.when(F.col("hour") == hour, F.col("n"))).alias(f"h{hour:02d}")
        for hour in HOURS
    ]
    return _add_missing_weekdays(counts.groupBy("day_of_week").agg(*hour_columns))


def top_places(reports: DataFrame, limit: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each state's top places by report count, with their number of severe reports."""
    place_counts = (
        reports.filter(F.col("state").isNotNull())
        .groupBy("state", place_label().alias("place"))
        .agg(F.count("*").alias("n"), F.count_if(is_severe()).alias("n_severe"))
    )
    ranked = get_top_n_per_group(
        place_counts, [F.desc("n"), "place"], limit, "place_rank", within=["state"]
    )
    return ranked.select("state", "place", "place_rank", "n", "n_severe")


def find_peak_hours(reports: DataFrame, *keys: str) -> DataFrame:
    """Return each group's peak hour (the earliest on ties) and its share of weekend reports."""
    hourly_counts = (
        reports.filter(all_not_null(*keys, "hour"))
        .groupBy(*keys, "hour")
        .agg(F.count("*").alias("in_hour"), F.sum("is_weekend").alias("on_weekend"))
    )
    return hourly_counts.groupBy(*keys).agg(
        F.sum("in_hour").alias("n"),
        F.min_by("hour", F.struct(-F.col("in_hour"), "hour")).alias("peak_hour"),
        F.max("in_hour").alias("peak_n"),
        (F.sum("on_weekend") / F.sum("in_hour")).alias("weekend_share"),
    )


def compute_monthly_trend(reports: DataFrame, key: str) -> DataFrame:
    """Compute each group's count and year-over-year growth for every month in the table's date range."""
    period = F.col("period")
    with_period = reports.withColumn("period", F.col("year") * 12 + F.col("month") - 1)
    counts = materialize(count_by(with_period, key, "period"))
    all_periods = counts.agg(F.sequence(F.min(period), F.max(period))).scalar()
    date_spine = counts.select(key).distinct().select(key, all_periods.alias("periods"))
    date_spine = date_spine.select(key, F.explode("periods").alias("period"))
    prior_year_count = F.lag("n", 12).over(Window.partitionBy(key).orderBy(period))
    return (
        date_spine.join(counts, [key, "period"], "left")
        .fillna({"n": 0})
        .select(
            key,
            F.floor(period / 12).cast("int").alias("year"),
            (period % 12 + 1).alias("month"),
            "n",
            prior_year_count.alias("n_year_before"),
            (F.try_divide(F.col("n"), prior_year_count) - 1).alias("growth"),
        )
    )
