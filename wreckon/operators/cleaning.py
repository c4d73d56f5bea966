"""Cleaning: parse timestamps, drop unused columns, impute nulls, filter by coordinates and deduplicate."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wreckon.functions.numbers import total
from wreckon.functions.reports import BoundingBox
from wreckon.functions.times import parse_time
from wreckon.operators.columns import count_nulls, get_data_columns, named
from wreckon.operators.imputation import FillValues, fill_missing, fit_fill_values
from wreckon.schema import ROW_ID, TIME_COLUMNS, UNUSED_COLUMNS


def parse_times(reports: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Parse string columns as timestamps, with null for invalid values. Skip missing or non-string columns."""
    string_columns = get_data_columns(reports, StringType)
    return reports.withColumns(
        {name: parse_time(named(name)) for name in columns if name in string_columns}
    )


def audit_timestamps(reports: DataFrame) -> DataFrame:
    """Return each report's parsed timestamps and ``n_invalid``, the number that failed to parse."""
    columns = [name for name in TIME_COLUMNS if name in reports.columns]
    parsed = parse_times(
        reports.select(ROW_ID, *columns, count_nulls(columns).alias("n_absent"))
    )
    return parsed.select(
        ROW_ID, *columns, (count_nulls(columns) - F.col("n_absent")).alias("n_invalid")
    )


def drop_unused(reports: DataFrame) -> DataFrame:
    """Drop any ``UNUSED_COLUMNS`` present in the input."""
    return reports.drop(*UNUSED_COLUMNS)


def filter_by_bounding_box(reports: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Return the reports whose start coordinates are inside ``bbox``."""
    return reports.filter(bbox.holds_report())


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the lowest ``row_id``. Nulls compare equal.

    Partial aggregation removes duplicates before the shuffle, so heavily duplicated reports cause no skew.
    """
    deduplicated = reports.groupBy(*map(named, get_data_columns(reports))).agg(
        F.min(ROW_ID).alias(ROW_ID)
    )
    return deduplicated.select(*map(named, reports.columns))


def group_duplicates(reports: DataFrame) -> DataFrame:
    """Return one row per group of reports that differ only in unused columns, such as their ID."""
    groups = reports.groupBy(*map(named, get_data_columns(drop_unused(reports)))).agg(
        F.min(ROW_ID).alias(ROW_ID),
        F.max(ROW_ID).alias("last_row_id"),
        F.count("*").alias("copies"),
    )
    # Including the string ID in the aggregation would make Spark sort the wide rows twice.
    accident_ids = reports.select(ROW_ID, "accident_id")
    return accident_ids.join(groups.select(ROW_ID, "last_row_id", "copies"), ROW_ID)


def fit_cleaning(reports: DataFrame, unfilled: Collection[str] = ()) -> FillValues:
    """Compute fill values for the retained columns from all rows, including duplicates.

    Imputing coordinates puts all reports without a location on the same point. List them, or any
    other column, in ``unfilled`` to exclude them from imputation.
    """
    return fit_fill_values(drop_unused(parse_times(reports)).drop(*unfilled))


def clean_rows(reports: DataFrame, fill_values: FillValues) -> DataFrame:
    """Apply the row-level cleaning steps: drop unused columns, parse timestamps and impute nulls."""
    return fill_missing(parse_times(drop_unused(reports)), fill_values)


def clean(
    reports: DataFrame, bbox: BoundingBox | None = None, unfilled: Collection[str] = ()
) -> DataFrame:
    """Apply row-level cleaning, filter the imputed rows by ``bbox`` if given, then deduplicate."""
    imputed = clean_rows(reports, fit_cleaning(reports, unfilled))
    return deduplicate_reports(
        imputed if bbox is None else filter_by_bounding_box(imputed, bbox)
    )


def audit_cleaning(reports: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Return the row, column and null counts after each stage of ``clean``.

    Per-stage null counts are tracked as extra columns, so one query covers all stages.
    """
    transforms = {
        "loaded": lambda df: df,
        "parsed": parse_times,
        "dropped": drop_unused,
        "filled": partial(fill_missing, values=fit_cleaning(reports)),
    }
    df, column_counts = reports, {}
    for stage, transform in transforms.items():
        df = transform(df)
        columns = [
            name for name in get_data_columns(df) if not name.startswith("_nulls_")
        ]
        df, column_counts[stage] = df.withColumn(
            f"_nulls_{stage}", count_nulls(columns)
        ), len(columns)
    null_sums = [
        F.sum(f"_nulls_{stage}").alias(f"_nulls_{stage}") for stage in transforms
    ]
    groups = df.groupBy(*map(named, columns)).agg(
        F.count("*").alias("_copies"), *null_sums
    )

    def sum_in_bbox(value: Column) -> Column:
        return total(F.when(bbox.holds_report(), value))

    metrics = {
        stage: (total("_copies"), total(f"_nulls_{stage}")) for stage in transforms
    }
    metrics["bounded"] = sum_in_bbox(F.col("_copies")), sum_in_bbox(
        F.col("_nulls_filled")
    )
    metrics["deduplicated"] = sum_in_bbox(F.lit(1)), sum_in_bbox(count_nulls(columns))
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(stage_no).alias("stage_no"),
            n_rows.alias("n_rows"),
            F.lit(column_counts.get(stage, len(columns))).alias("n_columns"),
            null_cells.alias("null_cells"),
        )
        for stage_no, (stage, (n_rows, null_cells)) in enumerate(metrics.items())
    ]
    return groups.agg(F.array(*stage_structs).alias("stages")).select(
        F.inline("stages")
    )
