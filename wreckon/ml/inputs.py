"""Model input preparation: 22 numeric features per complete report, with severity as the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.operators.columns import all_not_null
from wreckon.operators.counts import count_by
from wreckon.operators.features import with_calendar
from wreckon.operators.ranking import with_row_number
from wreckon.operators.skew import broadcast_if_small
from wreckon.schema import ROAD_FLAGS, ROW_ID, SEVERITIES, WEATHER_READINGS

CATEGORICAL_FEATURE = "sunrise_sunset"
FEATURES = (
    "hour",
    "month",
    "is_weekend",
    *WEATHER_READINGS,
    "distance_mi",
    *ROAD_FLAGS,
    CATEGORICAL_FEATURE,
)

LABELS = tuple(severity - 1 for severity in SEVERITIES)
PROBABILITY_COLUMNS = tuple(f"p{label}" for label in LABELS)
MARGIN_COLUMNS = tuple(f"margin{label}" for label in LABELS)

# Default category values, ordered by code, for models without a code table.
DAY_NIGHT_CATEGORIES = ("Day", "Night")
MAX_CATEGORIES = 1_000


def get_available_features(df: DataFrame) -> list[str]:
    """Return the feature columns present in ``df``, in ``FEATURES`` order."""
    return [name for name in FEATURES if name in df.columns]


def _has_features(df: DataFrame) -> Column:
    """Return whether all features are non-null. Checking ``hour`` covers all calendar features without reparsing."""
    return all_not_null(
        *[
            name
            for name in get_available_features(df)
            if name not in ("month", "is_weekend")
        ]
    )


def with_label(reports: DataFrame) -> DataFrame:
    """Filter to reports with a severity from 1 to 4 and add it as a zero-based ``label``."""
    valid_df = reports.filter(F.col("severity").isin(*SEVERITIES))
    return valid_df.withColumn("label", (F.col("severity") - 1).cast("int"))


def complete_cases(reports: DataFrame) -> DataFrame:
    """Return ``row_id``, ``label`` and the unencoded features for labelled reports with no missing features."""
    labelled_df = with_label(with_calendar(reports))
    return labelled_df.filter(_has_features(labelled_df)).select(
        ROW_ID, "label", *get_available_features(labelled_df)
    )


def fit_category_codes(cases: DataFrame) -> DataFrame:
    """Return each day/night category with its ``code`` (zero-based index in sorted order) and row count."""
    indexed_df = with_row_number(
        count_by(cases, CATEGORICAL_FEATURE), [CATEGORICAL_FEATURE], "code", start=0
    )
    return indexed_df.select(CATEGORICAL_FEATURE, F.col("code").cast("int"), "n")


def get_ordered_categories(codes: DataFrame) -> list[str]:
    """Collect the category values in code order, as expected by ``encode_for_scoring``."""
    rows = codes.orderBy("code").take(MAX_CATEGORIES + 1)
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(
            f"{CATEGORICAL_FEATURE} has over {MAX_CATEGORIES} values, so it is hardly a category."
        )
    return [row[CATEGORICAL_FEATURE] for row in rows]


def encode_cases(cases: DataFrame, codes: DataFrame | None) -> DataFrame:
    """Encode the ``complete_cases`` features as doubles. ``codes`` is ``None`` if there is no categorical feature."""
    if codes is not None:
        joined_df = cases.join(broadcast_if_small(codes), CATEGORICAL_FEATURE)
        cases = joined_df.withColumn(CATEGORICAL_FEATURE, F.col("code")).select(
            *cases.columns
        )
    return cases.withColumns(
        {name: F.col(name).cast("double") for name in get_available_features(cases)}
    )


def encode_for_scoring(
    reports: DataFrame,
    passthrough_columns: Sequence[str],
    categories: Sequence[str] = DAY_NIGHT_CATEGORIES,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return ``passthrough_columns``, a model's ``features`` as doubles, and ``is_complete`` (no null features)."""
    df = with_calendar(reports).drop(*set(FEATURES).difference(features))
    if missing_features := [name for name in features if name not in df.columns]:
        raise ValueError(
            f"The model was trained with {', '.join(missing_features)}, which the input lacks."
        )
    if CATEGORICAL_FEATURE in features:
        position = F.array_position(
            F.lit(list(categories)).cast("array<string>"), F.col(CATEGORICAL_FEATURE)
        )
        df = df.withColumn(CATEGORICAL_FEATURE, F.nullif(position, F.lit(0)) - 1)
    feature_columns = [F.col(name).cast("double") for name in features]
    return df.select(
        *passthrough_columns, *feature_columns, _has_features(df).alias("is_complete")
    )


def select_scorable_rows(
    reports: DataFrame,
    passthrough_columns: Sequence[str] = (ROW_ID,),
    categories: Sequence[str] = DAY_NIGHT_CATEGORIES,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return ``passthrough_columns`` and the encoded ``features`` for reports that have all of those features."""
    return (
        encode_for_scoring(reports, passthrough_columns, categories, features)
        .filter("is_complete")
        .drop("is_complete")
    )
