"""Dashboard filter selections: matching reports to selections and computing their KPIs.

A selection filters only on year, state and severity, which together identify a cube *cell*. Reports
can therefore be pre-aggregated by cell, and any number of selections evaluated from those aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.numbers import format_number_label, rounded_ratio, total
from wreckon.operators.skew import broadcast_if_small
from wreckon.runtime import materialize_small, create_local_df

CUBE_DIMENSIONS = ("year", "state", "severity")
SELECTION_SCHEMA = (
    "filter_id bigint, severity_lo int, severity_hi int, "
    "year_list array<int>, state_list array<string>, map_points int"
)

# Wildcard join keys. They cannot collide: no report has year 0, and real state keys are prefixed.
_ANY_YEAR = 0
_ANY_STATE = "*"


@dataclass(frozen=True)
class Selection:
    """Filters chosen by a dashboard user. ``None`` means no restriction.

    An empty list of years matches nothing, while an empty list of states matches everything.
    """

    filter_id: int = 1
    severity_lo: int | None = None
    severity_hi: int | None = None
    year_list: Sequence[int] | None = None
    state_list: Sequence[str] | None = None
    map_points: int | None = None


def selections_to_table(
    spark: SparkSession, selections: Iterable[Selection]
) -> DataFrame:
    """Convert selections to a DataFrame with the same schema as the saved selections table."""
    rows = [astuple(selection) for selection in selections]
    if len({row[0] for row in rows}) < len(rows):
        raise ValueError("Each selection needs a filter_id of its own.")
    return create_local_df(spark, rows, SELECTION_SCHEMA)


def filter_selectable(reports: DataFrame) -> DataFrame:
    """Return the reports that a selection can match: those with a non-null severity and year."""
    return reports.filter(F.col("severity").isNotNull() & F.col("year").isNotNull())


def _state_join_key(state: Column) -> Column:
    return F.concat(F.lit("="), state)


def join_selections(
    df: DataFrame, selections: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Join each row to every matching selection, adding its ``filter_id`` and ``extra_columns``.

    This is an equi-join: selections are exploded by year and state, with wildcards where unrestricted.
    Each row gets a join key for only those of the four wildcard patterns that some selection uses.
    """
    years = F.col("year_list")
    states = F.col("state_list")
    year_keys = F.coalesce(F.array_remove(years, _ANY_YEAR), F.lit([_ANY_YEAR]))
    state_keys = F.when(
        F.size(states) > 0, F.transform(states, _state_join_key)
    ).otherwise(F.lit([_ANY_STATE]))
    lookup = (
        selections.withColumn("_year", F.explode(F.array_distinct(year_keys)))
        .withColumn("_state", F.explode(F.array_distinct(state_keys)))
        .select(
            "_year", "_state", "filter_id", "severity_lo", "severity_hi", *extra_columns
        )
    )
    lookup = materialize_small(lookup)
    patterns = (
        lookup.select(F.col("_year") == _ANY_YEAR, F.col("_state") == _ANY_STATE)
        .dropna()
        .distinct()
        .collect()
    )
    join_keys = [
        F.struct(
            (F.lit(_ANY_YEAR) if any_year else F.col("year")).alias("_year"),
            (F.lit(_ANY_STATE) if any_state else _state_join_key(F.col("state"))).alias(
                "_state"
            ),
        )
        for any_year, any_state in patterns or [(False, False)]
    ]
    keyed_df = filter_selectable(df).select("*", F.inline(F.array(*join_keys)))
    severity = F.col("severity")
    in_range = severity.between(
        F.coalesce("severity_lo", severity), F.coalesce("severity_hi", severity)
    )
    matched = keyed_df.join(broadcast_if_small(lookup), ["_year", "_state"]).filter(
        in_range
    )
    return matched.drop("_year", "_state", "severity_lo", "severity_hi")


def prune_unselected_years(reports: DataFrame, selections: DataFrame) -> DataFrame:
    """Filter to the selected years, enabling partition pruning on tables partitioned by year."""
    selected_year = F.explode(F.coalesce("year_list", F.lit([_ANY_YEAR]))).alias("year")
    valid_years = selections.select(selected_year).filter(
        F.col("year").between(_ANY_YEAR, 9999)
    )
    years = [row.year for row in valid_years.distinct().collect()]
    return reports if _ANY_YEAR in years else reports.filter(F.col("year").isin(years))


def get_filter_options(reports: DataFrame) -> DataFrame:
    """Return the available severity range, years and states as rows of ``dimension`` and ``choice``."""

    def build_option(dimension: str, choice: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), choice.alias("choice"))

    groups = reports.groupBy("year", "state").agg(
        F.min("severity").alias("lo"), F.max("severity").alias("hi")
    )
    is_grand_total = F.grouping_id() == 0b11
    options = F.array(
        build_option(
            "severity_min", F.when(is_grand_total, format_number_label(F.min("lo")))
        ),
        build_option(
            "severity_max", F.when(is_grand_total, format_number_label(F.max("hi")))
        ),
        build_option("year", F.col("year").cast("string")),
        build_option("state", F.col("state")),
    )
    options_df = groups.groupingSets([["year"], ["state"], []], "year", "state").agg(
        options.alias("offers")
    )
    return options_df.select(F.inline("offers")).filter(F.col("choice").isNotNull())


def count_by_cell_and_city(reports: DataFrame) -> DataFrame:
    """Return the report count ``n`` by cube cell and city, which is enough to compute the KPIs."""
    return (
        filter_selectable(reports)
        .groupBy(*CUBE_DIMENSIONS, "city")
        .agg(F.count("*").alias("n"))
    )


def headline_figures(cell_counts: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute each selection's KPIs: report count, mean severity, and distinct state and city name counts."""
    kpis = (
        join_selections(cell_counts, selections)
        .groupBy("filter_id")
        .agg(
            F.sum("n").alias("total_accidents"),
            rounded_ratio(F.sum(F.col("n") * F.col("severity")), F.sum("n")).alias(
                "avg_severity"
            ),
            F.count_distinct("state").alias("n_states"),
            F.count_distinct("city").alias("n_cities"),
        )
    )
    all_selections = selections.select("filter_id").join(kpis, "filter_id", "left")
    return all_selections.fillna(0, ["total_accidents", "n_states", "n_cities"])


def build_kpi_cube(cell_counts: DataFrame) -> DataFrame:
    """Compute KPIs for each combination of year, state and severity, including all subtotals.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for state and 1 for severity.
    """
    # A zero-count placeholder guarantees a grand total row even when the input is empty.
    placeholder = create_local_df(cell_counts.sparkSession, [(0,)], "n bigint")
    weighted = cell_counts.withColumn("severity_sum", F.col("n") * F.col("severity"))
    cube = (
        weighted.unionByName(placeholder, allowMissingColumns=True)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            total("n").alias("total_accidents"),
            F.try_divide(F.sum("severity_sum"), F.sum("n")).alias("avg_severity"),
            F.count_distinct("city").alias("n_cities"),
        )
    )
    observed = cube.filter(
        (F.col("total_accidents") > 0) | (F.col("total_level") == 0b111)
    )
    return observed.select(
        "total_level", *CUBE_DIMENSIONS, "total_accidents", "avg_severity", "n_cities"
    )
