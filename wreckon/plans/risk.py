"""Risk job: compare each black spot's observed severity counts with the model's expected counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.geo.dbscan import MIN_SAMPLES, NOISE, dbscan
from wreckon.geo.neighborhoods import RADIUS_KM
from wreckon.ml.inputs import (
    DAY_NIGHT_CATEGORIES,
    LABELS,
    PROBABILITY_COLUMNS,
    select_scorable_rows,
    with_label,
)
from wreckon.ml.scoring import predict
from wreckon.ml.shapley import explainer_by_cover, shapley_values, strongest_push
from wreckon.ml.trees import BoostedModel
from wreckon.runtime import materialize, ensure_min_partitions
from wreckon.sources.store import Commit, ResultStore

RISK_TABLE = "hotspot_risk"


def _compute_observed_and_expected(
    scorable_reports: DataFrame, model: BoostedModel
) -> DataFrame:
    class_aggregates = [
        F.struct(
            F.lit(label).alias("class_label"),
            F.count("*").alias("n_rated"),
            F.count_if(F.col("label") == label).alias("n_observed"),
            F.sum(probability_column).alias("n_expected"),
        )
        for label, probability_column in enumerate(PROBABILITY_COLUMNS)
    ]
    cluster_stats = (
        predict(scorable_reports, model)
        .groupBy("cluster_id")
        .agg(F.array(*class_aggregates).alias("classes"))
    )
    return cluster_stats.select("cluster_id", F.inline("classes"))


def run_risk(
    reports: DataFrame,
    model: BoostedModel,
    store: ResultStore,
    categories: Sequence[str] = DAY_NIGHT_CATEGORIES,
    radius_km: float = RADIUS_KM,
    min_samples: int = MIN_SAMPLES,
) -> Commit:
    """Publish ``hotspot_risk``, with one row for each black spot and severity.

    Only reports with a severity and all model features are scored. ``n_observed`` counts a cluster's scored
    reports of the given severity and ``n_expected`` sums its predicted probability over all scored reports
    in the cluster, so a difference suggests a factor that the features do not capture. ``top_feature``
    contributes most toward the severity, with mean Shapley value ``top_shap``; both are null for a
    cluster with no scorable reports.
    """
    join_keys = ["cluster_id", "class_label"]
    with store.run() as run:
        clustering = dbscan(reports, radius_km, min_samples)
        clustered_reports = with_label(
            clustering.labelled_rows().filter(F.col("cluster_id") != NOISE)
        )
        scorable_reports = materialize(
            select_scorable_rows(
                clustered_reports, ["cluster_id", "label"], categories, model.features
            )
        )
        top_features = strongest_push(
            shapley_values(
                ensure_min_partitions(scorable_reports), explainer_by_cover(model)
            ),
            ["cluster_id"],
        )
        cluster_ids = clustering.core_spots().select("cluster_id").distinct()
        cluster_classes = cluster_ids.withColumn(
            "class_label", F.explode(F.lit(list(LABELS)))
        )
        class_counts = cluster_classes.join(
            _compute_observed_and_expected(scorable_reports, model), join_keys, "left"
        ).fillna(0)
        risk = class_counts.join(top_features, join_keys, "left").withColumn(
            "class_label", F.col("class_label") + 1
        )
        run.write(RISK_TABLE, risk.withColumnRenamed("class_label", "severity"))
    return run
