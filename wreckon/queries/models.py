"""Severity model queries: feature preparation, training, evaluation and explanation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.ml import metrics, shapley
from wreckon.ml.inputs import (
    CATEGORICAL_FEATURE,
    MARGIN_COLUMNS,
    PROBABILITY_COLUMNS,
    complete_cases,
    fit_category_codes,
    select_scorable_rows,
    with_label,
)
from wreckon.ml.model_table import load_model, rank_by_gain
from wreckon.ml.scaling import apply_scaling, fit_scaling
from wreckon.ml.scoring import compute_loss_by_round, predict
from wreckon.ml.split import split_sizes, stratify
from wreckon.ml.trees import BoostedModel
from wreckon.plans import training
from wreckon.plans.explanation import IMPORTANCE, VALUES, run_explanation, run_scoring
from wreckon.runtime import materialize, ensure_min_partitions
from wreckon.schema import ROW_ID
from wreckon.sources.store import ResultStore
from wreckon.sources.tables import read_accidents, read_feed, read_table


def saved_model(spark: SparkSession, data_dir: str) -> BoostedModel:
    """Load the boosted model from the ``model_trees`` table."""
    return load_model(read_table(spark, data_dir, "model_trees"))


def _read_scorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(select_scorable_rows(read_accidents(spark, data_dir)))


def _read_labelled_rows(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return select_scorable_rows(
        with_label(read_accidents(spark, data_dir)), ["label", *extra_columns]
    )


def _count_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.outcome_counts(
        predict(_read_labelled_rows(spark, data_dir), saved_model(spark, data_dir))
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix: the label and 22 numeric features for every complete report."""
    with ResultStore.scratch(spark, "features").publish() as run:
        return training.encode_and_keep_codes(
            run, complete_cases(read_accidents(spark, data_dir))
        )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the label encoding for the day/night feature."""
    return fit_category_codes(complete_cases(read_accidents(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the model input 80/20 into training and test sets, stratified by severity."""
    return stratify(
        materialize(
            complete_cases(read_accidents(spark, data_dir)).select(ROW_ID, "label")
        )
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model input rows overall, per split and per class within each split."""
    return split_sizes(complete_cases(read_accidents(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of each complete feed message using statistics from the stored reports."""
    with ResultStore.scratch(spark, "scaling").publish() as run:
        scaling_df = run.write(
            "feature_scaling",
            fit_scaling(select_scorable_rows(read_accidents(spark, data_dir))),
        )
    return apply_scaling(
        select_scorable_rows(read_feed(spark, data_dir), ["message_id"]).distinct(),
        scaling_df,
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic regression baseline and return class probabilities and predictions for both splits."""
    store = ResultStore.scratch(spark, "logistic")
    run = training.run_baseline(
        read_accidents(spark, data_dir), store, training.LOGISTIC
    )
    return run.read(training.PREDICTIONS)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest baseline and return class probabilities and predictions for both splits."""
    store = ResultStore.scratch(spark, "forest")
    run = training.run_baseline(read_accidents(spark, data_dir), store, training.FOREST)
    return run.read(training.PREDICTIONS)


def severity_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the reports, train and evaluate the boosted model, and return its stored predictions."""
    store = ResultStore.scratch(spark, "training")
    return training.run_training(read_accidents(spark, data_dir), store).read(
        training.PREDICTIONS
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for the logistic, random forest and boosted models, trained on the same split."""
    store = ResultStore.scratch(spark, "comparison")
    return training.run_comparison(read_accidents(spark, data_dir), store).read(
        training.COMPARISON
    )


def predict_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity and class probabilities for every complete report with the saved model."""
    predictions_df = predict(
        select_scorable_rows(read_accidents(spark, data_dir)),
        saved_model(spark, data_dir),
    )
    predicted_severity = (predictions_df.prediction + 1).alias("predicted_severity")
    return predictions_df.select(
        ROW_ID, "prediction", predicted_severity, *predictions_df.columns[2:]
    )


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's log loss on unseen reports after each boosting round."""
    return compute_loss_by_round(
        _read_labelled_rows(spark, data_dir), saved_model(spark, data_dir)
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the saved model's accuracy and weighted F1 over all complete reports."""
    return metrics.overall_scores(_count_prediction_outcomes(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's confusion matrix of actual versus predicted severity classes."""
    return metrics.confusion_cells(_count_prediction_outcomes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's precision, recall and F1 per class, with accuracy and averages."""
    return metrics.class_report(_count_prediction_outcomes(spark, data_dir))


def model_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy and weighted F1 overall and by state, year and weather."""
    labelled_df = _read_labelled_rows(spark, data_dir, list(metrics.SEGMENTS.values()))
    return metrics.scores_by_segment(predict(labelled_df, saved_model(spark, data_dir)))


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's top 15 features by mean gain per split."""
    return rank_by_gain(read_table(spark, data_dir, "model_trees"))


def shap_path_dependent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values for every complete report and class, using only the saved model's node covers."""
    explainer = shapley.explainer_by_cover(saved_model(spark, data_dir))
    return shapley.shapley_values(_read_scorable_rows(spark, data_dir), explainer)


def shap_interventional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values for every complete report and class, using all those reports as background data."""
    background_df = select_scorable_rows(read_accidents(spark, data_dir))
    explainer = shapley.explainer_against(saved_model(spark, data_dir), background_df)
    return shapley.shapley_values(ensure_min_partitions(background_df), explainer)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's top 15 features by SHAP importance, per class."""
    return shapley.rank_features(shap_path_dependent(spark, data_dir))


def shap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's SHAP value and feature value for the top 15 features."""
    features_df = _read_scorable_rows(spark, data_dir)
    explainer = shapley.explainer_by_cover(saved_model(spark, data_dir))
    ranking_df = shapley.rank_features(shapley.shapley_values(features_df, explainer))
    return shapley.beside_feature_values(
        shapley.shapley_values(features_df, explainer, with_features=True), ranking_df
    )


def shap_top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's predicted class and its top three contributing features."""
    return shapley.top_reasons(
        _read_scorable_rows(spark, data_dir),
        shapley.explainer_by_cover(saved_model(spark, data_dir)),
    )


def explanation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved model's SHAP values with the reports as background, and return the stored feature ranking."""
    store = ResultStore.scratch(spark, "explanation")
    return run_explanation(
        read_accidents(spark, data_dir), saved_model(spark, data_dir), store
    ).read(IMPORTANCE)


def train_score_explain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model without the day/night feature, reload it, and score and explain the feed messages.

    Returns one row per class, with its margin and SHAP values, for each message that has all remaining features.
    """
    training_store, scoring_store, explanation_store = (
        ResultStore.scratch(spark, job) for job in ("training", "scores", "explanation")
    )
    training.run_training(
        read_accidents(spark, data_dir).drop(CATEGORICAL_FEATURE), training_store
    )
    model, categories = training.read_trained_model(training_store.latest)
    predictions_df = run_scoring(
        read_feed(spark, data_dir), model, scoring_store, categories
    ).read(training.PREDICTIONS)
    shap_df = run_explanation(
        read_feed(spark, data_dir), model, explanation_store, categories
    ).read(VALUES)
    return shap_df.join(predictions_df, "message_id").select(
        "message_id",
        "class_label",
        "prediction",
        F.get(F.array(*MARGIN_COLUMNS), "class_label").alias("margin"),
        F.get(F.array(*PROBABILITY_COLUMNS), "class_label").alias("probability"),
        "base_value",
        *[shapley.PREFIX + feature for feature in model.features],
    )
