"""Streaming jobs that score messages with a saved severity model and monitor its daily quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.ml.inputs import (
    DAY_NIGHT_CATEGORIES,
    PROBABILITY_COLUMNS,
    encode_for_scoring,
    select_scorable_rows,
    with_label,
)
from wreckon.ml.metrics import overall_scores
from wreckon.ml.scoring import predict
from wreckon.ml.trees import BoostedModel
from wreckon.operators.versions import ACCIDENT_KEY
from wreckon.schema import MIN_SEVERE_LEVEL
from wreckon.sources.store import PendingCommit, ResultStore
from wreckon.streaming.runner import StreamJob, create_append_job, deduplicate_messages

DAILY_OUTCOMES_TABLE = "daily_outcomes"
MODEL_QUALITY_TABLE = "model_quality"


def score_arrivals(
    messages: DataFrame,
    model: BoostedModel,
    store: ResultStore,
    categories: Sequence[str] = DAY_NIGHT_CATEGORIES,
) -> StreamJob:
    """Append each message's predicted severity and probability of being severe to ``severity_scores``.

    Both are null for a message with a missing feature.
    """
    id_columns = ["message_id", ACCIDENT_KEY]
    predictions = predict(
        encode_for_scoring(messages, id_columns, categories, model.features), model
    )
    severe_probability = sum(
        F.col(name) for name in PROBABILITY_COLUMNS[MIN_SEVERE_LEVEL - 1 :]
    )
    scores = predictions.select(
        *id_columns,
        F.when(F.col("is_complete"), F.col("prediction") + 1).alias(
            "predicted_severity"
        ),
        F.when(F.col("is_complete"), severe_probability).alias("p_severe"),
    )
    return create_append_job(deduplicate_messages(scores), store, "severity_scores")


def monitor_model(
    messages: DataFrame,
    model: BoostedModel,
    store: ResultStore,
    categories: Sequence[str] = DAY_NIGHT_CATEGORIES,
) -> StreamJob:
    """Maintain ``model_quality``: accuracy, weighted F1 and log loss by the date that messages were sent."""
    labeled_df = with_label(messages).withColumn(
        "sent_date", F.col("sent_at").cast("date")
    )
    predictions = predict(
        select_scorable_rows(
            labeled_df, ["message_id", "sent_date", "label"], categories, model.features
        ),
        model,
    )
    group_keys = ["sent_date", "label", "prediction"]
    losses = predictions.select(
        "message_id",
        *group_keys,
        (-F.log(F.get(F.array(*PROBABILITY_COLUMNS), "label"))).alias("loss"),
    )

    def write_batch(commit: PendingCommit, batch_df: DataFrame) -> None:
        batch_totals = batch_df.groupBy(*group_keys).agg(
            F.count("*").alias("n"), F.sum("loss").alias("loss")
        )
        commit.add_up(DAILY_OUTCOMES_TABLE, batch_totals, group_keys)
        outcomes = commit.read(DAILY_OUTCOMES_TABLE)
        log_losses = outcomes.groupBy("sent_date").agg(
            (F.sum("loss") / F.sum("n")).alias("log_loss")
        )
        commit.write(
            MODEL_QUALITY_TABLE,
            overall_scores(outcomes, ["sent_date"]).join(log_losses, "sent_date"),
        )

    return StreamJob(
        deduplicate_messages(losses), store, MODEL_QUALITY_TABLE, write_batch
    )
