"""Score feature rows with a tree model, batch by batch and without a shuffle.

A single SQL expression for hundreds of trees would exceed Spark's code generation limits, so the
trees are evaluated on Arrow batches. This also works on streaming DataFrames.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wreckon.arrays import Batches, to_column_matrix, coalesce_batches, with_arrays
from wreckon.ml.inputs import FEATURES, MARGIN_COLUMNS, PROBABILITY_COLUMNS
from wreckon.ml.trees import BoostedModel, add_leaf_values, log_softmax
from wreckon.schema import to_ddl


def get_passthrough_columns(df: DataFrame) -> list[str]:
    """Return the non-feature columns, which scoring passes through unchanged."""
    return [name for name in df.columns if name not in FEATURES]


def build_output_schema(
    df: DataFrame, passthrough_columns: list[str], added_columns: dict[str, str]
) -> StructType:
    """Build a nullable schema of ``passthrough_columns`` followed by ``added_columns``, given as ``{name: type}``."""
    return StructType(
        [
            *df.select(*passthrough_columns).schema,
            *StructType.fromDDL(to_ddl(added_columns)),
        ]
    ).toNullable()


def predict(
    df: DataFrame, model: BoostedModel, with_margins: bool = False
) -> DataFrame:
    """Replace the feature columns with ``prediction`` and the class probabilities ``p0`` to ``p3``.

    ``prediction`` is the most probable class, with ties going to the lowest label. ``with_margins``
    adds ``margin0`` to ``margin3``, the raw scores before softmax.
    """
    passthrough_columns = get_passthrough_columns(df)
    score_columns = PROBABILITY_COLUMNS + MARGIN_COLUMNS * with_margins

    def score_batches(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches):
            margins = model.margins(to_column_matrix(batch, model.features))
            probs = np.exp(log_softmax(margins))
            prediction = probs.argmax(axis=0).astype(np.int32)
            yield with_arrays(
                batch,
                passthrough_columns,
                {
                    "prediction": prediction,
                    **dict(zip(score_columns, [*probs, *margins])),
                },
            )

    added_columns = {"prediction": "int", **dict.fromkeys(score_columns, "double")}
    return df.mapInArrow(
        score_batches, build_output_schema(df, passthrough_columns, added_columns)
    )


def compute_loss_by_round(df: DataFrame, model: BoostedModel) -> DataFrame:
    """Compute the mean log loss on labelled rows after each boosting round, in a single pass."""

    def compute_batch_losses(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches):
            x = to_column_matrix(batch, model.features)
            labels = to_column_matrix(batch, ["label"])
            margins = np.zeros((model.classes, batch.num_rows))
            round_losses = []
            for boost_round, trees in groupby(
                model.trees, key=lambda tree: tree.boost_round
            ):
                log_probs = log_softmax(add_leaf_values(margins, list(trees), x))
                loss = -np.take_along_axis(log_probs, labels, axis=0).sum()
                round_losses.append(
                    {"boost_round": boost_round, "rows": batch.num_rows, "loss": loss}
                )
            if round_losses:
                yield pa.RecordBatch.from_pylist(round_losses)

    losses_df = df.select("label", *model.features).mapInArrow(
        compute_batch_losses, "boost_round bigint, rows bigint, loss double"
    )
    return losses_df.groupBy(F.col("boost_round").cast("int").alias("boost_round")).agg(
        F.sum("rows").alias("n"), (F.sum("loss") / F.sum("rows")).alias("log_loss")
    )
