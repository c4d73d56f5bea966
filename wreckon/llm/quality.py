"""Document quality scoring with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and the path to each node becomes a candidate rule.
Logistic regression with a lasso penalty selects a small subset. The resulting model is a short,
human-readable list of rules that is evaluated as a single Spark column expression.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wreckon.llm.samples import sample_labelled_texts
from wreckon.llm.text_statistics import Statistics, text_statistics
from wreckon.operators.columns import named
from wreckon.runtime import materialize, new_scratch_path, scratch_scope

ROWS_PER_TASK = 20_000


class Condition(NamedTuple):
    """A threshold test: ``statistic > limit`` if ``above`` is true, otherwise ``statistic <= limit``."""

    statistic: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.4g}"

    def holds(self, statistics: Column) -> Column:
        return (
            statistics[self.statistic] > self.limit
            if self.above
            else statistics[self.statistic] <= self.limit
        )


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics: Column) -> Column:
    return reduce(
        operator.and_, (condition.holds(statistics) for condition in rule)
    ).cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log odds of good quality: ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def probability(self, statistics: Column) -> Column:
        """Return the probability of good quality as an expression over the ``statistics`` struct."""
        terms = (
            _evaluate_rule(rule, statistics) * weight
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def _extract_rules(
    nodes: Mapping[tuple[int, int], Row],
    tree_id: int,
    node_id: int = 0,
    path: Rule = (),
) -> Iterator[Rule]:
    """Yield a rule per descendant node. A deeper split replaces a looser one on the same statistic and direction."""
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return
    statistic, (threshold,) = (
        Statistics._fields[node.split.featureIndex],
        node.split.leftCategoriesOrThreshold,
    )
    for child_id, above in ((node.leftChild, False), (node.rightChild, True)):
        other_conditions = (
            condition for condition in path if condition[:2] != (statistic, above)
        )
        rule = tuple(
            sorted([*other_conditions, Condition(statistic, above, threshold)])
        )
        yield rule
        yield from _extract_rules(nodes, tree_id, child_id, rule)


def _with_features(examples: DataFrame, features: list[Column]) -> DataFrame:
    return examples.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )


def _generate_candidate_rules(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    spark = examples.sparkSession
    train_df = _with_features(
        examples, [F.col("statistics")[name] for name in Statistics._fields]
    )
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        seed=seed,
    )
    model_path = new_scratch_path(spark, "forest")
    forest.fit(train_df).save(model_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_path}/data").collect()
    }
    return sorted(
        {
            rule
            for tree_id in range(num_trees)
            for rule in _extract_rules(nodes, tree_id)
        }
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_labels: int = 50_000,
    num_trees: int = 20,
    max_depth: int = 3,
    penalty: float = 0.002,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents for up to ``max_labels`` labels (1 is good, 0 is bad).

    Rules have up to ``max_depth`` conditions, and a higher lasso ``penalty`` selects fewer rules. With
    no labels, a single class or no usable splits, the model always predicts the smoothed positive rate.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        texts = sample_labelled_texts(
            docs, labels, label_column, max_labels, seed, id_column, text_column
        )
        examples = materialize(
            texts.select(
                "label", text_statistics(spark, F.col("text")).alias("statistics")
            )
        )
        num_pos, num_neg = examples.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        # Deduplicate, then partition and sort by value for determinism: the forest samples rows by position.
        examples = examples.distinct().repartition(
            1 + (num_pos + num_neg) // ROWS_PER_TASK, "statistics"
        )
        examples = materialize(examples.sortWithinPartitions("statistics", "label"))
        rules = (
            _generate_candidate_rules(examples, num_trees, max_depth, seed)
            if num_pos and num_neg
            else []
        )
        if not rules:
            return RuleEnsemble(math.log((num_pos + 1) / (num_neg + 1)), {})
        lasso = LogisticRegression(
            elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False
        )
        model = lasso.fit(
            _with_features(
                examples, [_evaluate_rule(rule, F.col("statistics")) for rule in rules]
            )
        )
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text_column: str = "text"
) -> DataFrame:
    """Add the text's ``statistics`` and its ``score``, the probability of good quality.

    Reads only the text column, without truncation or a shuffle. Null and blank texts are scored by
    the same rules, with all statistics set to 0. Returns one row per input row, including duplicates;
    empty input gives empty output. Other columns pass through, except that existing ``statistics``
    and ``score`` columns are overwritten.
    """
    stats_df = docs.withColumn(
        "statistics", text_statistics(docs.sparkSession, named(text_column))
    )
    return stats_df.withColumn("score", model.probability(F.col("statistics")))
