"""Mix sources to target weights with hierarchical token budgets, using only DataFrame operations.

Documents are grouped into a hierarchy, such as domain, language, source. The token budget is
allocated top-down, with each node splitting its budget among its children by weight. A child's
shortfall is redistributed to its siblings, and moves up a level only when all of them are at
capacity. Each leaf then samples its documents in seeded epochs until it reaches its budget.

The sampling plan uses only token counts. Texts are only filtered and repeated within their partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.llm.frames import get_unique_column_name
from wreckon.operators.columns import named
from wreckon.operators.skew import broadcast_if_small
from wreckon.runtime import materialize

_DIGIT_BITS = 8


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the column that names its nodes, and their weights relative to siblings.

    Unlisted names, including null, get the ``default`` weight. A weight of zero excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight(self, name: Column) -> Column:
        """Look up a node's weight by name, falling back to ``default``."""
        weight_map = F.create_map(
            *map(F.lit, chain.from_iterable(self.weights.items()))
        ).cast("map<string, double>")
        return F.coalesce(
            F.try_element_at(weight_map, name), F.lit(float(self.default))
        )


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration: the hierarchy levels, from the top down, and the token budget.

    The budget is ``tokens`` if given, otherwise ``share`` of the corpus's tokens. No document is
    sampled more than ``max_epochs`` times, so any budget beyond that is left unfilled.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 42

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.tokens or 0) < 0
        ):
            raise ValueError(
                "A mixture needs a level, an epoch and a budget that is not negative."
            )


def count_words(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a token count that needs no tokenizer."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each ``parent_budget`` among its children by ``weight``, capping each at its ``capacity``.

    Uses water-filling: children saturate in order of capacity per weight. Each child gives a candidate
    rate per unit weight, assuming all earlier children are saturated, and the true rate is the highest.
    Allocations are rounded down, and leftover tokens are assigned by the largest remainder method.
    """
    by_parent = Window.partitionBy("parent")
    ascending = by_parent.orderBy(F.col("capacity") / F.col("weight"), "path")
    descending = by_parent.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("path")
    )
    remaining = (
        F.col("parent_budget") - F.sum("capacity").over(ascending) + F.col("capacity")
    )
    with_rates = children.withColumn(
        "rate", remaining / F.sum("weight").over(descending)
    )
    allocations = with_rates.withColumn(
        "exact", F.least("capacity", F.max("rate").over(by_parent) * F.col("weight"))
    )
    floored = F.floor("exact")
    leftover = F.col("parent_budget") - F.sum(floored).over(by_parent)
    gets_extra_token = (
        F.row_number().over(by_parent.orderBy(floored - F.col("exact"), "path"))
        <= leftover
    )
    return allocations.withColumn(
        "budget", F.least("capacity", floored + gets_extra_token.cast("int"))
    )


def compute_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each leaf's ``path``, ``tokens`` and allocated ``budget``, dropping excluded leaves."""
    weights = [
        level.weight(F.col("path")[depth]) for depth, level in enumerate(mixture.levels)
    ]
    is_included = F.array_min(F.array(*weights)) > 0
    leaves = leaves.withColumn(
        "capacity",
        F.when(is_included, F.col("tokens") * mixture.max_epochs).otherwise(0),
    )

    def aggregate_level(depth: int) -> DataFrame:
        subtrees = leaves.groupBy(F.slice("path", 1, depth).alias("path"))
        return subtrees.agg(
            F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity")
        ).filter("capacity > 0")

    target_tokens = (
        F.round(F.col("tokens") * mixture.share)
        if mixture.tokens is None
        else F.lit(mixture.tokens)
    )
    budgets = aggregate_level(0).withColumn(
        "budget", F.least("capacity", target_tokens).cast("bigint")
    )
    for depth, weight in enumerate(weights):
        parents = budgets.select(
            F.col("path").alias("parent"), F.col("budget").alias("parent_budget")
        )
        children = aggregate_level(depth + 1).withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        budgets = _allocate_budget(children.join(parents, "parent"))
    return budgets.select("path", "tokens", "budget")


def _find_hash_cutoffs(
    hashes: DataFrame, plans: DataFrame, max_leaf_docs: int
) -> DataFrame:
    """Find each leaf's cutoff hash, ``last_ticket``, at which its cumulative token count reaches ``rest``.

    Uses radix selection on token sums per hash digit to avoid sorting a leaf. Once the largest leaf
    is narrowed to a few hundred documents, the remaining bits are resolved in one step.
    """
    num_digits = max(max_leaf_docs.bit_length() - 1, 0) // _DIGIT_BITS
    cutoffs = plans.select("path", "rest", F.lit(0).alias("prefix"))
    prefix = F.lit(0)
    for shift in [*range(64 - _DIGIT_BITS, 0, -_DIGIT_BITS)][:num_digits] + [0]:
        candidates = hashes.withColumn("prefix", prefix).join(
            broadcast_if_small(cutoffs), ["path", "prefix"]
        )
        prefix = F.shiftright("ticket", shift)
        buckets = candidates.groupBy("path", "rest", prefix.alias("prefix")).agg(
            F.sum("tokens").alias("tokens")
        )
        tokens_before = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("prefix")
        ) - F.col("tokens")
        cutoff_buckets = buckets.withColumn(
            "rest", F.col("rest") - tokens_before
        ).filter("rest > 0 AND rest <= tokens")
        cutoffs = materialize(cutoff_buckets.drop("tokens"))
    return cutoffs.select("path", F.col("prefix").alias("last_ticket"))


def _ticket(doc_hash: Column, epoch: Column) -> Column:
    """Return the hash that determines a document's sampling order within an epoch."""
    return F.xxhash64(doc_hash, epoch)


def _build_sampling_plans(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``full_epochs`` for each leaf ``path``, and the ``last_ticket`` cutoff of any partial epoch."""
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("documents")
        )
    )
    plans = compute_leaf_budgets(leaves, mixture).selectExpr(
        "path", "int(budget DIV tokens) AS full_epochs", "budget % tokens AS rest"
    )
    plans = materialize(plans)
    hashes = doc_sizes.join(broadcast_if_small(plans), "path")
    hashes = hashes.select(
        "path",
        "tokens",
        _ticket(F.col("identity"), F.col("full_epochs")).alias("ticket"),
    )
    max_leaf_docs = leaves.agg(F.max("documents")).first()[0] or 0
    return materialize(
        plans.drop("rest").join(
            _find_hash_cutoffs(hashes, plans, max_leaf_docs), "path", "left"
        )
    )


def mix(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column | None = None,
    annotate: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per sampled document and epoch; ``annotate`` adds ``epoch`` and ``n_tokens`` columns.

    Each leaf samples whole documents until it reaches its budget. ``tokens`` is the token count per
    document and defaults to the word count. Documents without tokens, such as null or empty texts, are
    dropped. A null level value forms its own node. Rows with the same id and text all count toward the
    budget and are selected or dropped together. Empty input gives empty output. Other columns are
    preserved, but ``annotate`` overwrites existing ``epoch`` and ``n_tokens`` columns.
    """
    tokens = (count_words(named(text_column)) if tokens is None else tokens).cast(
        "bigint"
    )
    path = F.array(*(named(level.column).cast("string") for level in mixture.levels))
    doc_hash = F.xxhash64(F.lit(mixture.seed), named(id_column), named(text_column))
    doc_sizes = materialize(
        docs.select(
            path.alias("path"), doc_hash.alias("identity"), tokens.alias("tokens")
        )
    )
    plans = _build_sampling_plans(doc_sizes.filter("tokens > 0"), mixture)

    plan_column, repeats_column, size_column, epoch_column = (
        get_unique_column_name(docs, name)
        for name in ("_plan", "_reads", "_size", "_epoch")
    )
    plan = F.col(plan_column)
    joined = docs.join(
        broadcast_if_small(plans.select(F.struct("*").alias(plan_column))),
        path == plan.path,
    )
    within_cutoff = F.coalesce(
        _ticket(doc_hash, plan.full_epochs) <= plan.last_ticket, F.lit(False)
    )
    sampled = joined.withColumn(
        repeats_column, plan.full_epochs + within_cutoff.cast("int")
    ).filter(F.col(repeats_column) > 0)
    epochs = F.when(
        F.col(size_column) > 0, F.sequence(F.lit(0), F.col(repeats_column) - 1)
    )
    repeated = sampled.withColumn(size_column, tokens).withColumn(
        epoch_column, F.explode(epochs)
    )
    annotation_columns = (
        {"n_tokens": F.col(size_column), "epoch": F.col(epoch_column)}
        if annotate
        else {}
    )
    return repeated.withColumns(annotation_columns).drop(
        plan_column, repeats_column, size_column, epoch_column
    )
