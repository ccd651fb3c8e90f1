"""Sample a corpus to match hierarchical target weights, such as by domain, language and source.

A node's token budget is split among its children by weight. A child's shortfall is redistributed
to its siblings by weight, and only their combined shortfall passes to the siblings of their parent.
Each leaf then yields full epochs of its documents, plus a partial epoch in a seeded order.

The tree is stored as a DataFrame and may have any number of nodes. The partial epoch's cutoff is
found from histograms, eight bits of the sort key at a time, so no leaf is sorted or collected into
a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftright,
    size,
    split,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from pairgate.llm.frames import LookupTable, column, pack_row, text_or_empty, unpack_row
from pairgate.operators.ordered import with_running_aggregates, total
from pairgate.sources.storage import materialize, short_lived, stored


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: its grouping key and the relative weights of sibling nodes.

    A null or unlisted key value gets the ``default`` weight. A weight of 0 excludes the branch.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, name: Column) -> Column:
        names = lit(list(self.weights)).cast("array<string>")
        weights = lit([float(weight) for weight in self.weights.values()]).cast(
            "array<double>"
        )
        configured_weight = try_element_at(map_from_arrays(names, weights), name)
        return coalesce(configured_weight, lit(float(self.default)))


@dataclass(frozen=True)
class Recipe:
    """Sampling configuration for a corpus mix.

    Attributes:
        levels: Levels of the hierarchy, from the top down.
        budget_tokens: Target size of the mix. If None, uses ``budget_share`` of the corpus tokens.
        max_epochs: Maximum passes over a leaf. A budget that would need more is not met.
        seed: Random seed for the document order in each epoch.
    """

    levels: Sequence[MixLevel]
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def word_count(text: Column | str = "text") -> Column:
    return size(array_remove(split(text_or_empty(text), r"\s"), ""))


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    tokens: Column | str | None = None,
    doc_id: Column | str = "doc_id",
) -> DataFrame:
    """Return one row per document and epoch in which it is sampled.

    Adds ``n_tokens``, ``epoch`` (zero-based) and ``draw_order`` (the sort key within the epoch),
    replacing columns of the same name. ``tokens`` defaults to the word count of the full ``text``;
    null or negative counts become 0. A leaf's partial epoch ends with the document that fills its
    quota. A document without tokens is sampled like any other, unless its entire leaf has none. A
    null key forms its own node. Rows in a leaf with equal or null ids share a sort key and are
    sampled together. Empty input returns an empty DataFrame.
    """
    token_count = word_count() if tokens is None else column(tokens)
    path = array(*(column(level.key).cast("string") for level in recipe.levels))
    rows = docs.select(
        pack_row(docs),
        to_json(path).alias("leaf"),
        xxhash64(lit(recipe.seed), column(doc_id)).alias("identity"),
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
    )
    with short_lived(docs.sparkSession) as persist_result:
        doc_sizes = stored(rows.drop("row"))
        leaves = stored(
            doc_sizes.groupBy("leaf").agg(F.sum("n_tokens").alias("tokens"))
        )
        quotas = stored(
            compute_leaf_quotas(leaves, recipe).selectExpr(
                "leaf", "quota DIV tokens AS epochs", "quota % tokens AS wanted"
            )
        )
        candidates = LookupTable(quotas.filter("wanted > 0")).onto(doc_sizes)
        cutoffs = _find_draw_cutoffs(
            candidates.select("leaf", "wanted", "n_tokens", _draw_order("epochs"))
        )
        plan = LookupTable(
            persist_result(quotas.drop("wanted").join(cutoffs, "leaf", "left"))
        )

    last_epoch = col("epochs") - when(_draw_order("epochs") <= col("end"), 0).otherwise(
        1
    )
    epochs = when(last_epoch >= 0, sequence(lit(0), last_epoch))
    sampled = plan.onto(rows).withColumn("epoch", explode(epochs))
    return unpack_row(
        sampled.select("*", _draw_order("epoch")), ["n_tokens", "epoch", "draw_order"]
    )


def compute_leaf_quotas(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a token ``quota`` to a DataFrame of ``leaf`` (its path as JSON) and ``tokens``.

    Leaves that have no tokens or belong to an excluded branch are dropped.
    """
    nodes = _nodes(leaves, recipe)
    (corpus_tokens,) = leaves.agg(zeroifnull(F.sum("tokens"))).first()
    (capacity,) = nodes.filter("depth = 0").agg(zeroifnull(F.sum("capacity"))).first()
    budget = (
        recipe.budget_share * corpus_tokens
        if recipe.budget_tokens is None
        else recipe.budget_tokens
    )

    children = nodes.filter("depth = 0").withColumn(
        "spare", lit(float(max(capacity - budget, 0)))
    )
    for depth in range(1, len(recipe.levels)):
        parents = _allocate_budget(children).selectExpr(
            "node AS parent", "capacity - budget AS spare"
        )
        children = LookupTable(materialize(parents)).onto(
            nodes.filter(col("depth") == depth)
        )
    quotas = _allocate_budget(children).selectExpr(
        "node AS leaf", "BIGINT(round(budget)) AS quota"
    )
    return leaves.join(quotas, "leaf")


def _nodes(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each node's weight and capacity, with running sums over its preceding siblings.

    Siblings are ordered by capacity per unit of weight, descending.
    """
    path = from_json("leaf", "array<string>")
    weights = [level.weight(path[depth]) for depth, level in enumerate(recipe.levels)]
    ancestors = (
        struct(
            lit(depth).alias("depth"),
            to_json(F.slice(path, 1, depth)).alias("parent"),
            to_json(F.slice(path, 1, depth + 1)).alias("node"),
            weight.alias("weight"),
        )
        for depth, weight in enumerate(weights)
    )
    nodes = (
        leaves.filter(least("tokens", *weights) > 0)
        .select("tokens", inline(array(*ancestors)))
        .groupBy("depth", "parent", "node", "weight")
        .agg((F.sum("tokens") * float(recipe.max_epochs)).alias("capacity"))
        .withColumn("scarcity", -col("capacity") / col("weight"))
    )
    running_sums = {
        "roomier_weight": total("weight"),
        "roomier_capacity": total("capacity"),
    }
    return with_running_aggregates(
        nodes, ["parent"], ["scarcity", "node"], **running_sums
    )


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Allocate ``budget`` to siblings by weight, capped at capacity, leaving ``spare`` unused.

    Each child gives a candidate rate (budget per unit of weight), assuming that only siblings with
    less capacity per unit of weight are exhausted. The actual rate is the largest candidate.
    """
    candidate_rate = expr(
        "(roomier_capacity + capacity - spare) / (roomier_weight + weight)"
    )
    rates = LookupTable(
        materialize(children.groupBy("parent").agg(F.max(candidate_rate).alias("rate")))
    )
    return rates.onto(children).withColumn(
        "budget", expr("least(capacity, rate * weight)")
    )


def _draw_order(epoch_col: str) -> Column:
    return xxhash64("identity", col(epoch_col).cast("long")).alias("draw_order")


def _find_draw_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find each leaf's ``end``: the ``draw_order`` at which cumulative tokens reach ``wanted``."""
    preceding = (
        Window.partitionBy("leaf")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoffs = []
    for shift in range(56, -1, -8):
        cutoff_buckets = materialize(
            candidates.groupBy("leaf", "wanted", shiftright("draw_order", shift))
            .agg(
                F.sum("n_tokens").alias("tokens"),
                F.min("draw_order").alias("low"),
                F.max("draw_order").alias("end"),
            )
            .withColumn(
                "wanted", col("wanted") - zeroifnull(F.sum("tokens").over(preceding))
            )
            .filter("wanted BETWEEN 1 AND tokens")
            .select("leaf", "wanted", "low", "end")
        )
        cutoffs.append(cutoff_buckets.filter("low = end").select("leaf", "end"))
        if not (
            unresolved := LookupTable(cutoff_buckets.filter("low < end"))
        ).size.rows:
            break
        in_bucket = unresolved.onto(candidates.drop("wanted")).filter(
            "draw_order BETWEEN low AND end"
        )
        candidates = materialize(in_bucket.drop("low", "end"))
    return reduce(DataFrame.union, cutoffs)
