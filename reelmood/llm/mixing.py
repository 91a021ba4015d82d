"""Mix data sources to target weights using hierarchical token budgets.

Each level of the tree is a column, by default domain, language and source. A node splits its token
budget among its children by weight. A child's shortfall is redistributed to its siblings first, and
only the remainder goes to other branches of its ancestors. A leaf fills its budget with full epochs
of its documents followed by one partial epoch, each in a seeded order.

The tree is computed in Spark. Documents are only filtered and replicated, never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.llm.columns import join_skewed_lookup
from reelmood.operators.joins import broadcast_or_salted_join
from reelmood.scratch import Measured, materialize, materialize_with_size

WILDCARD = "*"

_ORDER_KEY_BITS = 62


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a data mix.

    `weights` maps a node's path, such as `("web", "en")`, to its weight relative to its siblings.
    `WILDCARD` matches any name, and the first pattern with the fewest wildcards takes precedence.
    Unmatched nodes, including those with a null name, get `default_weight`; a weight of 0 excludes
    a branch. The budget is `tokens` if set, otherwise `share` times the input's token count. Each
    document is used at most `max_epochs` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    levels: Sequence[str] = ("domain", "lang", "source")
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self):
        amounts = (
            *self.weights.values(),
            self.default_weight,
            self.tokens or 0,
            self.share,
        )
        if self.max_epochs < 1 or not all(isfinite(x) and x >= 0 for x in amounts):
            raise ValueError(
                "weights and budgets are finite and not negative, and epochs positive"
            )
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(
                f"a weight's path names one or more of the levels {self.levels}"
            )

    def weight_of(self, path: Column, depth: int) -> Column:
        weight = F.when(F.lit(False), 0.0)
        patterns = [pattern for pattern in self.weights if len(pattern) == depth]
        for pattern in sorted(patterns, key=lambda pattern: pattern.count(WILDCARD)):
            expected_path = [
                path[i] if name == WILDCARD else F.lit(name)
                for i, name in enumerate(pattern)
            ]
            weight = weight.when(
                path == F.array(*expected_path), float(self.weights[pattern])
            )
        return weight.otherwise(float(self.default_weight))

    def leaf(self) -> Column:
        """Return an array column holding each document's leaf path."""
        return F.array(*(F.col(level).cast("string") for level in self.levels))


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens_col: str = "n_tokens"
) -> DataFrame:
    """Return one row per sampled document and epoch, adding a zero-based `epoch` and `order_key`.

    A leaf's partial epoch ends at the document boundary nearest to its budget. If the budget
    exceeds the tree's capacity, the whole tree is used `max_epochs` times. Null or negative token
    counts are treated as 0; such documents are sampled without consuming budget, unless their leaf
    has no tokens at all. Duplicate rows (same `doc_id` and `text`) share an order key and are kept
    or dropped together.
    """
    doc_hash = F.xxhash64("doc_id", "text")
    doc_tokens = materialize(
        _select_leaf_tokens(docs, config, tokens_col, doc_hash.alias("identity"))
    )
    budgets = _allocate_budgets(doc_tokens, config).filter(F.col("budget") > 0)
    full_epochs = F.expr("budget div supply").cast("int")
    leaves = materialize_with_size(
        budgets.withColumns(
            {"epochs": full_epochs, "rest": F.col("budget") % F.col("supply")}
        )
    )
    plan = materialize_with_size(
        leaves.frame.join(
            _find_partial_epoch_cutoffs(doc_tokens, leaves, config.seed), "path", "left"
        )
    )

    docs_with_plan, plan_col = join_skewed_lookup(
        docs, plan, "path", config.leaf(), doc_hash, "text"
    )
    leaf_plan = F.col(plan_col)
    in_partial_epoch = (
        _order_key(doc_hash, leaf_plan.epochs, config.seed) < leaf_plan.end_key
    )
    n_copies = leaf_plan.epochs + F.when(in_partial_epoch, 1).otherwise(0)
    return (
        docs_with_plan.withColumn(
            "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
        )
        .withColumn("order_key", _order_key(doc_hash, F.col("epoch"), config.seed))
        .drop(plan_col)
    )


def compute_leaf_budgets(
    docs: DataFrame, config: MixConfig, tokens_col: str = "n_tokens"
) -> DataFrame:
    """Return each leaf's `path`, `n_docs`, token `supply` and the `budget` `mix_sources` targets."""
    return _allocate_budgets(_select_leaf_tokens(docs, config, tokens_col), config)


def _select_leaf_tokens(
    docs: DataFrame, config: MixConfig, tokens_col: str, *extra_cols: Column
) -> DataFrame:
    token_count = F.greatest(F.col(tokens_col).cast("long"), F.lit(0))
    return docs.select(
        config.leaf().alias("path"), token_count.alias("tokens"), *extra_cols
    )


def _allocate_budgets(doc_tokens: DataFrame, config: MixConfig) -> DataFrame:
    """Aggregate capacities bottom-up, then allocate budgets top-down."""
    leaves = materialize(
        doc_tokens.groupBy("path").agg(
            F.count("*").alias("n_docs"), F.sum("tokens").alias("supply")
        )
    )
    nodes = leaves.select(
        "path", (F.col("supply") * config.max_epochs).alias("capacity")
    )
    levels = []
    for depth in range(len(config.levels), 0, -1):
        weight = config.weight_of(F.col("path"), depth)
        parent = F.slice("path", 1, depth - 1)
        children = nodes.withColumns({"weight": weight, "parent": parent}).filter(
            weight > 0
        )
        levels.append(children)
        nodes = children.groupBy(parent.alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )

    total_budget = config.tokens
    if total_budget is None:
        total_budget = config.share * (leaves.agg(F.sum("supply")).first()[0] or 0)
    budgets = _allocate_sibling_budgets(
        levels.pop().withColumn("offered", F.lit(float(total_budget)))
    )
    for children in reversed(levels):
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "offered"), "parent")
        )
    budget = F.coalesce(F.round("budget").cast("long"), F.lit(0))
    return leaves.join(budgets, "path", "left").withColumn("budget", budget)


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weighted max-min fairness (water-filling).

    Siblings get the same rate of tokens per unit of weight, capped at their capacity. They are
    ordered by the rate at which they saturate. Assuming that all preceding siblings are saturated
    gives a candidate rate for the rest, and the true rate is the maximum of these candidates.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_rate = F.col("capacity") / F.col("weight")
    preceding_capacity = F.sum("capacity").over(
        sibling_window.orderBy(saturation_rate, "path")
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(saturation_rate.desc(), F.desc("path"))
    )
    with_rate = children.withColumn(
        "rate", (F.col("offered") - preceding_capacity) / remaining_weight
    )
    budget = F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight"))
    return with_rate.select("path", budget.alias("budget"))


def _find_partial_epoch_cutoffs(
    doc_tokens: DataFrame, leaves: Measured, seed: int
) -> DataFrame:
    """Return the exclusive upper bound on the order key for each leaf's final, partial epoch.

    The token counts of a leaf with n documents are aggregated into sqrt(n) order key buckets. Only
    the bucket totals and the one bucket containing the cutoff need to be sorted.
    """
    order_key = _order_key(F.col("identity"), F.col("epochs"), seed)
    bucket = F.floor(order_key / 2.0**_ORDER_KEY_BITS * F.sqrt("n_docs"))
    bucketed = (
        broadcast_or_salted_join(doc_tokens, leaves, ["path"], ["identity"])
        .filter(F.col("rest") > 0)
        .select(
            "path", "tokens", "rest", order_key.alias("key"), bucket.alias("stretch")
        )
    )
    cutoff_buckets = materialize_with_size(
        _find_budget_cutoff(bucketed, "stretch").drop("tokens")
    )
    cutoff_bucket_docs = bucketed.drop("rest").join(
        cutoff_buckets.for_join(), ["path", "stretch"]
    )
    include_boundary_doc = (2 * F.col("rest") >= F.col("tokens")).cast("long")
    return _find_budget_cutoff(cutoff_bucket_docs, "key").select(
        "path", (F.col("key") + include_boundary_doc).alias("end_key")
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's cumulative token count reaches `rest`.

    In the result, `tokens` is the total for that value and `rest` is the budget left before it.
    """
    totals = df.groupBy("path", order_col, "rest").agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("tokens")
    with_remaining = totals.withColumn("rest", F.col("rest") - preceding_tokens)
    return with_remaining.filter(F.col("rest").between(1, F.col("tokens")))


def _order_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(doc_hash, epoch, F.lit(seed)), 64 - _ORDER_KEY_BITS
    )
