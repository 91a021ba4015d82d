"""Distributed connected components on Spark DataFrames."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.operators.joins import broadcast_or_salted_join
from reelmood.scratch import Measured, materialize_with_size


def connected_components(edges: DataFrame) -> Measured:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` must have two integer columns. The algorithm alternates large-star and small-star steps
    (Kiveris et al., 2014), takes O(log^2 n) steps in the worst case and never grows the edge count.
    Neighbours are aggregated to their minimum before any shuffle, so the adjacency list of a
    high-degree node is never collected in one place.
    """
    endpoint_cols = edges.columns
    links = materialize_with_size(
        _normalize_edges(
            edges.select(F.greatest(*endpoint_cols), F.least(*endpoint_cols))
        )
    )
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(links.frame):
        links = links.replaced_by(next(steps))
    return links


def _large_star(links: Measured) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = _with_min_root(links, "root", "left")
    return _normalize_edges(joined_df.select("node", F.coalesce("lowest", "root")))


def _small_star(links: Measured) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = _with_min_root(links, "node", "inner")
    return _normalize_edges(
        joined_df.select(F.explode(F.array("node", "root")), "lowest")
    )


def _with_min_root(links: Measured, endpoint_col: str, how: str) -> DataFrame:
    """Add `lowest`, the minimum root of the node in each edge's `endpoint_col`.

    The join is skew-aware, so the edges of a high-degree node are spread across tasks.
    """
    by_node = links.frame.groupBy(F.col("node").alias(endpoint_col))
    min_roots = materialize_with_size(by_node.agg(F.min("root").alias("lowest")))
    return broadcast_or_salted_join(
        links.frame, min_roots, [endpoint_col], ["node", "root"], how
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "root").filter(F.col("node") != F.col("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    roles = links.select(
        "node", F.lit(1).alias("n_roots"), F.lit(0).alias("is_root")
    ).union(links.select("root", F.lit(0), F.lit(1)))
    role_counts = roles.groupBy("node").agg(
        (F.sum("n_roots") + F.max("is_root")).alias("n_roles")
    )
    return role_counts.filter(F.col("n_roles") > 1).count() == 0
