"""Connected components by iterative graph contraction.

Each pass merges every node into its lowest-ranked neighbour. With a random ordering, this is
expected to remove a constant fraction of the nodes, even from long chains (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). It takes O(log n) passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join
from tallymill.plans.reuse import saved

# One pass moves a star's hub to its lowest node; a second in the same order collapses the star.
_PASSES_PER_ORDER = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in `edges` (`a`, `b`) with its `component` representative."""
    edges = saved(_deduplicate_edges(edges), "edges")
    parent_dfs = []
    while not edges.isEmpty():
        parent_dfs.append(
            saved(
                _select_parents(edges, len(parent_dfs) // _PASSES_PER_ORDER), "parents"
            )
        )
        edges = saved(_contract_edges(edges, parent_dfs[-1]), "edges")

    labels = (parent_dfs.pop() if parent_dfs else edges).toDF("node", "component")
    for parents in reversed(parent_dfs):
        parent_labels = labels.withColumnRenamed("node", "parent")
        joined = join(parents, parent_labels, ["parent"], "left", right_is_unique=True)
        component = F.coalesce("component", "parent").alias("component")
        labels = saved(joined.select("node", component), "components")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    filtered = edges.filter(F.col("a") != F.col("b"))
    return filtered.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_parents(edges: DataFrame, order: int) -> DataFrame:
    """Select the minimum of each node and its neighbours: by id if `order` is 0, else by hash."""
    ranks = {col: F.xxhash64(F.lit(order), col) if order else F.lit(0) for col in "ab"}
    endpoints = (
        F.struct(rank.alias("rank"), F.col(col).alias("id"))
        for col, rank in ranks.items()
    )
    candidates = edges.select(
        F.least(*endpoints).alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent and deduplicate the resulting edges."""
    for col in "ab":
        joined = join(
            edges, parents.withColumnRenamed("node", col), [col], right_is_unique=True
        )
        edges = joined.drop(col).withColumnRenamed("parent", col)
    return _deduplicate_edges(edges)
