"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import Lookup, join_lookup
from tillwatch.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a `component` to each `node` that has an edge to another node.

    `edges_df` has the columns `a` and `b`. A component's id is the id of one of its nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into the node with the lowest hash among itself and its neighbours. The graph shrinks by a
    constant factor regardless of topology, so even long chains take O(log n) iterations.
    """
    merges: list[Lookup] = []
    for iteration in count():
        min_node = F.least("a", "b").alias("a")
        max_node = F.greatest("a", "b").alias("b")
        canonical_df = (
            edges_df.filter(F.col("a") != F.col("b"))
            .select(min_node, max_node)
            .distinct()
        )
        edges_df, metrics = materialize_with_metrics(
            canonical_df, F.count("*").alias("edges")
        )
        if not metrics["edges"]:
            break
        merges.append(Lookup.store(_choose_merge_targets(edges_df, iteration)))
        for endpoint in ("a", "b"):
            relabeled_df = join_lookup(
                edges_df.withColumnRenamed(endpoint, "node"), merges[-1], ["node"]
            )
            edges_df = relabeled_df.withColumnRenamed("component", endpoint).drop(
                "node"
            )

    if not merges:
        return edges_df.toDF("node", "component")
    # Resolve merges in reverse order so that only the final join is as large as the graph.
    pending_merges: list[Lookup] = []
    for merge in reversed(merges[1:]):
        pending_merges.insert(0, merge)
        if not merge.fits_broadcast:
            pending_merges = [Lookup.store(_resolve_merges(pending_merges))]
    return materialize(_resolve_merges([merges[0], *pending_merges]))


def _resolve_merges(merges: list[Lookup]) -> DataFrame:
    """Apply the merges in order to map each node of the first one to its final component."""
    labels_df = merges[0].rows
    for merge in merges[1:]:
        next_merge = merge.updated(merge.rows.toDF("component", "next"))
        joined_df = join_lookup(labels_df, next_merge, ["component"], "left")
        labels_df = joined_df.select(
            "node", F.coalesce("next", "component").alias("component")
        )
    return labels_df


def _choose_merge_targets(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Return the merge target for each node.

    On even iterations a node must choose a neighbour rather than itself. This contracts a star
    graph immediately; otherwise leaves with low hashes would stay unmerged for many iterations.
    """

    def rank_by_hash(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), col_name).alias("rank"),
            F.col(col_name).alias("name"),
        )

    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    candidate = (
        F.least(rank_by_hash("neighbour"), rank_by_hash("node"))
        if iteration % 2
        else rank_by_hash("neighbour")
    )
    return adjacency_df.groupBy("node").agg(F.min(candidate)["name"].alias("component"))
