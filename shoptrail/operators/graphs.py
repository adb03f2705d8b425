"""Graph algorithms implemented as iterative joins over an edge table `src, dst`.

Each iteration is materialized to shared storage, so plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from shoptrail.workspace import materialize, release_materialized


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.withColumns({"src": col("dst"), "dst": col("src")}))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their `label`, leaving unmatched nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join. A broadcast would collect the table to the driver again in every sweep."""
    return df.hint("shuffle_hash")


def _build_community_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _relabel(
        _relabel(edges, "src", _hint_shuffle_join(labels)),
        "dst",
        _hint_shuffle_join(labels),
    )


def _label_by_min_node(labels: DataFrame, output_col: str) -> DataFrame:
    min_nodes = materialize(
        labels.groupBy("label").agg(F.min("node").alias(output_col))
    )
    return labels.join(min_nodes, "label").select("node", output_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for every node linked to another; a component's ID is its smallest node.

    Each iteration merges every node into its neighbour with the lowest hash, which contracts even a long chain by
    a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.filter("src != dst"))
    labels = None
    for seed in count():
        neighbourhoods = symmetrize_edges(edges).withColumn(
            "dst", explode(array("src", "dst"))
        )
        representative = F.min(struct(xxhash64(lit(seed), "dst"), "dst"))["dst"]
        new_labels = materialize(
            neighbourhoods.groupBy(col("src").alias("node")).agg(
                representative.alias("label")
            )
        )
        contracted = _relabel(_relabel(edges, "src", new_labels), "dst", new_labels)
        previous = edges
        edges = materialize(contracted.filter("src != dst").distinct())
        release_materialized(previous)
        if labels is None:
            labels = new_labels
        else:
            # Existing labels are this iteration's nodes and may have merged again; completed components keep theirs.
            previous = labels
            labels = materialize(_relabel(labels, "label", new_labels))
            release_materialized(previous, new_labels)
        if edges.isEmpty():
            return _label_by_min_node(labels, "component")


def breadth_first_search(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node, depth, via` for every node reachable along directed edges from the single-column `roots`.

    `via` is the node's smallest predecessor at the previous depth.
    """
    edges = materialize(edges)
    null_node = lit(None).cast(edges.schema["src"].dataType)
    frontier = roots.toDF("node").select(
        "node", lit(0).alias("depth"), null_node.alias("via")
    )
    visited = frontier
    for depth in count(1):
        frontier = materialize(
            edges.join(frontier.select(col("node").alias("src")), "src", "left_semi")
            .groupBy(col("dst").alias("node"))
            .agg(lit(depth).alias("depth"), F.min("src").alias("via"))
            .join(visited, "node", "left_anti")
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if depth % 8 == 0:
            visited = materialize(visited)


def louvain_communities(
    undirected_edges: DataFrame, min_gain: float = 0.01
) -> DataFrame:
    """Detect communities in undirected `src, dst, weight` edges and return `node, community`.

    Uses the Louvain method (Blondel et al., 2008) with synchronous node moves. Each level moves nodes and then
    contracts communities into the nodes of the next level, until modularity improves by at most `min_gain`.
    A community's ID is its smallest node, and labels propagate only along edges.
    """
    edges = symmetrize_edges(undirected_edges)
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    membership = None
    while True:
        labels, gain = _optimize_level(edges, total_weight, min_gain)
        if membership is None:
            membership = labels.select("node", "label")
        else:
            previous = membership
            membership = materialize(
                _relabel(membership, "label", _hint_shuffle_join(labels))
            )
            release_materialized(previous)
        if gain <= min_gain:
            return _label_by_min_node(membership, "community")
        contracted = _build_community_edges(edges, labels)
        previous = edges
        edges = materialize(
            contracted.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        release_materialized(previous)


def _optimize_level(
    edges: DataFrame, total_weight: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase from singleton communities. Return the labels and the modularity gain."""
    strengths = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    labels = materialize(strengths.withColumn("label", col("node")))
    initial_modularity = best_modularity = _modularity(edges, labels, total_weight)
    for sweep in count(step=2):
        intermediate_labels = materialize(
            _move_nodes(edges, labels, total_weight, sweep)
        )
        candidate_labels = materialize(
            _move_nodes(edges, intermediate_labels, total_weight, sweep + 1)
        )
        gain = _modularity(edges, candidate_labels, total_weight) - best_modularity
        # Moves that improve modularity individually can reduce it when applied together.
        if gain > 0:
            labels, candidate_labels, best_modularity = (
                candidate_labels,
                labels,
                best_modularity + gain,
            )
        release_materialized(intermediate_labels, candidate_labels)
        if gain <= min_gain:
            return labels, best_modularity - initial_modularity


def _modularity(edges: DataFrame, labels: DataFrame, total_weight: int) -> float:
    community_edges = _build_community_edges(edges, labels)
    internal_weight = expr("sum(if(src = dst, weight, 0))") / total_weight
    volume = F.sum("weight") / total_weight
    return (
        community_edges.groupBy("src")
        .agg((internal_weight - volume**2).alias("term"))
        .agg(F.sum("term"))
        .first()[0]
        or 0.0
    )


def _move_nodes(
    edges: DataFrame, labels: DataFrame, total_weight: int, sweep: int
) -> DataFrame:
    """Move each node to the neighbouring community with the highest modularity gain, or keep its current label."""
    neighbours = labels.select(col("node").alias("dst"), col("label").alias("target"))
    node_community_weights = (
        edges.filter("src != dst")
        .join(_hint_shuffle_join(neighbours), "dst")
        .select(col("src").alias("node"), "target", "weight")
        .unionByName(
            labels.select("node", col("label").alias("target"), lit(0).alias("weight"))
        )
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("pull"))
    )
    # Rebalancing gives the join below a shuffle on each side, which Spark needs to split a skewed community.
    volumes = (
        labels.groupBy(col("label").alias("target"))
        .agg(F.sum("strength").alias("volume"))
        .hint("rebalance")
    )

    is_current = col("target") == col("label")
    volume_without_node = col("volume") - when(is_current, col("strength")).otherwise(0)
    gain = col("pull") - col("strength") / total_weight * volume_without_node
    # Allow moves in only one direction along a random ordering of the communities, reversed in the next
    # sweep, so that two nodes cannot simply swap labels.
    seed = lit(sweep // 2)
    is_allowed = (xxhash64(seed, "target") < xxhash64(seed, "label")) == lit(
        sweep % 2 == 0
    )
    return (
        node_community_weights.join(_hint_shuffle_join(volumes), "target")
        .join(_hint_shuffle_join(labels), "node")
        .filter(is_current | is_allowed)
        .groupBy("node", "strength")
        .agg(F.max(struct(gain, is_current, "target"))["target"].alias("label"))
    )
