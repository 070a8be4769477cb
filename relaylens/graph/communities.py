"""Community detection using the Louvain method (Blondel et al., 2008)."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from relaylens.graph.numbering import both_ways
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.storage.scratch import materialize, materialize_with_metrics


def communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign a community ``label`` to each ``node``, given one (src, dst) row per undirected edge.

    Nodes move to the neighbouring community with the highest modularity gain, until a full sweep
    gains less than ``tolerance``. The graph is then coarsened to one node per community and the
    process repeats, until a level's gain or the maximum remaining gain is below ``tolerance``.
    The result is deterministic. Labels only propagate along edges, so no community spans two
    connected components.
    """
    symmetric_edges = both_ways(edges)
    degrees = symmetric_edges.groupBy("src").agg(F.count("*").alias("degree"))
    # Each edge stores its source node's degree. Every node has a self-loop for its internal weight.
    weighted_edges, metrics = materialize_with_metrics(
        union_by_name(
            lookup_join(symmetric_edges, degrees, "src").selectExpr(
                "*", "1L AS weight"
            ),
            degrees.selectExpr("*", "src AS dst", "0L AS weight"),
        ),
        weight=F.sum("weight"),
    )
    labels = _init_singleton_communities(weighted_edges).select("node", "label")
    level, best_modularity = 0, float("-inf")
    while metrics["weight"]:
        prev_modularity = best_modularity
        nodes = _init_singleton_communities(weighted_edges)
        best_state = None
        for phase_filters in _sweep_conditions(level):
            for edge_filter in phase_filters:
                nodes = _move_nodes(
                    weighted_edges.filter(f"src = dst OR ({edge_filter})"),
                    nodes,
                    metrics["weight"],
                )
            coarse_edges, modularity, max_remaining_gain = _coarsen(
                weighted_edges, nodes, metrics["weight"]
            )
            gain = modularity - best_modularity
            if gain > 0:
                best_modularity = modularity
                best_state = (nodes, coarse_edges, max_remaining_gain)
            if gain < tolerance:
                break
        if best_state is None:
            break
        nodes, weighted_edges, max_remaining_gain = best_state
        label_mapping = nodes.selectExpr("node AS label", "label AS merged")
        labels = lookup_join(labels, label_mapping, "label").selectExpr(
            "node", "merged AS label"
        )
        level = level + 1
        if min(best_modularity - prev_modularity, max_remaining_gain) < tolerance:
            break
    return labels


def _sweep_conditions(level: int) -> Iterator[tuple[str, str]]:
    """Yield two predicates per sweep, selecting the edges along which nodes may move in each phase.

    Neighbours updated simultaneously would swap communities, so nodes are hash-partitioned into two
    groups that update in turn and are rehashed for each sweep. In a level's very first phase, active
    nodes may only join the communities of inactive nodes.
    """
    for sweep in count():
        src_active, dst_active = (
            f"(xxhash64({node_col}, {level}, {sweep}) & 1) = 1"
            for node_col in ("src", "dst")
        )
        yield (
            src_active if sweep else f"{src_active} AND NOT {dst_active}"
        ), f"NOT {src_active}"


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    return edges.filter("src = dst").selectExpr(
        "src AS node", "src AS label", "degree AS volume"
    )


def _move_nodes(edges: DataFrame, nodes: DataFrame, total_weight: int) -> DataFrame:
    """Assign each node to the adjacent community with the highest modularity gain, and recompute volumes."""
    candidates = (
        lookup_join(edges, nodes.withColumnRenamed("node", "dst"), "dst", how="inner")
        .groupBy("src", "degree", "label", "volume")
        .agg(
            expr("sum(if(src = dst, 0, weight)) AS ties"),
            expr("any(src = dst) AS home"),
        )
    )
    gain_expr = f"ties - degree / {total_weight:d}L * (volume - if(home, degree, 0))"
    assignments = materialize(
        candidates.groupBy(col("src").alias("node"), "degree").agg(
            expr(f"max_by(label, struct({gain_expr}, home, label)) AS label")
        )
    )
    volumes = assignments.groupBy("label").agg(F.sum("degree").alias("volume"))
    return lookup_join(assignments.drop("degree"), volumes, "label")


def _coarsen(
    edges: DataFrame, nodes: DataFrame, total_weight: int
) -> tuple[DataFrame, float, float]:
    """Return the community-level edges, their modularity, and an upper bound on the gain from merging."""
    # Use exact decimal sums so that the convergence check does not depend on row order.
    modularity_term = f"CAST(weight AS DECIMAL(18, 0)) * {total_weight:d} - CAST(degree AS DECIMAL(18, 0)) * dst_degree"
    src_labels = nodes.selectExpr("node AS src", "label AS src_label", "volume")
    dst_labels = nodes.selectExpr(
        "node AS dst", "label AS dst_label", "volume AS dst_volume"
    )
    coarse_edges, metrics = materialize_with_metrics(
        lookup_join(lookup_join(edges, src_labels, "src"), dst_labels, "dst")
        .groupBy("src_label", "dst_label", "volume", "dst_volume")
        .agg(F.sum("weight"))
        .toDF("src", "dst", "degree", "dst_degree", "weight"),
        inside=expr(f"sum(if(src = dst, {modularity_term}, 0))"),
        across=expr(f"sum(if(src = dst, 0, greatest({modularity_term}, 0)))"),
    )
    return (
        coarse_edges,
        int(metrics["inside"]) / total_weight**2,
        int(metrics["across"]) / total_weight**2,
    )
