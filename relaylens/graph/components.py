"""Connected and strongly connected components, exact for paths of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, expr

from relaylens.graph.numbering import both_ways
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.storage.scratch import materialize, materialize_with_metrics

_STEPS_PER_CHECKPOINT = 3
# Keep trimming while a pass retains at most this fraction of the edges, so the work shrinks geometrically.
_TRIM_THRESHOLD = 0.8


def _propagate_min_labels(edges: DataFrame, undirected: bool) -> DataFrame:
    """Set each node's ``label`` to the smallest node ID that can reach it.

    Labels propagate along the edges and along shortcut edges from each label to the nodes that have
    it. A label that reaches a group's representative reaches the whole group next, so a long chain
    converges in far fewer iterations than its length. In undirected graphs, shortcuts are bidirectional.
    """
    labels = materialize(
        edges.selectExpr("stack(2, src, src, dst, least(src, dst)) AS (node, label)")
        .groupBy("node")
        .agg(F.min("label").alias("label"))
    )
    while True:
        shortcuts = labels.filter("label != node").selectExpr(
            "label AS src", "node AS dst"
        )
        propagation_edges = union_by_name(
            edges,
            both_ways(shortcuts) if undirected else shortcuts,
            labels.selectExpr("node AS src", "node AS dst"),
        )
        for _ in range(_STEPS_PER_CHECKPOINT):
            labels = (
                lookup_join(
                    propagation_edges,
                    labels.selectExpr("node AS src", "label"),
                    "src",
                    how="inner",
                )
                .groupBy(col("dst").alias("node"))
                .agg(
                    F.min("label").alias("label"),
                    expr("min(if(src = dst, label, NULL)) AS was"),
                )
            )
        labels, metrics = materialize_with_metrics(
            labels, changes=expr("count_if(label != was)")
        )
        if not metrics["changes"]:
            return labels.drop("was")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of undirected (src, dst) edges, with its component's smallest node ID as ``label``."""
    return _propagate_min_labels(both_ways(edges), undirected=True)


def _trim_acyclic_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop most trivially acyclic edges and return the materialized remainder and its row count.

    A node with no incoming or no outgoing edges cannot be part of a cycle.
    """
    edge_count = edges.count()
    while edge_count:
        internal_nodes = (
            edges.selectExpr("stack(2, src, true, dst, false) AS (node, outgoing)")
            .groupBy("node")
            .agg((bool_or("outgoing") & ~bool_and("outgoing")).alias("both_ways"))
            .filter("both_ways")
            .select("node")
        )
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges, internal_nodes.toDF(endpoint), endpoint, how="left_semi"
            )
        edges = materialize(edges)
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count > _TRIM_THRESHOLD * previous_count:
            break
    return edges, edge_count


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node ID in its strongly connected component as ``label``.

    ``edges`` are materialized, directed (src, dst) pairs. Nodes that are not on a cycle may be omitted.

    Each round finds the smallest node upstream and downstream of every node. If the two match, that
    node's component is resolved. All nodes in any other component share one pair of labels, so edges
    between different pairs are dropped and the process repeats on the rest. Sources and sinks are
    trimmed first, since one with the smallest ID would delay resolving a large component.
    """
    components = [edges.toDF("node", "label").limit(0)]
    edges, edge_count = _trim_acyclic_edges(edges)
    while edge_count:
        # Even IDs encode the graph and odd IDs its reverse, so one propagation covers both directions.
        combined_edges = edges.selectExpr(
            "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
        )
        labels = materialize(
            _propagate_min_labels(combined_edges, undirected=False)
            .selectExpr(
                "node >> 1 AS node", "label >> 1 AS label", "node & 1 = 0 AS forward"
            )
            .groupBy("node")
            .agg(
                expr("min(if(forward, label, NULL)) AS upstream"),
                expr("min(if(forward, NULL, label)) AS downstream"),
            )
        )
        components.append(
            labels.filter("upstream = downstream").selectExpr(
                "node", "upstream AS label"
            )
        )
        unresolved = labels.filter("upstream != downstream").selectExpr(
            "node", "array(upstream, downstream) AS region"
        )
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges,
                unresolved.toDF(endpoint, f"{endpoint}_region"),
                endpoint,
                how="inner",
            )
        edges, edge_count = _trim_acyclic_edges(
            materialize(edges.filter("src_region = dst_region").select("src", "dst"))
        )
    return union_by_name(*components)
