"""Multi-source shortest paths and root resolution for parent chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.storage.scratch import materialize, materialize_with_metrics

# Merge the per-layer search tables once there are more than this many, to keep the query plan small.
_MAX_LAYER_TABLES = 16


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``sources`` along materialized (src, dst) edges.

    ``hops`` is the shortest distance and ``source`` is the smallest source at that distance. The search
    is breadth-first: each iteration expands only the nodes first visited in the previous one.
    """
    frontier = materialize(sources.selectExpr("node", "0 AS hops", "node AS source"))
    layers, hops = [frontier], 0
    while True:
        hops += 1
        if len(layers) > _MAX_LAYER_TABLES:
            layers = [materialize(union_by_name(*layers))]
        reached = (
            lookup_join(
                edges, frontier.selectExpr("node AS src", "source"), "src", how="inner"
            )
            .groupBy(col("dst").alias("node"))
            .agg(lit(hops).alias("hops"), F.min("source").alias("source"))
        )
        frontier, metrics = materialize_with_metrics(
            reached.join(union_by_name(*layers), "node", "left_anti"), nodes=count("*")
        )
        if not metrics["nodes"]:
            return union_by_name(*layers)
        layers.append(frontier)


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each (node, parent) row to its root: a node with no parent, or a parent missing from the input.

    Adds ``root``, ``depth`` (the distance to it) and ``root_found`` (whether the root is an input
    node). Chains that lead into a cycle have a null root and depth.

    Uses pointer jumping: each unresolved node moves to its ancestor's ancestor, doubling the distance
    covered per iteration. If an iteration resolves no nodes, the rest must lead into cycles, because
    a finite chain would have had an unresolved node one jump from its root.
    """
    parents = materialize(parents)
    parent_lookup = parents.selectExpr(
        "node AS parent", "parent IS NULL AS parent_is_root"
    )
    state = lookup_join(
        parents.filter("parent IS NOT NULL"), parent_lookup, "parent"
    ).selectExpr(
        "node",
        "parent",
        "parent AS root",
        "1L AS depth",
        "parent_is_root IS TRUE AS root_found",
        "parent_is_root IS NOT FALSE AS ended",
    )
    resolved = []
    while True:
        state, metrics = materialize_with_metrics(
            state, ended=count_if("ended"), nodes=count("*")
        )
        unresolved = state.filter("NOT ended")
        ancestors = union_by_name(*resolved, state).selectExpr(
            "node AS root", "struct(root, depth, root_found, ended) AS up"
        )
        resolved.append(state.filter("ended"))
        if metrics["ended"] in (0, metrics["nodes"]):
            break
        state = lookup_join(unresolved, ancestors, "root", how="inner").selectExpr(
            "node",
            "parent",
            "up.root",
            "depth + up.depth AS depth",
            "up.root_found",
            "up.ended",
        )
    roots = parents.filter("parent IS NULL").selectExpr(
        "*", "node AS root", "0L AS depth", "true AS root_found"
    )
    cyclic_chains = unresolved.select("node", "parent", "root_found")
    return union_by_name(roots, *resolved, cyclic_chains).drop("ended")
