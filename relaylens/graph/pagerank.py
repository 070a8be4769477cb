"""PageRank by power iteration with Anderson acceleration (Walker and Ni, 2011)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from relaylens.graph.numbering import IndexedGraph
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.storage.scratch import materialize, materialize_with_metrics

_STEPS_PER_CHECKPOINT = 4
_STATE_HISTORY_SIZE = 4


def pagerank(
    graph: IndexedGraph, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the ``rank`` of every ``node``. Ranks sum to 1; ``tolerance`` is the per-node relative error.

    Dangling nodes distribute their rank uniformly, as teleportation does. Both only scale the
    solution of ``mass = 1 + damping * inflow``, so that equation is iterated and normalised at the
    end, avoiding a global sum per iteration. Iteration stops once the remaining error, a geometric
    series starting from the latest residual (``gain``), is small for every node.

    Every few iterations, the state is replaced by the linear combination of recent states that minimises
    the residual. This costs one pass over the nodes and saves over half the passes over the edges.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    transitions = _build_transition_edges(graph, damping)
    history = graph.nodes.selectExpr(
        "node AS src", "array(struct(1D AS mass, 1D AS gain)) AS states"
    )
    weights, iterations = [1.0], 0
    while True:
        state = history.selectExpr(
            "src",
            _linear_combination("mass", weights),
            _linear_combination("gain", weights),
        )
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = _run_iteration(transitions, state)
        iterations, num_states = iterations + _STEPS_PER_CHECKPOINT, min(
            len(weights) + 1, _STATE_HISTORY_SIZE
        )
        residuals = [
            f"states[{i}].gain / greatest(states[0].mass, 1)" for i in range(num_states)
        ]
        history, metrics = materialize_with_metrics(
            state.join(history, "src").selectExpr(
                "src",
                f"slice(concat(array(struct(mass, gain)), states), 1, {num_states}) AS states",
            ),
            total=expr("sum(states[0].mass)"),
            growth=expr(f"coalesce(max(abs({residuals[0]})), 0)"),
            mean_gain=expr("avg(abs(states[0].gain))"),
            products=array(
                *(
                    expr(f"sum(({left}) * ({right}))")
                    for left in residuals
                    for right in residuals
                )
            ),
        )
        if metrics["growth"] * damping / (1 - damping) <= tolerance / 4:
            rank = expr("states[0].mass") / lit(metrics["total"])
            return history.select(col("src").alias("node"), rank.alias("rank"))
        # Plain iteration is guaranteed to shrink the residual by the damping factor. Fall back if acceleration is slower.
        accelerate = metrics["mean_gain"] <= damping**iterations * (1 + tolerance)
        weights = (
            _solve_extrapolation_weights(metrics["products"], num_states)
            if accelerate
            else [1.0] + [0.0] * (num_states - 1)
        )


def _build_transition_edges(graph: IndexedGraph, damping: float) -> DataFrame:
    """Return edges with their transition weight as ``share``, plus zero-weight self-loops to retain every node."""
    out_degrees = graph.edges.groupBy("src").count()
    weighted = lookup_join(graph.edges, out_degrees, "src").select(
        "src", "dst", (damping / col("count")).alias("share")
    )
    self_loops = graph.nodes.selectExpr("node AS src", "node AS dst", "0D AS share")
    # Catalyst would infer this filter in all iterations but the last, which could then not reuse the shuffle.
    return materialize(union_by_name(weighted, self_loops)).filter(
        "src IS NOT NULL AND dst IS NOT NULL"
    )


def _run_iteration(transitions: DataFrame, state: DataFrame) -> DataFrame:
    # The state is already partitioned by node, and a hash join avoids sorting the edges.
    return (
        transitions.join(state.hint("shuffle_hash"), "src")
        .groupBy("dst")
        .agg(expr("1 + sum(share * mass)"), expr("sum(share * gain)"))
        .toDF("src", "mass", "gain")
    )


def _linear_combination(field: str, weights: list[float]) -> str:
    terms = (f"{weight!r}D * states[{i}].{field}" for i, weight in enumerate(weights))
    return f"{' + '.join(terms)} AS {field}"


def _solve_extrapolation_weights(
    inner_products: list[float], num_states: int
) -> list[float]:
    """Given the residuals' inner products, return weights that sum to 1 and minimise the combined residual norm."""
    gram = np.reshape(inner_products, (num_states, num_states))
    weights = np.linalg.solve(
        gram + 1e-10 * np.diag(gram.diagonal()), np.ones(num_states)
    )
    return (weights / weights.sum()).tolist()
