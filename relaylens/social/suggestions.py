"""Friend-of-friend suggestions: the pubkeys most followed by an account's followees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    sort_array,
)

from relaylens.graph.numbering import index_nodes_in_order
from relaylens.operators.joins import lookup_join, union_by_name, tiled_join
from relaylens.operators.ranking import top_per_key
from relaylens.operators.sequences import explode_range, with_row_number
from relaylens.storage.scratch import materialize


def _candidate_sort_order() -> list[Column]:
    return [desc("via_count"), asc("candidate")]


def suggest_follows(
    edges: DataFrame, limit: int = 10, hub_degree: int = 200
) -> DataFrame:
    """Return each account's exact top ``limit`` candidates by ``via_count``. ``edges`` should be materialized.

    The number of two-hop paths through a node is its in-degree times its out-degree. *Hubs* are nodes
    where both exceed ``hub_degree``. Their paths are not enumerated: accounts that follow the same hubs
    and candidates followed by the same hubs share one count. All other paths are enumerated, and total
    at most ``hub_degree`` per edge endpoint.
    """
    graph = index_nodes_in_order(edges, "follower", "followee")
    first_hop = graph.edges.toDF("account", "via")
    second_hop = graph.edges.toDF("via", "candidate")
    hubs = materialize(_find_hubs(graph.edges, hub_degree))
    paths = tiled_join(
        lookup_join(first_hop, hubs, "via", how="left_anti"), second_hop, "via"
    )
    # Union in existing follows and flag them during aggregation to avoid a separate anti join.
    counts = (
        union_by_name(paths, graph.edges.toDF("account", "candidate"))
        .groupBy("account", "candidate")
        .agg(count("via").alias("via_count"), expr("any(via IS NULL) AS followed"))
    )
    if not hubs.isEmpty():
        counts = _add_hub_paths(counts, first_hop, second_hop, hubs, limit)
    eligible = counts.filter("NOT followed AND account != candidate")
    top_candidates = top_per_key(
        eligible, ["account"], _candidate_sort_order(), limit, "suggestion_rank"
    )
    with_pubkeys = graph.with_key(
        graph.with_key(top_candidates, "account", "pubkey"),
        "candidate",
        "suggested_pubkey",
    )
    return with_pubkeys.select(
        "pubkey", "suggested_pubkey", "via_count", "suggestion_rank"
    )


def _find_hubs(edges: DataFrame, hub_degree: int) -> DataFrame:
    return (
        edges.selectExpr("stack(2, src, true, dst, false) AS (via, outgoing)")
        .groupBy("via")
        .agg(expr("least(count_if(outgoing), count_if(NOT outgoing)) AS degree"))
        .filter(col("degree") > hub_degree)
        .select("via")
    )


def _collect_hubs_per_node(
    edges: DataFrame, hubs: DataFrame, node_column: str, digest_column: str
) -> DataFrame:
    """Return each hub-adjacent node with its edge count, sorted ``hubs`` and their digest in ``digest_column``."""
    return materialize(
        lookup_join(edges, hubs.selectExpr("via", "via AS hub"), "via")
        .groupBy(node_column)
        .agg(sort_array(collect_list("hub")).alias("hubs"), count("*").alias("edges"))
        .filter("size(hubs) > 0")
        .withColumn(digest_column, expr("unhex(sha2(to_json(hubs), 224))"))
    )


def _add_hub_paths(
    counts: DataFrame,
    first_hop: DataFrame,
    second_hop: DataFrame,
    hubs: DataFrame,
    limit: int,
) -> DataFrame:
    """Add paths through hubs to ``counts`` for every candidate that could rank in the top ``limit``.

    Accounts with the same hubs share a ``circle`` key, and candidates with the same hubs a ``cohort`` key.
    Candidates already in ``counts`` look up their hub path count by (circle, cohort). For candidates
    reachable only through hubs, an account needs just its circle's top ``limit``, plus one for itself
    and one per followee. Each higher-ranked cohort contributes at least one candidate, which bounds
    how many are taken from each cohort.
    """
    account_hubs = _collect_hubs_per_node(
        first_hop, hubs, "account", "circle"
    ).withColumn("needed", col("edges") + limit + 1)
    candidate_hubs = _collect_hubs_per_node(second_hop, hubs, "candidate", "cohort")
    account_groups = account_hubs.groupBy("circle").agg(
        first("hubs").alias("hubs"), F.max("needed").alias("needed")
    )
    # collect_list is bounded: a cohort is a subset of one hub's contact list, which came from a single row.
    candidate_groups = candidate_hubs.groupBy("cohort").agg(
        first("hubs").alias("hubs"),
        sort_array(collect_list("candidate")).alias("candidates"),
    )
    overlaps = (
        tiled_join(
            account_groups.selectExpr("circle", "needed", "explode(hubs) AS via"),
            candidate_groups.selectExpr(
                "cohort", "candidates[0] AS candidate", "explode(hubs) AS via"
            ),
            "via",
        )
        .groupBy("circle", "needed", "cohort", "candidate")
        .agg(count("*").alias("via_count"))
    )
    overlaps = with_row_number(overlaps, ["circle"], _candidate_sort_order(), "place")
    candidates = lookup_join(
        overlaps.filter("place <= needed"), candidate_groups, "cohort"
    ).selectExpr(
        "circle",
        "via_count",
        "explode(slice(candidates, 1, needed - place + 1)) AS candidate",
    )
    ranked = with_row_number(candidates, ["circle"], _candidate_sort_order(), "place")
    top_hub_candidates = lookup_join(
        explode_range(account_hubs.drop("hubs"), "needed", "place"),
        ranked,
        "circle",
        "place",
        how="inner",
    )

    enriched = lookup_join(counts, account_hubs.select("account", "circle"), "account")
    enriched = lookup_join(
        enriched, candidate_hubs.select("candidate", "cohort"), "candidate"
    )
    enriched = lookup_join(
        enriched,
        overlaps.selectExpr("circle", "cohort", "via_count AS through_hubs"),
        "circle",
        "cohort",
    )
    return (
        union_by_name(
            enriched.withColumn(
                "via_count", expr("via_count + coalesce(through_hubs, 0)")
            ),
            top_hub_candidates,
        )
        .groupBy("account", "candidate")
        .agg(
            F.max("via_count").alias("via_count"),
            expr("any(followed IS TRUE) AS followed"),
        )
    )
