"""Account influence metrics. Edges and events are read multiple times, so materialize them first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from relaylens.content.notes import get_note_engagements
from relaylens.entities import actions, follow_edges
from relaylens.functions.sql import kind_weight
from relaylens.graph.numbering import index_nodes_by_hash
from relaylens.graph.pagerank import pagerank
from relaylens.graph.paths import find_nearest_sources
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize

# For each metric in the influence score, the value at which it reaches half of its maximum contribution.
HALF_SATURATION_VALUES = {
    "followers": 100,
    "points_received": 500,
    "engagers": 100,
    "received_msats": 10**7,
}

# A sketch with 2^12 registers takes 4 KB at most and has a standard error of 1.6%.
_REACH_SKETCH_BITS = 12


def influence_scores(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return followers, points, engagers, income and a score from 0 to 1 for each active account.

    The score is the mean of x / (x + h) over the four metrics, where x is log1p of the metric and h
    is log1p of its half-saturation value. It increases with each metric, no single metric can dominate
    it, and it is independent of other accounts. ``events`` must include links, payee and msats.
    """
    author_engagement = (
        get_note_engagements(events)
        .groupBy("author")
        .agg(
            expr(
                f"sum({kind_weight('kind', settings.engagement_points)}) AS points_received"
            ),
            expr("count(DISTINCT nullif(pubkey, author)) AS engagers"),
        )
    )
    metrics = union_by_name(
        actions(events, settings.today).selectExpr("pubkey", "true AS active"),
        follow_edges(events).selectExpr("followee AS pubkey", "1L AS followers"),
        author_engagement.withColumnRenamed("author", "pubkey"),
        events.filter("msats IS NOT NULL").selectExpr(
            "payee AS pubkey", "msats AS received_msats"
        ),
    )
    score_sum_sql = " + ".join(
        f"log1p({name}) / (log1p({name}) + log1p({half_saturation}))"
        for name, half_saturation in HALF_SATURATION_VALUES.items()
    )
    return (
        metrics.groupBy("pubkey")
        .agg(
            bool_or("active").alias("active"),
            *(
                expr(f"try_sum(coalesce({name}, 0)) AS {name}")
                for name in HALF_SATURATION_VALUES
            ),
        )
        .filter("active")
        .selectExpr(
            "* EXCEPT (active)",
            f"({score_sum_sql}) / {len(HALF_SATURATION_VALUES)} AS influence_score",
        )
    )


def follow_pagerank(edges: DataFrame) -> DataFrame:
    """Return each pubkey's PageRank in the follow graph as ``influence``, with its follower count."""
    graph = index_nodes_by_hash(edges, "follower", "followee")
    follower_counts = graph.edges.groupBy(col("dst").alias("node")).count()
    ranked = pagerank(graph).join(follower_counts, "node", "left")
    return graph.with_key(ranked, "node", "pubkey").selectExpr(
        "pubkey", "rank AS influence", "coalesce(count, 0) AS follower_count"
    )


def trust_distances(edges: DataFrame, num_anchors: int = 10) -> DataFrame:
    """Return each pubkey's hop count from the nearest of the most-followed pubkeys, or null if unreachable."""
    nodes = materialize(
        edges.selectExpr("stack(2, follower, 0, followee, 1) AS (node, followers)")
        .groupBy("node")
        .agg(F.sum("followers").alias("followers"))
    )
    most_followed = nodes.orderBy(desc("followers"), "node").limit(num_anchors)
    distances = find_nearest_sources(
        edges.selectExpr("follower AS src", "followee AS dst"), most_followed
    )
    return nodes.join(distances, "node", "left").selectExpr(
        "node AS pubkey", "hops", "source AS nearest_anchor"
    )


def audience_reach(edges: DataFrame) -> DataFrame:
    """Estimate the distinct pubkeys within two follower hops of each followee, including itself.

    Each pubkey's followers are aggregated into a HyperLogLog sketch. Its reach is the union of its
    own sketch and its followers' sketches, which avoids enumerating two-hop paths.
    """
    sketches = materialize(
        edges.select("followee", explode(array("follower", "followee")).alias("member"))
        .groupBy(col("followee").alias("pubkey"))
        .agg(
            expr("count_if(member != followee) AS followers"),
            hll_sketch_agg(xxhash64("member"), _REACH_SKETCH_BITS).alias("audience"),
        )
    )
    follower_sketches = lookup_join(
        edges,
        sketches.selectExpr("pubkey AS follower", "audience"),
        "follower",
        how="inner",
    ).selectExpr("followee AS pubkey", "audience")
    return (
        union_by_name(sketches, follower_sketches)
        .groupBy("pubkey")
        .agg(
            F.sum("followers").alias("follower_count"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("estimated_reach"),
        )
    )
