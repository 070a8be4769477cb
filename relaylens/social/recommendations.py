"""Recommend lesser-known authors to each account based on the engagement graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from relaylens.content.notes import get_account_interactions
from relaylens.functions.times import utc_day_start
from relaylens.graph.communities import communities
from relaylens.graph.numbering import index_nodes_by_hash
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.operators.ranking import top_per_key
from relaylens.operators.sequences import explode_range, with_row_number
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize


def recommend_authors(
    events: DataFrame,
    settings: Settings = DEFAULTS,
    held_out_days: int = 1,
    limit: int = 10,
    exclude_top_n: int = 10,
) -> DataFrame:
    """Recommend ``limit`` unseen authors per engaging account, excluding the ``exclude_top_n`` most popular.

    Accounts are clustered into communities by shared engagement. An author's ``score`` is the number
    of accounts in the target account's community that engaged with them, plus a fraction that grows
    with their overall audience. The fraction breaks ties and provides a fallback for small communities.
    Cost scales with the number of engaged pairs, not with accounts times authors.

    Engagement from ``held_out_days`` days ago onward is held out of training for evaluation.
    ``events`` should be materialized.
    """
    training_pairs = materialize(
        get_account_interactions(events)
        .filter(f"created_at < {utc_day_start(settings.days_ago(held_out_days))}")
        .select("pubkey", "author")
        .distinct()
    )
    graph = index_nodes_by_hash(training_pairs, "pubkey", "author")
    interactions = graph.edges.toDF("account", "author")
    audience_sizes = (
        interactions.groupBy("author")
        .count()
        .join(graph.nodes.toDF("key", "author"), "author")
    )
    top_authors = audience_sizes.orderBy(desc("count"), "key").limit(exclude_top_n)
    # Everyone engages with the most popular authors, so those pairs carry no preference signal.
    filtered_pairs = materialize(interactions.join(top_authors, "author", "left_anti"))
    undirected_edges = filtered_pairs.selectExpr(
        "least(account, author) AS src", "greatest(account, author) AS dst"
    )
    labels = communities(undirected_edges.distinct())
    members = materialize(labels.toDF("account", "community"))

    # Candidates come from both the community ranking and the global ranking. Over-fetch from each,
    # because the account itself and authors it has already engaged with are filtered out later.
    fetch_limits = lookup_join(
        interactions.groupBy("account").count(), members, "account"
    ).selectExpr(
        "account",
        f"count + {limit + 1:d} AS needed",
        "explode(array_distinct(array(community, NULL))) AS community",
    )
    ranks = explode_range(fetch_limits, "needed", "place")
    candidates = (
        union_by_name(
            lookup_join(
                ranks,
                _rank_authors_by_community(filtered_pairs, members),
                "community",
                "place",
                how="inner",
            ),
            interactions,
        )
        .groupBy("account", "author")
        .agg(F.max("score").alias("score"), expr("any(score IS NULL) AS known"))
        .filter("NOT known AND account != author")
    )
    top_candidates = top_per_key(
        candidates, ["account"], [desc("score"), "author"], limit, "recommendation_rank"
    )
    with_pubkeys = graph.with_key(
        graph.with_key(top_candidates, "account", "pubkey"), "author", "author_pubkey"
    )
    return with_pubkeys.select(
        "pubkey", "recommendation_rank", "author_pubkey", "score"
    )


def _rank_authors_by_community(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return each author's ``score`` and rank (``place``) per community and globally (null community)."""
    global_scores = pairs.groupBy("author").agg(
        expr("count(*) / (count(*) + 1) AS score")
    )
    community_counts = (
        lookup_join(pairs, members, "account").groupBy("community", "author").count()
    )
    scores = lookup_join(community_counts, global_scores, "author").selectExpr(
        "community", "author", "count + score AS score"
    )
    return with_row_number(
        union_by_name(scores, global_scores),
        ["community"],
        [desc("score"), "author"],
        "place",
    )
