"""Mutual follows and their connected components and communities."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    try_divide,
)

from relaylens.graph.communities import communities
from relaylens.graph.components import connected_components
from relaylens.graph.numbering import index_nodes_by_hash
from relaylens.storage.scratch import materialize


def _build_undirected_pairs(edges_df: DataFrame) -> DataFrame:
    """Return one row per linked pair of pubkeys, with a flag for each follow direction."""
    return edges_df.groupBy(
        least("follower", "followee").alias("low"),
        greatest("follower", "followee").alias("high"),
    ).agg(
        expr("any(follower < followee) AS low_follows"),
        expr("any(follower > followee) AS high_follows"),
    )


def reciprocity(edges_df: DataFrame) -> DataFrame:
    """Return following, follower and mutual counts per pubkey, and the share of its follows that are reciprocated."""
    return (
        _build_undirected_pairs(edges_df)
        .selectExpr(
            "stack(2, low, low_follows, high_follows, high, high_follows, low_follows)"
            " AS (pubkey, follows, is_followed)"
        )
        .groupBy("pubkey")
        .agg(
            count_if("follows").alias("following_count"),
            count_if("is_followed").alias("follower_count"),
            expr("count_if(follows AND is_followed) AS mutual_count"),
        )
        .withColumn("reciprocity", try_divide("mutual_count", "following_count"))
    )


def friendships(edges_df: DataFrame) -> DataFrame:
    """Return mutual follow pairs, with the smaller pubkey as ``low`` and the larger as ``high``."""
    return (
        _build_undirected_pairs(edges_df)
        .filter("low_follows AND high_follows")
        .select("low", "high")
    )


def _assign_groups(
    friendships_df: DataFrame, cluster_fn: Callable[[DataFrame], DataFrame], prefix: str
) -> DataFrame:
    graph = index_nodes_by_hash(friendships_df, "low", "high")
    groups_df = graph.name_groups(
        cluster_fn(graph.edges), f"{prefix}_id", f"{prefix}_size"
    )
    return groups_df.withColumnRenamed("key", "pubkey")


def friend_components(edges_df: DataFrame) -> DataFrame:
    """Return the connected component ID (its smallest pubkey) and size for each pubkey with a mutual follow."""
    return _assign_groups(
        materialize(friendships(edges_df)), connected_components, "component"
    )


def friend_communities(edges_df: DataFrame) -> DataFrame:
    """Return the friend count, community ID and community size for each pubkey with a mutual follow.

    A community's ID is its smallest pubkey.
    """
    friendships_df = materialize(friendships(edges_df))
    friend_counts_df = (
        friendships_df.select(explode(array("low", "high")).alias("pubkey"))
        .groupBy("pubkey")
        .agg(count("*").alias("friend_count"))
    )
    return friend_counts_df.join(
        _assign_groups(friendships_df, communities, "community"), "pubkey"
    )
