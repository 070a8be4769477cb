"""Follow graph jobs over the source tables in ``data_dir``. Current edges come from each account's latest contact list."""

from pyspark.sql import DataFrame, SparkSession

from relaylens.entities import (
    LINKS_EXPR,
    get_latest_contact_lists,
    deduplicate_events,
    follow_edges,
    with_payment,
)
from relaylens.kinds import ACTION_COLUMNS, CONTACT_LIST, NOTE, REACTION, REPOST
from relaylens.settings import DEFAULTS, Settings
from relaylens.social import (
    friendships,
    history,
    influence,
    recommendations,
    similarity,
    suggestions,
)
from relaylens.sources.tables import read_sightings
from relaylens.storage.scratch import materialize


def _read_events_with_links(
    spark: SparkSession, data_dir: str, *kinds: int
) -> DataFrame:
    return deduplicate_events(
        read_sightings(spark, data_dir, body=["tags"], kinds=kinds), kinds, LINKS_EXPR
    )


def _read_contact_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_events_with_links(spark, data_dir, CONTACT_LIST)


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_edges(_read_contact_lists(spark, data_dir))


def social_graph_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each follow relationship."""
    return history.follow_intervals(_read_contact_lists(spark, data_dir))


def follower_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pubkey's daily follower gains, losses and running total."""
    return history.follower_growth(_read_contact_lists(spark, data_dir))


def contact_list_wipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lists that dropped most contacts at once, and how many were restored, to explain unfollow spikes."""
    return history.detect_list_wipes(_read_contact_lists(spark, data_dir))


def follower_engagement_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each author's engagement that comes from followers."""
    events = _read_events_with_links(
        spark, data_dir, NOTE, CONTACT_LIST, REPOST, REACTION
    )
    return history.engagement_from_followers(materialize(events))


def follow_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pubkey's followers, followees and mutual follows."""
    return friendships.reciprocity(_read_edges(spark, data_dir))


def mutual_follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual-follow graph: the main network and isolated groups."""
    return friendships.friend_components(_read_edges(spark, data_dir))


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect audience segments: communities with many internal and few external mutual follows."""
    return friendships.friend_communities(_read_edges(spark, data_dir))


def user_influence_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each account's influence from its followers, engagement received and income."""
    sightings = with_payment(read_sightings(spark, data_dir, body=["tags"]))
    events = deduplicate_events(sightings, ACTION_COLUMNS, "payee", "msats", LINKS_EXPR)
    return influence.influence_scores(materialize(events), settings)


def influence_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute influence with PageRank, which gives more weight to influential followers."""
    return influence.follow_pagerank(materialize(_read_edges(spark, data_dir)))


def trust_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pubkey's distance from the ten most followed. Fake accounts tend to be distant or unreachable."""
    return influence.trust_distances(materialize(_read_edges(spark, data_dir)))


def audience_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pubkey's audience size if every follower reposted its note."""
    return influence.audience_reach(materialize(_read_edges(spark, data_dir)))


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account, suggest the ten pubkeys most followed by its followees."""
    return suggestions.suggest_follows(materialize(_read_edges(spark, data_dir)))


def similar_follow_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with near-duplicate contact lists, which are typical of account farms."""
    return similarity.find_similar_lists(
        get_latest_contact_lists(_read_contact_lists(spark, data_dir))
    )


def follow_list_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected account farms (groups with near-duplicate contact lists), one row per member."""
    return similarity.find_follow_farms(
        get_latest_contact_lists(_read_contact_lists(spark, data_dir))
    )


def author_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each account, recommend ten authors that are popular with similar accounts."""
    events = _read_events_with_links(spark, data_dir, NOTE, REPOST, REACTION)
    return recommendations.recommend_authors(materialize(events), settings)
