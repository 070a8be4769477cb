"""Common analytical queries over the published models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from relaylens.functions.sql import select_from
from relaylens.functions.tags import filter_tags_by_name
from relaylens.operators.joins import lookup_join
from relaylens.operators.ranking import first_per_key
from relaylens.operators.sequences import with_row_number
from relaylens.settings import DEFAULTS, Settings


def top_users(
    activity: DataFrame, settings: Settings = DEFAULTS, days: int = 7, limit: int = 10
) -> DataFrame:
    """Return the users with the highest total activity score in the last ``days`` days."""
    return (
        activity.filter(col("activity_date") >= settings.days_ago(days))
        .groupBy("npub")
        .agg(
            F.sum("activity_score").alias("total_activity_score"),
            F.sum("notes_published").alias("total_notes"),
            F.sum("zaps_sent_count").alias("total_zaps"),
        )
        .orderBy(desc("total_activity_score"), asc_nulls_last("npub"))
        .limit(limit)
    )


def dau_trend(
    activity: DataFrame, settings: Settings = DEFAULTS, days: int = 30
) -> DataFrame:
    """Count daily active users. The input has one row per user and day, so no distinct count is needed."""
    return (
        activity.filter(col("activity_date") >= settings.days_ago(days))
        .groupBy("activity_date")
        .agg(count("npub").alias("dau"))
    )


def trending_notes(
    engagement: DataFrame, settings: Settings = DEFAULTS, days: int = 1, limit: int = 20
) -> DataFrame:
    """Return the recently published notes with the highest engagement scores."""
    recent_notes = engagement.filter(
        col("published_date") >= settings.days_ago(days)
    ).select(
        "note_id",
        "author_npub",
        "content_preview",
        "engagement_score",
        "reaction_count",
        "repost_count",
        "zap_count",
        "total_zap_sats",
    )
    return recent_notes.orderBy(desc("engagement_score"), *recent_notes.columns).limit(
        limit
    )


def follower_counts_sql(follows: str) -> str:
    """Build the SQL query for :func:`follower_counts`."""
    return f"SELECT followed_pubkey_hex AS pubkey_hex, count(DISTINCT npub) AS follower_count FROM {follows} GROUP BY 1"


def follower_counts(follows: DataFrame) -> DataFrame:
    """Count the distinct follower npubs for each pubkey in the follows model."""
    return select_from(follows, follower_counts_sql)


def with_kind_names(events: DataFrame, kinds: DataFrame) -> DataFrame:
    """Add ``kind_name``, using the lexicographically smallest name if a kind has several."""
    kind_names = (
        kinds.filter("kind IS NOT NULL")
        .groupBy("kind")
        .agg(F.min("kind_name").alias("kind_name"))
    )
    return lookup_join(events, kind_names, "kind")


def contact_entries(contact_lists: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the deduplicated entries of each latest contact list, with relay, petname and npub.

    Contact lists contain only hex pubkeys, so each npub is looked up from sightings signed by that pubkey.
    """
    entries = (
        contact_lists.selectExpr(
            "npub",
            "created_at",
            f"posexplode({filter_tags_by_name('tags', 'p')}) AS (place, tag)",
        )
        .selectExpr(
            "* EXCEPT (tag)",
            "get(tag, 1) AS contact_pubkey",
            "get(tag, 2) AS relay_url",
            "get(tag, 3) AS petname",
        )
        .filter("contact_pubkey IS NOT NULL")
    )
    npub_lookup = (
        sightings.selectExpr("pubkey AS contact_pubkey", "npub")
        .groupBy("contact_pubkey")
        .agg(F.min("npub").alias("contact_npub"))
    )
    deduplicated_entries = first_per_key(entries, ["npub", "contact_pubkey"], ["place"])
    return lookup_join(deduplicated_entries, npub_lookup, "contact_pubkey").select(
        "npub", "contact_pubkey", "contact_npub", "relay_url", "petname", "created_at"
    )


def export_unfollows(unfollows: DataFrame, folder: str) -> DataFrame:
    """Write the sorted unfollow report to the new directory ``folder`` and read it back.

    Rows are sorted by date, then unfollow count, both descending. The sort is distributed: each
    file holds one range of ``row_position``, and file names sort in the same order as the ranges.
    """
    order_by = [desc("date"), desc("unfollows"), "npub"]
    report = with_row_number(unfollows, [], order_by, "row_position").select(
        "row_position", *unfollows.columns
    )
    report.orderBy("row_position").write.parquet(folder)
    return report.sparkSession.read.schema(report.schema).parquet(folder)
