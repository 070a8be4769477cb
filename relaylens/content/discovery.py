"""Content discovery: trending hashtags, reply threads and home feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    unix_date,
)

from relaylens.content.notes import scored_notes
from relaylens.entities import (
    LINKS_EXPR,
    filter_created_until,
    deduplicate_events,
    follow_edges,
)
from relaylens.functions.tags import extract_hashtags, extract_target_ids
from relaylens.graph.paths import find_roots
from relaylens.kinds import CONTACT_LIST, ENGAGEMENT_COLUMNS, NOTE
from relaylens.operators.ranking import top_per_key
from relaylens.operators.sequences import with_row_number
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize


def hashtag_trends(
    sightings: DataFrame, settings: Settings = DEFAULTS, baseline_days: int = 7
) -> DataFrame:
    """Rank each day's hashtags by ``lift``.

    Lift is the note count divided by the daily mean over the previous ``baseline_days`` days.
    The mean is smoothed by adding one note per day, so a new hashtag has a finite lift.
    """
    notes = deduplicate_events(
        sightings, [NOTE], f"{extract_hashtags('tags')} AS hashtags"
    )
    daily_counts = (
        filter_created_until(notes, settings.today)
        .selectExpr(
            "created_date AS trend_date", "explode(hashtags) AS hashtag", "pubkey"
        )
        .groupBy("trend_date", "hashtag")
        .agg(
            count("*").alias("note_count"),
            count_distinct("pubkey").alias("author_count"),
        )
    )
    # Each hashtag has one row per day here, so popular hashtags do not skew the window.
    baseline_window = (
        Window.partitionBy("hashtag")
        .orderBy(unix_date("trend_date"))
        .rangeBetween(-baseline_days, -1)
    )
    trends = daily_counts.withColumn(
        "prior_count", coalesce(F.sum("note_count").over(baseline_window), lit(0))
    ).selectExpr(
        "*",
        f"{baseline_days:d} * note_count / (prior_count + {baseline_days:d}) AS lift",
    )
    order_by = [desc("lift"), desc("note_count"), "hashtag"]
    return with_row_number(trends, ["trend_date"], order_by, "trend_rank")


def build_reply_threads(sightings: DataFrame) -> DataFrame:
    """Return each note with its parent (the last ``e`` tag value), thread root and depth."""
    notes = deduplicate_events(
        sightings, [NOTE], f"try_element_at({extract_target_ids('tags')}, -1) AS parent"
    )
    return find_roots(notes.selectExpr("id AS node", "parent")).selectExpr(
        "node AS note_id",
        "parent AS parent_id",
        "root AS root_id",
        "depth",
        "root_found",
    )


def build_home_feeds(
    sightings: DataFrame,
    settings: Settings = DEFAULTS,
    lookback_days: int = 1,
    feed_size: int = 20,
) -> DataFrame:
    """Return each account's top ``feed_size`` notes by followees, from ``lookback_days`` days ago to today.

    Two pruning steps keep the join small without changing the result. Only an author's top
    ``feed_size`` notes can appear in any feed, and only the ``feed_size`` followees whose top
    notes rank highest can contribute to a given feed.
    """
    events = materialize(
        deduplicate_events(sightings, [CONTACT_LIST, *ENGAGEMENT_COLUMNS], LINKS_EXPR)
    )
    recent_notes = (
        filter_created_until(
            scored_notes(events, settings, "pubkey", "created_at"), settings.today
        )
        .filter(col("created_date") >= settings.days_ago(lookback_days))
        .selectExpr(
            "note_id", "pubkey AS author_pubkey", "created_at AS published_at", "points"
        )
    )
    order_by = [desc("points"), desc("published_at"), "note_id"]
    top_notes = materialize(
        top_per_key(recent_notes, ["author_pubkey"], order_by, feed_size, "place")
    )
    follows = follow_edges(events).toDF("pubkey", "author_pubkey")
    top_followees = top_per_key(
        follows.join(top_notes.filter("place = 1"), "author_pubkey"),
        ["pubkey"],
        order_by,
        feed_size,
        "place",
    ).select("pubkey", "author_pubkey")
    candidates = top_followees.join(top_notes, "author_pubkey").select(
        "pubkey", *recent_notes.columns
    )
    return top_per_key(candidates, ["pubkey"], order_by, feed_size, "feed_rank")
