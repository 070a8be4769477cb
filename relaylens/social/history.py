"""Follow graph history, derived by diffing consecutive contact lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, expr, size

from relaylens.content.notes import get_account_interactions
from relaylens.entities import get_event_history
from relaylens.functions.times import utc_day
from relaylens.kinds import CONTACT_LIST
from relaylens.operators.joins import union_by_name
from relaylens.operators.sequences import (
    minute_and_day_buckets,
    with_row_number,
    with_lag,
    with_running_total,
)


def follow_changes(events: DataFrame) -> DataFrame:
    """Return one row per follow (``change`` 1) and unfollow (-1), with its contact list's timestamp.

    Lists are diffed as arrays and only the differences are exploded, which avoids shuffling a row
    for every unchanged entry in every version of a list.
    """
    contact_lists = get_event_history(events, CONTACT_LIST).selectExpr(
        "pubkey AS follower", "created_at AS changed_at", "links AS listed"
    )
    with_previous = with_lag(
        contact_lists,
        "follower",
        "changed_at",
        "listed",
        minute_and_day_buckets("changed_at"),
    )
    return with_previous.selectExpr(
        "follower",
        "changed_at",
        "stack(2, 1, array_except(listed, coalesce(previous, array())),"
        " -1, array_except(previous, listed)) AS (change, followees)",
    ).selectExpr("follower", "explode(followees) AS followee", "changed_at", "change")


def follow_intervals(events: DataFrame) -> DataFrame:
    """Return each follow as an interval ``[valid_from, valid_to)``, with a null ``valid_to`` if still active."""
    changes = with_lag(
        follow_changes(events),
        "follower, followee",
        "changed_at DESC",
        "changed_at",
        minute_and_day_buckets("changed_at"),
    )
    # Follows and unfollows alternate for each pair, so the change after a follow closes its interval.
    return changes.filter("change = 1").selectExpr(
        "follower", "followee", "changed_at AS valid_from", "previous AS valid_to"
    )


def follower_growth(events: DataFrame) -> DataFrame:
    """Return followers gained and lost and the end-of-day total, per followee and day with a change."""
    daily_changes = (
        follow_changes(events)
        .groupBy("followee", expr(utc_day("changed_at")).alias("change_date"))
        .agg(
            expr("count_if(change = 1) AS gained"),
            expr("count_if(change = -1) AS lost"),
        )
    )
    # Window partitions stay small: each followee has one row per day, regardless of follower count.
    cumulative_window = Window.partitionBy("followee").orderBy("change_date")
    return daily_changes.withColumn(
        "followers", F.sum(col("gained") - col("lost")).over(cumulative_window)
    )


def detect_list_wipes(
    events: DataFrame, min_contacts: int = 5, min_percent: int = 80
) -> DataFrame:
    """Find list updates that drop ``min_percent`` or more of at least ``min_contacts`` contacts.

    Each list fully replaces the previous version, so a client that has not loaded that version can
    wipe it by accident, and the unfollow report counts every lost contact. ``contacts_restored``
    counts the dropped contacts that reappear in the account's next list, which distinguishes accidents
    from deliberate cleanups. Both it and ``next_list_at`` are null if there is no next list yet.
    """
    contact_lists = get_event_history(events, CONTACT_LIST).select(
        "pubkey", "id", "created_at", "links"
    )
    versions = with_row_number(contact_lists, ["pubkey"], ["created_at"], "place")
    previous_lists = versions.filter(size("links") >= min_contacts).selectExpr(
        "pubkey", "place + 1 AS place", "links AS listed_before"
    )
    next_lists = versions.selectExpr(
        "pubkey",
        "place - 1 AS place",
        "created_at AS next_list_at",
        "links AS listed_next",
    )
    return (
        versions.join(previous_lists, ["pubkey", "place"])
        .withColumn("dropped", array_except("listed_before", "links"))
        .filter(size("dropped") * 100 >= size("listed_before") * min_percent)
        .join(next_lists, ["pubkey", "place"], "left")
        .selectExpr(
            "pubkey",
            "id AS event_id",
            "created_at AS wiped_at",
            "size(listed_before) AS contacts_before",
            "size(dropped) AS contacts_dropped",
            "next_list_at",
            "array_size(array_intersect(dropped, listed_next)) AS contacts_restored",
        )
    )


def engagement_from_followers(events: DataFrame) -> DataFrame:
    """Return each author's engagement from other accounts and the share from followers at event time.

    Engagements and follow changes are unioned into one timeline per account pair. The running total
    of the changes is 1 exactly while the follow is active, which avoids a range join.
    ``events`` is read multiple times and should be materialized.
    """
    pair_keys = ["follower", "followee"]
    timeline = (
        union_by_name(
            follow_changes(events).selectExpr(
                *pair_keys, "changed_at AS instant", "change", "0 AS engaged"
            ),
            get_account_interactions(events).selectExpr(
                "pubkey AS follower",
                "author AS followee",
                "created_at AS instant",
                "1 AS engaged",
            ),
        )
        .groupBy(*pair_keys, "instant")
        .agg(F.sum("change").alias("change"), F.sum("engaged").alias("engaged"))
    )
    return (
        with_running_total(timeline, pair_keys, ["instant"], col("change"), "following")
        .filter("engaged > 0")
        .groupBy(col("followee").alias("author_pubkey"))
        .agg(
            F.sum("engaged").alias("engagement_count"),
            expr("sum(engaged * following) AS from_followers"),
        )
        .selectExpr("*", "from_followers / engagement_count AS follower_share")
    )
