"""Current follow edges and recent unfollows."""

from pyspark.sql import DataFrame

from relaylens.functions.sql import select_from
from relaylens.functions.tags import (
    removed_entries,
    extract_tag_values,
    filter_tags_by_name,
)
from relaylens.functions.times import utc_day
from relaylens.kinds import CONTACT_LIST
from relaylens.models.staging import arrivals_sql
from relaylens.operators.sequences import (
    minute_and_day_buckets,
    with_lag,
    with_previous_sql,
)
from relaylens.settings import DEFAULTS, Settings

# Lists are ordered by timestamp and id, and bucketed first by timestamp and id prefix, so that
# even an account whose lists all share one timestamp is distributed across many tasks.
LIST_BUCKET_EXPRS = (
    "struct(created_at, substr(id, 1, 3))",
    *minute_and_day_buckets("created_at"),
)
_LIST_ORDER = "created_at, id, listed"


def follows_sql(lists: str) -> str:
    """Build the SQL for :func:`follows`."""
    return f"""
        SELECT npub, get(tag, 1) AS followed_pubkey_hex, get(tag, 2) AS relay_hint,
               event_id AS source_event_id, created_at, {utc_day("created_at")} AS created_date
        FROM {lists} LATERAL VIEW explode({filter_tags_by_name("tags", "p")}) AS tag
        WHERE get(tag, 1) IS NOT NULL
    """


def follows(lists: DataFrame) -> DataFrame:
    """Explode the latest contact lists into one edge per entry, keeping duplicates and blank values."""
    return select_from(lists, follows_sql)


def _recent_lists_sql(sightings: str, settings: Settings) -> str:
    # Exact duplicates sort next to each other and produce no unfollows, so deduplicating is safe.
    return f"""(
        SELECT DISTINCT npub AS follower, created_at, id, {extract_tag_values("tags", "p")} AS listed
        FROM {arrivals_sql(sightings, settings, settings.lookback_days)}
        WHERE kind = {CONTACT_LIST}
    )"""


def list_versions(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pair each distinct, recently arrived contact list with the account's previous list.

    Returns ``follower``, ``created_at``, ``id`` and ``listed``, plus ``prev_listed`` and ``prev_event_date``
    from the previous list (null if there is none). Any change occurred between the two dates.
    """
    lists = select_from(sightings, _recent_lists_sql, settings)
    pairs = with_lag(
        lists, "follower", _LIST_ORDER, "struct(listed, created_at)", LIST_BUCKET_EXPRS
    )
    return pairs.selectExpr(
        *lists.columns,
        "previous.listed AS prev_listed",
        f"{utc_day('previous.created_at')} AS prev_event_date",
    )


def unfollows_daily_sql(sightings: str, settings: Settings) -> str:
    """Build the SQL for :func:`unfollows_daily`."""
    pairs = with_previous_sql(
        _recent_lists_sql(sightings, settings),
        "follower",
        _LIST_ORDER,
        "listed",
        LIST_BUCKET_EXPRS,
    )
    return f"""
        SELECT {utc_day("created_at")} AS date, dropped AS npub, count(*) AS unfollows,
               sort_array(collect_set(follower)) AS unfollowed_by
        FROM ({pairs}) LATERAL VIEW explode({removed_entries("previous", "listed")}) AS dropped
        WHERE forall(listed, entry -> entry IS NOT NULL)
        GROUP BY ALL
    """


def unfollows_daily(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the unfollow count and unfollowing accounts per day and unfollowed key (column ``npub``).

    Each recently arrived contact list is compared with the account's previous list. An empty list
    unfollows everyone. A list with a null entry yields no unfollows, as that entry could be any key.
    """
    return select_from(sightings, unfollows_daily_sql, settings)
