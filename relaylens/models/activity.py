"""Daily activity, per user and for the whole network."""

from pyspark.sql import DataFrame

from relaylens.functions.sql import is_in, select_from, weighted_sum
from relaylens.functions.times import utc_day
from relaylens.kinds import (
    ACTION_COLUMNS,
    CONTACT_LIST,
    NOTE,
    PROFILE,
    REACTION,
    REPOST,
    ZAP,
)
from relaylens.models.staging import arrivals_sql, extract_sql
from relaylens.settings import DEFAULTS, Settings

# Output column names by kind for the network's sighting counts and distinct user counts.
NETWORK_COUNTS = {
    PROFILE: "profile_updates",
    NOTE: "notes_published",
    CONTACT_LIST: "contact_list_updates",
    REPOST: "reposts",
    REACTION: "reactions",
    ZAP: "zaps",
}
NETWORK_USERS = {
    PROFILE: "unique_profile_updates",
    NOTE: "unique_note_authors",
    CONTACT_LIST: "unique_contact_updaters",
    REACTION: "unique_reactors",
    ZAP: "unique_zappers",
}


def activity_extract_sql(sightings: str, settings: Settings) -> str:
    """Build SQL selecting the subset of ``sightings`` used by :func:`user_activity` and :func:`network_daily`."""
    return extract_sql(
        sightings,
        settings,
        settings.lookback_days,
        "kind",
        "npub",
        "pubkey",
        "created_at",
    )


def user_activity_sql(sightings: str, settings: Settings) -> str:
    """Build the SQL for :func:`user_activity`."""
    count_exprs = ", ".join(
        f"if(npub IS NULL OR activity_date IS NULL, 0, count_if(kind = {kind})) AS {column}"
        for kind, column in ACTION_COLUMNS.items()
    )
    return f"""
        WITH acted AS (
            SELECT coalesce(npub, pubkey) AS npub, {utc_day("created_at")} AS activity_date, kind
            FROM {arrivals_sql(sightings, settings, settings.lookback_days)}
            WHERE {is_in("kind", ACTION_COLUMNS)}
        )
        SELECT *, {weighted_sum(ACTION_COLUMNS, settings.action_weights)} AS activity_score
        FROM (SELECT npub, activity_date, {count_exprs} FROM acted GROUP BY npub, activity_date)
    """


def user_activity(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count recent sightings of the six action kinds per user and creation date, with a weighted score.

    Users are identified by npub, falling back to pubkey. Sightings with a null user or date produce
    a row of zeros, so not-null tests can detect them without distorting the totals.
    """
    return select_from(sightings, user_activity_sql, settings)


def participants_sql(sightings: str) -> str:
    """Build SQL counting sightings per arrival date and npub, in total and for each tracked kind."""
    count_exprs = ", ".join(
        f"count_if(kind = {kind}) AS {name}" for kind, name in NETWORK_COUNTS.items()
    )
    return f"""
        SELECT {utc_day("arrived_at")} AS activity_date, npub, {count_exprs}, count(*) AS total_events
        FROM {sightings} WHERE arrived_at IS NOT NULL
        GROUP BY ALL
    """


def network_totals_sql(participants: str) -> str:
    """Build SQL aggregating the output of :func:`participants_sql` into daily statistics."""
    count_exprs = ", ".join(
        f"sum(p.{name}) AS {name}" for name in NETWORK_COUNTS.values()
    )
    user_count_exprs = ", ".join(
        f"count(npub) FILTER (WHERE p.{NETWORK_COUNTS[kind]} > 0) AS {name}"
        for kind, name in NETWORK_USERS.items()
    )
    return f"""
        SELECT activity_date, {count_exprs}, sum(p.total_events) AS total_events, {user_count_exprs},
               count(npub) AS daily_active_users, sum(p.zaps) AS total_zap_events
        FROM {participants} p
        GROUP BY activity_date
    """


def network_daily_sql(sightings: str, settings: Settings) -> str:
    """Build the SQL for :func:`network_daily`."""
    recent = arrivals_sql(sightings, settings, settings.lookback_days)
    return network_totals_sql(f"({participants_sql(recent)})")


def network_daily(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count recent sightings and distinct npubs per arrival date, in total and by kind.

    Pre-aggregating by day and user turns six distinct counts into plain counts. This avoids row
    expansion and reduces skew by distributing high-volume days by user.
    """
    return select_from(sightings, network_daily_sql, settings)
