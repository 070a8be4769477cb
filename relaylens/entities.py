"""Entities derived from sightings: events, actions, engagements, payments, profiles and follows.

Functions with an ``events`` argument expect the output of :func:`deduplicate_events`, so a job that
needs several entities can parse and deduplicate once, materialize the result and reuse it.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from relaylens.functions.documents import expand_struct
from relaylens.functions.profiles import profile_fields
from relaylens.functions.sql import is_in
from relaylens.functions.tags import contacts, tag_value, extract_target_ids
from relaylens.functions.times import utc_day_start, utc_day
from relaylens.functions.zaps import request_fields
from relaylens.kinds import (
    ACTION_COLUMNS,
    CONTACT_LIST,
    ENGAGEMENT_COLUMNS,
    PROFILE,
    ZAP,
)
from relaylens.operators.ranking import latest_per_key

# An event's distinct references: contacts for a contact list, target event ids for any other kind.
LINKS_EXPR = f"if(kind = {CONTACT_LIST}, {contacts('tags', 'pubkey')}, array_distinct({extract_target_ids('tags')})) AS links"


def deduplicate_events(
    sightings: DataFrame, kinds: Collection[int] | None, *extra_cols: str
) -> DataFrame:
    """Return the latest ingested record per kind and non-null id. ``kinds=None`` includes all kinds.

    The output has ``id``, ``kind``, ``pubkey``, ``created_at`` and ``extra_cols``, given as SQL
    expressions such as :data:`LINKS_EXPR`. Unused columns are pruned before the shuffle.
    """
    version_cols = ("ingestion_date", "payload_hash")
    kind_filter = "kind IS NOT NULL" if kinds is None else is_in("kind", kinds)
    event_versions = sightings.filter(f"id IS NOT NULL AND {kind_filter}").selectExpr(
        "id", "kind", "pubkey", "created_at", *extra_cols, *version_cols
    )
    return latest_per_key(event_versions, ["id", "kind"], version_cols).drop(
        *version_cols
    )


def filter_created_until(events: DataFrame, end_date: date) -> DataFrame:
    """Filter to events created on or before ``end_date`` and add their UTC ``created_date``."""
    return events.filter(
        f"created_at < {utc_day_start(end_date + timedelta(days=1))}"
    ).withColumn("created_date", expr(utc_day("created_at")))


def actions(events: DataFrame, today: date) -> DataFrame:
    """Return events of the six action kinds that have a pubkey, excluding future-dated events."""
    action_events = events.filter(
        f"pubkey IS NOT NULL AND {is_in('kind', ACTION_COLUMNS)}"
    )
    return filter_created_until(action_events, today)


def engagements(events: DataFrame) -> DataFrame:
    """Explode each reply, repost, reaction or zap into one row per distinct ``target``. Requires ``links``."""
    engagement_events = events.filter(is_in("kind", ENGAGEMENT_COLUMNS))
    return engagement_events.selectExpr("* EXCEPT (links)", "explode(links) AS target")


def with_payment(sightings: DataFrame) -> DataFrame:
    """Add ``payer``, ``payee`` and ``msats``; the amount is null unless the row is a payment.

    A payment is a zap receipt with a payer, a payee and a positive amount. The payer is the author
    of the zap request, since receipts are often signed by a wallet service.
    """
    return (
        sightings.selectExpr(
            "*", expand_struct(f"if(kind = {ZAP}, {request_fields('tags')}, NULL)")
        )
        .selectExpr("*", f"if(kind = {ZAP}, {tag_value('tags', 'p')}, NULL) AS payee")
        .selectExpr(
            "* EXCEPT (msats_by_position, msats_by_name)",
            "if(payer IS NOT NULL AND payee IS NOT NULL AND msats_by_name > 0, msats_by_name, NULL)"
            " AS msats",
        )
    )


def payments(sightings: DataFrame) -> DataFrame:
    """Return one row per payment, with the target event id, if any, as ``zapped_event``."""
    receipts = deduplicate_events(
        with_payment(sightings),
        [ZAP],
        "payer",
        "payee",
        "msats",
        f"{tag_value('tags', 'e')} AS zapped_event",
    )
    return receipts.filter("msats IS NOT NULL")


def get_latest_per_account(events: DataFrame, kind: int) -> DataFrame:
    """Return each account's latest event of a replaceable ``kind``."""
    account_events = events.filter(f"kind = {kind:d} AND pubkey IS NOT NULL")
    return latest_per_key(account_events, ["pubkey"], ["created_at", "id"])


def get_event_history(events: DataFrame, kind: int) -> DataFrame:
    """Return one event of ``kind`` per account and non-null timestamp, breaking ties by greatest id."""
    timestamped_events = events.filter(
        f"kind = {kind:d} AND pubkey IS NOT NULL AND created_at IS NOT NULL"
    )
    return latest_per_key(timestamped_events, ["pubkey", "created_at"], ["id"])


def profiles(events: DataFrame) -> DataFrame:
    """Return the current profile fields for each ``pubkey``. Requires ``content``."""
    latest_profiles = get_latest_per_account(events, PROFILE)
    return latest_profiles.selectExpr(
        "pubkey", expand_struct(profile_fields("content"))
    )


def get_latest_contact_lists(events: DataFrame) -> DataFrame:
    """Return each ``follower`` with the ``followees`` from its latest contact list. Requires ``links``."""
    return get_latest_per_account(events, CONTACT_LIST).selectExpr(
        "pubkey AS follower", "links AS followees"
    )


def follow_edges(events: DataFrame) -> DataFrame:
    """Return the follow graph as an edge list of ``follower`` and ``followee``. Requires ``links``."""
    return get_latest_contact_lists(events).selectExpr(
        "follower", "explode(followees) AS followee"
    )
