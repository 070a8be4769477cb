"""Helpers for matching notes to their engagement events and scoring them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from relaylens.entities import LINKS_EXPR, deduplicate_events, engagements
from relaylens.functions.sql import is_in, kind_weight
from relaylens.kinds import ENGAGEMENT_COLUMNS, NOTE, ZAP
from relaylens.operators.joins import lookup_join
from relaylens.settings import Settings


def get_content_events(sightings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated notes and engagement events, including ``extra_columns``."""
    return deduplicate_events(sightings, ENGAGEMENT_COLUMNS, LINKS_EXPR, *extra_columns)


def explode_by_note_id(events: DataFrame) -> DataFrame:
    """Explode events into one row per target ``note_id``, plus one row per note keyed by its own id.

    ``is_note`` flags the latter rows. Grouping by ``note_id`` then combines a note with its engagement
    without a join, and map-side aggregation limits skew from viral notes.
    """
    note_ids_expr = f"array_prepend(links, if(kind = {NOTE}, id, NULL))"
    return (
        events.filter(is_in("kind", ENGAGEMENT_COLUMNS))
        .selectExpr(
            "* EXCEPT (links)", f"posexplode({note_ids_expr}) AS (place, note_id)"
        )
        .filter("note_id IS NOT NULL")
        .selectExpr("* EXCEPT (place)", "place = 0 AS is_note")
    )


def scored_notes(
    events: DataFrame, settings: Settings, *note_columns: str
) -> DataFrame:
    """Return each ``note_id`` with the given ``note_columns`` and its engagement ``points``."""
    points_expr = kind_weight("kind", settings.engagement_points)
    return (
        explode_by_note_id(events)
        .groupBy("note_id")
        .agg(
            F.max(when(col("is_note"), struct(*note_columns))).alias("note"),
            expr(f"sum(if(is_note, 0, {points_expr})) AS points"),
        )
        .filter("note IS NOT NULL")
        .select("note_id", "note.*", "points")
    )


def get_note_engagements(events: DataFrame) -> DataFrame:
    """Return engagements with known notes, adding the target note's ``author`` and ``published_at``.

    ``events`` is read twice and should be materialized first.
    """
    notes = events.filter(f"kind = {NOTE}").selectExpr(
        "id AS target", "pubkey AS author", "created_at AS published_at"
    )
    return lookup_join(engagements(events), notes, "target", how="inner")


def get_account_interactions(events: DataFrame) -> DataFrame:
    """Return timestamped replies, reposts and reactions from an account (``pubkey``) to another ``author``.

    Zaps are excluded because their signer is often a wallet service.
    """
    return get_note_engagements(events).filter(
        f"kind != {ZAP} AND pubkey != author AND created_at IS NOT NULL"
    )
