"""Engagement metrics and top-N ranking for recent notes."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from relaylens.functions.sql import literal, is_in, select_from, weighted_sum
from relaylens.functions.tags import filter_tags_by_name, extract_target_ids
from relaylens.functions.times import utc_day
from relaylens.functions.zaps import zap_msats
from relaylens.kinds import ENGAGEMENT_COLUMNS, NOTE, REACTION, REPOST, ZAP
from relaylens.models.staging import arrivals_sql, extract_sql
from relaylens.settings import DEFAULTS, Settings

# Output column name for the distinct npub count of each engagement kind.
_ENGAGER_COLUMNS = {
    REACTION: "unique_reactors",
    REPOST: "unique_reposters",
    NOTE: "unique_repliers",
    ZAP: "unique_zappers",
}
REPORT_PREVIEW_CHARS = 280
CHART_PREVIEW_CHARS = 200


def engagement_extract_sql(sightings: str, settings: Settings) -> str:
    """All that :func:`content_engagement` and :func:`top_notes` read of ``sightings``.

    Of the content that is a note's preview, and of the tags the targets and a zap's request.
    """
    lookback_days = max(settings.lookback_days, settings.top_notes_lookback_days)
    preview_chars = max(REPORT_PREVIEW_CHARS, CHART_PREVIEW_CHARS)
    content = f"if(kind = {NOTE}, substr(content, 1, {preview_chars}), NULL) AS content"
    tags = f"{filter_tags_by_name('tags', 'e', 'description')} AS tags"
    return extract_sql(
        sightings,
        settings,
        lookback_days,
        "id",
        "kind",
        "npub",
        "pubkey",
        "created_at",
        content,
        tags,
    )


def _engaged_notes_sql(
    sightings: str, settings: Settings, lookback_days: int, kinds: Collection[int]
) -> str:
    """Build SQL that inner joins each note sighting to its engagement counts by kind.

    All kinds are counted in one pass, pre-aggregated by target and npub to reduce skew from viral
    notes. The join is null-safe so that adaptive query execution can split the partition of a heavily
    duplicated note (see :func:`relaylens.operators.joins.lookup_join`); targets are never null.
    """
    recent = arrivals_sql(sightings, settings, lookback_days)
    count_exprs = ", ".join(
        f"sum(if(kind = {kind}, mentions, 0)) AS {ENGAGEMENT_COLUMNS[kind]},"
        f" count(npub) FILTER (WHERE kind = {kind}) AS {_ENGAGER_COLUMNS[kind]}"
        for kind in kinds
    )
    return f"""
        WITH engaging AS (
            SELECT kind, npub, tags,
                   if(kind = {ZAP}, {zap_msats("tags", settings.zap_amount_by, settings.zap_amount_path)}, NULL)
                       AS msats
            FROM {recent} WHERE {is_in("kind", kinds)}
        ), per_engager AS (
            SELECT target, kind, npub, count(*) AS mentions, try_sum(coalesce(msats, 0)) AS msats
            FROM engaging LATERAL VIEW explode({extract_target_ids("tags")}) AS target
            GROUP BY target, kind, npub
        ), per_target AS (
            SELECT target, {count_exprs}, try_sum(msats) AS total_zap_msats
            FROM per_engager GROUP BY target
        )
        SELECT *
        FROM (SELECT * FROM {recent} WHERE kind = {NOTE})
        JOIN per_target ON id <=> target
    """


def content_engagement_sql(sightings: str, settings: Settings) -> str:
    """The statement behind :func:`content_engagement`."""
    notes = _engaged_notes_sql(
        sightings, settings, settings.lookback_days, ENGAGEMENT_COLUMNS
    )
    # Use decimal arithmetic so that halfway values stay exact until rounding.
    sats = "total_zap_msats * 0.001BD"
    base_score = weighted_sum(ENGAGEMENT_COLUMNS, settings.engagement_points)
    score = f"{base_score} + {sats} * {literal(settings.points_per_sat)}"
    return f"""
        SELECT id AS note_id, npub AS author_npub, pubkey AS author_pubkey,
               created_at AS published_at, {utc_day("created_at")} AS published_date,
               substr(content, 1, {REPORT_PREVIEW_CHARS}) AS content_preview,
               reaction_count, unique_reactors, repost_count, unique_reposters,
               zap_count, unique_zappers, total_zap_msats, double(round({sats}, 2)) AS total_zap_sats,
               reply_count, unique_repliers, double(round({score}, 2)) AS engagement_score
        FROM ({notes})
        WHERE {score} > 0
    """


def content_engagement(
    sightings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reaction, repost, zap and reply metrics and a score for each recent note scoring above 0.

    Input is not deduplicated: every e tag of every sighting counts, and a note seen twice yields two rows.
    """
    return select_from(sightings, content_engagement_sql, settings)


def top_notes_sql(sightings: str, settings: Settings) -> str:
    """Build the SQL for :func:`top_notes`."""
    weights = settings.trending_points
    notes = _engaged_notes_sql(
        sightings, settings, settings.top_notes_lookback_days, weights
    )
    score = weighted_sum(ENGAGEMENT_COLUMNS, weights)
    return f"""
        SELECT id AS note_id, pubkey AS author_pubkey, created_at AS published_at,
               substr(content, 1, {CHART_PREVIEW_CHARS}) AS content_preview,
               reaction_count, unique_reactors, repost_count, zap_count, {score} AS engagement_score
        FROM ({notes})
        WHERE {score} > 0
        ORDER BY engagement_score DESC, note_id, author_pubkey, published_at, content_preview
        LIMIT {settings.top_notes_limit:d}
    """


def top_notes(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the highest-scoring note sightings that arrived since yesterday. Scores exclude replies."""
    return select_from(sightings, top_notes_sql, settings)
