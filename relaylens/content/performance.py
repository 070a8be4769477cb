"""Engagement performance metrics by note, author and note type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from relaylens.content.notes import explode_by_note_id, get_content_events, scored_notes
from relaylens.entities import with_payment
from relaylens.functions.sql import weighted_sum
from relaylens.functions.tags import extract_tag_values, extract_target_ids
from relaylens.functions.times import utc_day_start
from relaylens.kinds import ENGAGEMENT_COLUMNS
from relaylens.operators.joins import lookup_join
from relaylens.operators.sequences import exact_percentiles, with_running_total
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize

# Boolean flags used to classify notes, mapped to their SQL predicates.
NOTE_TRAITS = {
    "is_reply": f"size({extract_target_ids('tags')}) > 0",
    "has_hashtag": f"exists({extract_tag_values('tags', 't')}, hashtag -> hashtag != '') IS TRUE",
    "has_link": "(content RLIKE '(?i)https?://') IS TRUE",
}
TRAIT_COLUMNS = tuple(
    f"{condition} AS {name}" for name, condition in NOTE_TRAITS.items()
)


def compute_deduplicated_engagement(
    sightings: DataFrame,
    settings: Settings = DEFAULTS,
    lookback_days: int = 90,
    msats_per_point: int = 10**6,
) -> DataFrame:
    """Compute engagement counts, zap revenue and a score for each note with engagement.

    Only events that arrived in the last ``lookback_days`` days are included. Unlike the published
    engagement model, this deduplicates events, looks up zap amounts by tag name and gives them a
    low weight: 0.1 points per 100 sats by default.
    """
    recent_sightings = sightings.filter(
        f"arrived_at >= {utc_day_start(settings.days_ago(lookback_days))}"
    )
    count_exprs = (
        expr(f"count_if(NOT is_note AND kind = {kind}) AS {name}")
        for kind, name in ENGAGEMENT_COLUMNS.items()
    )
    points_expr = weighted_sum(ENGAGEMENT_COLUMNS, settings.engagement_points)
    return (
        explode_by_note_id(get_content_events(with_payment(recent_sightings), "msats"))
        .groupBy("note_id")
        .agg(
            expr("max(if(is_note, struct(pubkey, created_at), NULL)) AS note"),
            *count_exprs,
            expr("count(DISTINCT if(is_note, NULL, pubkey)) AS unique_engagers"),
            expr("try_sum(coalesce(msats, 0)) AS total_zap_msats"),
        )
        .filter(
            f"note IS NOT NULL AND greatest({', '.join(ENGAGEMENT_COLUMNS.values())}) > 0"
        )
        .selectExpr(
            "note_id",
            "note.pubkey AS author_pubkey",
            "note.created_at AS published_at",
            "* EXCEPT (note_id, note)",
            f"{points_expr} + total_zap_msats / {msats_per_point:d} AS engagement_score",
        )
    )


def rank_authors(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each author's note counts, total points, best note and rank. Ties share a rank.

    Ranks are computed from a histogram of point totals to avoid a global sort of authors.
    """
    notes = scored_notes(get_content_events(sightings), settings, "pubkey").filter(
        "pubkey IS NOT NULL"
    )
    author_stats = materialize(
        notes.groupBy(col("pubkey").alias("author_pubkey")).agg(
            count("*").alias("note_count"),
            count_if(col("points") > 0).alias("engaged_notes"),
            F.sum("points").alias("total_points"),
            expr("min_by(note_id, struct(-points, note_id)) AS best_note_id"),
        )
    )
    ranks = with_running_total(
        author_stats.groupBy("total_points").count(),
        [],
        [desc("total_points")],
        col("count"),
        "reached",
    ).selectExpr("total_points", "reached - count + 1 AS author_rank")
    return lookup_join(author_stats, ranks, "total_points")


def performance_by_type(
    sightings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean and exact 90th percentile of points per combination of :data:`NOTE_TRAITS`."""
    group_cols = list(NOTE_TRAITS)
    notes = scored_notes(
        get_content_events(sightings, *TRAIT_COLUMNS), settings, *group_cols
    )
    histogram = materialize(notes.groupBy(*group_cols, "points").count())
    totals = histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("note_count"),
        expr("sum(if(points > 0, count, 0)) AS engaged_notes"),
        expr("sum(points * count) / sum(count) AS mean_points"),
    )
    return totals.join(
        exact_percentiles(histogram, group_cols, "points", "count", {"p90_points": 90}),
        group_cols,
    )
