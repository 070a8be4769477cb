"""Note and engagement batch jobs over the source tables in ``data_dir``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from relaylens.content import (
    deletions,
    discovery,
    forecast,
    performance,
    topics,
    virality,
)
from relaylens.kinds import DELETION, ENGAGEMENT_COLUMNS, NOTE
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.flatten import BODY_FIELDS
from relaylens.sources.tables import read_sightings


def _read_engagement_sightings(
    spark: SparkSession, data_dir: str, body: Collection[str] = ("tags",)
) -> DataFrame:
    return read_sightings(spark, data_dir, body, kinds=ENGAGEMENT_COLUMNS)


def content_engagement_90d(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute deduplicated 90-day engagement per note, with payments down-weighted."""
    return performance.compute_deduplicated_engagement(
        _read_engagement_sightings(spark, data_dir), settings
    )


def top_authors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all authors by the engagement points of their notes."""
    return performance.rank_authors(
        _read_engagement_sightings(spark, data_dir), settings
    )


def content_type_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare engagement by whether a note is a reply, has hashtags or has links."""
    return performance.performance_by_type(
        _read_engagement_sightings(spark, data_dir, BODY_FIELDS), settings
    )


def engagement_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each note's engagement velocity and peak hourly engagement."""
    return virality.engagement_velocity(_read_engagement_sightings(spark, data_dir))


def heavy_targets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with a sketch: events referenced by at least 0.1% of all e tags."""
    return virality.find_heavy_hitters(_read_engagement_sightings(spark, data_dir))


def hashtag_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each day's hashtags by lift over the previous week."""
    return discovery.hashtag_trends(
        read_sightings(spark, data_dir, body=["tags"], kinds=[NOTE]), settings
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each note's thread root and reply depth."""
    return discovery.build_reply_threads(
        read_sightings(spark, data_dir, body=["tags"], kinds=[NOTE])
    )


def home_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each account's feed of the top 20 recent notes from accounts it follows."""
    return discovery.build_home_feeds(
        read_sightings(spark, data_dir, body=["tags"]), settings
    )


def deleted_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes whose authors requested deletion, for exclusion from rankings and feeds."""
    return deletions.find_deleted_notes(
        read_sightings(spark, data_dir, body=["tags"], kinds=[NOTE, DELETION])
    )


def viral_note_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each new note's engagement for the rest of its first day."""
    return forecast.forecast_first_day(
        _read_engagement_sightings(spark, data_dir, BODY_FIELDS), settings
    )


def note_topics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily topic trends using a topic model trained on note text."""
    return topics.compute_topic_trends(
        _read_engagement_sightings(spark, data_dir, BODY_FIELDS), settings
    )
