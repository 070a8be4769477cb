"""Jobs that compute the published models and reports from the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from relaylens.kinds import CONTACT_LIST, ENGAGEMENT_COLUMNS, PROFILE, ZAP
from relaylens.models import activity, engagement, reports, staging
from relaylens.models import follows as follow_models
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.tables import read_kinds, read_sightings
from relaylens.storage.scratch import scratch_path


def _read_recent_sightings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    days: int | None = None,
    **read_kwargs
) -> DataFrame:
    since = settings.days_ago(settings.lookback_days if days is None else days)
    return read_sightings(
        spark,
        data_dir,
        arrived_since=None if settings.rolling else since,
        **read_kwargs
    )


def flat_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the last 90 days of payloads directly from the source as typed columns."""
    return staging.flat_events(read_sightings(spark, data_dir), settings)


def dedup_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate recent events by id across relays."""
    return staging.dedup_events(read_sightings(spark, data_dir), settings)


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each account."""
    return staging.latest_profiles(
        read_sightings(spark, data_dir, body=["content"], kinds=[PROFILE])
    )


def latest_contact_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest contact list for each account that recently sent one."""
    return staging.latest_contact_lists(dedup_events(spark, data_dir, settings))


def zap_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the last month's zap payment receipts into columns."""
    return staging.zap_events(
        _read_recent_sightings(
            spark, data_dir, settings, settings.zap_lookback_days, kinds=[ZAP]
        ),
        settings,
    )


def follows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract follow edges from recent contact lists."""
    return follow_models.follows(latest_contact_lists(spark, data_dir, settings))


def unfollows_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily unfollow counts and the unfollowing accounts for each key."""
    lists = _read_recent_sightings(
        spark, data_dir, settings, body=["tags"], kinds=[CONTACT_LIST]
    )
    return follow_models.unfollows_daily(lists, settings)


def user_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily action counts and a weighted score for each user."""
    return activity.user_activity(
        _read_recent_sightings(spark, data_dir, settings, body=[]), settings
    )


def content_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute engagement metrics and a weighted score for recent notes."""
    return engagement.content_engagement(
        _read_recent_sightings(spark, data_dir, settings, kinds=ENGAGEMENT_COLUMNS),
        settings,
    )


def top_notes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 100 notes by engagement since yesterday."""
    sightings = _read_recent_sightings(
        spark,
        data_dir,
        settings,
        settings.top_notes_lookback_days,
        kinds=ENGAGEMENT_COLUMNS,
    )
    return engagement.top_notes(sightings, settings)


def network_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily network-wide traffic and active users over the lookback window."""
    return activity.network_daily(
        _read_recent_sightings(spark, data_dir, settings, body=[]), settings
    )


def top_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the week's 10 most active users."""
    return reports.top_users(user_activity(spark, data_dir, settings), settings)


def dau_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count daily active users for the last 30 days, limited by the activity model's lookback window."""
    return reports.dau_trend(user_activity(spark, data_dir, settings), settings)


def trending_notes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 20 highest-scoring notes published since yesterday."""
    return reports.trending_notes(
        content_engagement(spark, data_dir, settings), settings
    )


def follower_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count followers per key from recent contact lists."""
    return reports.follower_counts(follows(spark, data_dir, settings))


def kind_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich recent events with human-readable kind names."""
    events = dedup_events(spark, data_dir, settings).select(
        "id", "kind", "npub", "created_at"
    )
    return reports.with_kind_names(events, read_kinds(spark, data_dir))


def contact_entries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the key, npub, relay and petname of each entry in recent contact lists."""
    lists = latest_contact_lists(spark, data_dir, settings)
    return reports.contact_entries(lists, read_sightings(spark, data_dir, body=[]))


def unfollows_ordered_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    folder: str | None = None,
) -> DataFrame:
    """Export the full unfollow report to files in sorted order, with row numbers."""
    unfollows = unfollows_daily(spark, data_dir, settings)
    return reports.export_unfollows(
        unfollows, folder or scratch_path(spark, "unfollow-report")
    )
