"""Account activity batch jobs over the full history of the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from relaylens.activity import accounts, active_users, segments
from relaylens.entities import actions, deduplicate_events
from relaylens.kinds import ACTION_COLUMNS
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.tables import read_sightings
from relaylens.storage.scratch import scratch_path


def _read_actions(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    sightings = read_sightings(spark, data_dir, body=[])
    return actions(deduplicate_events(sightings, ACTION_COLUMNS), settings.today)


def wau_mau(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact DAU, trailing WAU and MAU, and stickiness (DAU/MAU)."""
    return active_users.active_accounts(_read_actions(spark, data_dir, settings))


def active_users_rollup_approx(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    folder: str | None = None,
) -> DataFrame:
    """Estimate DAU, WAU and MAU by storing and merging daily HLL sketches."""
    folder = folder or scratch_path(spark, "daily-sketches")
    sketches = active_users.daily_sketches(_read_actions(spark, data_dir, settings))
    sketches.write.parquet(folder)
    return active_users.estimate_active_accounts(
        spark.read.schema(sketches.schema).parquet(folder)
    )


def network_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network's daily distinct users over its full history with HLL sketches."""
    return active_users.estimate_daily_participants(
        read_sightings(spark, data_dir, body=[])
    )


def power_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 1% of accounts by activity score, with each account's share of the total."""
    return accounts.power_users(_read_actions(spark, data_dir, settings), settings)


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention for each weekly cohort of new accounts."""
    return accounts.cohort_retention(_read_actions(spark, data_dir, settings))


def activity_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect large week-over-week changes in each account's activity."""
    return accounts.activity_shifts(_read_actions(spark, data_dir, settings), settings)


def user_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster accounts into up to five segments by activity volume and type."""
    return segments.segment_accounts(_read_actions(spark, data_dir, settings))
