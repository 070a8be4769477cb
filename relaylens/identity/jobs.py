"""Profile and impersonation jobs that read the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from relaylens.entities import LINKS_EXPR, deduplicate_events
from relaylens.identity import classifier, flags, lookalikes, versions
from relaylens.kinds import ACTION_COLUMNS, CONTACT_LIST, PROFILE
from relaylens.models.jobs import follower_counts, latest_profiles
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.tables import read_sightings, read_verdicts
from relaylens.storage.scratch import materialize

_PROFILE_CONTENT = f"if(kind = {PROFILE}, content, NULL) AS content"


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every profile, including username changes."""
    return versions.build_profile_history(
        read_sightings(spark, data_dir, body=["content"], kinds=[PROFILE])
    )


def profile_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts currently using each username and description."""
    return flags.profile_frequency(latest_profiles(spark, data_dir))


def impersonator_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag accounts with a widely copied username or description and relatively few followers."""
    followers = follower_counts(spark, data_dir, settings)
    return flags.impersonator_flags(
        latest_profiles(spark, data_dir), followers, settings
    )


def lookalike_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose username nearly matches a far more followed account's, paired with that account."""
    kinds = [PROFILE, CONTACT_LIST]
    events = deduplicate_events(
        read_sightings(spark, data_dir, kinds=kinds),
        kinds,
        _PROFILE_CONTENT,
        LINKS_EXPR,
    )
    return lookalikes.find_lookalike_usernames(
        lookalikes.get_profiles_with_followers(materialize(events))
    )


def impersonator_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict every profile's impersonation risk, for ranking the moderation queue."""
    events = deduplicate_events(
        read_sightings(spark, data_dir), ACTION_COLUMNS, _PROFILE_CONTENT, LINKS_EXPR
    )
    return classifier.score_impersonation_risk(
        materialize(events), read_verdicts(spark, data_dir), settings
    )
