"""Version history of each account's profile."""

from pyspark.sql import DataFrame

from relaylens.entities import deduplicate_events, get_event_history
from relaylens.functions.profiles import profile_fields
from relaylens.kinds import PROFILE
from relaylens.operators.sequences import (
    minute_and_day_buckets,
    with_row_number,
    with_lag,
)


def build_profile_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per profile change, valid until the next change.

    An event with the same profile fields as the previous one does not create a new version.
    """
    events = deduplicate_events(
        sightings, [PROFILE], f"{profile_fields('content')} AS profile"
    )
    event_history = get_event_history(events, PROFILE)
    changes = (
        with_lag(
            event_history,
            "pubkey",
            "created_at",
            "profile",
            minute_and_day_buckets("created_at"),
        )
        .filter("NOT profile <=> previous")
        .drop("previous")
    )
    versions = with_row_number(changes, ["pubkey"], ["created_at"], "version")
    end_times = versions.selectExpr(
        "pubkey", "version - 1 AS version", "created_at AS valid_to"
    )
    return versions.join(end_times, ["pubkey", "version"], "left").selectExpr(
        "pubkey",
        "int(version) AS version_number",
        "id AS event_id",
        "created_at AS valid_from",
        "valid_to",
        "profile.*",
    )
