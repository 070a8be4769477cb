"""Row-level comparison of two builds of a model, for auditing changes before release."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, struct

from relaylens.functions.sql import identifier, literal
from relaylens.functions.times import utc_day_start
from relaylens.models.activity import user_activity
from relaylens.operators.joins import union_by_name
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize


def compare_builds(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Diff two builds using null-safe key matching. Each build must have one row per key.

    Non-key columns are returned in the ``old`` and ``new`` structs. ``status`` is added, removed,
    changed or same, and ``changed_columns`` lists the columns that differ in a changed row.
    """
    value_columns = sorted(set(old_df.columns) - set(key_columns))
    combined_df = union_by_name(
        old_df.select(*key_columns, struct(*value_columns).alias("old")),
        new_df.select(*key_columns, struct(*value_columns).alias("new")),
    )
    changed_columns_sql = ", ".join(
        f"if(old != new AND NOT {identifier('old', column)} <=> {identifier('new', column)},"
        f" {literal(column)}, NULL)"
        for column in value_columns
    )
    return (
        combined_df.groupBy(*key_columns)
        .agg(*(first(side, ignorenulls=True).alias(side) for side in ("old", "new")))
        .selectExpr(
            "*",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
            " WHEN old = new THEN 'same' ELSE 'changed' END AS status",
            f"array_compact(array({changed_columns_sql})) AS changed_columns",
        )
    )


def audit_activity_duplicates(
    sightings_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each row of the activity model before and after event deduplication."""
    recent_df = materialize(
        sightings_df.filter(
            f"arrived_at >= {utc_day_start(settings.days_ago(settings.lookback_days))}"
        ).select(
            "id",
            "kind",
            "npub",
            "pubkey",
            "created_at",
            "arrived_at",
            "ingestion_date",
            "payload_hash",
        )
    )
    old_df, new_df = (
        user_activity(recent_df, replace(settings, count_copies=enabled))
        for enabled in (True, False)
    )
    key_columns = ["npub", "activity_date"]
    return compare_builds(old_df, new_df, key_columns).selectExpr(
        *key_columns,
        "old.activity_score AS old_score",
        "new.activity_score AS new_score",
        "status",
        "changed_columns",
    )
