"""Rule-based flags for accounts that share a username or description with a far more followed account."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from relaylens.functions.sql import select_from
from relaylens.operators.joins import lookup_join
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize

COMPARED_FIELDS = ("username", "description")


def _unpivot_fields_sql(profiles: str) -> str:
    return f"{profiles} UNPIVOT (value FOR field IN ({', '.join(COMPARED_FIELDS)})) WHERE value != ''"


def profile_frequency_sql(profiles: str) -> str:
    """Build the SQL query for :func:`profile_frequency`."""
    return f"SELECT field, value, count(*) AS account_count FROM {_unpivot_fields_sql(profiles)} GROUP BY field, value"


def profile_frequency(profiles: DataFrame) -> DataFrame:
    """Count profiles per ``field`` and non-empty ``value``, using exact matching."""
    return select_from(profiles, profile_frequency_sql)


def with_value_frequencies(
    profiles: DataFrame, fields: Sequence[str], followers_col: str
) -> DataFrame:
    """Add value frequency and follower ratio columns for each field.

    ``<field>_frequency`` counts the profiles with the same value, and is 0 for a null or empty value.
    ``<field>_follower_ratio`` is ``followers_col`` divided by its maximum among those profiles, or null
    if the maximum is 0. ``profiles`` is read once per field and should be materialized.
    """
    enriched = profiles
    for field in fields:
        value_stats = (
            profiles.filter(f"{field} != ''")
            .groupBy(field)
            .agg(
                count("*").alias("holders"),
                F.max(followers_col).alias("most_followers"),
            )
        )
        enriched = lookup_join(enriched, value_stats, field).selectExpr(
            "* EXCEPT (holders, most_followers)",
            f"coalesce(holders, 0) AS {field}_frequency",
            f"try_divide({followers_col}, most_followers) AS {field}_follower_ratio",
        )
    return enriched


def impersonator_flags(
    profiles: DataFrame, follower_counts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return profiles with a frequently used username or description and a low follower ratio for that value.

    Each field adds frequency / (frequency + 1) * (1 - ratio / 2) to ``risk_score``, where a null
    ratio counts as 1. The score ranges from 0 to 2 and does not depend on the thresholds.
    """
    accounts = materialize(
        lookup_join(
            profiles.select("pubkey_hex", "npub", *COMPARED_FIELDS),
            follower_counts,
            "pubkey_hex",
        ).fillna({"follower_count": 0})
    )
    return select_from(
        with_value_frequencies(accounts, COMPARED_FIELDS, "follower_count"),
        _flagged_sql,
        settings,
    )


def impersonator_flags_sql(
    profiles: str, follower_counts: str, frequency: str, settings: Settings
) -> str:
    """:func:`impersonator_flags` as a statement over three published models, which can store no step.

    Both fields look their values up in the same relation by one key, so that it is computed once.
    """
    metric_exprs = ", ".join(
        f"coalesce(by_{field}.account_count, 0) AS {field}_frequency,"
        f" try_divide(follower_count, by_{field}.most_followers) AS {field}_follower_ratio"
        for field in COMPARED_FIELDS
    )
    join_clauses = " ".join(
        f"LEFT JOIN holders AS by_{field} ON by_{field}.text <=> concat('{field}:', {field})"
        for field in COMPARED_FIELDS
    )
    return f"""
        WITH followed AS (
            SELECT pubkey_hex, npub, {", ".join(COMPARED_FIELDS)}, coalesce(follower_count, 0) AS follower_count
            FROM {profiles} LEFT JOIN {follower_counts} USING (pubkey_hex)
        ), leaders AS (
            SELECT field, value, max(follower_count) AS most_followers FROM {_unpivot_fields_sql("followed")} GROUP BY 1, 2
        ), holders AS (
            SELECT concat(field, ':', value) AS text, account_count, most_followers
            FROM {frequency} JOIN leaders USING (field, value)
        )
        {_flagged_sql(f"(SELECT followed.*, {metric_exprs} FROM followed {join_clauses})", settings)}
    """


def _flagged_sql(compared: str, settings: Settings) -> str:
    frequency_thresholds = {
        "username": settings.username_frequency_threshold,
        "description": settings.description_frequency_threshold,
    }
    metric_cols = ", ".join(
        f"{field}_{name}"
        for name in ("frequency", "follower_ratio")
        for field in COMPARED_FIELDS
    )
    flag_exprs = ", ".join(
        f"({field}_frequency >= {min_frequency:d}"
        f" AND {field}_follower_ratio <= {settings.follower_ratio_threshold!r}D) IS TRUE AS {field}_flag"
        for field, min_frequency in frequency_thresholds.items()
    )
    risk_expr = " + ".join(
        f"{field}_frequency / ({field}_frequency + 1) * (1 - coalesce({field}_follower_ratio, 1) / 2)"
        for field in COMPARED_FIELDS
    )
    return f"""
        SELECT * FROM (
            SELECT pubkey_hex, npub, username, follower_count, {metric_cols}, {flag_exprs}, {risk_expr} AS risk_score FROM {compared}
        ) WHERE username_flag OR description_flag
    """
