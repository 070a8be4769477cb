"""Completeness, consistency and timeliness checks for collected events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    lower,
    rtrim,
    when,
)

from relaylens.entities import deduplicate_events, get_latest_per_account
from relaylens.functions.documents import (
    marked_value_at_path,
    marked_entries,
    marked_fields,
    marked_scalar,
)
from relaylens.functions.sql import let, is_in
from relaylens.functions.tags import extract_target_ids
from relaylens.functions.times import elapsed_intervals, utc_day
from relaylens.kinds import CONTACT_LIST, ENGAGEMENT_COLUMNS
from relaylens.operators.sequences import exact_percentiles
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize, materialize_with_metrics

_UNREADABLE_KIND = -1


def find_id_conflicts(sightings_df: DataFrame) -> DataFrame:
    """Find event IDs whose duplicates differ in kind, author, creation time, content or tags.

    Duplicates are compared by a SHA-256 digest of the decoded fields to avoid shuffling the text.
    """
    digest_sql = "sha2(to_json(struct(kind, pubkey, unix_micros(created_at) AS at, content, tags)), 256)"
    return (
        sightings_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr(f"count(DISTINCT unhex({digest_sql}))").alias("variant_count"),
            count("*").alias("row_count"),
        )
        .filter("variant_count > 1")
    )


def find_orphan_targets(sightings_df: DataFrame) -> DataFrame:
    """Find uncollected engagement targets, with engagement count, account count and first reference time.

    Each event is exploded into one row per target ID plus one for its own ID, so a single scan of
    the source finds both the referenced IDs and the existing ones.
    """
    is_engagement_kind = is_in("kind", ENGAGEMENT_COLUMNS)
    events_df = deduplicate_events(
        sightings_df.fillna({"kind": _UNREADABLE_KIND}),
        None,
        f"if({is_engagement_kind}, array_distinct({extract_target_ids('tags')}), array()) AS targets",
    )
    exploded_df = events_df.selectExpr(
        "*", "posexplode(array_prepend(targets, id)) AS (place, target_id)"
    )
    is_engagement = col("place") > 0
    return (
        exploded_df.groupBy("target_id")
        .agg(
            bool_and(is_engagement).alias("orphaned"),
            count("*").alias("engagement_count"),
            count_distinct(when(is_engagement, col("pubkey"))).alias("account_count"),
            F.min("created_at").alias("first_referenced_at"),
        )
        .filter("orphaned")
        .drop("orphaned")
    )


def _normalize_relay_url(url_column: str) -> Column:
    """Lowercase a relay URL and strip trailing slashes so that equivalent URLs match."""
    return rtrim(lower(url_column), lit("/")).alias("relay")


def relay_coverage(sightings_df: DataFrame) -> DataFrame:
    """Count the events each relay delivered in total, exclusively and first."""
    deliveries_df = (
        sightings_df.filter("id IS NOT NULL")
        .groupBy("id", _normalize_relay_url("relay_url"))
        .agg(count("*").alias("sightings"), F.min("arrived_at").alias("arrived_at"))
    )
    # Each window partition has one row per relay, however many duplicates the event has.
    event_window = Window.partitionBy("id")
    flagged_df = deliveries_df.withColumns(
        {
            "alone": count("*").over(event_window) == 1,
            "earliest": col("arrived_at") == F.min("arrived_at").over(event_window),
            "stands_for_event": col("relay").eqNullSafe(
                F.min("relay").over(event_window)
            ),
        }
    )
    relay_stats_df, metrics = materialize_with_metrics(
        flagged_df.groupBy("relay").agg(
            F.sum("sightings").alias("sightings"),
            count("*").alias("event_count"),
            count_if("alone").alias("exclusive_count"),
            count_if("earliest").alias("first_count"),
            count_if("stands_for_event").alias("counted_here"),
        ),
        events=F.sum("counted_here"),
    )
    coverage = col("event_count") / lit(metrics["events"])
    return relay_stats_df.drop("counted_here").withColumn("coverage", coverage)


def relay_preferences(sightings_df: DataFrame) -> DataFrame:
    """Count accounts, readers and writers per relay, based on each account's latest contact list.

    A contact list's content maps relay URLs to ``{"read": ..., "write": ...}``. The collector should
    subscribe to relays with many writers but low :func:`relay_coverage`.
    """
    contact_lists_df = get_latest_per_account(
        deduplicate_events(sightings_df, [CONTACT_LIST], "content"), CONTACT_LIST
    )
    flags_sql = ", ".join(
        f"{marked_scalar(marked_value_at_path('_uses', f'$.{mode}'))} = 'true' AS {mode}"
        for mode in ("read", "write")
    )
    account_relays_df = contact_lists_df.selectExpr(
        "pubkey", f"explode({marked_fields('content')}) AS (url, uses)"
    ).selectExpr(
        "pubkey",
        "substr(url, 2) AS url",
        f"{let('_uses', marked_entries('uses'), f'struct({flags_sql})')} AS uses",
    )
    flag_aggs = (bool_or(f"uses.{mode}").alias(mode) for mode in ("read", "write"))
    return (
        account_relays_df.groupBy("pubkey", _normalize_relay_url("url"))
        .agg(*flag_aggs)
        .groupBy("relay")
        .agg(
            count("*").alias("accounts"),
            count_if("read").alias("readers"),
            count_if("write").alias("writers"),
        )
    )


def arrival_lag(sightings_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count undated, future-dated, late and backfilled rows per arrival date, with exact median and p99 lag.

    A row is late if the number of days from creation to arrival exceeds the models' lookback window.
    """
    arrivals_df = sightings_df.filter("arrived_at IS NOT NULL").selectExpr(
        "*", f"{utc_day('arrived_at')} AS arrival_date"
    )
    lag_sql = elapsed_intervals("created_at", "arrived_at", 1)
    conditions = {
        "row_count": "true",
        "undated_count": "created_at IS NULL",
        "future_count": "created_at > arrived_at",
        "late_count": f"datediff(arrival_date, {utc_day('created_at')}) > {settings.lookback_days:d}",
        "backfilled_count": "ingestion_date < arrival_date",
    }
    histogram_df = materialize(
        arrivals_df.groupBy("arrival_date", expr(lag_sql).alias("lag")).agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    percentiles_df = exact_percentiles(
        histogram_df.filter("lag IS NOT NULL").select(
            "arrival_date", "lag", "row_count"
        ),
        ["arrival_date"],
        "lag",
        "row_count",
        {"median_lag_seconds": 50, "p99_lag_seconds": 99},
    )
    daily_counts_df = histogram_df.groupBy("arrival_date").agg(
        *(F.sum(name).alias(name) for name in conditions)
    )
    return daily_counts_df.join(percentiles_df, "arrival_date", "left")
