"""Incremental upserts that apply a new delivery without rescanning the raw history.

A merge detects changed rows using only the stored keys and versions, and writes them as a new
:class:`UpsertSink` batch. It never overwrites its inputs, so it is safe to retry after a failure at
any point. Merges are idempotent, and the first one creates the table if it does not exist. The
activity table does overwrite partitions, but they can always be recomputed from its append-only
ledger.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, hll_union_agg

from relaylens.activity.active_users import daily_sketches
from relaylens.entities import LINKS_EXPR, deduplicate_events, get_latest_per_account
from relaylens.functions.sql import is_in, weighted_sum
from relaylens.functions.times import utc_day
from relaylens.kinds import ACTION_COLUMNS, CONTACT_LIST
from relaylens.models.staging import PROFILE_SCHEMA, latest_profiles
from relaylens.operators.joins import union_by_name
from relaylens.operators.ranking import latest_per_key
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.flatten import SIGHTINGS_SCHEMA
from relaylens.storage.partitioned import PartitionedTable
from relaylens.storage.scratch import materialize
from relaylens.storage.sink import UpsertSink
from relaylens.storage.sizing import small_tasks

_COPY_VERSION = ("ingestion_date", "arrived_at", "raw_payload")
_LIST_COPY = "struct(source_event_id, ingested_on, copy_hash)"
_LIST_SCHEMA = """
    follower STRING, links ARRAY<STRING>, source_event_id STRING, created_at TIMESTAMP,
    ingested_on DATE, copy_hash BIGINT
"""
_LEDGER_SCHEMA = "id STRING, kind BIGINT, pubkey STRING, activity_date DATE"


def _append_unless_superseded(
    table: UpsertSink,
    incoming: DataFrame,
    version_cols: Sequence[str],
    skip_condition: str,
) -> None:
    """Append rows unless a stored row with the same key meets ``skip_condition``.

    The SQL condition compares the version structs ``held`` (stored) and ``offered`` (incoming).
    """
    [key], fields = table.keys, ", ".join(version_cols)
    stored = table.history().selectExpr(
        f"{key} AS held_key", f"struct({fields}) AS held"
    )
    candidates = incoming.selectExpr("*", f"struct({fields}) AS offered")
    table.append(
        candidates.join(
            stored, expr(f"{key} <=> held_key AND ({skip_condition})"), "left_anti"
        ).drop("offered")
    )


def event_table(spark: SparkSession, path: str) -> UpsertSink:
    """Return the event table at ``path``, with one flattened row per event id."""
    return UpsertSink(spark, path, SIGHTINGS_SCHEMA, ["id"], _COPY_VERSION, bulky=True)


def merge_events(table: UpsertSink, sightings: DataFrame) -> None:
    """Upsert the latest row per id, ordered by ingestion date, then arrival time, then payload.

    Stored payloads are not read. A row that differs only in payload is appended and resolved on read.
    Full events are sorted, so the task count scales with delivery and table size to keep tasks small.
    """
    incoming = latest_per_key(sightings.filter("id IS NOT NULL"), ["id"], _COPY_VERSION)
    is_stale = "struct(offered.ingestion_date, offered.arrived_at) < struct(held.ingestion_date, held.arrived_at)"
    version_cols = ["ingestion_date", "arrived_at", "payload_hash"]
    with small_tasks(sightings, table.history()):
        _append_unless_superseded(
            table, incoming, version_cols, f"offered = held OR {is_stale}"
        )


def profile_table(spark: SparkSession, path: str) -> UpsertSink:
    """Return the table of current profiles at ``path``."""
    return UpsertSink(spark, path, f"{PROFILE_SCHEMA}, account STRING", ["account"])


def merge_profiles(table: UpsertSink, sightings: DataFrame) -> None:
    """Upsert the latest profile for each account, ignoring stale updates."""
    incoming = latest_profiles(sightings).selectExpr(
        "*", "coalesce(pubkey_hex, npub) AS account"
    )
    _append_unless_superseded(
        table, incoming, ["created_at", "event_id"], "offered <= held"
    )


def read_current_profiles(table: UpsertSink) -> DataFrame:
    """Read the current profile for each account."""
    return table.read().drop("account")


def follow_table(spark: SparkSession, path: str) -> UpsertSink:
    """Return the follow table at ``path``, with one adjacency list row per follower."""
    return UpsertSink(spark, path, _LIST_SCHEMA, ["follower"])


def merge_follows(table: UpsertSink, sightings: DataFrame) -> None:
    """Replace all edges for each account whose latest contact list is changed by the delivery.

    A later version of a list may have a different timestamp or signer, making an older list current
    again. The latest version of every list is therefore kept in the ``_lists`` subdirectory. Current
    lists are selected by key and timestamp, and contacts are read only for newly selected lists.
    """
    lists = UpsertSink(
        table.spark, f"{table.path}/_lists", _LIST_SCHEMA, ["source_event_id"]
    )
    events = deduplicate_events(
        sightings,
        [CONTACT_LIST],
        LINKS_EXPR,
        "ingestion_date AS ingested_on",
        "payload_hash AS copy_hash",
    )
    incoming = materialize(
        events.drop("kind").withColumnsRenamed(
            {"pubkey": "follower", "id": "source_event_id"}
        )
    )
    _append_unless_superseded(
        lists, incoming, ["ingested_on", "created_at", "copy_hash"], "offered <= held"
    )

    # Use all incoming rows, not just new ones, so a retry recovers from a failure between the two writes.
    previous_owners = table.history().join(incoming, "source_event_id", "left_semi")
    accounts = (
        incoming.select("follower")
        .union(previous_owners.select("follower"))
        .dropna()
        .distinct()
    )
    candidates = lists.read().drop("links").join(accounts, "follower", "left_semi")
    latest_lists = latest_per_key(
        candidates, ["follower"], ["created_at", "source_event_id"]
    )
    stored = (
        table.read()
        .join(accounts, "follower", "left_semi")
        .selectExpr("follower", f"{_LIST_COPY} AS held")
    )
    changes = materialize(
        latest_lists.selectExpr("follower", f"{_LIST_COPY} AS copy")
        .join(stored, "follower", "full")
        .filter("NOT copy <=> held")
    )
    updates = lists.history().join(
        changes.select("copy"), expr(f"{_LIST_COPY} = copy"), "left_semi"
    )
    table.append(
        union_by_name(
            updates,
            changes.filter("copy IS NULL").selectExpr("follower", "true AS deleted"),
        )
    )


def read_current_follows(table: UpsertSink) -> DataFrame:
    """Read the current follow edges, each with the id and timestamp of its source contact list."""
    return table.read().selectExpr(
        "follower", "explode(links) AS followee", "source_event_id", "created_at"
    )


def activity_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of daily activity per account at ``path``."""
    count_fields = ", ".join(f"{column} BIGINT" for column in ACTION_COLUMNS.values())
    schema = f"pubkey STRING, {count_fields}, activity_score BIGINT, activity_date DATE"
    return PartitionedTable(spark, path, schema, "activity_date", "pubkey")


def activity_ledger(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the ledger of actions already counted, used to deduplicate redelivered actions."""
    return PartitionedTable(spark, path, _LEDGER_SCHEMA, "activity_date", "pubkey")


def merge_activity(
    table: PartitionedTable,
    ledger: PartitionedTable,
    sightings: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Append new actions to the ledger, then recompute the affected daily partitions.

    Affected partitions are derived from all incoming rows, not just new ones, so a retry recovers
    from a failure between the two writes.
    """
    incoming = materialize(
        sightings.filter(is_in("kind", ACTION_COLUMNS))
        .selectExpr("id", "kind", "pubkey", f"{utc_day('created_at')} AS activity_date")
        .dropna()
        .distinct()
    )
    affected_dates = table.partitions_of(incoming)
    if not affected_dates:
        return
    ledger.append(
        incoming.join(ledger.read(affected_dates), incoming.columns, "left_anti")
    )
    count_exprs = (
        count_if(col("kind") == kind).alias(name)
        for kind, name in ACTION_COLUMNS.items()
    )
    table.replace_partitions(
        ledger.read(affected_dates)
        .groupBy("pubkey", "activity_date")
        .agg(*count_exprs)
        .withColumn(
            "activity_score",
            expr(weighted_sum(ACTION_COLUMNS, settings.action_weights)),
        )
    )


def read_activity(table: PartitionedTable) -> DataFrame:
    """Read the daily action counts and activity score for each account."""
    return table.read().select(
        "pubkey", "activity_date", *ACTION_COLUMNS.values(), "activity_score"
    )


def sketch_table(spark: SparkSession, path: str) -> UpsertSink:
    """Return the table at ``path`` with one HLL sketch of active accounts per day."""
    return UpsertSink(
        spark, path, "created_date DATE, accounts BINARY", ["created_date"]
    )


def merge_sketches(table: UpsertSink, sightings: DataFrame) -> None:
    """Merge the delivery's active accounts into the HLL sketch for each event creation date.

    Sketch unions are idempotent, so no deduplication or ledger is needed. Future dates are stored
    too, since their actions will not be redelivered.
    """
    actions = sightings.filter(is_in("kind", ACTION_COLUMNS)).selectExpr(
        "pubkey", f"{utc_day('created_at')} AS created_date", "id"
    )
    incoming = materialize(daily_sketches(actions.dropna()))
    sketches = (
        table.read().join(incoming, "created_date", "left_semi").unionByName(incoming)
    )
    table.append(
        sketches.groupBy("created_date").agg(
            hll_union_agg("accounts").alias("accounts")
        )
    )
