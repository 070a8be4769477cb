"""Staging models: deduplicated events, latest profiles and contact lists, and parsed zap receipts."""

from dataclasses import replace

from pyspark.sql import DataFrame

from relaylens.functions.documents import expand_struct
from relaylens.functions.profiles import profile_fields
from relaylens.functions.sql import literal, select_from
from relaylens.functions.tags import tag_value
from relaylens.functions.zaps import zap_msats
from relaylens.kinds import CONTACT_LIST, PROFILE, ZAP
from relaylens.operators.joins import might_contain_sql
from relaylens.operators.ranking import first_per_key_sql
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.flatten import FLAT_COLUMNS

# Maps each output column to its source tag in the zap receipt.
_RECEIPT_TAGS = {
    "recipient_pubkey": "p",
    "zap_request_event_id": "P",
    "zapped_event_id": "e",
    "bolt11_invoice": "bolt11",
    "zap_request_json": "description",
}

PROFILE_KEY = "coalesce(pubkey, npub)"
PROFILE_COLUMNS = (
    "npub",
    "pubkey AS pubkey_hex",
    "id AS event_id",
    "created_at",
    expand_struct(profile_fields("content")),
)
PROFILE_SCHEMA = """
    npub STRING, pubkey_hex STRING, event_id STRING, created_at TIMESTAMP, username STRING,
    description STRING, display_name STRING, picture STRING, nip05 STRING
"""


def flat_events(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the rows and published columns of a full refresh without writing them."""
    start_date = settings.days_ago(settings.full_refresh_days)
    return sightings.filter(f"ingestion_date >= {literal(start_date)}").select(
        *FLAT_COLUMNS
    )


def arrivals_sql(sightings: str, settings: Settings, days: int) -> str:
    """Build a subquery of arrivals in the last ``days`` days, deduplicated unless ``count_copies`` is set."""
    cutoff_expr = (
        f"timestamp_seconds(unix_date({settings.days_ago_sql(days)}) * 86400L)"
    )
    recent_sql = f"SELECT * FROM {sightings} WHERE arrived_at >= {cutoff_expr}"
    if settings.count_copies:
        return f"({recent_sql})"
    dedup_order = "ingestion_date DESC, payload_hash DESC, arrived_at DESC"
    return f"({first_per_key_sql(f'({recent_sql} AND id IS NOT NULL)', 'id, kind', dedup_order)})"


def extract_sql(sightings: str, settings: Settings, days: int, *columns: str) -> str:
    """Build a query over all sightings in the last ``days`` days, including duplicates.

    Selects ``columns`` plus the columns required by :func:`arrivals_sql`.
    """
    dedup_columns = (
        ()
        if settings.count_copies
        else ("id", "kind", "ingestion_date", "payload_hash")
    )
    selected_columns = dict.fromkeys((*columns, *dedup_columns, "arrived_at"))
    return f"SELECT {', '.join(selected_columns)} FROM {arrivals_sql(sightings, replace(settings, count_copies=True), days)}"


def _ingested_sql(sightings: str, settings: Settings, *columns: str) -> str:
    return f"""(
        SELECT {", ".join(columns)} FROM {sightings}
        WHERE ingestion_date >= {settings.days_ago_sql(settings.lookback_days)}
    )"""


def _deduplicate_by_id_sql(relation: str, payload_col: str) -> str:
    return first_per_key_sql(
        relation,
        "id",
        f"ingestion_date DESC, relay_url NULLS LAST, {payload_col} NULLS LAST",
    )


def dedup_events_sql(sightings: str, settings: Settings) -> str:
    """Build the SQL query for :func:`dedup_events`."""
    return _deduplicate_by_id_sql(
        _ingested_sql(sightings, settings, *FLAT_COLUMNS), "raw_payload"
    )


def dedup_stored_events_sql(table: str, settings: Settings) -> str:
    """Build the :func:`dedup_events` query for the flat table, whose narrow columns are cheap to scan twice.

    The payload only breaks ties between conflicting duplicates with the same id, day and relay. Stored
    hashes identify those rows, so queries that do not select the payload shuffle very few payloads.
    """
    key_hash = "xxhash64(id, ingestion_date, relay_url)"
    hashes_sql = _ingested_sql(table, settings, f"{key_hash} AS key", "payload_hash")
    conflicts_sql = f"(SELECT key FROM {hashes_sql} GROUP BY key HAVING min(payload_hash) != max(payload_hash))"
    tiebreaker_expr = f"if({might_contain_sql(key_hash, conflicts_sql)}, raw_payload, NULL) AS _deciding"
    candidates_sql = _ingested_sql(table, settings, *FLAT_COLUMNS, tiebreaker_expr)
    return f"SELECT * EXCEPT (_deciding) FROM ({_deduplicate_by_id_sql(candidates_sql, '_deciding')})"


def dedup_events(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicate recently ingested sightings by id, keeping the latest. Null ids form one group."""
    return select_from(sightings, dedup_events_sql, settings)


def latest_profiles_sql(sightings: str) -> str:
    """Build the SQL query for :func:`latest_profiles`."""
    latest_sql = first_per_key_sql(
        f"(SELECT * FROM {sightings} WHERE kind = {PROFILE})",
        PROFILE_KEY,
        "created_at DESC, id DESC, ingestion_date DESC, payload_hash DESC",
    )
    return f"SELECT {', '.join(PROFILE_COLUMNS)} FROM ({latest_sql})"


def latest_profiles(sightings: DataFrame) -> DataFrame:
    """Return the latest profile per pubkey (or npub if the pubkey is null) across the full history.

    Only the latest document is parsed. If it is malformed, it is still selected and its fields are blank.
    """
    return select_from(sightings, latest_profiles_sql)


def latest_contact_lists_sql(events: str) -> str:
    """Build the SQL query for :func:`latest_contact_lists`."""
    contact_lists_sql = f"""(
        SELECT npub, id AS event_id, created_at, content, tags, relay_url
        FROM {events} WHERE kind = {CONTACT_LIST}
    )"""
    return first_per_key_sql(
        contact_lists_sql, "npub", "created_at DESC, event_id DESC"
    )


def latest_contact_lists(events: DataFrame) -> DataFrame:
    """Return the latest contact list per npub, even if empty, from the output of :func:`dedup_events`."""
    return select_from(events, latest_contact_lists_sql)


def zap_events_sql(sightings: str, settings: Settings) -> str:
    """Build the SQL query for :func:`zap_events`."""
    tag_columns = ", ".join(
        f"{tag_value('tags', tag)} AS {name}" for name, tag in _RECEIPT_TAGS.items()
    )
    return f"""
        SELECT id AS event_id, pubkey AS zapper_pubkey, created_at, {tag_columns},
               {zap_msats("tags", settings.zap_amount_by, settings.zap_amount_path)} AS amount_msats,
               content, raw_payload
        FROM {arrivals_sql(sightings, settings, settings.zap_lookback_days)}
        WHERE kind = {ZAP}
    """


def zap_events(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the signer, recipient, zapped event, invoice and amount from recent zap receipts."""
    return select_from(sightings, zap_events_sql, settings)
