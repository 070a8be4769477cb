"""Data quality and profiling jobs for the source tables in ``data_dir``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from relaylens.kinds import CONTACT_LIST, ZAP
from relaylens.quality import audit, collection, payloads
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.tables import read_raw, read_sightings
from relaylens.storage.scratch import scratch_path

# Payload values that the flat table drops or does not preserve in their original form.
UNMODELLED_PATHS = {
    "id": "$.id",
    "kind_text": "$.kind",
    "client": "$.client",
    "meta": "$.meta",
    "meta_id": "$.meta.id",
    "nested_tag_name": "$.tags[0][0]",
}
# Output column -> (tag name, index within the tag).
FIRST_TARGET_TAGS = {"first_e": ("e", 1), "first_e_marker": ("e", 3)}
PUBKEY_TAGS = {"p_values": ("p", 1)}


def raw_events_validate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate raw events and return the quarantined rows with their rejection reasons."""
    _, quarantined_df = payloads.validate(
        read_raw(spark, data_dir), folder or scratch_path(spark, "validated")
    )
    return quarantined_df


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields and their types per day to detect schema drift from clients."""
    return payloads.schema_drift(read_raw(spark, data_dir))


def json_scalar(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = UNMODELLED_PATHS
) -> DataFrame:
    """Extract scalar values from the payloads by JSON path."""
    return payloads.extract_scalars(read_raw(spark, data_dir), paths)


def decode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag of every event."""
    return payloads.explode_tags(read_sightings(spark, data_dir, body=["tags"]))


def tag_values(
    spark: SparkSession,
    data_dir: str,
    first_match_tags: Mapping[str, tuple[str, int]] = FIRST_TARGET_TAGS,
    all_match_tags: Mapping[str, tuple[str, int]] = PUBKEY_TAGS,
) -> DataFrame:
    """Extract tag values per sighting: by default, the first referenced event, its marker and all tagged pubkeys."""
    return payloads.extract_tags(
        read_sightings(spark, data_dir, body=["tags"]), first_match_tags, all_match_tags
    )


def zap_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zap receipt's amount parsed by position and by name to expose positional parsing errors."""
    return payloads.compare_parsed_amounts(
        read_sightings(spark, data_dir, body=["tags"], kinds=[ZAP])
    )


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs shared by different events, where deduplication loses data."""
    return collection.find_id_conflicts(read_sightings(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are referenced by engagement events but were never collected."""
    return collection.find_orphan_targets(
        read_sightings(spark, data_dir, body=["tags"])
    )


def relay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each relay's event coverage to help decide which relays to subscribe to."""
    return collection.relay_coverage(read_sightings(spark, data_dir, body=[]))


def relay_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts' declared read and write relays to find those missing from the collector."""
    return collection.relay_preferences(
        read_sightings(spark, data_dir, body=["content"], kinds=[CONTACT_LIST])
    )


def arrival_lag_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily arrival lag and the number of rows arriving too late for lookback windows and loads."""
    return collection.arrival_lag(read_sightings(spark, data_dir, body=[]), settings)


def user_activity_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which activity model rows are inflated by duplicate events from multiple relays."""
    return audit.audit_activity_duplicates(
        read_sightings(spark, data_dir, body=[]), settings
    )
