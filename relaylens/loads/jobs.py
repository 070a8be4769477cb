"""Jobs that load the source tables in ``data_dir`` into new tables in the shared scratch directory.

Each job builds its table from historical data, applies the next delivery where applicable, and
returns the stored result. To maintain a persistent table, use ``relaylens load`` or call
:mod:`relaylens.loads.flat` and :mod:`relaylens.loads.upserts` with its path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from relaylens.activity.active_users import estimate_active_accounts
from relaylens.kinds import CONTACT_LIST, PROFILE
from relaylens.loads import flat, landing, upserts
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.flatten import FLAT_COLUMNS
from relaylens.sources.parsed import flat_table
from relaylens.sources.tables import (
    DELIVERY,
    HISTORY,
    read_raw,
    read_sightings,
    read_with_delivery,
)
from relaylens.storage.partitioned import PartitionedTable
from relaylens.storage.scratch import scratch_path


def _run_two_loads(
    spark: SparkSession, data_dir: str, strategy: flat.Strategy
) -> PartitionedTable:
    table = flat_table(spark, scratch_path(spark, "flat-events"))
    table.create()
    flat.load_incremental(table, read_raw(spark, data_dir), strategy)
    flat.load_incremental(table, read_with_delivery(spark, data_dir), strategy)
    return table


def flat_events_full_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the flat table from the last 90 days of raw rows."""
    table = flat_table(spark, scratch_path(spark, "flat-events"))
    flat.full_refresh(table, read_raw(spark, data_dir), settings)
    return table.read().select(*FLAT_COLUMNS)


def flat_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat table incrementally before and after the delivery, using partition overwrite."""
    return (
        _run_two_loads(spark, data_dir, flat.Strategy.REPLACE_DAYS)
        .read()
        .select(*FLAT_COLUMNS)
    )


def flat_events_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and ids per day and kind after two append loads, which duplicate the boundary day."""
    return flat.summarize_table(
        _run_two_loads(spark, data_dir, flat.Strategy.APPEND)
    ).drop("payload_chars")


def flat_events_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rows missed by the incremental load and return daily row counts before and after."""
    table = _run_two_loads(spark, data_dir, flat.Strategy.REPLACE_DAYS)
    return flat.backfill(table, read_with_delivery(spark, data_dir))


def flat_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into a flat table and return the latest record for each event."""
    table = upserts.event_table(spark, scratch_path(spark, "merged-events"))
    for source in (HISTORY, DELIVERY):
        upserts.merge_events(table, read_sightings(spark, data_dir, table=source))
    return table.read().select(
        "id",
        "kind",
        "npub",
        "created_at",
        "content",
        "relay_url",
        "ingestion_date",
        "arrived_at",
    )


def latest_profiles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the profile table and return the current profiles."""
    table = upserts.profile_table(spark, scratch_path(spark, "profiles"))
    for source in (HISTORY, DELIVERY):
        upserts.merge_profiles(
            table, read_sightings(spark, data_dir, ["content"], [PROFILE], source)
        )
    return upserts.read_current_profiles(table)


def follows_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery's contact lists and return the current follow graph."""
    table = upserts.follow_table(spark, scratch_path(spark, "follows"))
    for source in (HISTORY, DELIVERY):
        upserts.merge_follows(
            table, read_sightings(spark, data_dir, ["tags"], [CONTACT_LIST], source)
        )
    return upserts.read_current_follows(table)


def user_activity_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the delivery into the daily activity table, counting each action exactly once."""
    table = upserts.activity_table(spark, scratch_path(spark, "activity"))
    ledger = upserts.activity_ledger(spark, scratch_path(spark, "activity-ledger"))
    for source in (HISTORY, DELIVERY):
        sightings = read_sightings(spark, data_dir, body=[], table=source)
        upserts.merge_activity(table, ledger, sightings, settings)
    return upserts.read_activity(table)


def active_users_upsert_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the delivery into the daily HLL sketches and estimate active accounts through today."""
    table = upserts.sketch_table(spark, scratch_path(spark, "sketches"))
    for source in (HISTORY, DELIVERY):
        upserts.merge_sketches(
            table, read_sightings(spark, data_dir, body=[], table=source)
        )
    return estimate_active_accounts(
        table.read().filter(col("created_date") <= settings.today)
    )


def raw_source_landing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land the history and the delivery in a source table, replay the delivery, and summarize each day."""
    table = landing.source_table(spark, scratch_path(spark, "source"))
    for source in (HISTORY, DELIVERY, DELIVERY):
        landing.land(table, source, read_raw(spark, data_dir, source))
    return landing.summarize_ingestion_days(
        table, settings.days_ago(settings.lookback_days)
    )
