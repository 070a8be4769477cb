"""Read the source tables with explicit schemas from a directory of ``<name>.parquet`` entries."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from relaylens.sources.flatten import BODY_FIELDS, flatten
from relaylens.sources.listing import RAW_SCHEMA, read_arrived_since
from relaylens.sources.parsed import Mirror, flat_table

KINDS_SCHEMA = "kind BIGINT, kind_name STRING, kind_note STRING"
VERDICTS_SCHEMA = (
    "review_id BIGINT, pubkey STRING, is_impersonator BOOLEAN, reviewed_at TIMESTAMP"
)

HISTORY = "raw_events"
DELIVERY = "raw_delivery"
MIRROR_CONF_KEY = "spark.relaylens.mirror"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table``: a Parquet file, or a directory that may be partitioned by date."""
    return f"{data_dir}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str = HISTORY) -> DataFrame:
    """Read the raw event history, or the next incremental batch with ``table=DELIVERY``."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, table))


def read_with_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raw event history and the next incremental batch."""
    return read_raw(spark, data_dir).unionByName(read_raw(spark, data_dir, DELIVERY))


def read_sightings(
    spark: SparkSession,
    data_dir: str,
    body: Collection[str] = BODY_FIELDS,
    kinds: Collection[int] | None = None,
    table: str = HISTORY,
    arrived_since: date | None = None,
    mirror: str | None = None,
) -> DataFrame:
    """Read a raw table as typed sightings. See :func:`flatten` for ``body`` and ``kinds``.

    With ``arrived_since``, files recorded as containing only earlier arrivals may be skipped.
    ``mirror`` (default: the session's ``spark.relaylens.mirror``) is the path of a :class:`Mirror`
    of the history table, whose up-to-date partitions are read without being parsed again.
    """
    source = table_path(data_dir, table)
    mirror = mirror or spark.conf.get(MIRROR_CONF_KEY, None)
    if mirror and table == HISTORY:
        return Mirror(flat_table(spark, mirror), source).sightings(body, kinds)
    raw = (
        read_arrived_since(spark, source, arrived_since)
        if arrived_since
        else read_raw(spark, data_dir, table)
    )
    return flatten(raw, body, kinds)


def stream_raw(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Stream raw rows from the Parquet files that land in ``folder``.

    Options such as ``maxBytesPerTrigger`` are passed to Spark's file source.
    """
    return spark.readStream.schema(RAW_SCHEMA).options(**options).parquet(folder)


def read_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained lookup table of event kinds and their names."""
    return spark.read.schema(KINDS_SCHEMA).parquet(table_path(data_dir, "event_kinds"))


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the moderators' verdicts on which accounts are impersonators."""
    return spark.read.schema(VERDICTS_SCHEMA).parquet(
        table_path(data_dir, "account_reviews")
    )
