"""Exactly-once ingestion of deliveries into the raw source table.

The table is plain Parquet partitioned by ingestion date, so every job can read it as ``raw_events``.
Rows are stored unchanged, and existing files are never rewritten.
"""

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from relaylens.functions.times import utc_day_start
from relaylens.operators.joins import union_by_name
from relaylens.session import configured
from relaylens.sources.listing import RAW_SCHEMA, read_arrived_since, record_arrivals
from relaylens.storage.partitioned import PartitionedTable

# Spark's default timestamp encoding has no statistics, so filtering on arrival time would scan every row.
_TIMESTAMP_STATS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def source_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the raw table at ``path``, whose files are sorted by arrival time."""
    return PartitionedTable(
        spark, path, RAW_SCHEMA, "ingestion_date", "arrived_at", bulky=True
    )


def land(table: PartitionedTable, delivery_name: str, raw: DataFrame) -> bool:
    """Append ``raw`` unless ``delivery_name`` was already ingested, and return whether it was new.

    Safe to retry after a failure at any point. Each file's latest arrival time is recorded so that
    lookback queries can skip old partitions while still reading files backfilled into them.
    Catalog views cannot use this metadata and rely on Parquet statistics to skip old rows.
    """
    label = f"delivery-{sha256(delivery_name.encode()).hexdigest()[:32]}"
    with configured(raw.sparkSession, _TIMESTAMP_STATS_CONF):
        is_new = table.append_once(
            label, raw.select("payload", "arrived_at", "ingestion_date")
        )
    record_arrivals(table.spark, table.path)
    return is_new


def summarize_ingestion_days(table: PartitionedTable, since: date) -> DataFrame:
    """Return row count, payload length, latest arrival and arrivals from ``since`` onward per ingestion date."""
    stored = table.read().selectExpr(
        "ingestion_date", "arrived_at", "coalesce(length(payload), 0) AS chars"
    )
    recent = read_arrived_since(table.spark, table.path, since).filter(
        f"arrived_at >= {utc_day_start(since)}"
    )
    return (
        union_by_name(stored, recent.selectExpr("ingestion_date", "true AS recent"))
        .groupBy("ingestion_date")
        .agg(
            count("chars").alias("row_count"),
            F.sum("chars").alias("payload_chars"),
            F.max("arrived_at").alias("last_arrived_at"),
            count("recent").alias("lookback_rows"),
        )
    )
