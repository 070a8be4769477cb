"""Streaming jobs that write typed events to day-partitioned tables.

Both use Spark's file sink, whose log of committed files guarantees exactly-once output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from relaylens.sources.flatten import FLAT_COLUMNS, flatten
from relaylens.sources.parsed import flat_table
from relaylens.storage.files import PARQUET_OPTIONS
from relaylens.streaming.base import StreamJob, deduplicate_stream


class FlatEventsStream(StreamJob):
    """Parse every raw row into a typed event record and append it to a flat table."""

    columns = FLAT_COLUMNS

    def rows(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows to append, evenly range-partitioned by day and kind.

        A batch then writes about one file per day plus one per task, not their product, and readers can
        skip files by kind. The kind is approximated with a regex so that range sampling needs no JSON parsing.
        """
        approx_kind = regexp_extract("payload", r'"kind":\s*"?(\d+)', 1).try_cast(
            "long"
        )
        return flatten(
            raw_df.repartitionByRange(
                "ingestion_date", approx_kind, xxhash64("payload", "arrived_at")
            )
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        sink = (
            self.rows(raw_df)
            .writeStream.format("parquet")
            .partitionBy("ingestion_date")
        )
        return sink.options(**PARQUET_OPTIONS, path=f"{self.folder}/events")

    def result(self) -> DataFrame:
        return (
            flat_table(self.spark, f"{self.folder}/events").read().select(*self.columns)
        )


class DedupEventsStream(FlatEventsStream):
    """Append the first occurrence of each event ID and drop its duplicates, however late they arrive."""

    columns = (
        "id",
        "kind",
        "npub",
        "created_at",
        "content",
        "relay_url",
        "ingestion_date",
    )

    def rows(self, raw_df: DataFrame) -> DataFrame:
        events_df = (
            flatten(raw_df, body=["content"])
            .filter("id IS NOT NULL")
            .select(*self.columns)
        )
        return deduplicate_stream(events_df, ["id"])
