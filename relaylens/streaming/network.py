"""Streaming job for daily network statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from relaylens.functions.sql import select_from
from relaylens.models.activity import (
    NETWORK_COUNTS,
    NETWORK_USERS,
    network_totals_sql,
    participants_sql,
)
from relaylens.sources.flatten import flatten
from relaylens.storage.sink import UpsertSink
from relaylens.streaming.base import StreamJob, collect_distinct_days


def _counter_schema(*column_names: str) -> str:
    return ", ".join(f"{name} BIGINT" for name in column_names)


class NetworkDailyStream(StreamJob):
    """Maintain received event counts and exact distinct user counts per arrival day.

    The state holds one row of counters per day and npub, so a high-volume day is distributed by user.
    After each batch, totals are recomputed for the affected days.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        counts_schema = _counter_schema(*NETWORK_COUNTS.values(), "total_events")
        users_schema = _counter_schema(*NETWORK_USERS.values(), "daily_active_users")
        self.participants = UpsertSink(
            spark,
            f"{folder}/participants",
            f"activity_date DATE, npub STRING, {counts_schema}",
            ["npub", "activity_date"],
            partition_by="activity_date",
        )
        self.days = UpsertSink(
            spark,
            f"{folder}/days",
            f"activity_date DATE, {counts_schema}, {users_schema}, total_zap_events BIGINT",
            ["activity_date"],
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        counters_df = select_from(flatten(raw_df, body=[]), participants_sql)
        return counters_df.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's updated counters and recompute statistics for the affected days."""
        self.participants.write(batch_id, batch_df)
        affected_df = self.participants.read(
            partitions=collect_distinct_days(
                self.participants.written_by(batch_id), "activity_date"
            )
        )
        self.days.write(batch_id, select_from(affected_df, network_totals_sql))

    def result(self) -> DataFrame:
        return self.days.read()
