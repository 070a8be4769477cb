"""Streaming job for the latest account profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import DataStreamWriter

from relaylens.kinds import PROFILE
from relaylens.models.staging import PROFILE_COLUMNS, PROFILE_KEY, PROFILE_SCHEMA
from relaylens.sources.flatten import flatten
from relaylens.storage.sink import UpsertSink
from relaylens.streaming.base import StreamJob


class LatestProfilesStream(StreamJob):
    """Maintain each account's latest profile, regardless of arrival order. The state holds only that event."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"account STRING, {PROFILE_SCHEMA}"
        self.profiles = UpsertSink(spark, f"{folder}/profiles", schema, ["account"])

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        event = struct(
            "created_at",
            "id",
            "ingestion_date",
            "payload_hash",
            "npub",
            "pubkey",
            "content",
        )
        profiles_df = (
            flatten(raw_df, ["content"], [PROFILE])
            .groupBy(expr(PROFILE_KEY).alias("account"))
            .agg(F.max(event).alias("newest"))
            .select("account", "newest.*")
            .selectExpr("account", *PROFILE_COLUMNS)
        )
        return profiles_df.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the profiles of the accounts in a batch."""
        self.profiles.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.profiles.read().drop("account")
