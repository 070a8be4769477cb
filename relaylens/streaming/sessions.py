"""Streaming sessionization in which a late action can extend a session or merge two."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from relaylens.functions.sql import is_in, kind_weight
from relaylens.functions.times import time_bucket
from relaylens.kinds import ACTION_COLUMNS
from relaylens.operators.joins import union_by_name
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.flatten import flatten
from relaylens.storage.scratch import clearing_steps, materialize
from relaylens.storage.sink import UpsertSink
from relaylens.streaming.base import (
    StreamJob,
    collect_distinct_days,
    distinct_stream_rows,
)

_ACTION_COLUMNS = ["pubkey", "id", "kind", "created_at"]
_SESSION_SCHEMA = """
    pubkey STRING, session_start TIMESTAMP, session_end TIMESTAMP, event_count BIGINT,
    activity_score BIGINT, day BIGINT
"""
_SESSION_KEY = ["pubkey", "session_start", "day"]
_SECONDS_PER_DAY = 86400


class UserSessionsStream(StreamJob):
    """Maintain each account's sessions: sequences of actions with no inactivity gap over ``gap_seconds``.

    Spark's session windows need a watermark to emit changes, and would drop late actions. Here state
    is used only for deduplication. Each batch's new actions are aggregated into intervals and merged
    with their accounts' stored sessions. Sessions are partitioned by start day, so a batch reads only
    nearby days. The few sessions that last over a day are also written to the null partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        gap_seconds: int = 1800,
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self.gap_seconds = gap_seconds
        self.sessions = UpsertSink(
            spark,
            f"{folder}/sessions",
            _SESSION_SCHEMA,
            _SESSION_KEY,
            partition_by="day",
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        actions_df = (
            flatten(raw_df, body=[])
            .filter(is_in("kind", ACTION_COLUMNS))
            .select(*_ACTION_COLUMNS)
            .dropna()
        )
        return (
            distinct_stream_rows(actions_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    @clearing_steps()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the sessions that a batch's new actions create or update, and delete those merged into others."""
        # The intervals are read twice. With caching alone, both reads could run the stateful operator.
        intervals_df = materialize(self._spans(batch_df))
        first_day = f"floor((unix_seconds(session_start) - {self.gap_seconds + _SECONDS_PER_DAY:d}) / {_SECONDS_PER_DAY})"
        last_day = f"floor((unix_seconds(session_end) + {self.gap_seconds:d}) / {_SECONDS_PER_DAY})"
        candidates_df = self.sessions.read(
            batch_id,
            {
                None,
                *collect_distinct_days(
                    intervals_df, f"explode(sequence({first_day}, {last_day}))"
                ),
            },
        )
        stored_df = (
            candidates_df.drop("day")
            .distinct()
            .join(intervals_df, "pubkey", "left_semi")
        )
        combined_df = union_by_name(
            stored_df.selectExpr("*", "false AS is_new"),
            intervals_df.selectExpr("*", "true AS is_new"),
        )
        start_day = time_bucket("session_start", _SECONDS_PER_DAY)
        exceeds_one_day = f"unix_seconds(session_end) - unix_seconds(session_start) > {_SECONDS_PER_DAY}"
        partition_day = expr(
            f"explode(if({exceeds_one_day}, array({start_day}, NULL), array({start_day})))"
        )
        self.sessions.write(
            batch_id, self._merge(combined_df).withColumn("day", partition_day)
        )

    def result(self) -> DataFrame:
        return self.sessions.read().filter("day IS NOT NULL").drop("day")

    def _spans(self, actions_df: DataFrame) -> DataFrame:
        """Aggregate actions into one interval per account and time bucket of ``gap_seconds``.

        Actions in one bucket always share a session. The number of rows in an account's window is
        then bounded by the time range, however active the account is.
        """
        bucket = expr(time_bucket("created_at", self.gap_seconds)).alias("slot")
        return (
            actions_df.groupBy("pubkey", bucket)
            .agg(
                F.min("created_at").alias("session_start"),
                F.max("created_at").alias("session_end"),
                count("*").alias("event_count"),
                expr(
                    f"sum({kind_weight('kind', self.settings.action_weights)}) AS activity_score"
                ),
            )
            .drop("slot")
        )

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        # A stored session sorts before a new interval with the same start, so it keeps its key.
        account_window = Window.partitionBy("pubkey").orderBy("session_start", "is_new")
        max_previous_end = F.max("session_end").over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("session_start") - unix_micros(max_previous_end)
        session_window = Window.partitionBy("pubkey", "number")
        return (
            intervals_df.withColumn(
                "opens", coalesce(gap_micros > self.gap_seconds * 10**6, lit(True))
            )
            .withColumn("number", count_if("opens").over(account_window))
            .select(
                "pubkey",
                "session_start",
                F.max("session_end").over(session_window).alias("session_end"),
                F.sum("event_count").over(session_window).alias("event_count"),
                F.sum("activity_score").over(session_window).alias("activity_score"),
                (~col("opens")).alias("deleted"),
                bool_or("is_new").over(session_window).alias("changed"),
                "is_new",
            )
            .filter("if(deleted, NOT is_new, changed)")
            .drop("changed", "is_new")
        )
