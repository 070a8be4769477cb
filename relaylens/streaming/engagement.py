"""Streaming engagement metrics: each note's first 24 hours, and trending notes over a sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, window
from pyspark.sql.streaming import DataStreamWriter

from relaylens.content.notes import explode_by_note_id
from relaylens.entities import LINKS_EXPR
from relaylens.functions.sql import kind_weight
from relaylens.functions.tags import extract_target_ids
from relaylens.functions.times import elapsed_intervals, time_bucket
from relaylens.kinds import ENGAGEMENT_COLUMNS
from relaylens.operators.joins import lookup_join
from relaylens.operators.ranking import top_per_key
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.flatten import flatten
from relaylens.storage.sink import UpsertSink
from relaylens.streaming.base import StreamJob, collect_distinct_days


class NoteEngagementStream(StreamJob):
    """Maintain engagement counts for the first 24 hours after each note's creation.

    Notes and engagements are stored in one table by note ID, so they can arrive in any order.
    Counts for the IDs in a batch are then recomputed from the stored rows created within a day of
    the batch's rows. A stream-stream join would instead keep all engagement for a viral note under
    one hot key in a single task's state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        counts_schema = ", ".join(
            f"{name} BIGINT" for name in ENGAGEMENT_COLUMNS.values()
        )
        self.filed = UpsertSink(
            spark,
            f"{folder}/filed",
            "note_id STRING, is_note BOOLEAN, id STRING, kind BIGINT, created_at TIMESTAMP, day BIGINT",
            partition_by="day",
        )
        self.counts = UpsertSink(
            spark,
            f"{folder}/counts",
            f"note_id STRING, published_at TIMESTAMP, {counts_schema}",
            ["note_id", "published_at"],
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        events_df = flatten(raw_df, ["tags"], ENGAGEMENT_COLUMNS).selectExpr(
            "id", "kind", "created_at", LINKS_EXPR
        )
        return explode_by_note_id(
            events_df.dropna(subset=["id", "created_at"])
        ).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch's rows and recompute engagement counts for the affected notes."""
        self.filed.write(
            batch_id,
            batch_df.distinct().withColumn(
                "day", expr(time_bucket("created_at", 86400))
            ),
        )
        new_df = self.filed.written_by(batch_id)
        batch_days = collect_distinct_days(new_df)
        note_days = batch_days | {day - 1 for day in batch_days}
        engagement_days = note_days | {day + 1 for day in batch_days}
        candidate_notes_df = self.filed.read(partitions=note_days).filter("is_note")
        candidate_engagements_df = self.filed.read(partitions=engagement_days).filter(
            "NOT is_note"
        )
        affected_notes_df = (
            lookup_join(
                candidate_notes_df,
                new_df.select("note_id").distinct(),
                "note_id",
                how="left_semi",
            )
            .selectExpr("note_id", "created_at AS published_at")
            .distinct()
        )
        counts_df = (
            lookup_join(
                candidate_engagements_df, affected_notes_df, "note_id", how="inner"
            )
            .filter(f"{elapsed_intervals('published_at', 'created_at', 3600)} < 24")
            .select("note_id", "published_at", "kind", "id")
            .distinct()
            .groupBy("note_id", "published_at")
            .agg(
                *(
                    expr(f"count_if(kind = {kind}) AS {name}")
                    for kind, name in ENGAGEMENT_COLUMNS.items()
                )
            )
        )
        self.counts.write(batch_id, counts_df)

    def result(self) -> DataFrame:
        return self.counts.read()


class TrendingNotesStream(StreamJob):
    """Maintain each target's score over 24-hour arrival-time windows that slide every 6 hours.

    Scores are aggregated map-side before they reach the state store, which limits skew from viral targets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self.scores = UpsertSink(
            spark,
            f"{folder}/scores",
            "window_start TIMESTAMP, target_id STRING, engagement_score BIGINT",
            ["target_id", "window_start"],
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        weights = self.settings.trending_points
        scores_df = (
            flatten(raw_df, ["tags"], weights)
            .selectExpr(
                "arrived_at",
                "kind",
                f"explode({extract_target_ids('tags')}) AS target_id",
            )
            .groupBy(
                window("arrived_at", "24 hours", "6 hours").start.alias("window_start"),
                "target_id",
            )
            .agg(expr(f"sum({kind_weight('kind', weights)}) AS engagement_score"))
        )
        return scores_df.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the scores updated by a batch."""
        self.scores.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        order_by = [desc("engagement_score"), "target_id"]
        limit = self.settings.top_notes_limit
        return top_per_key(
            self.scores.read(), ["window_start"], order_by, limit, "trend_rank"
        )
