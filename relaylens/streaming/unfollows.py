"""Detect unfollows in a stream of contact lists that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import collect_set, expr, lag, sort_array, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from relaylens.functions.tags import contacts
from relaylens.functions.times import time_bucket
from relaylens.kinds import CONTACT_LIST
from relaylens.models.follows import LIST_BUCKET_EXPRS
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.operators.ranking import latest_per_key
from relaylens.operators.sequences import with_lag
from relaylens.sources.flatten import flatten
from relaylens.storage.scratch import clearing_steps, materialize
from relaylens.storage.sink import UpsertSink
from relaylens.streaming.base import StreamJob, collect_distinct_days

_LIST_COLUMNS = ["follower", "created_at", "id"]
_LIST_SCHEMA = "follower STRING, created_at TIMESTAMP, id STRING"


class UnfollowsStream(StreamJob):
    """Track the contacts removed between each contact list and the account's previous one.

    A new list affects two diffs: its own and that of the next list. Upserting the latter retracts
    any unfollows invalidated by a late-arriving list. Lists are stored in a table because a bot's
    history would overflow per-account state. The state holds only the days on which the account has
    lists, so a batch reads only the day partitions that can contain its lists' neighbours.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        lists_schema = f"{_LIST_SCHEMA}, day BIGINT, listed ARRAY<STRING>"
        self.lists = UpsertSink(
            spark, f"{folder}/lists", lists_schema, partition_by="day"
        )
        self.drops = UpsertSink(
            spark,
            f"{folder}/drops",
            f"{_LIST_SCHEMA}, dropped ARRAY<STRING>",
            _LIST_COLUMNS,
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        contact_lists = (
            flatten(raw_df, ["tags"], [CONTACT_LIST])
            .selectExpr(
                "pubkey AS follower",
                "created_at",
                "id",
                f"{contacts('tags', 'pubkey')} AS listed",
            )
            .dropna(subset=_LIST_COLUMNS)
            .withColumn("day", expr(time_bucket("created_at", 86400)))
        )
        # Spark reads and parses the source once per union branch unless the branches share a shuffle.
        # Repartitioning by all columns lets both reuse it, and the salt prevents skew from duplicate rows.
        salted = contact_lists.withColumn("_salt", spark_partition_id())
        contact_lists = salted.repartition(*salted.columns).drop("_salt")
        follower_days = contact_lists.groupBy("follower").agg(
            sort_array(collect_set("day")).alias("days")
        )
        return (
            union_by_name(contact_lists, follower_days)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    @clearing_steps()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's new contact lists and diff each against the previous and next list."""
        batch_df = materialize(batch_df)
        contact_lists = batch_df.filter("day IS NOT NULL").drop("days")
        adjacent_days_expr = "transform(days, (day, at) -> struct(day, array(get(days, at - 1), day, get(days, at + 1)) AS around))"
        follower_days = batch_df.filter("day IS NULL").selectExpr(
            "follower", f"inline({adjacent_days_expr})"
        )
        days = collect_distinct_days(
            follower_days.join(contact_lists, ["follower", "day"], "left_semi"),
            "explode(around)",
        )
        existing_keys = self.lists.read(batch_id, days).select(*_LIST_COLUMNS)
        self.lists.write(
            batch_id,
            latest_per_key(contact_lists, _LIST_COLUMNS, ["listed"]).join(
                existing_keys, _LIST_COLUMNS, "left_anti"
            ),
        )
        new_keys = self.lists.written_by(batch_id).selectExpr(
            *_LIST_COLUMNS, "true AS is_new"
        )

        # Find consecutive lists using only their keys, then fetch both lists of each pair in a single join.
        all_keys = union_by_name(
            new_keys,
            lookup_join(
                existing_keys,
                new_keys.select("follower").distinct(),
                "follower",
                how="left_semi",
            ),
        )
        lag_expr = "struct(created_at, id, is_new)"
        unpivot_pair_expr = "stack(2, previous.created_at, previous.id, created_at, id) AS (created_at, id)"
        pair_keys = (
            with_lag(
                all_keys, "follower", "created_at, id", lag_expr, LIST_BUCKET_EXPRS
            )
            .filter("previous IS NOT NULL AND (is_new OR previous.is_new)")
            .selectExpr(
                "follower",
                "created_at AS later_at",
                "id AS later_id",
                unpivot_pair_expr,
            )
        )
        pair_window = Window.partitionBy("follower", "later_at", "later_id").orderBy(
            "created_at", "id"
        )
        list_pairs = (
            pair_keys.join(self.lists.read(batch_id + 1, days), _LIST_COLUMNS)
            .withColumn("listed_before", lag("listed").over(pair_window))
            .filter("listed_before IS NOT NULL")
        )
        self.drops.write(
            batch_id,
            list_pairs.selectExpr(
                *_LIST_COLUMNS, "array_except(listed_before, listed) AS dropped"
            ),
        )

    def result(self) -> DataFrame:
        return self.drops.read().selectExpr(
            "follower",
            "explode(dropped) AS followee",
            "id AS event_id",
            "created_at AS unfollowed_at",
        )
