"""Base class and helpers for streaming jobs: output and checkpoint location, startup and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from relaylens.session import configured

# State that never expires outgrows the heap. RocksDB keeps it on disk and uploads only changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self,
        raw_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute", or else process available data and stop.

        ``partitions`` overrides the session's shuffle partition count. State partitioning is fixed at the
        first start, and each partition costs a commit per batch, so about one per core is best.
        """
        options = {
            key: raw_df.sparkSession.conf.get(key, None) or value
            for key, value in _STATE_STORE_CONF.items()
        }
        if partitions:
            options["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(raw_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session config at startup, so the overrides are needed only until then.
        with configured(raw_df.sparkSession, options):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""


def collect_distinct_days(df: DataFrame, day_expr: str = "day") -> set:
    """Collect the distinct values of ``day_expr``, which a batch uses for partition pruning."""
    return {row[0] for row in df.selectExpr(day_expr).distinct().collect()}


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, however late its duplicates arrive.

    Streaming deduplication sends all rows for a key to one task. To limit skew from hot keys, a first
    pass salts the key with the input partition ID, so that task gets at most one row per partition.
    """
    salted_df = stream_df.withColumn("_salt", spark_partition_id())
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


def distinct_stream_rows(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    For narrow rows this takes one shuffle and one state entry where :func:`deduplicate_stream` takes
    two, because partial aggregation removes duplicates map-side. The aggregation emits every row that
    a batch updates, and a row is new if all its occurrences share one batch timestamp. A replayed
    batch keeps its original timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_unseen"))
        .filter("_unseen")
        .drop("_unseen")
    )
