"""A Parquet table with one partition column."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, spark_partition_id

from relaylens.storage.changes import ChangeLog
from relaylens.storage.files import NULL_PARTITION, PARQUET_OPTIONS, Folder
from relaylens.storage.sizing import limit_split_size

_TABLE_MARKER = "_relaylens_table"
# Minimum rows that justify a separate file, and maximum rows that a scan task should sort.
_FILE_ROWS = 10_000
_TASK_ROWS = 300_000

type Conversion = Callable[[DataFrame], DataFrame] | None


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table that any engine can read. Supports one writer at a time.

    Spark stages the output of every write and commits it only once all tasks have succeeded, so
    a lost executor or a failed job leaves no partial files in the table. A marker file identifies
    the directory as a table before its first write. A directory that contains other data, such as
    a source path passed by mistake, is never written to.

    Writes shuffle rows by the partition column. A transformation that widens rows can be passed as
    ``transform`` to run after that shuffle. Set ``bulky`` for wide rows that are cheaper to rescan
    than to shuffle. The write then checks the data distribution first, and skips the shuffle for
    partitions whose rows are already well clustered in the input tasks.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    cluster_by: str
    bulky: bool = False

    def create(self) -> None:
        """Create an empty table or, if it already exists, complete any interrupted change."""
        table_dir = Folder(self.spark, self.path)
        if table_dir.holds(_TABLE_MARKER):
            self.changes().finish()
            return
        if any(not name.startswith(("_", ".")) for name in table_dir.names()):
            raise ValueError(
                f"{self.path} holds other data and is left as it is; name a new folder"
            )
        table_dir.mark(_TABLE_MARKER)

    def changes(self) -> ChangeLog:
        """Return the change log used to add and remove individual files."""
        return ChangeLog(Folder(self.spark, self.path))

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the table, listing files only in ``partitions`` if given. A missing table reads as empty."""
        if partitions is None:
            paths = [self.path] if Folder(self.spark, self.path).exists() else []
        else:
            paths = sorted(
                set(map(self._folder, partitions))
                & set(map(self._folder, self.stored_partitions()))
            )
        if not paths:
            return self._no_rows()
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def stored_partitions(self) -> list[str | None]:
        """Return the partition values as strings, using only the directory names."""
        prefix = f"{self.partition_by}="
        names = Folder(self.spark, self.path).names()
        values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return [None if value == NULL_PARTITION else value for value in values]

    def partitions_of(self, df: DataFrame) -> set[object]:
        """Collect the distinct partition values in ``df``: one value per day."""
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def replace_all(self, df: DataFrame, transform: Conversion = None) -> None:
        """Overwrite the whole table with ``df``. The old rows stay readable until the new ones are written."""
        stale_partitions = set(self.stored_partitions())
        if stale_partitions:
            stale_partitions -= self.partitions_of(
                df.select(col(self.partition_by).cast("string"))
            )
        self.replace_partitions(df, transform)
        if stale_partitions:
            for partition in self.partitions_of(self.read(stale_partitions)):
                self.empty_partition(partition)

    def replace_partitions(self, df: DataFrame, transform: Conversion = None) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
        with self._writing(df, transform) as writer:
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )

    def empty_partition(self, partition: object) -> None:
        """Truncate one partition, which :meth:`replace_partitions` cannot do."""
        self.create()
        self._no_rows().drop(self.partition_by).write.parquet(
            self._folder(partition), mode="overwrite"
        )

    def append(self, df: DataFrame, transform: Conversion = None) -> None:
        """Append ``df`` to the table."""
        with self._writing(df, transform) as writer:
            writer.parquet(self.path, mode="append")

    def append_once(self, label: str, df: DataFrame) -> bool:
        """Append ``df`` with ``label`` as the idempotency key. Return False if it was already committed."""
        self.create()
        if self.changes().has(label):
            return False
        with self._writing(df, None) as writer:
            self.changes().make(label, writer)
        return True

    @contextmanager
    def _writing(
        self, df: DataFrame, transform: Conversion
    ) -> Iterator[DataFrameWriter]:
        self.create()
        with limit_split_size(df.sparkSession):
            rebalanced_df = self._spread(df)
            sorted_df = (
                transform(rebalanced_df) if transform else rebalanced_df
            ).sortWithinPartitions(self.partition_by, self.cluster_by)
            yield sorted_df.write.partitionBy(self.partition_by).options(
                **PARQUET_OPTIONS
            )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition gets one file and a large one is split across tasks."""
        clustered_partitions = self._gathered_partitions(df) if self.bulky else []
        if not clustered_partitions:
            return df.hint("rebalance", self.partition_by)
        partition_col = col(self.partition_by)
        unclustered_df = df.filter(
            partition_col.isNull() | ~partition_col.isin(clustered_partitions)
        )
        return df.filter(partition_col.isin(clustered_partitions)).union(
            unclustered_df.hint("rebalance", self.partition_by)
        )

    def _gathered_partitions(self, df: DataFrame) -> list[object]:
        """Return the partitions that can skip the shuffle without causing small files or oversized tasks."""
        task_partitions_df = df.select(
            self.partition_by, spark_partition_id().alias("_task")
        )
        clustering_df = (
            task_partitions_df.groupBy(self.partition_by, "_task")
            .agg(count("*").alias("_rows"))
            .withColumn("_task_rows", F.sum("_rows").over(Window.partitionBy("_task")))
            .groupBy(self.partition_by)
            .agg(
                (
                    (avg("_rows") >= _FILE_ROWS) & (F.max("_task_rows") <= _TASK_ROWS)
                ).alias("_stays")
            )
        )
        return [
            partition
            for partition, is_clustered in clustering_df.collect()
            if is_clustered and partition is not None
        ]

    def _folder(self, partition: object) -> str:
        return f"{self.path}/{self.partition_by}={NULL_PARTITION if partition is None else partition}"

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)
