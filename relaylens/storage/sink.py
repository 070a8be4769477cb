"""A Parquet sink that applies each batch of upserts and deletes exactly once."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from relaylens.operators.ranking import latest_per_key
from relaylens.storage.files import NULL_PARTITION, PARQUET_OPTIONS, Folder
from relaylens.storage.sizing import repartition_by_size

_BATCH_RANGE_PATTERN = re.compile(r"(\d{12})-(\d{12})")


@dataclass(frozen=True)
class UpsertSink:
    """A merge-on-read table with one directory per batch, containing only the rows that the batch changed.

    Reads deduplicate on ``keys``, keeping the row with the highest ``version``; a table without keys
    is append-only. Write cost is proportional to the changed rows, whereas partition overwrites would
    rewrite the whole table when keys are scattered. A directory becomes visible once its write has
    finished, and no write touches another batch's directory, so a crash leaves existing rows intact.

    Every ``merge_every`` batches are compacted into an additional directory, and compacted directories
    are in turn compacted the same way. Write amplification is therefore logarithmic, and reads open few
    directories. Each is partitioned by the numeric or date column ``partition_by``, which must be one
    of the keys if there are any.

    Set ``bulky`` for wide rows that are unique per key within each batch. Map-side deduplication gains
    nothing there, so reads sort only after the shuffle, with a task count that scales with size on disk.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    version: Sequence[str] = ("batch",)
    partition_by: str | None = None
    merge_every: int = 16
    bulky: bool = False

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's changes, overwriting them on replay. A row with ``deleted`` set to true deletes its key."""
        self._store(
            batch_id, batch_id, df.withColumn("batch", lit(batch_id).cast("long"))
        )
        num_batches = 1
        while (batch_id + 1) % (num_batches * self.merge_every) == 0:
            num_batches *= self.merge_every
        if num_batches > 1:
            first_id = batch_id + 1 - num_batches
            earlier_paths = [
                path
                for path in self._live_folders(batch_id)
                if path >= self._folder(first_id, first_id)
            ]
            compacted_df = self._latest(
                self._load([*earlier_paths, self._folder(batch_id, batch_id)])
            )
            self._store(
                first_id,
                batch_id,
                (
                    compacted_df
                    if first_id
                    else compacted_df.filter("deleted IS NOT TRUE")
                ),
            )

    def append(self, df: DataFrame) -> None:
        """Store changes as a batch that has never been begun. A folder that holds other data is refused."""
        names = [
            name
            for name in Folder(self.spark, self.path).names()
            if not name.startswith(("_", "."))
        ]
        if not all(map(_BATCH_RANGE_PATTERN.fullmatch, names)):
            raise ValueError(
                f"{self.path} holds other data and is left as it is; name a new folder"
            )
        self.write(max((last_id + 1 for _, last_id in self._spans()), default=0), df)

    def read(
        self, before: int | None = None, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``. Scan only ``partitions`` if given."""
        latest_df = self._latest(self._load(self._live_folders(before), partitions))
        return latest_df.filter("deleted IS NOT TRUE").drop("deleted", "batch")

    def history(self) -> DataFrame:
        """Return the current rows and any superseded versions not yet compacted away, without a shuffle."""
        return self._load(self._live_folders(None)).drop("deleted", "batch")

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by one batch."""
        return self._load([self._folder(batch_id, batch_id)]).drop("deleted", "batch")

    def _folder(self, first_id: int, last_id: int) -> str:
        return f"{self.path}/{first_id:012d}-{last_id:012d}"

    def _store(self, first_id: int, last_id: int, df: DataFrame) -> None:
        writer = df.write
        if self.partition_by:
            partitioned_df = df.withColumn("part", col(self.partition_by))
            writer = partitioned_df.hint("rebalance", "part").write.partitionBy("part")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**PARQUET_OPTIONS).parquet(
            self._folder(first_id, last_id), mode="overwrite"
        )

    def _spans(self) -> list[tuple[int, int]]:
        """Return each directory's first and last batch ID, ordered newest first, then by widest range."""
        matches = (
            _BATCH_RANGE_PATTERN.fullmatch(name)
            for name in Folder(self.spark, self.path).names()
        )
        return sorted(
            ((int(m[1]), int(m[2])) for m in matches if m),
            key=lambda bounds: (-bounds[1], bounds[0]),
        )

    def _live_folders(self, before: int | None) -> list[str]:
        paths = []
        for first_id, last_id in self._spans():
            if (before is None or last_id < before) and Folder(
                self.spark, self._folder(first_id, last_id)
            ).holds("_SUCCESS"):
                paths.append(self._folder(first_id, last_id))
                before = first_id
        return paths

    def _load(
        self, paths: Sequence[str], partitions: Collection[object] | None = None
    ) -> DataFrame:
        if partitions is not None:
            dir_names = {
                f"part={NULL_PARTITION if value is None else value}"
                for value in partitions
            }
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in Folder(self.spark, path).names()
                if name in dir_names
            ]
        schema = f"{self.schema}, deleted BOOLEAN, batch BIGINT"
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df
        return latest_per_key(
            repartition_by_size(df, *self.keys) if self.bulky else df,
            self.keys,
            self.version,
        )
