"""The flat event table as a source: typed sightings, partitioned by ingestion date and clustered by kind.

JSON parsing is the main cost of every job. Reading this table avoids that cost and lets the scan
prune the partitions, kinds and columns that the job does not need.
"""

from collections import defaultdict
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count_if, lit

from relaylens.functions.sql import is_in
from relaylens.operators.joins import union_by_name
from relaylens.sources.flatten import BODY_FIELDS, SIGHTINGS_SCHEMA, flatten
from relaylens.sources.listing import RAW_SCHEMA, list_files
from relaylens.storage.files import Folder
from relaylens.storage.partitioned import PartitionedTable


def flat_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the flat event table at ``path``."""
    return PartitionedTable(
        spark, path, SIGHTINGS_SCHEMA, "ingestion_date", "kind", bulky=True
    )


def reconcile_days(table: PartitionedTable, raw: DataFrame) -> DataFrame:
    """Count ``stored_rows`` and ``source_rows`` per ingestion date, reading only the date column."""
    rows = union_by_name(
        table.read().select("ingestion_date", lit(True).alias("stored")),
        raw.select("ingestion_date", lit(False).alias("stored")),
    )
    return (
        rows.filter("ingestion_date IS NOT NULL")
        .groupBy("ingestion_date")
        .agg(
            count_if("stored").alias("stored_rows"),
            count_if(~col("stored")).alias("source_rows"),
        )
    )


def _file_hashes(spark: SparkSession, path: str) -> dict[date, int]:
    """Map any date to a combined metadata hash of all files that could contain its rows, without opening them."""
    partitions = (
        list_files(spark, path)
        .groupBy("day", "unfiled")
        .agg(bit_xor("file").alias("files"))
        .collect()
    )
    unpartitioned_hash = sum(row.files for row in partitions if row.unfiled)
    return defaultdict(
        lambda: unpartitioned_hash,
        {row.day: row.files ^ unpartitioned_hash for row in partitions if row.day},
    )


class Mirror:
    """A flat table that caches the parsed daily partitions of the raw table ``source``.

    Each cached partition has a marker with hashes of its source files and its own files. If a backfill
    or any other load changes either side, the marker is invalidated and the partition is parsed again.
    """

    def __init__(self, table: PartitionedTable, source: str) -> None:
        self._table = table
        self._marks = Folder(table.spark, f"{table.path}/_mirrored")
        # Hash the files before listing them for the read, so a file that arrives in between invalidates the marker.
        self._source_hashes = _file_hashes(table.spark, source)
        self._raw = table.spark.read.schema(RAW_SCHEMA).parquet(source)

    def _current_marks(self) -> dict[date, str]:
        stored_hashes = _file_hashes(self._table.spark, self._table.path)
        return {
            day: f"{day}_{self._source_hashes[day]}_{stored_hash}"
            for day, stored_hash in stored_hashes.items()
        }

    def _whole_days(self) -> list[date]:
        markers = set(self._marks.names())
        return (
            sorted(
                day
                for day, marker in self._current_marks().items()
                if marker in markers
            )
            if markers
            else []
        )

    def refresh(self) -> None:
        """Parse and overwrite the partitions that are new or have changed."""
        stale = self._raw.filter(
            f"ingestion_date IS NOT NULL AND NOT {is_in('ingestion_date', self._whole_days())}"
        )
        self._table.replace_partitions(stale, flatten)
        markers = self._current_marks()
        for day in self._table.partitions_of(stale):
            self._marks.mark(markers[day])

    def sightings(
        self, body: Collection[str] = BODY_FIELDS, kinds: Collection[int] | None = None
    ) -> DataFrame:
        """Return the same rows as ``flatten(source, body, kinds)``, parsing stale or missing partitions on read."""
        cached_days = self._whole_days()
        parsed = flatten(
            self._raw.filter(
                f"ingestion_date IS NULL OR NOT {is_in('ingestion_date', cached_days)}"
            ),
            body,
            kinds,
        )
        cached = self._table.read(cached_days).select(parsed.columns)
        return union_by_name(
            cached if kinds is None else cached.filter(is_in("kind", kinds)), parsed
        )
