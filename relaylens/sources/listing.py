"""File listing and pruning based on paths, sizes and modification times, without opening files.

A backfill writes new rows to an old partition, so a lookback cannot prune by ingestion date. It can
skip a file, however, once its latest arrival time is recorded and the file has not changed since.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.functions.times import utc_day_start
from relaylens.storage.files import Folder
from relaylens.storage.sink import UpsertSink

RAW_SCHEMA = "payload STRING, arrived_at TIMESTAMP, ingestion_date DATE"

_FILE_HASH_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a table's files with their ``path``, current metadata hash (``file``) and partition date (``day``)."""
    day_sql = r"try_cast(regexp_extract(path, r'/ingestion_date=([^/]+)/[^/]+$') AS DATE) AS day"
    unpartitioned_sql = "NOT path RLIKE '/ingestion_date=[^/]+/[^/]+$' AS unfiled"
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.selectExpr("path", _FILE_HASH_EXPR, day_sql, unpartitioned_sql)


def _arrivals_table(spark: SparkSession, source: str) -> UpsertSink:
    return UpsertSink(
        spark, f"{source.rstrip('/')}.arrivals", "file BIGINT, latest TIMESTAMP"
    )


def _read_excluding_files(
    spark: SparkSession, source: str, excluded_files: DataFrame
) -> DataFrame:
    paths = [
        row.path
        for row in list_files(spark, source)
        .join(excluded_files, "file", "left_anti")
        .collect()
    ]
    if not paths:
        return spark.createDataFrame([], RAW_SCHEMA).limit(0)
    options = (
        {"basePath": source}
        if any("/ingestion_date=" in path for path in paths)
        else {}
    )
    return spark.read.schema(RAW_SCHEMA).options(**options).parquet(*paths)


def record_arrivals(spark: SparkSession, source: str) -> None:
    """Record the latest arrival time of each new or changed raw file in ``<source>.arrivals``."""
    arrivals = _arrivals_table(spark, source)
    rows = _read_excluding_files(spark, source, arrivals.read())
    if rows.inputFiles():
        arrivals.append(
            rows.selectExpr(_FILE_HASH_EXPR, "arrived_at")
            .groupBy("file")
            .agg(F.max("arrived_at").alias("latest"))
        )


def read_arrived_since(spark: SparkSession, source: str, since: date) -> DataFrame:
    """Read a raw table, skipping files with no arrivals on or after ``since`` according to :func:`record_arrivals`."""
    arrivals = _arrivals_table(spark, source)
    if not Folder(spark, arrivals.path).exists():
        return spark.read.schema(RAW_SCHEMA).parquet(source)
    return _read_excluding_files(
        spark,
        source,
        arrivals.read().filter(f"(latest >= {utc_day_start(since)}) IS NOT TRUE"),
    )
