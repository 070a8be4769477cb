"""Task size limits for stages that sort full events.

A parsed event takes about ten times its on-disk size in memory. Spark's default file split is too
large for that, and with a fixed number of shuffle partitions each one grows with the table.
"""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from relaylens.session import configured
from relaylens.storage.files import Folder

TASK_BYTES = 32 << 20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap input splits at ``TASK_BYTES`` within the block. Reads are rounded to whole row groups."""
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    split_bytes = int(size) * 1024 ** "bkmgtp".index(unit or "b")
    return configured(
        spark, {_MAX_PARTITION_BYTES_KEY: str(min(split_bytes, TASK_BYTES))}
    )


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate one task per ``TASK_BYTES`` of input files, listing directories without opening any file."""
    files = [unquote(uri).rpartition("/") for df in inputs for uri in df.inputFiles()]
    sizes = {
        dir_path: Folder(inputs[0].sparkSession, dir_path).data_files()
        for dir_path in {file[0] for file in files}
    }
    return ceil(
        sum(sizes[dir_path].get(name, 0) for dir_path, _, name in files) / TASK_BYTES
    )


def _session_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Apply :func:`limit_split_size` and raise the shuffle partition count if ``inputs`` need more."""
    spark = inputs[0].sparkSession
    num_partitions = str(max(estimate_task_count(*inputs), _session_partitions(spark)))
    with limit_split_size(spark), configured(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: num_partitions,
            _INITIAL_PARTITIONS_KEY: num_partitions,
        },
    ):
        yield


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition file-backed ``rows`` by ``keys`` into enough partitions for their size, whenever they are read."""
    num_tasks = estimate_task_count(rows)
    return (
        rows.repartition(num_tasks, *keys)
        if num_tasks > _session_partitions(rows.sparkSession)
        else rows.repartition(*keys)
    )
