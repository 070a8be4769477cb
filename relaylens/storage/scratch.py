"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet tables. Unlike cached blocks these outlive any executor, and unlike
RDD checkpoints they give later steps column pruning and the true sizes to plan joins with.
Everything that one Spark application writes lies under ``relaylens-<application id>``.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from relaylens.session import configured
from relaylens.storage.files import PARQUET_OPTIONS, Folder

_pending_cleanup: ContextVar[list[Folder]] = ContextVar("steps_to_clear")
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="relaylens-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{shared_folder(spark).rstrip('/')}/relaylens-{app_id}/{label}-{uuid4().hex}"
    )


@contextmanager
def clearing_steps() -> Iterator[None]:
    """On exit, delete only the directories that :func:`materialize` created within the block.

    DataFrames that depend on those directories must be written or collected inside the block.
    """
    scratch_dirs: list[Folder] = []
    token = _pending_cleanup.set(scratch_dirs)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage, for results that are read more than once.

    The upstream shuffle files are never read again, so Spark is configured to clean them up immediately.
    """
    path = scratch_path(df.sparkSession, "step")
    with configured(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        df.write.options(**PARQUET_OPTIONS).parquet(path, mode="errorifexists")
    _pending_cleanup.get([]).append(Folder(df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate ``metrics`` computed over the result.

    An ``Observation`` would avoid the second job, but in Spark 4.1 it leaves the session
    unserializable, which breaks MLlib models that keep a training summary.
    """
    materialized_df = materialize(df)
    [metrics_row] = materialized_df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    ).collect()
    return materialized_df, metrics_row.asDict()
