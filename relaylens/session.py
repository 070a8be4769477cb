"""Spark session setup tuned for this library. These settings affect performance, not results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Iterations and micro-batches generate identical code, so let them reuse it from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid rendering the full plan after every stage and capturing the Python call site of every column.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _local_mode_conf(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Payloads compress well and are costly to parse, so even a small file is worth splitting.
        "spark.sql.files.openCostInBytes": "512k",
        # File creation dominates small writes to many date partitions, so spread it across cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Listing local files is faster on the driver than in a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def start_session(
    local_cores: int | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with ``local_cores`` threads, or use the ``spark-submit`` master if unset."""
    options = {
        **RECOMMENDED_CONF,
        **(_local_mode_conf(local_cores) if local_cores else {}),
    }
    options.update(config or {})
    return SparkSession.builder.appName("relaylens").config(map=options).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
