"""Ordered window calculations that avoid putting all rows of a key in one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
)

from relaylens.functions.sql import select_from
from relaylens.functions.times import time_bucket, utc_day
from relaylens.operators.joins import lookup_join
from relaylens.storage.scratch import materialize

_SEQUENCE_CHUNK_SIZE = 1000


def minute_bucket(timestamp: str) -> str:
    """Build a one-minute bucket expression: fine enough for bot traffic, with only 1,440 buckets a day."""
    return time_bucket(timestamp, 60)


def minute_and_day_buckets(timestamp: str) -> tuple[str, str]:
    """Build bucket expressions for :func:`with_lag` that distribute both bursts and years of history."""
    return minute_bucket(timestamp), utc_day(timestamp)


def with_previous_sql(
    rows: str, keys: str, order: str, value: str, slicings: Sequence[str]
) -> str:
    """Build the SQL query for :func:`with_lag` over the relation ``rows``, for view definitions."""
    query = f"SELECT *, if(false, {value}, NULL) AS previous, true AS _first, true AS _last FROM {rows}"
    for bucket_expr in (*slicings, "0"):
        # Only boundary rows move to coarser buckets. Rows with both neighbours resolved stay in their finest bucket.
        partition_exprs = f"if(_first OR _last, {bucket_expr}, NULL), if(_first OR _last, NULL, array({slicings[0]}))"
        window = f"OVER (PARTITION BY {keys}, {partition_exprs} ORDER BY {order})"
        query = f"""
            SELECT * EXCEPT (previous, _first, _last, _lagged, _opens, _closes),
                   if(_first, _lagged, previous) AS previous,
                   _first AND _opens AS _first, _last AND _closes AS _last
            FROM (
                SELECT *, lag({value}) {window} AS _lagged, lag(false, 1, true) {window} AS _opens,
                       lead(false, 1, true) {window} AS _closes
                FROM ({query})
            )
        """
    return f"SELECT * EXCEPT (_first, _last) FROM ({query})"


def with_lag(
    rows: DataFrame, keys: str, order: str, value: str, slicings: Sequence[str]
) -> DataFrame:
    """Add ``previous``, which equals ``lag(value) OVER (PARTITION BY keys ORDER BY order)``.

    All expressions are SQL strings, and ``order`` must have no ties within a key. ``slicings`` lists
    bucket expressions from finest to coarsest. Each must group consecutive rows, for example by
    minute. The lag is first computed within each bucket. Only the first and last rows of a bucket
    move on to the next coarser level, and finally to a window over the whole key.
    """
    return select_from(rows, with_previous_sql, keys, order, value, slicings)


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per key by ``order``, including the current row.

    Rows are range-partitioned, so a skewed key spans many similarly sized partitions. Each computes a
    local running total and adds an offset from the preceding partitions. If ``keys`` is empty, the sum
    runs over all rows. Tied rows cannot be split across partitions, so aggregate them first.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    local_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    local_total = coalesce(
        F.sum(value).over(local_window.rowsBetween(Window.unboundedPreceding, 0)),
        lit(0),
    )
    if len(partitioned.inputFiles()) <= 1:
        return partitioned.withColumn(output_col, local_total).drop("_range")
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can appear in earlier partitions, so this has at most one row per partition.
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *keys, "_range", F.sum("_subtotal").over(offset_window).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        lookup_join(partitioned, broadcast(offsets), *keys, "_range")
        .withColumn(output_col, local_total + coalesce("_carried", lit(0)))
        .drop("_range", "_carried")
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key by ``order``, distributing skewed keys across partitions."""
    return with_running_total(rows, keys, order, lit(1), output_col)


def explode_range(rows: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Explode each row over the integers from 1 to ``end_col``, splitting long ranges across tasks."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1, {end_col}, {_SEQUENCE_CHUNK_SIZE})) AS _from"
    ).hint("rebalance")
    sequence_expr = (
        f"sequence(_from, least(_from + {_SEQUENCE_CHUNK_SIZE - 1}, {end_col}))"
    )
    return chunks.selectExpr(
        "* EXCEPT (_from)", f"explode({sequence_expr}) AS {output_col}"
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles per key using the nearest-rank method.

    ``histogram`` has one row per key and non-null ``value``, with its frequency in ``count_col``.
    ``percentiles`` maps output column names to integer percentiles.
    """
    cumulative = with_running_total(
        histogram, keys, [value], col(count_col), "_reached"
    )
    totals = cumulative.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    return (
        lookup_join(cumulative, totals, *keys)
        .groupBy(*keys)
        .agg(
            *(
                expr(
                    f"min({value}) FILTER (WHERE _reached * 100 >= _total * {percentile:d})"
                ).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )
