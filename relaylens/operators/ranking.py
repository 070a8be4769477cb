"""Top-N per group and deduplication operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit in each map task before the shuffle (for limits up to 1,000 by default),
    so even a skewed key shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Null keys are grouped like any other value."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``version_columns`` descending with nulls last."""
    return first_per_key(df, keys, [desc(column) for column in version_columns])


def first_per_key_sql(relation: str, keys: str, order: str) -> str:
    """Build the SQL equivalent of :func:`first_per_key` over ``relation``, for view definitions."""
    return f"""
        SELECT * EXCEPT (_place)
        FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _place FROM {relation})
        WHERE _place = 1
    """
