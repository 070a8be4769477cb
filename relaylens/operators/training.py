"""Training data preparation for MLlib."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_ROWS_PER_PARTITION = 50_000


def repartition_for_training(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort deterministically by the unique ``keys``, given an approximate ``row_count``.

    MLlib draws random numbers per partition and in row order. This layout makes a seeded model
    reproducible across clusters, input file layouts and task retries.
    """
    return df.repartition(
        row_count // _ROWS_PER_PARTITION + 1, *keys
    ).sortWithinPartitions(*keys)
