"""Seeds: small, manually maintained CSV files that are loaded into tables."""

from pyspark.sql import DataFrame, SparkSession

# Standard CSV: quotes are escaped by doubling, fields may span lines and whitespace is preserved.
SEED_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed file. Empty fields become null; a mismatched header or malformed value fails the read."""
    reader = spark.read.schema(schema).options(
        **SEED_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path).replace("", None)
