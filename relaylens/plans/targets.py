"""Deployment targets and catalog registration of their schemas, tables and views."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from relaylens.functions.sql import identifier, literal
from relaylens.sources.seeds import read_seed
from relaylens.storage.files import PARQUET_OPTIONS, Folder

PRODUCTION = "prod"
RAW_SCHEMA_NAME = "raw"

type Descriptions = Mapping[str, str | None]


@dataclass(frozen=True)
class Target:
    """A deployment target for a build. Tables are stored under ``location``, one directory per schema."""

    name: str
    location: str
    default_schema: str = "analytics"
    shared_schemas: Collection[str] = ("shared",)

    def schema_for(self, custom_schema: str | None) -> str:
        """Resolve a model's ``custom_schema`` to its schema name on this target.

        Shared schemas have the same name on every target. Production has one schema per layer, while
        all other targets put their models in the default schema.
        """
        if custom_schema is None:
            return self.default_schema
        layer = custom_schema.strip()
        if layer in {schema.strip() for schema in self.shared_schemas}:
            return layer
        return (
            f"{self.default_schema}_{layer}"
            if self.name == PRODUCTION
            else self.default_schema
        )

    def create_schema(self, spark: SparkSession, schema: str) -> None:
        """Create ``schema`` in the catalog if it does not exist."""
        location_sql = literal(Folder(spark, f"{self.location}/{schema}").uri())
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)} LOCATION {location_sql}"
        )

    def table_path(self, schema: str, table: str) -> str:
        """Return the storage path of a table written by the build."""
        return f"{self.location}/{schema}/{table}"


def materialization(spark: SparkSession, name: str) -> str:
    """Return ``"view"`` or ``"table"`` for the catalog entry ``name``."""
    return "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"


def _check_replaceable(spark: SparkSession, name: str) -> str | None:
    """Return the materialization of ``name``, or None if it does not exist.

    Raise unless it is a view or an external table, since dropping a managed table deletes its files.
    """
    if not spark.catalog.tableExists(name):
        return None
    if spark.catalog.getTable(name).tableType not in ("VIEW", "EXTERNAL"):
        raise ValueError(
            f"{name} exists and is not an external table; it is left as it is"
        )
    return materialization(spark, name)


def _comment_clause(column: str, descriptions: Descriptions) -> str:
    return (
        ""
        if descriptions.get(column) is None
        else f"COMMENT {literal(descriptions[column])}"
    )


def register_view(
    spark: SparkSession, name: str, query: str, descriptions: Descriptions
) -> None:
    """Create or replace the view ``name`` without modifying any data files.

    ``descriptions`` must list the output columns of ``query`` in order.
    """
    if _check_replaceable(spark, name) == "table":
        spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(
        f"{identifier(column)} {_comment_clause(column, descriptions)}"
        for column in descriptions
    )
    if None in descriptions.values():
        # Wrap columns in coalesce so pass-through columns don't inherit the upstream view's comments.
        select_list = ", ".join(
            f"coalesce({column}) AS {column}"
            for column in map(identifier, descriptions)
        )
        query = f"SELECT {select_list} FROM ({query})"
    spark.sql(f"CREATE OR REPLACE VIEW {name} ({columns_ddl}) AS {query}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    partition_by: str | None = None,
) -> None:
    """Register the Parquet files in ``path`` as the external table ``name`` without modifying any data files."""
    if existing_type := _check_replaceable(spark, name):
        spark.sql(f"DROP {existing_type.upper()} {name}")
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet {partition_clause} LOCATION {literal(Folder(spark, path).uri())}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def store_table(
    df: DataFrame, target: Target, schema: str, table: str, descriptions: Descriptions
) -> DataFrame:
    """Create or replace a catalog table from ``df`` and return the table.

    Data is written to a new timestamped directory, and the catalog is updated once the write completes.
    A failed write therefore leaves the table unchanged, and running queries can still read the old files.
    """
    spark = df.sparkSession
    name = identifier(schema, table)
    output_path = (
        f"{target.table_path(schema, table)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    df.write.options(**PARQUET_OPTIONS).parquet(output_path)
    target.create_schema(spark, schema)
    columns_ddl = ", ".join(
        f"{identifier(column)} {dtype} {_comment_clause(column, descriptions)}"
        for column, dtype in df.dtypes
    )
    register_table(spark, name, output_path, columns_ddl)
    return spark.table(name)


def load_seed(
    spark: SparkSession, target: Target, table: str, path: str, schema: str
) -> DataFrame:
    """Replace the table ``raw.<table>`` with the CSV seed at ``path`` and return the table.

    Seeds use the same catalog schema on every target.
    """
    return store_table(
        read_seed(spark, path, schema), target, RAW_SCHEMA_NAME, table, {}
    )
