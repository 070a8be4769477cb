"""Build the models in the session's catalog and run their data tests."""

import logging
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from relaylens.functions.sql import identifier, literal
from relaylens.loads import flat
from relaylens.operators.joins import union_by_name
from relaylens.plans.clock import install_clock
from relaylens.plans.columns import DESCRIPTIONS
from relaylens.plans.data_tests import measure_models, get_not_null_results
from relaylens.plans.declarations import Declaration
from relaylens.plans.registry import MODELS, Model, select_models
from relaylens.plans.targets import (
    RAW_SCHEMA_NAME,
    Target,
    materialization,
    register_table,
    register_view,
    store_table,
)
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.flatten import flatten_sql
from relaylens.sources.listing import RAW_SCHEMA
from relaylens.sources.parsed import flat_table
from relaylens.sources.tables import HISTORY
from relaylens.storage.scratch import materialize

log = logging.getLogger(__name__)

_SOURCE = identifier(RAW_SCHEMA_NAME, HISTORY)
_TEST_RESULTS_SCHEMA = "model STRING, column_name STRING, test_name STRING, description STRING, failures BIGINT"


@dataclass(frozen=True)
class BuildReport:
    """Build results: one row per model, one row per test, and the overall pass/fail status."""

    models: DataFrame
    tests: DataFrame
    passed: bool


def published_name(model: Model, target: Target) -> str:
    """Return the quoted, schema-qualified name of ``model`` on ``target``."""
    return identifier(target.schema_for(model.custom_schema), model.name)


def publish(
    spark: SparkSession,
    source_path: str,
    target: Target,
    settings: Settings = DEFAULTS,
    selection: Iterable[str] | None = None,
    full_refresh: bool = False,
    strategy: flat.Strategy = flat.Strategy.REPLACE_DAYS,
    as_tables: Collection[str] = (),
    declarations: Collection[Declaration] = (),
) -> None:
    """Publish the selected models in dependency order.

    The views are plain catalog views: any session on the same metastore can query them without
    this library. They embed the dates from ``settings``, so their lookback windows advance with each
    daily build, unless ``settings.rolling`` makes them follow the target's clock function. Columns use
    the built-in descriptions unless ``declarations`` overrides them.
    The flat table is loaded incrementally if it was loaded before and ``full_refresh`` is false.

    Views are recomputed on every query. Models in ``as_tables`` are instead materialized as tables
    once per build, which suits models that dashboards query frequently.
    """
    models = select_models(selection)
    if unselected := set(as_tables) - {model.name for model in models}:
        raise ValueError(
            f"only selected models can be stored as tables, not {', '.join(sorted(unselected))}"
        )
    target.create_schema(spark, RAW_SCHEMA_NAME)
    register_table(spark, _SOURCE, source_path, RAW_SCHEMA)
    settings = _with_clock(spark, target, settings)
    for model in models:
        schema = target.schema_for(model.custom_schema)
        name = published_name(model, target)
        target.create_schema(spark, schema)
        if model.view:
            query = model.view(*_get_model_inputs(model, target, settings), settings)
            df = spark.sql(query)
            descriptions = _get_column_descriptions(model, df.columns, declarations)
            if model.name in as_tables:
                store_table(df, target, schema, model.name, descriptions)
            else:
                register_view(spark, name, query, descriptions)
        else:
            table = flat_table(spark, target.table_path(schema, model.name))
            if full_refresh or not flat.was_loaded(table):
                flat.full_refresh(table, spark.table(_SOURCE), settings)
            else:
                flat.load_incremental(table, spark.table(_SOURCE), strategy)
            register_table(spark, name, table.path, table.schema, table.partition_by)
        log.info("published the %s %s", materialization(spark, name), name)


@contextmanager
def sharing_extracts(
    spark: SparkSession, target: Target, settings: Settings, names: Iterable[str]
) -> Iterator[None]:
    """Cache the extracts of the named views, published with ``settings``, so each is parsed only once.

    Caching is used because Spark substitutes a cached relation into any view plan that contains it,
    which it cannot do with a materialized intermediate result. The extracts stay on executor disks
    until the context exits, and the catalog is unchanged.
    """
    settings = _with_clock(spark, target, settings)
    relations = {_get_model_source(MODELS[name], settings) for name in names}
    extracts = [
        spark.sql(relation).persist(StorageLevel.DISK_ONLY)
        for relation in sorted(relations)
    ]
    try:
        # Warm the cache so that concurrent readers do not each compute the extracts.
        union_by_name(*extracts).count()
        yield
    finally:
        for extract in extracts:
            extract.unpersist()


def inspect_published(
    spark: SparkSession,
    target: Target,
    selection: Iterable[str] | None = None,
    not_null: Collection[str] = (),
    settings: Settings | None = None,
) -> BuildReport:
    """Count rows and run data tests on the selected models in the catalog. All tests run even if some fail.

    ``not_null`` lists additional columns to test, each as ``model.column``. If the ``settings`` used
    to publish the models are provided, views with a common extract parse the source only once.
    """
    models = select_models(selection)
    lazy_metrics = measure_models(
        {model.name: spark.table(published_name(model, target)) for model in models},
        not_null,
    )
    if settings and (
        extract_models := [model.name for model in models if model.extract]
    ):
        # Run the other models first, so their shuffle files are cleaned up before the extracts use the disks.
        other_metrics = materialize(
            lazy_metrics.filter(~col("model").isin(extract_models))
        )
        with sharing_extracts(spark, target, settings, extract_models):
            metrics = union_by_name(
                other_metrics,
                materialize(lazy_metrics.filter(col("model").isin(extract_models))),
            )
    else:
        metrics = materialize(lazy_metrics)
    tests = get_not_null_results(metrics)
    results = tests.collect()
    for result in results:
        level = logging.INFO if result.passed else logging.WARNING
        log.log(
            level,
            "%s.%s has %d nulls",
            result.model,
            result.column_name,
            result.failures,
        )
    passed = all(result.passed for result in results)
    log.info(
        "%d tests ran on %s and the run %s",
        len(results),
        target.name,
        "passed" if passed else "failed",
    )

    catalog_entries = ", ".join(
        f"{literal(model.name)}, struct({literal(target.schema_for(model.custom_schema))} AS schema_name,"
        f" {literal(materialization(spark, published_name(model, target)))} AS materialization)"
        for model in models
    )
    summary = metrics.selectExpr(
        "*", f"map({catalog_entries})[model] AS place"
    ).selectExpr(
        "model",
        "place.*",
        "row_count",
        "bigint(size(nulls)) AS tests_run",
        "bigint(size(array_remove(map_values(nulls), 0))) AS tests_failed",
    )
    return BuildReport(summary, tests, passed)


def run_declared_tests(
    spark: SparkSession, target: Target, declarations: Collection[Declaration]
) -> DataFrame:
    """Run the declared tests and return one materialized result row per test.

    Each row includes the column's catalog description and the number of failing rows. All tests run,
    and failures are reported, not raised. A model with several tests has its tested columns
    materialized first, so it is computed only once.
    """

    def read_model(model_name: str) -> DataFrame:
        return spark.table(published_name(select_models([model_name])[0], target))

    results = [spark.createDataFrame([], _TEST_RESULTS_SCHEMA).limit(0)]
    for model_name in sorted({decl.model for decl in declarations}):
        tests = [
            (decl.column, test)
            for decl in declarations
            if decl.model == model_name
            for test in decl.tests
        ]
        model_df = read_model(model_name).select(
            *sorted({identifier(column) for column, _ in tests})
        )
        input_df = materialize(model_df) if len(tests) > 1 else model_df
        for column, test in tests:
            values = input_df.selectExpr(f"{identifier(column)} AS value", "1L AS rows")
            results.append(
                test.failing(values, read_model).select(
                    lit(model_name).alias("model"),
                    lit(column).alias("column_name"),
                    lit(test.name).alias("test_name"),
                    lit(model_df.schema[column].metadata.get("comment"))
                    .cast("string")
                    .alias("description"),
                    zeroifnull(F.sum("rows")).alias("failures"),
                )
            )
    return materialize(
        union_by_name(*results).selectExpr("*", "failures = 0 AS passed")
    )


def _with_clock(spark: SparkSession, target: Target, settings: Settings) -> Settings:
    return (
        replace(settings, clock=install_clock(spark, target))
        if settings.rolling
        else settings
    )


def _get_model_inputs(model: Model, target: Target, settings: Settings) -> list[str]:
    if model.reads:
        return [
            published_name(MODELS[dependency], target) for dependency in model.reads
        ]
    return [_get_model_source(model, settings)]


def _get_model_source(model: Model, settings: Settings) -> str:
    sightings = f"({flatten_sql(_SOURCE, model.body, model.kinds)})"
    return f"({model.extract(sightings, settings)})" if model.extract else sightings


def _get_column_descriptions(
    model: Model, columns: list[str], declarations: Iterable[Declaration]
) -> dict[str, str | None]:
    overrides = {
        decl.column: decl.description
        for decl in declarations
        if decl.model == model.name
    }
    if unknown_columns := overrides.keys() - set(columns):
        raise ValueError(
            f"{model.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    return {column: DESCRIPTIONS.get(column) for column in columns} | overrides
