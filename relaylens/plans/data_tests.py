"""Data quality tests for models. Failures are reported as rows, never raised as exceptions."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from relaylens.functions.sql import identifier, literal
from relaylens.operators.joins import union_by_name
from relaylens.plans.registry import MODELS


def _measure_model(
    model_name: str, df: DataFrame, not_null: Sequence[str]
) -> DataFrame:
    null_count_entries = ", ".join(
        f"{literal(column)}, count_if({identifier(column)} IS NULL)"
        for column in not_null
    )
    return df.selectExpr(
        f"{literal(model_name)} AS model",
        "count(*) AS row_count",
        f"CAST(map({null_count_entries}) AS MAP<STRING, BIGINT>) AS nulls",
    )


def measure_models(
    models: Mapping[str, DataFrame], not_null: Collection[str] = ()
) -> DataFrame:
    """Compute each model's row count and the null counts of its tested columns in a single pass.

    Covers the model's built-in not-null columns plus those listed in ``not_null`` as ``model.column``.
    """
    columns_by_model = {name: dict.fromkeys(MODELS[name].not_null) for name in models}
    for qualified_column in not_null:
        name, _, column = qualified_column.partition(".")
        if name not in models or column not in models[name].columns:
            raise ValueError(f"{qualified_column!r} is no column of a selected model")
        columns_by_model[name][column] = None
    return union_by_name(
        *(
            _measure_model(name, df, list(columns_by_model[name]))
            for name, df in models.items()
        )
    )


def get_not_null_results(metrics: DataFrame) -> DataFrame:
    """Return one row per model and tested column, with its ``failures`` count and ``passed`` flag."""
    results = metrics.selectExpr("model", "explode(nulls) AS (column_name, failures)")
    return results.selectExpr("*", "failures = 0 AS passed")
