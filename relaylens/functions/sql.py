"""Helpers for quoting and building Spark SQL expressions."""

import re
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame


def literal(value: str | int | date | Decimal) -> str:
    """Format ``value`` as a SQL literal of the matching type."""
    if isinstance(value, str):
        # Also escape ${name}, since Spark applies variable substitution even inside quotes.
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    return f"{value:d}"


def identifier(*parts: str) -> str:
    """Quote an identifier, such as a column name or a schema-qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def is_in(column: str, values: Iterable[str | int | date]) -> str:
    """Build an ``IN`` predicate for ``column``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def kind_weight(kind: str, weights: Mapping[int, int]) -> str:
    """Map an event kind to its weight, defaulting to 0."""
    branches = " ".join(
        f"WHEN {key:d} THEN {weight:d}L" for key, weight in weights.items()
    )
    return f"CASE {kind} {branches} ELSE 0L END"


def weighted_sum(columns: Mapping[int, str], weights: Mapping[int, int]) -> str:
    """Build a weighted sum of the per-kind count ``columns``."""
    return (
        "("
        + " + ".join(
            f"{weight:d} * {columns[kind]}" for kind, weight in weights.items()
        )
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def select_from(
    df: DataFrame, build_query: Callable[..., str], *args: object
) -> DataFrame:
    """Run the SQL returned by ``build_query(relation, *args)`` with ``df`` as the relation."""
    placeholder = "\0"
    query = build_query(placeholder, *args).replace("{", "{{").replace("}", "}}")
    return df.sparkSession.sql(query.replace(placeholder, "{rows}"), rows=df)
