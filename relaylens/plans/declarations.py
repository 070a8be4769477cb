"""User-declared column descriptions and data tests for published models."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from relaylens.functions.sql import identifier

type Published = Callable[[str], DataFrame]


@dataclass(frozen=True)
class NotNull:
    """Check that a column has no nulls. All other tests ignore nulls."""

    name: ClassVar = "not_null"

    def failing(self, values: DataFrame, read_model: Published) -> DataFrame:
        """Return the failing (value, rows) pairs. ``read_model`` looks up a published model by name."""
        return values.filter("value IS NULL")


@dataclass(frozen=True)
class Unique:
    """Check that a column is unique. Every row with a duplicated value fails."""

    name: ClassVar = "unique"

    def failing(self, values: DataFrame, read_model: Published) -> DataFrame:
        return _count_by_value(values).filter("rows > 1")


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column contains only the listed values."""

    values: Sequence[object]
    name: ClassVar = "accepted_values"

    def failing(self, values: DataFrame, read_model: Published) -> DataFrame:
        return values.filter(
            col("value").isNotNull() & ~col("value").isin(list(self.values))
        )


@dataclass(frozen=True)
class Relationships:
    """Check referential integrity: every value must exist in the referenced model's column."""

    model: str
    column: str
    name: ClassVar = "relationships"

    def failing(self, values: DataFrame, read_model: Published) -> DataFrame:
        parent_keys_df = (
            read_model(self.model)
            .select(col(identifier(self.column)).alias("value"))
            .distinct()
        )
        return _count_by_value(values).join(parent_keys_df, "value", "left_anti")


type DataTest = NotNull | Unique | AcceptedValues | Relationships

_TESTS = {test.name: test for test in (NotNull, Unique, AcceptedValues, Relationships)}


def _count_by_value(values: DataFrame) -> DataFrame:
    """Sum the row counts for each non-null value. Hot keys are partially aggregated before the shuffle."""
    return (
        values.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(F.sum("rows").alias("rows"))
    )


@dataclass(frozen=True)
class Declaration:
    """A model column and its tests. ``description`` overrides the built-in description, even when None."""

    model: str
    column: str
    description: str | None = None
    tests: Sequence[DataTest] = ()


def declared_models(declarations: Iterable[Declaration]) -> list[str]:
    """Return selectors for the models referenced by ``declarations`` and their upstream dependencies."""
    names = set()
    for declaration in declarations:
        names |= {
            declaration.model,
            *(
                test.model
                for test in declaration.tests
                if isinstance(test, Relationships)
            ),
        }
    return [f"+{name}" for name in sorted(names)]


def parse_declarations(config: Mapping[str, Mapping[str, Any]]) -> list[Declaration]:
    """Parse JSON declarations of the form ``{"model.column": {"description": ..., "tests": {name: arguments}}}``."""
    declarations = []
    for column_ref, entry in config.items():
        model, _, column = column_ref.partition(".")
        test_configs = entry.get("tests", {})
        if unknown := (entry.keys() - {"description", "tests"}) | (
            test_configs.keys() - _TESTS.keys()
        ):
            raise ValueError(
                f"unknown {', '.join(sorted(unknown))} in {column_ref}; the tests are {', '.join(_TESTS)}"
            )
        tests = [_TESTS[name](**kwargs) for name, kwargs in test_configs.items()]
        declarations.append(Declaration(model, column, entry.get("description"), tests))
    return declarations
