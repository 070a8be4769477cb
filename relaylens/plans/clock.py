"""The as-of date for the lookback windows of a target's rolling views.

The date comes from a SQL function in the catalog. Spark inlines it into every query on a rolling view
and constant-folds it, so partition pruning works as it does with a date literal.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

from relaylens.functions.sql import identifier, literal
from relaylens.plans.targets import Target
from relaylens.settings import UTC_TODAY

_LAYER = "staging"


def _clock_function_name(target: Target) -> str:
    return identifier(target.schema_for(_LAYER), "reading_date")


def install_clock(spark: SparkSession, target: Target) -> str:
    """Create the target's clock function if missing, using the current UTC date, and return the SQL to call it."""
    target.create_schema(spark, target.schema_for(_LAYER))
    spark.sql(
        f"CREATE FUNCTION IF NOT EXISTS {_clock_function_name(target)}() RETURNS DATE RETURN {UTC_TODAY}"
    )
    return f"{_clock_function_name(target)}()"


def set_reading_date(spark: SparkSession, target: Target, day: date | None) -> None:
    """Set the as-of date of the target's rolling views to ``day``, or reset it to the current UTC date if None.

    This affects all readers. Other running sessions see the change after ``REFRESH FUNCTION``.
    """
    target.create_schema(spark, target.schema_for(_LAYER))
    date_expr = literal(day) if day else UTC_TODAY
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {_clock_function_name(target)}() RETURNS DATE RETURN {date_expr}"
    )


@contextmanager
def reading_on(spark: SparkSession, target: Target, day: date) -> Iterator[None]:
    """Temporarily set the as-of date to ``day``, resetting it to the current UTC date on exit."""
    set_reading_date(spark, target, day)
    try:
        yield
    finally:
        set_reading_date(spark, target, None)
