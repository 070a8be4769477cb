"""Running Python on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from relaylens.llm.arrays import runs
from relaylens.llm.frames import unique_column_name

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]
Task = Callable[[Batches], Iterable[Columns]]

# What a row costs besides its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 64


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The bytes of every text; none for null."""
    return pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()


def split_by_text_size(
    batches: Batches, size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of ``text`` besides its first row's."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for start, count in zip(*runs(np.cumsum(lengths + _ROW_BYTES) // size)):
            yield batch.slice(start, count)


def rebatch_by_key(
    batches: Batches, key: str, size: int = 0
) -> Iterator[pa.RecordBatch]:
    """Regroup rows that are sorted by the integer ``key``: whole groups, until they have ``size`` bytes."""
    held, held_bytes, last = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, count in zip(*runs(keys)):
            if held and keys[start] != last and held_bytes >= size:
                yield pa.concat_batches(held)
                held, held_bytes = [], 0
            held.append(batch.slice(start, count))
            held_bytes = held_bytes + held[-1].nbytes
            last = keys[start]
    if held:
        yield pa.concat_batches(held)


def map_batches(rows: DataFrame, task: Task, schema: str) -> DataFrame:
    """The rows that ``task`` yields, as columns by name, for the batches of each partition."""
    types = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (pa.RecordBatch.from_pydict(columns, types) for columns in task(batches))

    return rows.mapInArrow(_with_task_name(task, apply), schema)


def add_columns(
    rows: DataFrame, task: Task, schema: str, /, **inputs: Column
) -> DataFrame:
    """Add the columns of ``schema``, replacing those of the same names.

    ``task`` gets batches of ``inputs`` and yields one row for each of theirs. The other columns of
    ``rows`` never leave the JVM.
    """
    fields = StructType.fromDDL(schema)
    types = to_arrow_schema(fields)

    def apply(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in task(map(pa.RecordBatch.from_struct_array, structs)):
            yield pa.RecordBatch.from_pydict(columns, types).to_struct_array()

    held = unique_column_name(rows, "result")
    arguments = struct(*(column.alias(name) for name, column in inputs.items()))
    rows = rows.withColumn(
        held, arrow_udf(_with_task_name(task, apply), fields)(arguments)
    )
    return rows.withColumns({name: col(held)[name] for name in fields.names}).drop(held)


def _with_task_name(task: Task, function: Callable) -> Callable:
    """Let query plans show the task's name."""
    function.__name__ = getattr(task, "func", task).__name__.lstrip("_")
    return function
