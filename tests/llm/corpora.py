"""Helpers for building small synthetic corpora and checking results against DuckDB on the sample tables."""

import random

import duckdb
import pyarrow as pa

from tests.helpers import to_multiset


def make_df(spark, rows, **column_types):
    """Create a DataFrame with three partitions. ``column_types`` maps column names to Arrow types."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def vectors(spark, rows, element_type=pa.float64()):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return words


def assert_matches_statement(result, data_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(query)
        assert result.columns == expected.columns
        actual, expected = to_multiset(result), to_multiset(expected.fetchall())
    assert actual and (list(actual - expected)[:3], list(expected - actual)[:3]) == (
        [],
        [],
    )
