"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
)

from relaylens.operators.joins import lookup_join
from relaylens.storage.scratch import materialize, materialize_with_metrics

BROADCAST_LIMIT = "spark.relaylens.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20
# Maximum Bloom filter size in 64-bit words. The false positive rate is about 6% with ten million keys.
_BLOOM_FILTER_WORDS = 1 << 20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text, used in its place for equality comparisons."""
    return unhex(sha2(text, 256))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if its estimated size is within ``BROADCAST_LIMIT``."""
    materialized, metrics = materialize_with_metrics(
        df, bytes=F.sum(octet_length(to_json(struct("*"))))
    )
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (
        broadcast(materialized)
        if (metrics["bytes"] or 0) <= max_bytes
        else materialized
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus some false positives. Key types must match on both sides.

    Uses a blocked Bloom filter in which each key sets three bits of one word. At most ``num_words``
    words are broadcast regardless of the number of keys, and ``df`` is not shuffled.
    """
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    key_hash = f"xxhash64(`{key}`)"
    word_index = F.expr(f"shiftrightunsigned({key_hash}, 18) % {num_words}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    return df.join(
        broadcast(bloom_filter),
        (word_index == col(word_col)) & (mask.bitwiseAND(col(bits_col)) == mask),
        "left_semi",
    )


def sparse_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a selective inner :func:`lookup_join`, using a Bloom filter to avoid shuffling most unmatched rows."""
    lookup_df = materialize(lookup_df)
    return lookup_join(
        apply_bloom_filter(df, lookup_df, key),
        lookup_df.hint("merge"),
        key,
        how="inner",
    )


def join_details(
    df: DataFrame, lookup_df: DataFrame, how: str = "left", /, **key_exprs: Column
) -> tuple[DataFrame, dict[str, str]]:
    """Join ``lookup_df``, which must have one row per key, to ``df`` without column name collisions.

    ``key_exprs`` maps each join key of ``lookup_df`` to an expression over ``df``. The other lookup
    columns get unique aliases. Returns the joined DataFrame and a mapping from original name to alias.
    """
    aliases = {column: unique_column_name(df, column) for column in lookup_df.columns}
    keyed_df = df.withColumns({aliases[key]: expr for key, expr in key_exprs.items()})
    lookup_df, join_keys = lookup_df.toDF(*aliases.values()), [
        aliases.pop(key) for key in key_exprs
    ]
    return (
        lookup_join(keyed_df, lookup_df, *join_keys, how=how).drop(*join_keys),
        aliases,
    )


def rewrite_texts(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update ``text`` using ``operator``, preserving all other columns even if the operator reuses their names."""
    rewritten = operator(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    return rewritten.select(
        *(
            name if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )
