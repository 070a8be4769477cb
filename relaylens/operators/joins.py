"""Join helpers for skewed keys."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)

from relaylens.functions.sql import let
from relaylens.storage.scratch import materialize

_TILE_ROWS = 1000
_BLOOM_FILTER_WORDS = 1 << 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides of a join come
    directly from a shuffle. If the lookup was just aggregated by the join key, a plain join reuses its
    partitioning and the whole skewed key lands in one task. A null-safe join hashes its keys
    differently, so both sides are shuffled and the skew join optimization applies.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    Grouping the union combines several inputs in one shuffle with partial aggregation, whereas a
    chain of outer joins would need one shuffle per input.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def might_contain_sql(key: str, relation: str) -> str:
    """Build a Bloom filter predicate testing whether the 64-bit hash ``key`` is in ``relation.key``.

    Unlike a join, this does not shuffle the probed rows. The filter has a fixed size, so more keys
    raise the false positive rate but use no additional memory.
    """
    word_index = f"int(pmod(shiftright({{}}, 6), {_BLOOM_FILTER_WORDS}))".format
    bit_index = "int({} & 63)".format
    words_sql = f"SELECT {word_index('key')} AS word, bit_or(shiftleft(1L, {bit_index('key')})) AS bits FROM {relation} GROUP BY ALL"
    zero_padding = (
        "array_repeat(0L, _set.word - coalesce(get(_words, _at - 1).word, -1) - 1)"
    )
    bloom_filter = let(
        "_words",
        "sort_array(collect_list(struct(word, bits)))",
        f"flatten(transform(_words, (_set, _at) -> concat({zero_padding}, array(_set.bits))))",
    )
    return f"getbit(get((SELECT {bloom_filter} FROM ({words_sql})), {word_index(key)}), {bit_index(key)}) <=> 1"


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: str = "true"
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to distribute them across tasks.

    Rows of a skewed key are hashed into salt buckets (tiles) of bounded size on both sides, and each
    pair of left and right buckets is joined independently. AQE cannot do this because it sees only a
    join's input size, not how much larger the output will be. Both inputs are read twice and should be
    materialized.
    """
    sides = {"_left": left, "_right": right}
    skewed_keys = (
        union_by_name(
            *(df.select(key, lit(side).alias("side")) for side, df in sides.items())
        )
        .groupBy(key)
        .agg(
            *(
                ceil(count_if(col("side") == side) / _TILE_ROWS).alias(side)
                for side in sides
            )
        )
        .filter("_left * _right > 1")
    )
    if skewed_keys.isEmpty():
        return left.join(right, key).filter(condition)
    skewed_keys = materialize(skewed_keys)

    def add_salt(side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*sides[side].columns), coalesce(side, lit(1)))
        other_salts = expr(f"explode(sequence(0, coalesce({other_side}, 1) - 1))")
        return (
            lookup_join(sides[side], skewed_keys, key)
            .withColumn(side, salt)
            .withColumn(other_side, other_salts)
        )

    # Force a sort-merge join: a broadcast join would leave all buckets in the few tasks that read the left side.
    joined = (
        add_salt("_left", "_right")
        .hint("merge")
        .join(add_salt("_right", "_left"), [key, *sides])
    )
    return joined.filter(condition).drop(*sides)
