"""Detect usernames within edit distance 1 of a far more followed account's username."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    when,
    xxhash64,
)

from relaylens.entities import follow_edges, profiles
from relaylens.operators.joins import lookup_join
from relaylens.operators.ranking import first_per_key, top_per_key
from relaylens.storage.scratch import materialize

_MOST_FOLLOWED_ORDER = ("-original.followers", "original.pubkey")


def get_profiles_with_followers(events: DataFrame) -> DataFrame:
    """Return current profiles with a ``followers`` count. ``events`` is read twice and should be materialized."""
    follower_counts = (
        follow_edges(events)
        .groupBy(col("followee").alias("pubkey"))
        .agg(count("*").alias("followers"))
    )
    return (
        profiles(events)
        .join(follower_counts, "pubkey", "left")
        .fillna({"followers": 0})
    )


def _with_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Explode each distinct ``name`` into one row per ``pattern``: the lowercased username with one wildcard.

    The wildcard either replaces a character or is inserted. Two names share a pattern if and only if
    their edit distance is at most 1. Each pattern is encoded as a 128-bit hash, the XOR of one hash per
    (character, position). Positions count from the start before the wildcard and from the end after
    it, so cumulative XORs produce all patterns of a name in time linear in its length.
    """
    # Append an empty character so that a wildcard can be inserted at the end.
    letters = (
        names.selectExpr(
            "* EXCEPT (username)",
            "regexp_extract_all(lower(username), '(?s).', 0) AS letters",
        )
        .withColumn("length", size("letters"))
        .selectExpr(
            "* EXCEPT (letters)",
            "posexplode(array_append(letters, '')) AS (at, letter)",
        )
    )
    name_window = Window.partitionBy("name").orderBy("at")
    running_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    substitution_hashes, insertion_hashes = [], []
    for seed in (1, 2):
        forward_hash = xxhash64(lit(seed), "letter", "at")
        backward_hash = xxhash64(lit(-seed), "letter", col("length") - col("at"))
        prefix_hash = (
            bit_xor(forward_hash).over(running_window).bitwiseXOR(forward_hash)
        )
        suffix_hash = (
            bit_xor(backward_hash)
            .over(full_window)
            .bitwiseXOR(bit_xor(backward_hash).over(running_window))
        )
        substitution_hashes.append(prefix_hash.bitwiseXOR(suffix_hash))
        insertion_hashes.append(
            prefix_hash.bitwiseXOR(suffix_hash).bitwiseXOR(backward_hash)
        )
    patterns = array(
        array(*insertion_hashes), when(col("letter") != "", array(*substitution_hashes))
    )
    return letters.withColumn("patterns", patterns).selectExpr(
        "* EXCEPT (length, at, letter, patterns)",
        "explode(array_compact(patterns)) AS pattern",
    )


def find_lookalike_usernames(
    accounts: DataFrame, follower_multiplier: int = 10
) -> DataFrame:
    """Match each account to a similarly named one with at least ``follower_multiplier`` times its followers.

    Usernames are similar if they are not identical and are within edit distance 1 after lowercasing.
    The search is exact and avoids pairwise comparison. Only the most followed match is needed, so each
    pattern keeps its top two names by followers, which leaves a candidate after excluding the self-match.
    """
    named_accounts = materialize(
        accounts.filter("username != ''").selectExpr(
            "pubkey", "username", "followers", "unhex(sha2(username, 256)) AS name"
        )
    )
    follower_order = list(map(expr, _MOST_FOLLOWED_ORDER))
    candidates = named_accounts.selectExpr(
        "name", "username", "struct(name, pubkey, followers) AS original"
    )
    patterns = _with_wildcard_patterns(
        first_per_key(candidates, ["name"], follower_order)
    )
    top_candidates = (
        top_per_key(
            patterns.filter("original.followers > 0"),
            ["pattern"],
            follower_order,
            2,
            "place",
        )
        .groupBy("pattern")
        .agg(collect_list("original").alias("leaders"))
    )
    matches = (
        lookup_join(patterns.drop("original"), top_candidates, "pattern", how="inner")
        .selectExpr("name", "explode(leaders) AS original")
        .filter("original.name != name")
    )
    lookalikes = (
        lookup_join(
            named_accounts,
            first_per_key(matches, ["name"], follower_order),
            "name",
            how="inner",
        )
        .filter(f"original.followers >= {follower_multiplier:d} * followers")
        .selectExpr(
            "pubkey", "username", "followers", "original.pubkey AS original_pubkey"
        )
    )
    originals = named_accounts.drop("name").toDF(
        "original_pubkey", "original_username", "original_followers"
    )
    return lookup_join(lookalikes, originals, "original_pubkey")
