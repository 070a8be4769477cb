"""Set similarity join that finds near-duplicate contact lists without comparing all pairs.

Identical lists are deduplicated first. Pubkeys are hashed into segments, which partitions each list
into subsets. Two similar lists differ in at most d pubkeys and therefore in at most d subsets, so
using each list's d + 1 rarest subsets as blocking keys guarantees a shared key (Deng et al., 2015).
A subset of several pubkeys is rare even if each of them is popular. There are no false negatives,
and each pair's similarity is computed exactly.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr, first, row_number

from relaylens.graph.components import connected_components
from relaylens.graph.numbering import index_nodes_by_hash
from relaylens.operators.joins import lookup_join, union_by_name, tiled_join
from relaylens.storage.scratch import materialize

_BITMAP_COLUMNS = ("low_bits", "high_bits")
# Size ratio covered by one band. Lists in the same band are partitioned into the same segments.
_BAND_WIDTH = 1.5


@dataclass(frozen=True)
class SimilarityCriteria:
    """Match criteria: Jaccard similarity of at least ``threshold``, and at least ``min_followees`` per list."""

    threshold: float = 0.8
    min_followees: int = 10

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1:
            raise ValueError(
                f"threshold must lie between 0.5 and 1, not {self.threshold}"
            )


def find_similar_lists(
    lists: DataFrame, criteria: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Return account pairs with similar ``followees``, with their shared count and Jaccard similarity.

    A farm of n accounts produces n(n - 1)/2 pairs, so the output is spread across many tasks.
    :func:`find_follow_farms` represents the same farm in n rows.
    """
    accounts, unique_lists = _group_identical(lists, criteria.min_followees)
    matches = union_by_name(
        _find_matching_pairs(unique_lists, criteria),
        unique_lists.filter("holders > 1").selectExpr(
            "list", "list AS other", "size(followees) AS shared", "1D AS similarity"
        ),
    )
    matched_accounts = tiled_join(
        materialize(matches),
        accounts.selectExpr("list AS other", "follower AS partner"),
        "other",
    )
    pairs = tiled_join(
        accounts,
        materialize(matched_accounts),
        "list",
        "list != other OR follower < partner",
    )
    return pairs.selectExpr(
        "least(follower, partner) AS pubkey_a",
        "greatest(follower, partner) AS pubkey_b",
        "bigint(shared) AS shared_count",
        "similarity",
    )


def find_follow_farms(
    lists: DataFrame, criteria: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Assign each account that has a match to a farm, its connected component in the similarity graph.

    ``farm_id`` is the farm's smallest pubkey and ``farm_size`` is its number of accounts.
    """
    accounts, unique_lists = _group_identical(lists, criteria.min_followees)
    exact_duplicates = unique_lists.filter("holders > 1").selectExpr(
        "list", "list AS other"
    )
    edges = materialize(
        union_by_name(
            _find_matching_pairs(unique_lists, criteria).select("list", "other"),
            exact_duplicates,
        )
    )
    graph = index_nodes_by_hash(edges, "list", "other")
    labels = graph.with_key(connected_components(graph.edges), "node", "list")
    members = materialize(
        lookup_join(accounts, labels, "list", how="inner").selectExpr(
            "follower AS pubkey", "label"
        )
    )
    farms = members.groupBy("label").agg(
        F.min("pubkey").alias("farm_id"), count("*").alias("farm_size")
    )
    return lookup_join(members, farms, "label").drop("label")


def _group_identical(
    lists: DataFrame, min_followees: int
) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from follower to ``list`` digest, and the lists deduplicated by that digest."""
    digest = expr("unhex(sha2(to_json(sort_array(followees)), 256))")
    accounts = materialize(
        lists.filter(F.size("followees") >= min_followees).withColumn("list", digest)
    )
    unique_lists = accounts.groupBy("list").agg(
        first("followees").alias("followees"), count("*").alias("holders")
    )
    return accounts.select("list", "follower"), materialize(unique_lists)


def _with_bitmaps(unique_lists: DataFrame) -> DataFrame:
    """Add followee ``hashes``, ``size`` and parity bitmaps to each list.

    Each followee flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the lists' symmetric difference. This prunes most dissimilar pairs without comparing the lists.
    """
    bitmaps = (
        f"aggregate(hashes, 0L, (bits, hash) -> bits ^ if(pmod(hash >> 6, {len(_BITMAP_COLUMNS)}) = {word_index},"
        f" shiftleft(1L, int(hash & 63)), 0L)) AS {name}"
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    )
    hashed = unique_lists.selectExpr(
        "*", "transform(followees, followee -> xxhash64(followee)) AS hashes"
    )
    return hashed.selectExpr("*", "bigint(size(followees)) AS size", *bitmaps)


def _max_symmetric_difference(size_sum: str, threshold: Fraction) -> str:
    """Return SQL for the maximum symmetric difference of two similar lists, given the sum of their sizes."""
    p, q = threshold.as_integer_ratio()
    return f"(({size_sum}) * {q - p} DIV {p + q})"


def _build_blocking_keys(unique_lists: DataFrame, threshold: Fraction) -> DataFrame:
    """Build and materialize the subset hashes used as each list's blocking keys.

    A pair is joined in the size band of its larger list. Each list therefore gets keys for its own
    band (flagged ``at_home``) and for every higher band that could contain a match.
    """
    max_match_size = f"size * {threshold.denominator} DIV {threshold.numerator}"
    own_band, last_band = (
        f"floor(log({_BAND_WIDTH}, {size}))" for size in ("size", max_match_size)
    )
    band_max_size = f"ceil(pow({_BAND_WIDTH}, band + 1))"
    banded_lists = (
        _with_bitmaps(unique_lists)
        .selectExpr(
            "list",
            "size",
            *_BITMAP_COLUMNS,
            "hashes",
            f"explode(sequence({own_band}, {last_band})) AS band",
        )
        .selectExpr(
            "*",
            f"band = {own_band} AS at_home",
            f"{_max_symmetric_difference(f'size + least({max_match_size}, {band_max_size})', threshold)} + 1 AS needed",
            # Extra segments let even the largest lists in a band skip their most frequent subsets.
            f"{_max_symmetric_difference(f'2 * {band_max_size}', threshold)} * 5 DIV 4 + 2 AS segments",
        )
    )
    # Salt each segment to distinguish equal subsets in different segments and to preserve empty subsets.
    entries_sql = """inline(concat(
        transform(hashes, hash -> struct(pmod(hash, segments) AS segment, hash AS part)),
        transform(sequence(0, segments - 1), segment -> struct(segment, xxhash64(band, segment) AS part))
    ))"""
    group_columns = banded_lists.drop("hashes", "segments").columns
    subsets = materialize(
        banded_lists.selectExpr(*group_columns, entries_sql)
        .groupBy(*group_columns, "segment")
        .agg(bit_xor("part").alias("subset"))
    )
    # Window partitions are bounded: each holds the subsets of one contact list, which came from a single row.
    rarest_first = Window.partitionBy("list", "band").orderBy("count", "segment")
    return materialize(
        lookup_join(subsets, subsets.groupBy("subset").count(), "subset")
        .withColumn("place", row_number().over(rarest_first))
        .filter("place <= needed AND count > 1")
        .select("subset", "list", "size", *_BITMAP_COLUMNS, "at_home")
    )


def _generate_candidate_pairs(
    blocking_keys: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return list pairs that share a blocking key and pass the size and bitmap filters."""
    smaller_lists = blocking_keys.selectExpr(
        "subset",
        *(f"{name} AS other_{name}" for name in ("list", "size", *_BITMAP_COLUMNS)),
    )
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _BITMAP_COLUMNS
    )
    join_condition = f"""
        (other_size < size OR other_size = size AND other_list < list)
        AND greatest(size - other_size, {hamming_distance}) <= {_max_symmetric_difference("size + other_size", threshold)}
    """
    candidates = tiled_join(
        blocking_keys.filter("at_home"), smaller_lists, "subset", join_condition
    )
    return candidates.selectExpr("list", "other_list AS other").distinct()


def _find_matching_pairs(
    unique_lists: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return pairs of distinct lists that meet the threshold, with their exact overlap and similarity."""
    threshold = Fraction(criteria.threshold).limit_denominator(10_000)
    candidates = _generate_candidate_pairs(
        _build_blocking_keys(unique_lists, threshold), threshold
    )
    other_lists = unique_lists.selectExpr(
        "list AS other", "followees AS other_followees"
    )
    return (
        lookup_join(lookup_join(candidates, unique_lists, "list"), other_lists, "other")
        .selectExpr("*", "size(array_intersect(followees, other_followees)) AS shared")
        .selectExpr("*", "size(followees) + size(other_followees) - shared AS either")
        .filter(f"shared * {threshold.denominator}L >= either * {threshold.numerator}L")
        .selectExpr("list", "other", "shared", "shared / either AS similarity")
    )
