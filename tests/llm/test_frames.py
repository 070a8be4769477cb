"""Tests for the Bloom filter and the sparse lookup join, which avoids shuffling most texts."""

import pytest

from relaylens.llm.frames import apply_bloom_filter, sparse_lookup
from tests.helpers import to_multiset


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(-10_000, 10_000).selectExpr(
        "nullif(id, 1) AS key", "id AS _word", "id AS _bits"
    )


@pytest.mark.parametrize("words, most", [(1, 20_000), (64, 300)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(rows, words, most):
    matching = rows.filter("key % 100 = 0 OR key IS NULL")
    filtered = to_multiset(apply_bloom_filter(rows, matching, "key", words))
    assert (
        to_multiset(matching) <= filtered <= to_multiset(rows)
        and filtered.total() <= most
    )


def test_sparse_lookup_matches_inner_join(rows):
    lookup_df = rows.filter("key % 7 = 0").selectExpr("key", "-key AS detail")
    assert to_multiset(sparse_lookup(rows, lookup_df, "key")) == to_multiset(
        rows.join(lookup_df, "key")
    )
    assert sparse_lookup(rows, lookup_df.limit(0), "key").isEmpty()
