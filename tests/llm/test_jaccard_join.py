"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from relaylens.llm import jaccard_join, jobs, statements
from relaylens.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from relaylens.llm.segments import (
    SegmentIndex,
    Similarity,
    allocate_segment_probes,
    find_component_roots,
)
from tests.helpers import to_multiset
from tests.llm.corpora import (
    assert_matches_statement,
    documents,
    apply_random_edits,
    random_words,
)


def shingles(text, width=5):
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def links(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def expected_clusters(shingle_sets, threshold):
    labels = list(range(len(shingle_sets)))
    for i, j in links(shingle_sets, threshold):
        low, high = sorted((labels[i], labels[j]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 39), max_size=9), min_size=2, max_size=12),
    st.integers(1, 30),
    st.sampled_from([Fraction(3, 10), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_index_candidates_include_all_similar_pairs_in_both_directions(
    diffs, base_size, threshold
):
    shingle_sets = [set(range(base_size)) ^ diff or {0} for diff in diffs]
    texts = [" ".join(map(str, shingle_set)).encode() for shingle_set in shingle_sets]
    similarity = Similarity(1, threshold)
    index = SegmentIndex(texts, similarity)
    assert all(
        index.candidates(i)[j] and index.candidates(j)[i]
        for i, j in links(shingle_sets, threshold)
    )
    assert find_component_roots(
        texts, np.zeros(len(shingle_sets), bool), similarity
    ).tolist() == expected_clusters(shingle_sets, threshold)


def test_probe_allocation_prefers_lowest_cost_probes():
    probed_once, probed_twice = allocate_segment_probes(
        np.array([900, 0, 2, 900]), np.array([0, 1, 50, 0]), 3
    )
    assert (probed_once.tolist(), probed_twice.tolist()) == (
        [False, True, True, False],
        [False, True, False, False],
    )


def test_sample_documents_match_reference_query(spark, small_dir):
    assert_matches_statement(
        jobs.jaccard_join(spark, small_dir), small_dir, statements.JACCARD_JOIN
    )


@pytest.mark.parametrize(
    "threshold, tile_shingles", [(Fraction(4, 5), 2_000), (Fraction(1, 2), 150_000)]
)
def test_clusters_near_duplicates_chains_boilerplate_and_edge_cases(
    spark, monkeypatch, threshold, tile_shingles
):
    monkeypatch.setattr(jaccard_join, "_BATCH_BYTES", 50_000)
    rng = random.Random(3)
    # 132 words produce 128 shingles, so the near-duplicates of `original` straddle a size band boundary.
    original = random_words(rng, 132)
    boilerplate = random_words(rng, 40)
    chain = random_words(rng, 400)
    long_doc = random_words(rng, 30_000)
    texts = [apply_random_edits(rng, original, rng.randrange(12)) for _ in range(150)]
    texts += [boilerplate + random_words(rng, rng.randrange(25)) for _ in range(80)]
    texts += [chain[start : start + 94] for start in range(0, 300, 10)]
    texts += [random_words(rng, rng.randrange(9), 2) for _ in range(60)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        ["É"],
        ["é"],
        ["A", "b"],
        ["a", "B"],
        ["a", "b", "pad"],
        ["x"] * 900,
    ]
    rng.shuffle(texts)
    rows = [(i - 50, " ".join(words)) for i, words in enumerate(texts)]
    rows += [
        rows[0],
        (900, None),
        (901, " \n"),
        (902, " \n"),
        (None, rows[1][1]),
        (None, "alone"),
        (rows[2][0], "own"),
    ]

    shingle_sets = [shingles(text) for _, text in rows]
    labels = expected_clusters(shingle_sets, threshold)
    id_labels = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    cluster_members = [
        [doc_id for doc_id, other_label in id_labels if other_label == label]
        for label in labels
    ]
    expected = [
        (doc_id, len(shingle_set), min(member_ids, default=None))
        for (doc_id, _), shingle_set, member_ids in zip(
            rows, shingle_sets, cluster_members
        )
    ]
    n_links = Counter(i for pair in links(shingle_sets, threshold) for i in pair)
    docs = documents(spark, rows)
    result = cluster_near_duplicates(
        docs, threshold=float(threshold), tile_shingles=tile_shingles, count_links=True
    )
    assert to_multiset(result.drop("text")) == to_multiset(
        (*expected_row, n_links[i]) for i, expected_row in enumerate(expected)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_all_columns(spark):
    # A Jaccard similarity of 4/5 is exactly at the threshold, and 3/4 is below it.
    rows = [
        (4, "a b c d e f g h"),
        (3, "a b c d e f g h i"),
        (5, "a b c d e f g"),
        (None, "A b c d e f g h"),
    ]
    rows += [(6, "twice"), (6, "twice"), (7, None), (8, ""), (9, "")]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["digest", "_digest", "_place", "leads"], lit("own"))
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    unchanged_rows = deduplicated.filter("_digest = 'own' AND _place = 'own'").collect()
    assert sorted(row.doc_id for row in unchanged_rows) == [3, 5, 6, 7, 8, 9]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
    assert (
        cluster_near_duplicates(documents(spark, []), count_links=True)
        .select("n_links")
        .collect()
        == []
    )
