"""Tests for substring deduplication against a brute-force implementation."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from relaylens.llm import jobs, statements
from relaylens.llm.passages import find_earliest_documents
from relaylens.llm.substring_dedup import remove_repeated_passages
from relaylens.llm.words import TokenizedTexts
from tests.helpers import to_multiset
from tests.llm.corpora import (
    assert_matches_statement,
    documents,
    apply_random_edits,
    random_words,
)


def split_words(text):
    return tuple((text or "").encode().split())


def first_documents(rows, window):
    first_doc_ids = {}
    for doc_id, words in rows:
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            first_doc_ids[words[start : start + window]] = min(
                doc_id, first_doc_ids.get(words[start : start + window], doc_id)
            )
    return first_doc_ids


def assert_matches_brute_force(spark, rows, window, **options):
    tokenized_rows = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_ids = first_documents(tokenized_rows, window)
    expected = []
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_ids[words[start : start + window]] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected.append((doc_id, len(words), len(removed_positions), remaining_words))
    result = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ) == to_multiset(expected)
    assert any(row.n_removed for row in result)


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x00\x1c\xa0aé", max_size=60), max_size=5))
def test_splits_on_ascii_whitespace_and_fingerprints_words_uniquely(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    expected = [word for text in texts for word in split_words(text)]
    positions = np.arange(len(expected))
    assert tokenized.passages(positions, positions + 1) == expected
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    fingerprints = tokenized.fingerprints().tolist()
    assert (
        len(set(fingerprints))
        == len(set(expected))
        == len(set(zip(fingerprints, expected)))
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", min_size=4, max_size=30), min_size=1, max_size=6))
def test_automaton_finds_earliest_document_for_each_window(raw_texts):
    texts = [" ".join(text).encode() for text in raw_texts]
    doc_ids = np.arange(len(raw_texts))[::-1]
    tokenized = TokenizedTexts(texts)
    first_doc_ids = first_documents(zip(doc_ids, raw_texts), 4)
    actual = find_earliest_documents(tokenized, doc_ids, doc_ids, 4)[
        tokenized.windows(4)[1]
    ]
    assert actual.tolist() == [
        first_doc_ids[text[start : start + 4]]
        for text in raw_texts
        for start in range(len(text) - 3)
    ]


def test_sample_documents_match_reference_query(spark, small_dir):
    assert_matches_statement(
        jobs.substring_dedup(spark, small_dir), small_dir, statements.SUBSTRING_DEDUP
    )


@pytest.mark.parametrize("anchor_load", [200, 1 << 30])
def test_handles_frequent_passages_near_duplicates_and_edge_cases(spark, anchor_load):
    rng = random.Random(1)
    passage = random_words(rng, 70)
    original = random_words(rng, 300)
    long_doc = random_words(rng, 30_000)
    texts = [
        random_words(rng, 30, 2)
        + passage[rng.randrange(25) :]
        + random_words(rng, 30, 2)
        for _ in range(150)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(60)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 40),
        ["x"] * 3000,
        ["x"] * 50,
        ["x"] * 49,
        ["x", "y"] * 40,
        ["y", "x"] * 40,
    ]
    rng.shuffle(texts)
    rows = [
        (i - 100, rng.choice([" ", "\n", " \t"]).join(words))
        for i, words in enumerate(texts)
    ]
    rows += [
        rows[7],
        rows[7],
        (rows[8][0], rows[9][1]),
        (None, rows[3][1]),
        (500, None),
        (501, ""),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, 50, anchor_load=anchor_load)


def test_handles_short_windows_with_small_vocabulary(spark):
    rng = random.Random(2)
    assert_matches_brute_force(
        spark,
        [
            (doc_id, " ".join(random_words(rng, doc_id % 23, 6)))
            for doc_id in range(120)
        ],
        4,
    )


def test_preserves_whitespace_and_passthrough_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " one\ta  b c\ntwo\n"),
        (3, "three a b c\n"),
        (4, "a b c"),
        (5, None),
        (6, " a b "),
    ]
    conflicting_columns = dict.fromkeys(
        ["spans", "_spans", "text_hash", "_result", "n_words"], lit("own")
    )
    result = (
        remove_repeated_passages(
            documents(spark, rows).withColumns(conflicting_columns), 3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "a b c",
        " one\ttwo\n",
        "three",
        "",
        None,
        " a b ",
    ]
    assert (result[1].n_words, result[1].removed_spans) == (5, [(1, 4)])
    assert {result[1][name] for name in conflicting_columns if name != "n_words"} == {
        "own"
    }


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
