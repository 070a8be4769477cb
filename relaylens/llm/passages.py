"""Detect repeated passages within one shard and locate their occurrences with Aho-Corasick."""

from itertools import chain, pairwise

import ahocorasick
import numpy as np

from relaylens.llm.arrays import (
    group_min_max,
    splitmix64,
    factorize,
    list_parent_indices,
    concat_ranges,
)
from relaylens.llm.words import TokenizedTexts, hash_ngrams


def find_repeated_passages(
    words: TokenizedTexts,
    word_ids: np.ndarray,
    min_doc_ids: np.ndarray,
    max_doc_ids: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of each passage shared by two or more documents.

    A passage is a maximal run of ``window``-word n-grams that always occur together. Every occurrence
    of a repeated n-gram therefore falls within an occurrence of exactly one complete passage.
    """
    text_idx, starts = words.windows(window)
    ngram_ids = factorize(hash_ngrams(splitmix64(word_ids), window)[starts])
    counts = np.bincount(ngram_ids)
    is_repeated = (
        group_min_max(ngram_ids, min_doc_ids[text_idx], len(counts))[0]
        < group_min_max(ngram_ids, max_doc_ids[text_idx], len(counts))[1]
    )
    next_ngram_ids = np.append(
        np.where(text_idx[1:] == text_idx[:-1], ngram_ids[1:], -1), -1
    )
    min_next, max_next = group_min_max(ngram_ids, next_ngram_ids, len(counts))
    extends_right = (
        (min_next == max_next) & (min_next >= 0) & (counts[min_next] == counts)
    )
    extends_left = np.zeros(len(counts), bool)
    extends_left[min_next[extends_right]] = True
    first_seen = group_min_max(ngram_ids, starts, len(counts))[0]
    return (
        first_seen[is_repeated & ~extends_left],
        first_seen[is_repeated & ~extends_right] + window,
    )


def compile_automaton(
    symbols: tuple[int, ...], starts: np.ndarray, ends: np.ndarray
) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton over word ids that reports the index of each matched passage."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_idx, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        automaton.add_word(symbols[start:end], passage_idx)
    automaton.make_automaton()
    return automaton


def find_earliest_documents(
    words: TokenizedTexts, min_doc_ids: np.ndarray, max_doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return, for each word position, the lowest id of a document containing the n-gram that starts there.

    ``min_doc_ids`` and ``max_doc_ids`` are the lowest and highest ids of the documents containing each text.
    Matching compares the words themselves, so hash collisions cannot cause false positives.
    """
    word_ids = words.ids()
    earliest_docs = np.repeat(min_doc_ids, words.counts)
    starts, ends = find_repeated_passages(
        words, word_ids, min_doc_ids, max_doc_ids, window
    )
    if not len(starts):
        return earliest_docs
    symbols = tuple(word_ids.tolist())
    automaton = compile_automaton(symbols, starts, ends)
    matches = [
        np.fromiter(chain.from_iterable(automaton.iter(symbols[start:end])), np.int64)
        for start, end in pairwise(words.bounds.tolist())
    ]
    text_idx = list_parent_indices(
        np.array([len(text_matches) // 2 for text_matches in matches])
    )
    last_word_idx, passage_idx = np.concatenate(matches).reshape(-1, 2).T
    lengths = (ends - starts)[passage_idx]
    source_docs = group_min_max(passage_idx, min_doc_ids[text_idx], len(starts))[0]
    num_windows = lengths - window + 1
    earliest_docs[
        concat_ranges(words.bounds[text_idx] + last_word_idx + 1 - lengths, num_windows)
    ] = np.repeat(source_docs[passage_idx], num_windows)
    return earliest_docs
