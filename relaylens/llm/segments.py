"""Pigeonhole filter for the Jaccard similarity join, based on Deng, Li, Wen and Feng (PVLDB 9(4), 2015).

Shingles are hash-partitioned into segments, which splits every set into subsets. Sets that meet the
similarity threshold differ in at most ``d`` shingles. A segment accounts for at least one of those
differences if its subsets are unequal, and at least two if they are more than one deletion apart.
A set can therefore allocate ``d + 1`` probes, up to two per segment, to the shortest posting lists
without missing a match.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from relaylens.llm.arrays import (
    splitmix64,
    factorize,
    offsets,
    list_parent_indices,
    concat_ranges,
    runs,
    hash_to_bucket,
    sliding_reduce,
)
from relaylens.llm.words import TokenizedTexts, hash_ngrams


@dataclass(frozen=True)
class Similarity:
    """Match criterion: sets of ``shingle_words``-word shingles with a Jaccard similarity of at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can match a set of the given size."""
        return size * self.threshold.denominator // self.threshold.numerator

    def differences(self, total_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which two sets with this combined size still match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)


def _size_band(size: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers the interval (2^(b - 1), 2^b]."""
    return np.frexp(np.maximum(size - 1, 0))[1].astype(np.int64)


def _normalize_and_pad(text: bytes, width: int) -> bytes:
    """Lowercase A-Z and pad a short, non-empty text to one shingle with a token that lowercased text cannot contain."""
    n_words = len(text.split(None, width))
    return text.lower() + b" PAD" * (width - n_words if n_words else 0)


def shingle_sets(
    texts: Sequence[bytes], width: int, exact: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit integers, and the shingle count per text.

    By default the integers are fingerprints that are stable across tasks. With ``exact``, they are
    collision-free but only comparable within this call.
    """
    words = TokenizedTexts([_normalize_and_pad(text, width) for text in texts])
    if exact:
        shingles = splitmix64(
            sliding_reduce(
                words.ids(), width, lambda left, right: factorize(left << 32 | right)
            )
        )
    else:
        shingles = hash_ngrams(words.fingerprints(), width)
    text_idx, first_word = words.windows(width)
    shingles = shingles[first_word]
    for start, end in pairwise(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:end].sort()
    distinct_idx, _ = runs(text_idx, shingles)
    return shingles[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


class SegmentPartition:
    """Shingle sets partitioned into segments for each size band.

    A pair is compared in the band of its larger set, so each set has a *slot* in its own band (flagged
    by ``resident``) and in every higher band that could contain a match. Slot s belongs to set
    ``owner[s]`` and requires ``probes[s]`` probes; its ``subsets`` start at offset ``bounds[s]``.
    A subset's signature is the salted sum of its shingles, so deleting a shingle is a subtraction.
    """

    def __init__(
        self, shingles: np.ndarray, sizes: np.ndarray, similarity: Similarity
    ) -> None:
        max_match_size = similarity.largest_partner(sizes)
        self.slots = np.where(
            sizes > 0, _size_band(max_match_size) - _size_band(sizes) + 1, 0
        )
        self.owner, band = list_parent_indices(self.slots), concat_ranges(
            _size_band(sizes), self.slots
        )
        self.size, band_max = sizes[self.owner], 1 << band
        self.resident = band == _size_band(self.size)
        self.probes = (
            similarity.differences(
                self.size + np.minimum(max_match_size[self.owner], band_max)
            )
            + 1
        )
        # Use 25% more segments than the band's largest sets need, so every set can skip long posting lists.
        self.segments = similarity.differences(2 * band_max) * 5 // 4 + 4
        self.bounds = offsets(self.segments)

        self.shingles = shingles[concat_ranges(offsets(sizes)[self.owner], self.size)]
        segment_idx = hash_to_bucket(self.shingles, np.repeat(self.segments, self.size))
        self.subset_of = np.repeat(self.bounds[:-1], self.size) + segment_idx
        self.subsets = splitmix64(concat_ranges(band << 40, self.segments))
        np.add.at(self.subsets, self.subset_of, self.shingles)


class _InvertedLists:
    """Inverted index from signatures to posting lists of set ids."""

    def __init__(self, signatures: np.ndarray, set_ids: np.ndarray) -> None:
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._sets = set_ids[order]

    def find(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each signature's posting list."""
        starts = self._signatures.searchsorted(signatures)
        return starts, self._signatures.searchsorted(signatures, "right") - starts

    def read(
        self, ranges: tuple[np.ndarray, np.ndarray], selection: np.ndarray | slice
    ) -> np.ndarray:
        """Return the set ids in the selected posting lists, given the ``ranges`` from :meth:`find`."""
        return self._sets[concat_ranges(ranges[0][selection], ranges[1][selection])]


class SegmentIndex:
    """Index of the segment subsets and one-deletion neighbourhoods for a block of texts."""

    def __init__(self, texts: Sequence[bytes], similarity: Similarity) -> None:
        shingles, self._sizes = shingle_sets(
            texts, similarity.shingle_words, exact=True
        )
        self._similarity, self._ids, self._starts = (
            similarity,
            factorize(shingles),
            offsets(self._sizes),
        )
        self._cut = partition = SegmentPartition(shingles, self._sizes, similarity)
        self._first_slot = offsets(partition.slots)
        self._first_deletion = offsets(partition.size)
        self._deletions = partition.subsets[partition.subset_of] - partition.shingles
        self._by_subset = _InvertedLists(
            partition.subsets, np.repeat(partition.owner, partition.segments)
        )
        self._by_deletion = _InvertedLists(
            self._deletions, np.repeat(partition.owner, partition.size)
        )

    def candidates(self, text_idx: int) -> np.ndarray:
        """Return a candidate mask for ``text_idx`` by probing the cheapest posting lists that cover all its matches."""
        partition = self._cut
        is_candidate = np.zeros(len(self._sizes), bool)
        for slot in range(*self._first_slot[text_idx : text_idx + 2]):
            subsets = partition.subsets[slice(*partition.bounds[slot : slot + 2])]
            deletion_slice = slice(*self._first_deletion[slot : slot + 2])
            segment_idx = partition.subset_of[deletion_slice] - partition.bounds[slot]
            exact_hits = self._by_subset.find(subsets)
            superset_hits = self._by_deletion.find(subsets)
            subset_hits = self._by_subset.find(self._deletions[deletion_slice])
            neighbour_counts = superset_hits[1] + np.bincount(
                segment_idx, subset_hits[1], len(subsets)
            )
            first_probe, second_probe = allocate_segment_probes(
                exact_hits[1] - 1, neighbour_counts, partition.probes[slot]
            )
            is_candidate[self._by_subset.read(exact_hits, first_probe)] = True
            is_candidate[self._by_deletion.read(superset_hits, second_probe)] = True
            is_candidate[
                self._by_subset.read(subset_hits, second_probe[segment_idx])
            ] = True
        return is_candidate

    def verified(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that match ``text_idx``, verified with exact intersection sizes."""
        size = self._sizes[text_idx]
        max_differences = self._similarity.differences
        candidates = candidates[
            np.abs(self._sizes[candidates] - size)
            <= max_differences(self._sizes[candidates] + size)
        ]
        if not len(candidates):
            return candidates
        in_query = np.zeros(len(self._ids), bool)
        sizes = self._sizes[candidates]
        in_query[self._ids[self._starts[text_idx] : self._starts[text_idx + 1]]] = True
        overlap = np.add.reduceat(
            in_query[self._ids[concat_ranges(self._starts[candidates], sizes)]],
            offsets(sizes)[:-1],
        )
        return candidates[size + sizes - 2 * overlap <= max_differences(size + sizes)]


def allocate_segment_probes(
    first_cost: np.ndarray, second_cost: np.ndarray, probes: int
) -> np.ndarray:
    """Allocate probes by lowest cost and return two segment masks, one for first probes and one for second probes."""
    costs = np.concatenate([first_cost, np.maximum(first_cost, second_cost)])
    selected = np.zeros(len(costs), bool)
    selected[np.argsort(costs, kind="stable")[:probes]] = True
    return selected.reshape(2, -1)


def count_similar_texts(
    texts: Sequence[bytes],
    copy_counts: np.ndarray,
    n_queries: int,
    exclusion_keys: pa.ListArray,
    similarity: Similarity,
) -> np.ndarray:
    """Count each text's matches among the other texts, weighted by their ``copy_counts``.

    Only pairs between the first ``n_queries`` texts and the rest are counted, or all pairs if every
    text is a query. Pairs whose ``exclusion_keys`` overlap are skipped, as another block handles them.
    """
    index = SegmentIndex(texts, similarity)
    match_counts = np.zeros(len(texts), np.int64)
    exclusions = _InvertedLists(
        exclusion_keys.flatten().to_numpy(),
        list_parent_indices(exclusion_keys.value_lengths().to_numpy()),
    )
    for text_idx in range(n_queries):
        is_candidate = index.candidates(text_idx)
        is_candidate[: n_queries if n_queries < len(texts) else text_idx + 1] = False
        is_candidate[
            exclusions.read(
                exclusions.find(exclusion_keys[text_idx].values.to_numpy()), slice(None)
            )
        ] = False
        matches = index.verified(text_idx, np.flatnonzero(is_candidate))
        match_counts[text_idx] += copy_counts[matches].sum()
        match_counts[matches] += copy_counts[text_idx]
    return match_counts


def find_component_roots(
    texts: Sequence[bytes], is_connected: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return the lowest text index in each text's connected component.

    Texts flagged by ``is_connected`` must come first and already share a component. A probe finds
    matches of any size, so each edge only needs probing from one endpoint. Texts already in the first
    text's component are skipped, so a cluster of near-duplicates takes linear time.
    """
    index = SegmentIndex(texts, similarity)
    roots = np.where(is_connected, 0, np.arange(len(texts)))
    unvisited = np.ones(len(texts), bool)
    for text_idx in range(len(texts)):
        if text_idx and not roots[text_idx]:
            continue
        unvisited[text_idx] = False
        matches = index.verified(
            text_idx,
            np.flatnonzero(
                index.candidates(text_idx) & unvisited & (roots != roots[text_idx])
            ),
        )
        merge_mask = np.zeros(len(texts), bool)
        merge_mask[roots[matches]] = merge_mask[roots[text_idx]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return roots
