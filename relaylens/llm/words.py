"""Tokenize text on ASCII whitespace and hash the resulting words."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim
from xxhash import xxh3_64_intdigest

from relaylens.llm.arrays import (
    splitmix64,
    factorize,
    offsets,
    list_parent_indices,
    concat_ranges,
    sliding_reduce,
)

WORD = r"[^\x20\x09-\x0D]+"
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim, returning an empty string for null."""
    return trim(
        regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each complete n-gram of ``width`` words."""
    return sliding_reduce(
        word_hashes,
        width,
        lambda left, right: splitmix64(left * _HASH_MULTIPLIER + right),
    )


class TokenizedTexts:
    """A batch of UTF-8 texts, tokenized as offsets into one buffer to avoid per-word objects.

    Word i is ``data[starts[i]:ends[i]]``. Text t has ``counts[t]`` words starting at word index
    ``bounds[t]``, and begins at byte offset ``origins[t]``.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8])
        raw = np.frombuffer(self.data, np.uint8)
        is_word_byte = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.origins = offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def _read(self, byte_offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[byte_offsets] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def beginnings(self, length: int) -> np.ndarray:
        """Return each word's prefix of ``length`` bytes (at most 8), packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, length))

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        lengths = self.ends - self.starts
        hashes = splitmix64(
            self._read(self.starts, lengths)
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            hashes[pending] = splitmix64(
                hashes[pending]
                ^ self._read(self.starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            map(xxh3_64_intdigest, self.passages(pending, pending + 1)), np.uint64
        )
        return hashes

    def ids(self) -> np.ndarray:
        """Encode words as collision-free integer ids, valid only within this batch."""
        return factorize(self.data.split())

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return list_parent_indices(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def passages(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the bytes of each word span from ``start_indices`` to ``end_indices`` (exclusive)."""
        return [
            self.data[a:b]
            for a, b in zip(
                self.starts[start_indices].tolist(), self.ends[end_indices - 1].tolist()
            )
        ]
