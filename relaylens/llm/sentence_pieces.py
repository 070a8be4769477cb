"""Encode and decode texts with a SentencePiece model using the ``tokenizers`` library. No shuffle is required."""

import os
import re
import zlib
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from relaylens.llm.arrays import offsets
from relaylens.llm.batches import (
    Batches,
    Columns,
    add_columns,
    split_by_text_size,
    to_utf8_bytes,
)
from relaylens.llm.piece_model import (
    CONTROL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
    disable_normaliser,
)

_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_REMEMBERED_WORDS = 1 << 19
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class _WordEncoder:
    """Word-level encoder that caches the token ids and parity check result for each distinct word."""

    def __init__(
        self, tokenizer: Tokenizer, model_proto: bytes, splits_at_words: bool
    ) -> None:
        self._tokenizer = tokenizer
        self._splits_at_words = splits_at_words
        self._original = SentencePieceProcessor(
            model_proto=disable_normaliser(model_proto)
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._differs = np.zeros(0, bool)

    def _learn(self, words: pa.Array) -> None:
        id_arrays = [self._ids]
        mismatches = [self._differs]
        for start in range(0, len(words), 64 * _WORDS_PER_CALL):
            word_batches = list(
                batched(
                    words.slice(start, 64 * _WORDS_PER_CALL).to_pylist(),
                    _WORDS_PER_CALL,
                )
            )
            encodings = self._tokenizer.encode_batch(
                word_batches, is_pretokenized=True, add_special_tokens=False
            )
            for word_batch, encoding in zip(word_batches, encodings):
                bounds = np.searchsorted(
                    encoding.word_ids, np.arange(len(word_batch) + 1)
                )
                ids, reference_ids = encoding.ids, self._original.encode(
                    list(word_batch), num_threads=1
                )
                id_arrays.append(
                    pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32()))
                )
                mismatches.append(
                    [
                        ids[lo:hi] != expected
                        for (lo, hi), expected in zip(
                            pairwise(bounds.tolist()), reference_ids
                        )
                    ]
                )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(id_arrays)
        self._differs = np.concatenate(mismatches)

    def encode(self, texts: list[bytes]) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of each normalised text and whether they match SentencePiece for every word."""
        data = b"".join(texts)
        text_offsets = offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_space = np.frombuffer(data, np.uint8) == 0x20
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )

        # Frequent words tend to be cached first, so evicting the newer half barely affects the hit rate.
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > 32 * _REMEMBERED_WORDS
        ):
            half = len(self._words) // 2
            self._words, self._ids, self._differs = (
                self._words[:half],
                self._ids[:half],
                self._differs[:half],
            )
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._learn(dict_encoded.dictionary[n_cached:])
        cache_idx = dict_encoded.indices[n_cached:]
        bounds = word_offsets.searchsorted(text_offsets)
        ids = self._ids.take(cache_idx)
        mismatch_idx = np.flatnonzero(self._differs[cache_idx.to_numpy()])
        parity = np.diff(mismatch_idx.searchsorted(bounds)) == 0
        return pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values), parity


class _Decoder:
    """Decodes token ids by concatenating the bytes of their pieces, as SentencePiece does."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        self._unknown = model.kinds.index(UNKNOWN)

    def _leading_markers(self, ids: np.ndarray) -> int:
        model, count = self._model, 0
        if model.dummy_prefix or model.squeeze_spaces:
            for piece in (
                model.pieces[token_id]
                for token_id in ids
                if model.kinds[token_id] != CONTROL
            ):
                count += piece.startswith(SPACE_MARKER)
                if piece != SPACE_MARKER or not model.squeeze_spaces:
                    break
        return count

    def decode(self, id_lists: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to bytes. A null list decodes to empty bytes."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        bounds = offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        pieces = pa.LargeListArray.from_arrays(bounds, self._surfaces.take(ids))
        decoded = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
        return [
            text[self._leading_markers(ids[start:end]) :]
            for text, start, end in zip(decoded, bounds, bounds[1:])
        ]


class PieceCodec:
    """SentencePiece encoder and decoder. The model is converted once on the driver and serialized to tasks."""

    def __init__(self, model_proto: bytes) -> None:
        self._serialized = model_proto
        self.model = PieceModel.parse(model_proto)
        self._tokenizer_json = self.model.tokenizer().to_str()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceCodec":
        """Load a model from a local path on the driver, or from a URI on any filesystem Spark supports."""
        if "://" in path:
            return cls(
                bytes(spark.read.format("binaryFile").load(path).first().content)
            )
        with open(path, "rb") as file:
            return cls(file.read())

    def _encode(
        self, batches: Batches, threads: int, parity_share: float
    ) -> Iterator[Columns]:
        # The tokenizers library sizes its thread pool on first use in each worker.
        os.environ.update(
            RAYON_NUM_THREADS=str(threads),
            TOKENIZERS_PARALLELISM=str(threads > 1).lower(),
        )
        model = self.model
        reference = SentencePieceProcessor(model_proto=self._serialized)
        normaliser = model.normaliser()
        decoder = _Decoder(model)
        encoder = _WordEncoder(
            Tokenizer.from_str(self._tokenizer_json),
            self._serialized,
            model.splits_at_words,
        )
        for batch in split_by_text_size(batches, _SLICE_BYTES):
            normalised = texts = to_utf8_bytes(batch["text"])
            if normaliser is not None:
                normalised = [
                    normaliser.normalize_str(text.decode()).encode() for text in texts
                ]
            prefix = b" " * model.dummy_prefix
            ids, parity = encoder.encode(
                [
                    text and prefix + text.replace(SPACE_MARKER.encode(), b" ")
                    for text in normalised
                ]
            )
            for row_idx, text in enumerate(texts):
                if normaliser is not None or zlib.crc32(text) < parity_share * 2**32:
                    parity[row_idx] &= np.array_equal(
                        reference.encode(text), ids[row_idx].values
                    )

            columns = {
                "token_ids": ids,
                "n_tokens": pc.list_value_length(ids),
                "round_trip": pa.array(
                    [
                        decoded == text
                        for decoded, text in zip(decoder.decode(ids), texts)
                    ]
                ),
                "parity": pa.array(parity),
            }
            nullable_idx = pa.array(
                np.arange(len(batch)), mask=np.asarray(batch["text"].is_null())
            )
            yield {name: column.take(nullable_idx) for name, column in columns.items()}

    def encode(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        threads: int = 2,
        parity_share: float = 0.02,
    ) -> DataFrame:
        """Add or overwrite the ``token_ids``, ``n_tokens``, ``round_trip`` and ``parity`` columns.

        ``round_trip`` is true if the ids decode to exactly the input text. It is false if normalisation
        changes the text or the text contains the space marker. ``parity`` is true if the SentencePiece
        library produces the same ids for every word. Parity is also checked on the full text, which is
        several times slower. That check covers all texts if the model normalises, and otherwise a
        hash-based sample of fraction ``parity_share``. Each task encodes with ``threads`` threads.

        Texts are never truncated and no control tokens are added; control token names in the input
        are treated as plain text. An empty text has no ids, and a null text yields null in all four
        columns. Rows are encoded independently, so duplicates and empty input need no special handling.
        """

        def encode_pieces(batches: Batches) -> Iterator[Columns]:
            return self._encode(batches, threads, parity_share)

        schema = (
            "token_ids array<int>, n_tokens long, round_trip boolean, parity boolean"
        )
        return add_columns(docs, encode_pieces, schema, text=col(text_col))

    def decode(
        self, docs: DataFrame, *, tokens_col: str = "token_ids", text_col: str = "text"
    ) -> DataFrame:
        """Decode the ids in ``tokens_col`` into ``text_col``, overwriting any existing column of that name.

        A null list decodes to null and an empty list to an empty string. Control ids are skipped, null
        and unknown ids become the model's unknown-token text, and each invalid UTF-8 byte becomes U+FFFD.
        """
        model = self.model

        def decode_pieces(batches: Batches) -> Iterator[Columns]:
            decoder = _Decoder(model)
            for batch in batches:
                texts = (
                    text.decode(errors="surrogateescape")
                    for text in decoder.decode(batch["ids"])
                )
                texts = [_ESCAPED_BYTE_PATTERN.sub("�", text) for text in texts]
                yield {
                    text_col: pa.array(
                        texts, pa.string(), mask=np.asarray(batch["ids"].is_null())
                    )
                }

        return add_columns(
            docs, decode_pieces, f"`{text_col}` string", ids=col(tokens_col)
        )
