"""Compression-based toxicity classification using a toxic and a non-toxic Zstandard dictionary.

Most of a toxic document is ordinary prose, so the differences between dictionaries trained on raw
text would be mostly noise. Two preprocessing steps make them more discriminative:

- Each word is encoded as two 8-byte symbols, one for its stem and one for the full word. Zstandard
  then matches only whole stems, words and phrases, and a match saves the same bytes in every script.
- Each dictionary is trained on its class's text, excluding symbols with similar frequency in both classes.

Every window of a text is compressed with both dictionaries. Its *gain* is the number of bytes that
the toxic dictionary saves over the non-toxic one. A logistic regression, fitted on held-out labelled
documents, maps a document's gains to a probability and so determines the decision threshold.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from relaylens.llm.arrays import (
    splitmix64,
    factorize,
    offsets,
    list_parent_indices,
    concat_ranges,
    runs,
)
from relaylens.llm.batches import (
    Batches,
    Columns,
    add_columns,
    map_batches,
    split_by_text_size,
    to_utf8_bytes,
)
from relaylens.llm.frames import apply_bloom_filter
from relaylens.llm.words import TokenizedTexts
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.storage.scratch import materialize, materialize_with_metrics

_STEM_BYTES = 5
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Typographic punctuation and scripts written without spaces are tokenized one character at a time.
_SINGLE_CHAR_TOKEN_PATTERN = (
    r"[¡«»¿\x{2000}-\x{206F}\x{3000}-\x{303F}\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
)
# Zero symbols appended to each window. Without them, Zstandard stores short windows raw, hiding their matches.
_PADDING = 8

# Minimum frequency ratio between classes and minimum G statistic (p < 0.0001) for a discriminative symbol.
_MIN_FREQUENCY_RATIO = 6
_MIN_G_STATISTIC = 16
_TRAINING_PASSAGES = 20_000
# Hold out one in this many labelled documents from training, so that some remain for calibration.
_CALIBRATION_INTERVAL = 4
# The intercept and feature weights that calibration is initialized with and regularized towards.
_PRIOR_WEIGHTS = (-3.0, 0.5, 0.5, 0.5)


def _extract_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's (stem, word) symbols and each text's word count, ignoring case and ASCII punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _SINGLE_CHAR_TOKEN_PATTERN, r" \0 "
    )
    words = TokenizedTexts(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in to_utf8_bytes(normalized)]
    )
    return (
        np.column_stack(
            [splitmix64(words.beginnings(_STEM_BYTES)), words.fingerprints()]
        ),
        words.counts,
    )


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, as entropy tables would give equal matches unequal costs."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=6,
    )
    raw_dict = zstandard.ZstdCompressionDict(
        b"\xff" * 8 + dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: one dictionary per class, the window size and the calibration weights."""

    toxic: bytes
    ordinary: bytes
    window_words: int
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def _gains(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per-window compression gains and per-text window and word counts for each batch slice."""
        compressors = [_build_compressor(self.ordinary), _build_compressor(self.toxic)]
        width = self.window_words
        for batch in split_by_text_size(batches):
            symbols, word_counts = _extract_symbols(batch["text"])
            window_counts = np.maximum(-(-word_counts // width), 1)
            aligned_symbols = np.zeros((window_counts.sum() * width, 2), "<u8")
            aligned_symbols[
                concat_ranges(offsets(window_counts)[:-1] * width, word_counts)
            ] = symbols
            padded = np.pad(
                aligned_symbols.reshape(-1, 2 * width), ((0, 0), (0, _PADDING))
            )
            windows = padded.view(f"V{padded.strides[0]}").ravel().tolist()
            nontoxic_sizes, toxic_sizes = (
                np.fromiter(map(len, map(c.compress, windows)), np.int64)
                for c in compressors
            )
            yield np.maximum(
                nontoxic_sizes - toxic_sizes, 0
            ), window_counts, word_counts

    def _judge(self, batches: Batches) -> Iterator[Columns]:
        for gains, window_counts, word_counts in self._gains(batches):
            starts = offsets(window_counts)[:-1]
            peak = np.maximum.reduceat(gains, starts)
            total = np.add.reduceat(gains, starts)
            peak_idx = np.flatnonzero(gains == np.repeat(peak, window_counts))
            # Quantize features to steps of 0.25 so their histogram stays small for any number of documents.
            features = np.column_stack(
                [
                    np.sqrt(peak),
                    np.sqrt(100 * total / np.maximum(word_counts, 100)),
                    np.log1p(total),
                ]
            )
            features = np.round(4 * features) / 4
            score = _sigmoid(
                self.weights[0] + (features * self.weights[1:]).sum(axis=1)
            )
            peak_word = (
                peak_idx[peak_idx.searchsorted(starts)] - starts
            ) * self.window_words
            yield {
                "evidence": features.tolist(),
                "score": score,
                "predicted": (score >= 0.5).astype(np.int32),
                "peak_gain": peak,
                "peak_word": pa.array(peak_word, mask=peak == 0),
            }

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the toxicity probability ``score`` and the label ``predicted``, which is 1 if ``score >= 0.5``.

        Also adds ``peak_gain`` and ``peak_word``, the gain and starting word offset of the most toxic
        window; ``peak_word`` is null if no window has a positive gain. Existing columns with these names
        are replaced. Only the text column is read, without truncation or a shuffle. Identical texts get
        identical scores. Null and empty texts are scored as having zero gain.
        """
        schema = "score double, predicted int, peak_gain long, peak_word long"
        return add_columns(docs, self._judge, schema, text=col(text_col))

    def drop_toxic(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out rows predicted to be toxic, preserving all input columns regardless of their names."""
        nested_docs = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
        return self.score(nested_docs).filter("predicted = 0").select("row.*")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_symbols(batches: Batches) -> Iterator[Columns]:
    """Yield the document frequency and 64-bit sketches of preceding and following words per symbol and class."""
    for batch in split_by_text_size(batches, 4 << 20):
        for is_toxic in (False, True):
            symbols, word_counts = _extract_symbols(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            )
            codes = factorize(symbols.ravel())
            doc_idx = np.repeat(list_parent_indices(word_counts), 2)
            pairs = np.sort(codes << 32 | doc_idx)
            doc_freq = np.bincount(pairs[runs(pairs)[0]] >> 32)
            vocab, before, after = np.zeros((3, len(doc_freq)), np.int64)
            vocab[codes] = symbols.ravel().view(np.int64)
            word_bits = (np.uint64(1) << (symbols[:, 1] >> 58)).view(np.int64)
            np.bitwise_or.at(before, codes, np.repeat(np.roll(word_bits, 1), 2))
            np.bitwise_or.at(after, codes, np.repeat(np.roll(word_bits, -1), 2))
            yield {
                "symbol": vocab,
                "toxic": np.full(len(doc_freq), is_toxic),
                "docs": doc_freq,
                "before": before,
                "after": after,
            }


def _select_discriminative_symbols(
    sample: DataFrame, toxic_fraction: float, limit: int
) -> dict[bool, np.ndarray]:
    """Return each class's significantly overrepresented symbols, keeping the top ``limit`` overall by G statistic."""

    def count_occurrences(is_toxic: bool) -> Column:
        # Duplicate texts repeat a word in the same context, so a word with few contexts counts once per context.
        doc_freq, before, after = (
            when(col("toxic") == is_toxic, col(name))
            for name in ("docs", "before", "after")
        )
        num_contexts = least(bit_count(bit_or(before)), bit_count(bit_or(after)))
        return coalesce(
            least(F.sum(doc_freq), when(num_contexts < 32, num_contexts)), lit(0)
        )

    def g_test_term(observed: Column, fraction: float) -> Column:
        return when(
            observed > 0,
            2 * observed * log(observed / (fraction * (toxic_count + nontoxic_count))),
        ).otherwise(0)

    toxic_count = col("in_toxic")
    nontoxic_count = col("in_ordinary")
    rates = toxic_count / toxic_fraction, nontoxic_count / (1 - toxic_fraction)
    top_symbols = (
        map_batches(
            sample,
            _count_symbols,
            "symbol long, toxic boolean, docs long, before long, after long",
        )
        .groupBy("symbol")
        .agg(
            count_occurrences(True).alias("in_toxic"),
            count_occurrences(False).alias("in_ordinary"),
        )
        .withColumn(
            "g",
            g_test_term(toxic_count, toxic_fraction)
            + g_test_term(nontoxic_count, 1 - toxic_fraction),
        )
        .filter(
            (col("g") >= _MIN_G_STATISTIC)
            & (greatest(*rates) >= _MIN_FREQUENCY_RATIO * least(*rates))
        )
        .orderBy(desc("g"), "symbol")
        .limit(limit)
        .select("symbol", (rates[0] > rates[1]).alias("toxic"))
        .collect()
    )
    return {
        label: np.array(
            [row.symbol for row in top_symbols if row.toxic == label], np.int64
        )
        for label in (False, True)
    }


def _build_discriminative_passages(
    batches: Batches, telling: dict[bool, np.ndarray], width: int
) -> Iterator[Columns]:
    """Reduce each document to its class's distinct discriminative symbols, in passages of up to ``width`` symbols."""
    for batch in split_by_text_size(batches):
        for is_toxic in (False, True):
            symbols, word_counts = _extract_symbols(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            )
            symbols = symbols.ravel().view(np.int64)
            matched_idx = np.flatnonzero(pc.is_in(symbols, pa.array(telling[is_toxic])))
            doc_idx = list_parent_indices(2 * word_counts)[matched_idx]
            unique_idx = np.sort(
                np.unique(
                    doc_idx << 32 | factorize(symbols[matched_idx]), return_index=True
                )[1]
            )
            symbols, doc_idx = symbols[matched_idx[unique_idx]], doc_idx[unique_idx]
            spans = zip(*runs(doc_idx, concat_ranges(0, runs(doc_idx)[1]) // width))
            passages = [
                symbols[start : start + count].tobytes() for start, count in spans
            ]
            yield {"toxic": [is_toxic] * len(passages), "passage": passages}


def _train_dictionary(passages: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary on ``passages``, falling back to concatenating them if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, list(passages), k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(passages)[:size]


def _train_class_dictionaries(
    sample: DataFrame, window_words: int, size: int
) -> tuple[bytes, bytes]:
    """Train the toxic and non-toxic dictionaries on (text, toxic) rows. Both are empty if either class is missing."""
    sample, metrics = materialize_with_metrics(
        sample, toxic_share=avg(col("toxic").cast("int"))
    )
    if metrics["toxic_share"] in (None, 0, 1):
        return b"", b""
    symbols_by_class = _select_discriminative_symbols(
        sample, metrics["toxic_share"], limit=size // 8
    )
    build_passages = partial(
        _build_discriminative_passages, telling=symbols_by_class, width=window_words
    )
    passages = map_batches(
        sample, build_passages, "toxic boolean, passage binary"
    ).distinct()
    training_rows = (
        passages.orderBy(xxhash64("passage")).limit(_TRAINING_PASSAGES).collect()
    )
    toxic, nontoxic = (
        [bytes(row.passage) for row in training_rows if row.toxic == label]
        for label in (True, False)
    )
    return _train_dictionary(toxic, size), _train_dictionary(nontoxic, size)


def _fit_calibration_weights(
    features: np.ndarray, toxic_counts: np.ndarray, doc_counts: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression weights to a feature histogram using Newton's method with step halving."""
    inputs = np.column_stack([np.ones(len(doc_counts)), features])
    prior = np.array(_PRIOR_WEIGHTS)

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            doc_counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + np.sum((weights - prior) ** 2) / 2
        )

    weights, step = prior, np.inf
    while np.max(np.abs(step)) > 1e-7:
        probs = _sigmoid(inputs @ weights)
        hessian = (inputs.T * doc_counts * probs * (1 - probs)) @ inputs + np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (doc_counts * probs - toxic_counts) + weights - prior
        )
        while np.max(np.abs(step)) > 1e-7 and loss(weights - step) >= loss(weights):
            step /= 2
        weights = weights - step
    return tuple(weights.tolist())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_documents: int = 5_000,
    window_words: int = 32,
    dictionary_bytes: int = 1 << 16,
) -> ToxicityModel:
    """Train the dictionaries on up to ``sample_documents`` per class, and calibrate on the remaining labelled rows.

    ``labels`` marks toxic ids with 1 and non-toxic ids with 0. Null labels, null ids and ids without
    a matching document are ignored. An id with conflicting labels is treated as toxic. With no labels
    or only one class, all texts get the same score. Calibration computes features map-side, so the
    join shuffles features rather than texts, regardless of the number of labels.
    """
    texts = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    labelled_id = col(id_col).try_cast(texts.schema["doc_id"].dataType)
    labels = materialize(
        labels.select(
            labelled_id.alias("doc_id"), (col(label_col).cast("int") > 0).alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    id_hash = xxhash64("doc_id")
    eligible = labels.filter(pmod(id_hash, lit(_CALIBRATION_INTERVAL)) != 0)
    class_samples = (
        eligible.filter(col("toxic") == label).orderBy(id_hash).limit(sample_documents)
        for label in (False, True)
    )
    training_labels = materialize(union_by_name(*class_samples))
    sample = (
        texts.join(broadcast(training_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    model = ToxicityModel(
        *_train_class_dictionaries(sample, window_words, dictionary_bytes), window_words
    )

    holdout = labels.join(broadcast(training_labels), "doc_id", "left_anti")
    features = add_columns(
        apply_bloom_filter(texts, holdout, "doc_id"),
        model._judge,
        "evidence array<double>",
        text=col("text"),
    )
    histogram = sorted(
        lookup_join(features.drop("text"), holdout.hint("merge"), "doc_id", how="inner")
        .groupBy("evidence")
        .agg(count_if("toxic"), F.count("*"))
        .collect()
    )
    return (
        replace(
            model, weights=_fit_calibration_weights(*map(np.array, zip(*histogram)))
        )
        if histogram
        else model
    )
