"""Remove passages that already occur in an earlier document, using sharded Aho-Corasick automata.

A single automaton over all duplicate passages would not fit on one machine, and streaming the corpus
through every shard would take quadratic time. Instead, each part of a document is routed to the one
shard that can match it:

1. A window's *anchor* is its minimizer: the minimum hash of its n-grams. Identical windows have the
   same anchor and adjacent windows usually share one, so there are far fewer anchors than windows.
2. A window whose anchor occurs in no other document cannot be a duplicate. The remaining windows are
   extracted as *fragments* and routed by their anchor's first occurrence, which keeps long passages
   contiguous.
3. Each shard verifies its duplicate passages, builds an automaton from them, and streams its
   fragments through it (:mod:`relaylens.llm.passages`).
4. Skewed anchors are salted across multiple shards. Each shard's first occurrences go through the
   same steps again, with each window as its own anchor, until no skewed anchors remain.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    expr,
    least,
    lit,
    log2,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from relaylens.llm.arrays import (
    group_min_max,
    list_parent_indices,
    concat_ranges,
    runs,
    sliding_reduce,
)
from relaylens.llm.batches import (
    Batches,
    Columns,
    add_columns,
    map_batches,
    split_by_text_size,
    to_utf8_bytes,
    rebatch_by_key,
)
from relaylens.llm.frames import join_details
from relaylens.llm.passages import find_earliest_documents
from relaylens.llm.words import TokenizedTexts, hash_ngrams
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.storage.scratch import materialize, materialize_with_metrics

# A piece is a full text, or a fragment of one starting at word index ``offset``.
_PIECE_COLUMNS = ("doc_id", "text_hash", "offset")
_PIECE_SCHEMA = "doc_id long, text_hash long, offset long"
# Split long documents into blocks of this many windows, so one document cannot overload a shard.
_BLOCK_WINDOWS = 1024
# The automaton scans a node's children linearly, so matching is fastest on small shards.
_SHARD_BYTES = 1 << 19
# The maximum number of salt buckets per anchor shrinks by this factor each pass, which guarantees termination.
_NARROWING_FACTOR = 16


def _find_anchor_runs(
    batches: Batches, window: int, anchor_words: int
) -> Iterator[Columns]:
    """Emit one row per run of consecutive windows with the same anchor, with the run length in ``windows``."""
    for pieces in split_by_text_size(batches):
        words = TokenizedTexts(to_utf8_bytes(pieces["text"]))
        ngram_hashes = hash_ngrams(words.fingerprints(), anchor_words)
        piece_idx, first_word = words.windows(window)
        anchors = sliding_reduce(ngram_hashes, window - anchor_words + 1, np.minimum)[
            first_word
        ]
        starts = first_word - words.bounds[piece_idx]
        run_starts, run_lengths = runs(piece_idx, anchors, starts // _BLOCK_WINDOWS)
        keys = {
            name: pieces[name].take(piece_idx[run_starts]) for name in _PIECE_COLUMNS
        }
        yield {
            **keys,
            "start": starts[run_starts],
            "windows": run_lengths,
            "anchor": anchors[run_starts].view(np.int64),
        }


def _extract_routed_runs(batches: Batches, window: int) -> Iterator[Columns]:
    """Extract the text of each piece's routed runs, merging adjacent runs with the same route."""
    for pieces in split_by_text_size(batches):
        words = TokenizedTexts(to_utf8_bytes(pieces["text"]))
        piece_idx = list_parent_indices(pc.list_value_length(pieces["runs"]).to_numpy())
        starts, n_windows, routes, is_skewed = (
            np.asarray(field) for field in pieces["runs"].flatten().flatten()
        )
        n_skipped = starts + n_windows - np.cumsum(n_windows)
        first_run, n_runs = runs(piece_idx, routes, n_skipped, starts // _BLOCK_WINDOWS)
        piece_idx = piece_idx[first_run]
        ends = (starts + n_windows)[first_run + n_runs - 1] + window - 1
        starts = starts[first_run]
        yield {
            "doc_id": pieces["doc_id"].take(piece_idx),
            "text_hash": pieces["text_hash"].take(piece_idx),
            "offset": pieces["offset"].to_numpy()[piece_idx] + starts,
            "text": words.passages(
                words.bounds[piece_idx] + starts, words.bounds[piece_idx] + ends
            ),
            "route": routes[first_run],
            "crowded": is_skewed[first_run],
        }


def _match_shards(batches: Batches, window: int) -> Iterator[Columns]:
    """Emit each shard's duplicate spans with null text, and the spans that need a cross-shard check with their text."""
    for shard in rebatch_by_key(batches, "route", _SHARD_BYTES):
        texts = shard["text"].dictionary_encode()
        doc_ids = shard["doc_id"].to_numpy()
        words = TokenizedTexts(to_utf8_bytes(texts.dictionary))
        text_idx = texts.indices.to_numpy()
        earliest_doc_ids = find_earliest_documents(
            words, *group_min_max(text_idx, doc_ids, len(texts.dictionary)), window
        )

        n_windows = words.counts[text_idx] - window + 1
        fragment_idx = list_parent_indices(n_windows)
        first_word = concat_ranges(words.bounds[text_idx], n_windows)
        is_duplicate = earliest_doc_ids[first_word] < doc_ids[fragment_idx]
        run_starts, run_lengths = runs(fragment_idx, is_duplicate)
        is_unresolved = (
            ~is_duplicate[run_starts]
            & np.asarray(shard["crowded"])[fragment_idx[run_starts]]
        )
        for mask, include_text in (
            (is_duplicate[run_starts], False),
            (is_unresolved, True),
        ):
            row_idx = fragment_idx[run_starts[mask]]
            word_idx = first_word[run_starts[mask]]
            lengths = run_lengths[mask] + window - 1
            yield {
                "doc_id": doc_ids[row_idx],
                "text_hash": shard["text_hash"].take(row_idx),
                "offset": shard["offset"].to_numpy()[row_idx]
                + word_idx
                - words.bounds[text_idx[row_idx]],
                "length": lengths,
                "text": (
                    words.passages(word_idx, word_idx + lengths)
                    if include_text
                    else [None] * len(row_idx)
                ),
            }


def _run_search_pass(
    pieces: DataFrame,
    window: int,
    anchor_words: int,
    anchor_load: int,
    max_buckets: int,
) -> tuple[DataFrame, int]:
    """Return one pass's materialized :func:`_match_shards` spans and the highest salt bucket count of any anchor."""
    anchors = materialize(
        map_batches(
            pieces,
            partial(_find_anchor_runs, window=window, anchor_words=anchor_words),
            f"{_PIECE_SCHEMA}, start long, windows long, anchor long",
        )
    )
    # Round up to a power of two, so a passage's anchors usually share a bucket count and its fragments are not split.
    n_buckets = F.pow(
        2, ceil(log2(ceil(F.sum(col("windows") + window - 1) / anchor_load)))
    )
    block_hash = xxhash64(
        "doc_id", "text_hash", expr(f"(offset + start) div {_BLOCK_WINDOWS}")
    )
    shared_anchors, metrics = materialize_with_metrics(
        anchors.groupBy("anchor")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
            min_by(block_hash, "doc_id").alias("home"),
            least(n_buckets.cast("long"), lit(max_buckets)).alias("tiles"),
        )
        .filter("recurs"),
        tiles=F.max("tiles"),
    )
    shard_key = xxhash64(
        "home", "tiles", pmod(xxhash64("doc_id", "text_hash"), "tiles")
    )
    run_struct = struct(
        "start",
        "windows",
        shard_key.alias("route"),
        (col("tiles") > 1).alias("crowded"),
    )
    routed_runs = (
        lookup_join(anchors, shared_anchors, "anchor", how="inner")
        .groupBy(*_PIECE_COLUMNS)
        .agg(sort_array(collect_set(run_struct)).alias("runs"))
    )
    # Never broadcast runs or spans: they grow with the corpus and are far larger in memory than their shuffle size.
    fragments = map_batches(
        lookup_join(pieces, routed_runs.hint("merge"), *_PIECE_COLUMNS, how="inner"),
        partial(_extract_routed_runs, window=window),
        f"{_PIECE_SCHEMA}, text binary, route long, crowded boolean",
    )
    spans = map_batches(
        fragments.repartition("route").sortWithinPartitions("route"),
        partial(_match_shards, window=window),
        f"{_PIECE_SCHEMA}, length long, text binary",
    )
    return materialize(spans), metrics["tiles"] or 1


def _find_repeated_spans(texts: DataFrame, window: int, anchor_load: int) -> DataFrame:
    """Return the word ``spans`` of each (doc_id, text_hash) that also occur under a lower doc_id. Spans may overlap."""
    pieces = texts.dropna().select(
        "doc_id", xxhash64("text").alias("text_hash"), expr("0L AS offset"), "text"
    )
    duplicate_spans = []
    anchor_words = max(1, window // 3)
    max_buckets = 1 << 62
    while True:
        spans, n_buckets = _run_search_pass(
            pieces, window, anchor_words, anchor_load, max_buckets
        )
        duplicate_spans.append(spans.filter("text IS NULL"))
        if n_buckets == 1:
            spans = sort_array(collect_set(struct("offset", "length")))
            return (
                union_by_name(*duplicate_spans)
                .groupBy("doc_id", "text_hash")
                .agg(spans.alias("spans"))
            )
        pieces = spans.filter("text IS NOT NULL").drop("length")
        anchor_words = window
        max_buckets = max(1, n_buckets // _NARROWING_FACTOR)


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        start = span["offset"]
        end = span["offset"] + span["length"]
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _remove_word_spans(
    words: TokenizedTexts, row_idx: int, spans: list[tuple[int, int]]
) -> bytes:
    """Return the text at ``row_idx`` with the words in ``spans`` and their trailing whitespace removed."""
    word_starts = np.append(
        words.starts[words.bounds[row_idx] : words.bounds[row_idx + 1]],
        words.origins[row_idx + 1] - 1,
    )
    bounds = [words.origins[row_idx], *word_starts[np.ravel(spans)], word_starts[-1]]
    remaining_text = b"".join(
        words.data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining_text.rstrip()
        if spans[-1][1] == words.counts[row_idx]
        else remaining_text
    )


def _remove_spans(batches: Batches, text_col: str) -> Iterator[Columns]:
    for batch in split_by_text_size(batches):
        texts = to_utf8_bytes(batch["text"])
        words, spans = TokenizedTexts(texts), [
            _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
        ]
        deduped = [
            _remove_word_spans(words, i, spans[i]) if spans[i] else text
            for i, text in enumerate(texts)
        ]
        yield {
            text_col: [
                text if is_valid else None
                for text, is_valid in zip(deduped, batch["text"].is_valid().to_pylist())
            ],
            "n_words": words.counts,
            "n_removed": [
                sum(end - start for start, end in row_spans) for row_spans in spans
            ],
            "removed_spans": spans,
        }


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    anchor_load: int = 16_384,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a lower id.

    Returns every row with its deduplicated text, ``n_words`` (the original count), ``n_removed`` and
    ``removed_spans`` (zero-based, end-exclusive word indices). These overwrite existing columns of
    the same names; other columns pass through. Duplicates are detected on the original input, and
    the remaining words keep their whitespace. ``anchor_load`` is the number of words an anchor may
    route to one shard before it is salted; it does not affect the result.

    Null texts stay null and have zero words. Texts shorter than a window are unchanged, and long
    texts are searched in full. Duplicates within one id are ignored, so rows with the same integer
    id do not affect each other, and duplicate rows get the same result. Rows with a null id are
    excluded from matching and keep their text. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    doc_id = col(id_col).cast("long")
    text = col(text_col)
    spans = _find_repeated_spans(
        docs.select(doc_id.alias("doc_id"), text.alias("text")), window, anchor_load
    )
    docs, added_cols = join_details(
        docs, spans.hint("merge"), doc_id=doc_id, text_hash=xxhash64(text)
    )
    schema = f"`{text_col}` string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    batch_fn = partial(_remove_spans, text_col=text_col)
    return add_columns(
        docs, batch_fn, schema, text=text, spans=col(added_cols["spans"])
    ).drop(added_cols["spans"])
