"""Pseudonymize a corpus by replacing each PII entity with a unique, consistent surrogate."""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from relaylens.llm.batches import (
    Batches,
    Columns,
    add_columns,
    map_batches,
    split_by_text_size,
)
from relaylens.llm.frames import text_digest
from relaylens.llm.pii.detect import PII_PREFILTER_PATTERN, find_mentions
from relaylens.llm.pii.surrogates import generate_surrogate, match_original_format
from relaylens.operators.joins import lookup_join, union_by_name
from relaylens.operators.ranking import first_per_key
from relaylens.storage.scratch import materialize

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_MAX_PROPOSALS = 64
_MENTIONS_SCHEMA = (
    "mentions array<struct<start: int, end: int, kind: string, value: string>>"
)
_REWRITTEN_SCHEMA = (
    "text string, surrogates array<struct<start: int, end: int, kind: string>>"
)


def _detect_mentions(batches: Batches) -> Iterator[Columns]:
    for batch in split_by_text_size(batches):
        flagged_texts = zip(
            batch["text"],
            pc.match_substring_regex(batch["text"], PII_PREFILTER_PATTERN).to_pylist(),
        )
        yield {
            "mentions": [
                find_mentions(text.as_py()) if may_have_pii else []
                for text, may_have_pii in flagged_texts
            ]
        }


def _generate_surrogates(batches: Batches, key: bytes) -> Iterator[Columns]:
    for batch in batches:
        yield {
            "surrogate": [
                generate_surrogate(key, **entity) for entity in batch.to_pylist()
            ]
        }


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return the distinct (kind, value) rows of ``entities`` with a ``surrogate`` column.

    Surrogates are unique and never equal any entity's original value. Collisions are resolved by
    lowest attempt number, then lowest entity key. Unassigned entities are retried with more
    candidates each round. The result depends only on the secret key and the set of entities.
    """
    pending = entities = materialize(entities.select(*_ENTITY_KEY_COLUMNS).distinct())
    assigned, attempts = [], range(2)
    while True:
        candidates = pending.withColumn("attempt", explode(lit(list(attempts))))
        inputs = {name: col(name) for name in candidates.columns}
        candidates = add_columns(
            candidates,
            partial(_generate_surrogates, key=key),
            "surrogate string",
            **inputs
        )
        reserved = union_by_name(
            entities.selectExpr("value AS surrogate"),
            *(df.select("surrogate") for df in assigned)
        )
        accepted = first_per_key(
            candidates.join(reserved, "surrogate", "left_anti"),
            ["surrogate"],
            ["attempt", *_ENTITY_KEY_COLUMNS],
        )
        assigned.append(
            materialize(
                first_per_key(accepted, _ENTITY_KEY_COLUMNS, ["attempt"]).select(
                    *_ENTITY_KEY_COLUMNS, "surrogate"
                )
            )
        )
        pending = materialize(
            pending.join(assigned[-1], _ENTITY_KEY_COLUMNS, "left_anti")
        )
        if pending.isEmpty():
            return union_by_name(*assigned)
        attempts = range(
            attempts.stop, attempts.stop + min(4 * len(attempts), _MAX_PROPOSALS)
        )


def _derive_corpus_key(detections: DataFrame) -> bytes:
    """Derive a key from the text digests. Reproducing it requires every original text that contains PII."""
    checksums = [
        bit_xor(xxhash64(substring("digest", start, 8))) for start in range(1, 32, 8)
    ]
    return sha256(repr(tuple(detections.agg(*checksums).first())).encode()).digest()


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for edit in edits:
        start = edit["start"]
        end = edit["end"]
        kind = edit["kind"]
        surrogate = match_original_format(text[start:end], kind, edit["surrogate"])
        parts += [text[cursor:start], surrogate]
        spans.append((start + shift, start + shift + len(surrogate), kind))
        cursor = end
        shift = shift + len(surrogate) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _rewrite_batches(batches: Batches) -> Iterator[Columns]:
    for batch in split_by_text_size(batches):
        texts, spans = zip(
            *map(_apply_edits, batch["text"].to_pylist(), batch["edits"].to_pylist())
        )
        yield {"text": texts, "surrogates": spans}


def replace_personal_data(
    docs: DataFrame, key: bytes | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card, account and social security numbers, and secrets.

    Each entity maps to one unique surrogate across all documents and spellings (see
    :func:`assign_surrogates`). Names keep their gender, script and case; numbers keep their length,
    separators, country and checksum validity. The same secret ``key`` produces the same surrogates
    across corpora, barring collisions. If omitted, the key is derived from the texts that contain
    PII. Materialized intermediates contain raw PII, so call this inside ``clearing_steps``. Only
    rows with PII are materialized and shuffled; the rest are read in a second scan.

    Returns every row with its rewritten text and a ``surrogates`` column, overwriting any existing
    column of that name. It lists the (start, end, kind) of each replacement, using character offsets
    into the rewritten text. Only ``text_col`` is inspected, and texts are never truncated. Null,
    empty and PII-free texts are returned unchanged with no surrogates. Identical texts produce
    identical results, and empty input returns an empty DataFrame.
    """
    text = col(text_col)
    packed = docs.select(
        struct("*").withField(text_col, lit("")).alias("row"), text.alias("text")
    )
    scanned = add_columns(packed, _detect_mentions, _MENTIONS_SCHEMA, text=col("text"))
    pii_docs = materialize(
        scanned.filter("size(mentions) > 0").withColumn(
            "digest", text_digest(col("text"))
        )
    )

    detections = materialize(
        first_per_key(pii_docs.select("digest", "mentions"), ["digest"], ["digest"])
    )
    mentions = detections.select("digest", inline("mentions"))
    surrogates = assign_surrogates(mentions, key or _derive_corpus_key(detections))
    # Surrogates and edits grow with the corpus, so force sort-merge joins to avoid broadcasting them.
    edits = (
        lookup_join(mentions, surrogates.hint("merge"), *_ENTITY_KEY_COLUMNS)
        .groupBy("digest")
        .agg(
            sort_array(collect_list(struct("start", "end", "kind", "surrogate"))).alias(
                "edits"
            )
        )
    )
    docs_with_edits = lookup_join(
        pii_docs.drop("mentions"), edits.hint("merge"), "digest"
    )
    rewritten = add_columns(
        docs_with_edits,
        _rewrite_batches,
        _REWRITTEN_SCHEMA,
        text=col("text"),
        edits=col("edits"),
    )
    clean_docs = scanned.filter("size(mentions) = 0").withColumn("surrogates", array())

    row = (
        col("row")
        .withField(text_col, col("text"))
        .withField("surrogates", col("surrogates"))
    )
    return union_by_name(clean_docs, rewritten).select(row.alias("row")).select("row.*")
