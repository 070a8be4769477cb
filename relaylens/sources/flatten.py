"""Parse raw JSON payloads into typed sightings for batch jobs, streams and views."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from relaylens.functions.documents import (
    integer,
    is_valid_envelope,
    object_schema,
    parse_enveloped,
    parse_json_strict,
    scalar_text,
    envelope_sentinel,
    string_field,
)
from relaylens.functions.sql import let, is_in, select_from
from relaylens.functions.tags import TAGS_TYPE, decode_tags
from relaylens.functions.times import instant

# The published columns of the flat event table.
FLAT_COLUMNS = (
    "id",
    "kind",
    "npub",
    "created_at",
    "content",
    "relay_url",
    "sig",
    "tags",
    "raw_payload",
    "ingestion_date",
)

SIGHTINGS_SCHEMA = f"""
    id STRING, kind BIGINT, npub STRING, pubkey STRING, created_at TIMESTAMP, relay_url STRING,
    sig STRING, content STRING, tags {TAGS_TYPE}, readable BOOLEAN, raw_payload STRING,
    payload_hash BIGINT, arrived_at TIMESTAMP, ingestion_date DATE
"""

# Header fields are small. The two body fields are large, and their strings often contain nested JSON.
_HEADER_FIELDS = ("id", "kind", "npub", "pubkey", "createdAt", "relayUrl", "sig")
BODY_FIELDS = ("content", "tags")


def _kind_prefilter_sql(kinds: Collection[int]) -> str:
    """Return a regex predicate that rejects payloads of other kinds, which is far cheaper than parsing.

    It recognises only compact JSON in which simple string fields precede a numeric kind. All other
    payloads pass through to the parser.
    """
    simple_fields = r'(?:"[^"\\]*":"[^"\\]*",)*+'
    kinds_pattern = "|".join(f"{kind:d}" for kind in kinds)
    return rf"""NOT payload RLIKE r'\A\{{{simple_fields}"kind":(?!(?:{kinds_pattern}),)\d+,'"""


def _fallback_parse_sql(body: Collection[str]) -> str:
    """Return SQL that reparses a failed envelope's body without VARIANT parsing, which rejects duplicate keys."""
    if not body:
        return "NULL"
    fields = [f"'{key}', _doc.{key}" for key in _HEADER_FIELDS]
    fields += [
        f"'{key}', CAST({string_field('_doc', key, 'payload')} AS VARIANT)"
        for key in body
    ]
    # Skip truncated payloads: they cause most failures, and a second parse cannot recover them.
    document = parse_json_strict(
        r"if(payload RLIKE r'\}\s*\z', payload, NULL)",
        object_schema([*_HEADER_FIELDS, *body]),
    )
    return let(
        "_doc",
        document,
        f"if(_doc IS NULL, NULL, array(named_struct({', '.join(fields)})))",
    )


def flatten_sql(
    raw: str, body: Collection[str] = BODY_FIELDS, kinds: Collection[int] | None = None
) -> str:
    """Build the SQL query that implements :func:`flatten` over the relation ``raw``."""
    if kinds is not None:
        prefiltered = f"(SELECT * FROM {raw} WHERE {_kind_prefilter_sql(kinds)})"
        return f"SELECT * FROM ({flatten_sql(prefiltered, body)}) WHERE {is_in('kind', kinds)}"
    columns = {
        "id": string_field("doc", "id", "payload"),
        "kind": integer("doc.kind"),
        "npub": string_field("doc", "npub", "payload"),
        "pubkey": string_field("doc", "pubkey", "payload"),
        "created_at": instant("doc.createdAt"),
        "relay_url": string_field("doc", "relayUrl", "payload"),
        "sig": string_field("doc", "sig", "payload"),
    }
    body_columns = {
        "content": scalar_text("doc.content"),
        "tags": scalar_text("doc.tags"),
    }
    columns |= {name: body_columns[name] for name in body}
    envelope = parse_enveloped(
        "payload", "seal", object_schema([*_HEADER_FIELDS, *body], typed=body)
    )
    # The explode blocks predicate pushdown below the parse, which would evaluate the parse again.
    parsed_sql = f"""
        SELECT {", ".join(f"{value} AS {name}" for name, value in columns.items())},
               doc IS NOT NULL AS readable, payload, arrived_at, ingestion_date
        FROM (SELECT *, {envelope} AS envelope FROM (SELECT *, {envelope_sentinel("payload")} AS seal FROM {raw}))
        LATERAL VIEW OUTER explode(if({is_valid_envelope("envelope", "seal")}, envelope.body, {_fallback_parse_sql(body)})) AS doc
    """
    decoded = (
        f"{decode_tags(name)} AS tags" if name == "tags" else name for name in columns
    )
    return f"""
        SELECT {", ".join(decoded)}, readable, payload AS raw_payload,
               xxhash64(payload) AS payload_hash, arrived_at, ingestion_date
        FROM ({parsed_sql})
    """


def flatten(
    raw: DataFrame,
    body: Collection[str] = BODY_FIELDS,
    kinds: Collection[int] | None = None,
) -> DataFrame:
    """Return one typed sighting per raw row. Each payload is parsed once unless the first parse fails.

    Missing or unconvertible fields become null; malformed rows are kept and never raise an error.
    ``readable`` is false if the payload is not a JSON object. ``payload_hash`` gives downstream steps
    a deterministic tiebreaker for duplicates without having to carry the payload.

    Jobs can skip most of the parsing by requesting only what they need: ``body`` selects among the
    two large fields, and ``kinds`` filters the rows.
    """
    return select_from(raw, flatten_sql, body, kinds)
