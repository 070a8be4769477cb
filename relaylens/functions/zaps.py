"""Expressions for parsing zap receipts: the JSON request in the description tag, and the invoice."""

from relaylens.functions.documents import (
    integer,
    marked_value_at_path,
    marked_elements,
    marked_fields,
    marked_scalar,
    parse_json_strict,
    scalar_text,
)
from relaylens.functions.sql import let, literal
from relaylens.functions.tags import TAGS_TYPE, marked_tags, tag_value

# JSON path to the value of a zap request's second tag.
AMOUNT_PATH = "$.tags[1][1]"
# Invoice multipliers (milli, micro, nano and pico bitcoin), as base-10 exponents in units of 0.1 msat.
_INVOICE_UNITS = {"m": 9, "u": 6, "n": 3, "p": 0}


def request_text(tags: str) -> str:
    """Extract the zap request JSON from a receipt's ``tags``."""
    return tag_value(tags, "description")


def request_fields(tags: str, amount_path: str = AMOUNT_PATH) -> str:
    """Parse the zap request into a struct of ``payer``, ``msats_by_position`` and ``msats_by_name``.

    Most wallets put the amount at ``amount_path``, and the published models rely on that.
    Looking up the ``amount`` tag by name finds it at any position.
    """

    def build_struct(payer: str, positional_amount: str, request_tags: str) -> str:
        raw_amounts = positional_amount, tag_value(request_tags, "amount")
        amounts = [
            let("_amount", raw_amount, integer("_amount")) for raw_amount in raw_amounts
        ]
        return f"named_struct('payer', {payer}, 'msats_by_position', {amounts[0]}, 'msats_by_name', {amounts[1]})"

    payer, amount, entries = (
        marked_value_at_path("_fields", path)
        for path in ("$.pubkey", amount_path, "$.tags")
    )
    fallback = build_struct(
        marked_scalar(payer),
        marked_scalar(amount),
        marked_tags(marked_elements(entries)),
    )
    parse_expr = let("_fields", marked_fields("_request"), fallback)
    # Variant parsing is faster, so try it first for the common paths and fall back if it fails.
    if amount_path.startswith("$.tags["):
        amount = f"try_variant_get(_doc.tags, {literal(amount_path.replace('.tags', '', 1))}, 'STRING')"
        fast_path = build_struct(
            scalar_text("_doc.pubkey"), amount, f"try_cast(_doc.tags AS {TAGS_TYPE})"
        )
        document = parse_json_strict(
            "_request", "STRUCT<pubkey: VARIANT, tags: VARIANT>"
        )
        parse_expr = let(
            "_doc", document, f"if(_doc IS NULL, {parse_expr}, {fast_path})"
        )
    return let("_request", request_text(tags), parse_expr)


def zap_msats(tags: str, lookup_mode: str, amount_path: str = AMOUNT_PATH) -> str:
    """Extract a receipt's amount in msats. ``lookup_mode`` is ``"position"`` or ``"name"``."""
    return f"{request_fields(tags, amount_path)}.msats_by_{lookup_mode}"


def invoice_msats(tags: str) -> str:
    """Parse the msat amount from a receipt's BOLT11 invoice; null if missing, fractional or over 64 bits.

    The amount is scaled as a string to avoid overflow regardless of its length.
    """
    raw_amount = rf"regexp_extract(lower({tag_value(tags, 'bolt11')}), r'\Aln[a-z]+([0-9]+[munp])1')"
    padding_cases = " ".join(
        f"WHEN '{unit}' THEN '{'0' * exponent}'"
        for unit, exponent in _INVOICE_UNITS.items()
    )
    msat_tenths = f"concat('0', left(_stated, length(_stated) - 1), CASE right(_stated, 1) {padding_cases} END)"
    msats = "if(endswith(_tenths, '0'), try_cast(left(_tenths, length(_tenths) - 1) AS BIGINT), NULL)"
    return let("_tenths", let("_stated", raw_amount, msat_tenths), msats)
