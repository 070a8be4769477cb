"""Pure-Python payload parsing for the brute-force reference implementations of the jobs."""

import json
import re
from datetime import UTC, datetime
from types import SimpleNamespace


def _reject(constant):
    raise ValueError(constant)


def parse(text, expected_type):
    try:
        value = json.loads(text, parse_constant=_reject)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def scalar(value):
    if value is None or isinstance(value, dict | list):
        return None
    return value if isinstance(value, str) else json.dumps(value)


def integer(text):
    if (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def instant(text):
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(text)
        return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    except (ValueError, OverflowError):
        return None


def tags(value):
    entries = parse(value, list) if isinstance(value, str) else None
    if entries is None:
        return None
    return [
        list(map(scalar, entry)) if isinstance(entry, list) else None
        for entry in entries
    ]


def values(row, tag_name):
    return [
        tag[1] if len(tag) > 1 else None
        for tag in row.tags or []
        if tag and tag[0] == tag_name
    ]


def parse_sighting(payload, arrived_at=None, ingestion_date=None):
    document = parse(payload, dict) or {}
    return SimpleNamespace(
        **{
            name: scalar(document.get(name))
            for name in ("id", "npub", "pubkey", "content", "sig")
        },
        kind=integer(scalar(document.get("kind"))),
        created_at=instant(scalar(document.get("createdAt"))),
        relay_url=scalar(document.get("relayUrl")),
        tags=tags(document.get("tags")),
        readable=parse(payload, dict) is not None,
        raw_payload=payload,
        arrived_at=arrived_at,
        ingestion_date=ingestion_date,
    )


def fields(row, names):
    return tuple(getattr(row, name) for name in names)
