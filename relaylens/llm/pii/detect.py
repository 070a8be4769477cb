"""Detect personal data (PII) in text."""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

from relaylens.llm.pii.names import (
    GENDER_BY_NAME,
    GENDER_BY_TITLE,
    SURNAME,
    TITLES,
    UNKNOWN,
)


class Mention(NamedTuple):
    """An entity mention spanning characters ``start`` to ``end``. All spellings share one canonical ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _strip_non_alphanumeric(found: str) -> str:
    return "".join(filter(str.isalnum, found))


def _parse_card(found: str) -> str | None:
    # A mistyped card number is as sensitive as a valid one, so skip the checksum for 16-digit numbers.
    digits = _strip_non_alphanumeric(found)
    return digits if len(digits) == 16 or not luhn_remainder(digits) else None


def _parse_iban(found: str) -> str | None:
    return (
        _strip_non_alphanumeric(found)
        if iban_remainder(_strip_non_alphanumeric(found)) == 1
        else None
    )


def _parse_phone(found: str) -> str | None:
    return (
        _strip_non_alphanumeric(found)
        if 7 <= len(_strip_non_alphanumeric(found)) <= 13
        else None
    )


def _parse_ip_address(found: str) -> str | None:
    try:
        return str(ipaddress.ip_address(found))
    except ValueError:
        return None


def _with_number_boundaries(pattern: str) -> str:
    """Add lookarounds so that ``pattern`` cannot match inside a word, a decimal or a longer number."""
    return rf"(?<!\w|\d[.-]){pattern}(?!\w|[.-]\d)"


_SECRET_KEYWORD_PATTERN = r"(?i:passw(?:or)?d|pwd|secret|token|(?:api|access)[_-]?key)"
# (kind, pattern, parser) in order of precedence. The capture group is the span to replace, and the
# parser returns the canonical value, or None to reject the match.
_PATTERNS = [
    (
        kind,
        regex.compile(pattern, regex.UNICODE if kind == "email" else regex.ASCII),
        parser,
    )
    for kind, pattern, parser in [
        (
            "email",
            r"(?<![\w.+%-])[.+%-]*+(\w[\w.+%-]*+@(?:[\w-]++\.)+\p{L}{2,})",
            str.lower,
        ),
        ("secret", r"(?<![A-Za-z0-9])(?:AKIA|ASIA)([A-Z0-9]{16})(?![A-Z0-9])", str),
        ("secret", r"\b(?:gh[opsu]_|sk-|xox[abp]-)(?=[\w-]{0,64}\d)([\w-]{20,})", str),
        (
            "secret",
            rf"""{_SECRET_KEYWORD_PATTERN}["']? *+[=:] *+["']?(?=[^\s"']{{0,64}}\d)([^\s"',;]{{5,}}\w)""",
            str,
        ),
        (
            "iban",
            r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _parse_iban,
        ),
        ("ipv4", r"(?<!\w|\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)", _parse_ip_address),
        (
            "ipv6",
            r"(?i)(?<![\w:])(?=[a-f:]{0,39}\d)([\da-f]{4}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4})(?!\w)",
            _parse_ip_address,
        ),
        (
            "phone",
            r"(?<!\d)(?:\+1[ .-]?)?((?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\d)",
            _parse_phone,
        ),
        (
            "card",
            _with_number_boundaries(
                r"(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
            ),
            _parse_card,
        ),
        (
            "ssn",
            _with_number_boundaries(r"(\d{3}-\d{2}-\d{4})"),
            _strip_non_alphanumeric,
        ),
        (
            "phone",
            _with_number_boundaries(
                r"\+(?:[17]|\d{3}\b|\d{2})[ .-]?((?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){5,11})"
            ),
            _parse_phone,
        ),
    ]
]
_DIGIT_OR_AT_PATTERN = regex.compile("[0-9@]")

_TITLE_PATTERN = "|".join(
    title.replace(".", r"\.?") for titles in TITLES.values() for title in titles
)
_GIVEN_NAME_PATTERN = "|".join(
    spelling
    for name in GENDER_BY_NAME
    for spelling in (name.capitalize(), name.upper())
)
_NAME_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)?"
_PERSON_PATTERN = regex.compile(
    rf"\b(?:(?P<title>{_TITLE_PATTERN}) (?:(?P<given>{_NAME_PATTERN}) )?|(?:(?P<given>{_GIVEN_NAME_PATTERN}) ){{1,2}})"
    rf"(?:\p{{Lu}}\. )?(?!(?:{_TITLE_PATTERN}) )(?P<surname>{_NAME_PATTERN})\b"
)
_ANY_NAME_PATTERN = regex.compile(rf"\b{_NAME_PATTERN}\b")

# Matches every text that contains a mention. RE2-compatible, so texts can be prefiltered in one fast pass.
PII_PREFILTER_PATTERN = rf"[0-9@]|(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}) \p{{Lu}}"


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    """Yield mentions of structured PII, such as email addresses and card numbers.

    No pattern spans lines and each requires a digit or "@", so only lines containing one are searched.
    """
    end = 0
    while prefilter_match := _DIGIT_OR_AT_PATTERN.search(text, end):
        start = text.rfind("\n", 0, prefilter_match.start()) + 1
        end = text.find("\n", prefilter_match.end())
        end = len(text) if end < 0 else end
        for kind, pattern, parser in _PATTERNS:
            for match in pattern.finditer(text, start, end):
                if value := parser(match[1]):
                    yield Mention(*match.span(1), kind, value)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find names that start with a title or a known given name, and yield all their occurrences in the text."""
    kind_by_name: dict[str, str] = {}
    for person in _PERSON_PATTERN.finditer(text):
        title_gender = GENDER_BY_TITLE.get((person["title"] or "").rstrip("."), UNKNOWN)
        for given_name in map(str.lower, person.captures("given")):
            kind_by_name.setdefault(
                given_name, GENDER_BY_NAME.get(given_name, title_gender)
            )
        kind_by_name.setdefault(person["surname"].lower(), SURNAME)
    if kind_by_name:
        for match in _ANY_NAME_PATTERN.finditer(text):
            if kind := kind_by_name.get(match[0].lower()):
                yield Mention(*match.span(), kind, match[0].lower())


def find_mentions(text: str) -> list[Mention]:
    """Return all mentions sorted by position. If mentions overlap, the one found first takes precedence."""
    covered, mentions = bytearray(len(text)), []
    for mention in (*_find_structured_mentions(text), *_find_name_mentions(text)):
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\x01" * (
                mention.end - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)
