"""Generate surrogates from a secret key, preserving the original value's kind, gender, script and format."""

import hmac
import ipaddress
import string
from collections.abc import Sequence
from itertools import chain, count

from relaylens.llm.pii import names
from relaylens.llm.pii.detect import iban_remainder, luhn_remainder

# From this attempt on, names are synthesized instead of sampled from a list, and IP addresses may change length.
_RELAX_FROM_ATTEMPT = 4
# A format's value space can be too small for the corpus, so widen it by one position every this many attempts.
_WIDENING_INTERVAL = 64


class _KeyedRandom:
    """Deterministic HMAC-based random generator, seeded by a key and labels and unpredictable without the key."""

    def __init__(self, key: bytes, *labels: object) -> None:
        seed = hmac.digest(key, "\0".join(map(str, labels)).encode(), "sha256")
        blocks = (
            hmac.digest(seed, str(counter).encode(), "sha512") for counter in count()
        )
        self._bytes = chain.from_iterable(blocks)

    def pick(self, options: Sequence):
        return options[
            int.from_bytes(bytes(next(self._bytes) for _ in range(4))) % len(options)
        ]


def _alphabet(char: str) -> Sequence[str]:
    """Return characters with the same class, case and script as ``char``. Punctuation maps to itself."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if char in alphabet:
            return alphabet
    if not char.isalnum():
        return char

    def get_properties(letter: str) -> tuple:
        return (
            names.detect_script(letter),
            letter.isalpha(),
            letter.isalnum(),
            letter.islower(),
            len(letter.upper()),
        )

    nearby_chars = map(chr, range(ord(char) & ~31, (ord(char) | 31) + 1))
    return [
        candidate
        for candidate in nearby_chars
        if get_properties(candidate) == get_properties(char)
    ]


def _randomize_characters(value: str, dice: _KeyedRandom) -> str:
    return "".join(dice.pick(_alphabet(char)) for char in value)


def _generate_name(kind: str, value: str, attempt: int, dice: _KeyedRandom) -> str:
    script = names.detect_script(value[0])
    if "-" in value:
        return "-".join(
            _generate_name(kind, part, attempt, dice) for part in value.split("-")
        )
    if script not in names.CONSONANTS_AND_VOWELS:
        return _randomize_characters(
            value + value[-1] * (attempt // _WIDENING_INTERVAL), dice
        )
    if attempt < _RELAX_FROM_ATTEMPT and (script, kind) in names.GIVEN_NAMES:
        return dice.pick(names.GIVEN_NAMES[script, kind])
    consonants, vowels = names.CONSONANTS_AND_VOWELS[script]
    n_syllables = (
        1
        + (kind == names.SURNAME)
        + (attempt // (2 * _RELAX_FROM_ATTEMPT)).bit_length()
    )
    stem = "".join(
        dice.pick(consonants) + dice.pick(vowels) for _ in range(n_syllables)
    ) + dice.pick(consonants)
    if kind == names.SURNAME:
        return stem + names.SURNAME_ENDINGS[script][names.infer_surname_gender(value)]
    return stem + names.GIVEN_ENDINGS[script][kind]


def _generate_ipv4(value: str, attempt: int, dice: _KeyedRandom) -> str:
    ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
    relaxed_range = range(256 << attempt // _WIDENING_INTERVAL)
    octets = (
        dice.pick(
            ranges_by_length[len(octet)]
            if attempt < _RELAX_FROM_ATTEMPT
            else relaxed_range
        )
        for octet in value.split(".")
    )
    return ".".join(map(str, octets))


def _generate_ipv6(value: str, attempt: int, dice: _KeyedRandom) -> str:
    prefix, *groups = ipaddress.ip_address(value).exploded.split(":")
    is_relaxed = attempt >= _RELAX_FROM_ATTEMPT
    groups = [
        f"{dice.pick(range(1, 1 << 16)):x}" if is_relaxed or int(group, 16) else "0"
        for group in groups
    ]
    return str(ipaddress.ip_address(":".join([prefix, *groups])))


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic surrogate for an entity. Callers retry with a new ``attempt`` on collision."""
    rng = _KeyedRandom(key, kind, attempt, value)
    if kind in names.NAME_KINDS:
        return _generate_name(kind, value, attempt, rng)
    if kind in ("ipv4", "ipv6"):
        return (_generate_ipv4 if kind == "ipv4" else _generate_ipv6)(
            value, attempt, rng
        )
    padding = "0" * (attempt // _WIDENING_INTERVAL)
    if kind == "email":
        local_part, _, domain = value.partition("@")
        host, _, tld = domain.rpartition(".")
        return f"{_randomize_characters(local_part + padding, rng)}@{_randomize_characters(host, _KeyedRandom(key, 'domain', domain))}.{tld}"
    if kind == "secret":
        hex_digits = string.hexdigits[:16]
        if set(value) <= set(hex_digits) and not value.isdigit():
            return "".join(rng.pick(hex_digits) for _ in value + padding)
        return _randomize_characters(value + padding, rng)
    if kind == "iban":
        account = _randomize_characters(value[4:] + padding, rng)
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    if kind == "card":
        payload = value[0] + _randomize_characters(value[1:-1] + padding, rng)
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    return ("0" if value[0] == "0" else rng.pick("2345678")) + _randomize_characters(
        value[1:] + padding, rng
    )


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the case and separators of the ``original`` mention to ``surrogate``."""
    if kind in ("card", "iban", "phone", "ssn"):
        surrogate_chars = iter(surrogate)
        return "".join(
            [
                *(next(surrogate_chars) if old.isalnum() else old for old in original),
                *surrogate_chars,
            ]
        )
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind in names.NAME_KINDS:
        return surrogate.title()
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(surrogate, original.ljust(len(surrogate)))
    )
