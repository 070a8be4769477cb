"""Strict JSON parsing.

Scalars (strings, numbers and booleans) are read as strings; missing values, nulls, objects and
arrays are read as null. Input that is not exactly one JSON object yields no fields. Spark's
built-in JSON functions are more lenient: they accept single quotes and trailing content, and
return objects and arrays as strings.
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping

from relaylens.functions.sql import identifier, let, literal

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'error')"
)
# Key of the envelope's trailing sentinel field. This control character has only one JSON encoding.
_SEAL = identifier("\x01")
_SEAL_IN_JSON = r"\u0001"
_PATH_STEP_PATTERN = re.compile(
    r"""\.([^.\[]+)|\['([^']+)'\]|\["([^"]+)"\]|\[(\d+)\]"""
)
# Matches a JSON string. The closing quote is optional so a truncated payload is scanned only once.
_JSON_STRING = r'"([^"\\]*(?:\\.[^"\\]*)*+"?)'
_TYPE_BY_START = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def envelope_sentinel(text: str) -> str:
    """Return a sentinel that ``text`` cannot forge: its SHA-1 if it contains the sentinel key, else ''."""
    return f"if(contains({text}, {literal(_SEAL_IN_JSON)}), sha1({text}), '')"


def parse_enveloped(text: str, sentinel: str, schema: str) -> str:
    """Wrap ``text`` in a JSON envelope and parse it, with ``body`` as an array of type ``schema``.

    Spark's parser stops after the first value and ignores trailing content. The envelope's last
    field, ``sentinel``, is reached only if there is none; :func:`is_valid_envelope` checks this.
    Input that closes the envelope early cannot forge the sentinel.
    """
    body_suffix = literal(f'],"{_SEAL_IN_JSON}":"')
    envelope = f"""concat('{{"body":[', {text}, {body_suffix}, {sentinel}, '"}}')"""
    envelope_schema = literal(f"body ARRAY<{schema}>, {_SEAL} STRING, error STRING")
    return f"from_json({envelope}, {envelope_schema}, {_STRICT_OPTIONS})"


def is_valid_envelope(envelope: str, sentinel: str) -> str:
    """Check that a parsed envelope contains exactly one valid value and the expected sentinel."""
    return f"({envelope}.{_SEAL} = {sentinel} AND {envelope}.error IS NULL AND size({envelope}.body) = 1)"


def parse_json_strict(
    text: str, schema: str, accept: Callable[[str], str] | None = None
) -> str:
    """Parse ``text`` as ``schema``, returning null unless it is exactly one JSON value of that type.

    ``accept`` builds an additional predicate that the parsed value must satisfy.
    """
    if not text.isidentifier():
        return let("_text", text, parse_json_strict("_text", schema, accept))
    sentinel = envelope_sentinel(text)
    value = "get(_parsed.body, 0)"
    condition = is_valid_envelope("_parsed", sentinel) + (
        f" AND {accept(value)}" if accept else ""
    )
    return let(
        "_parsed",
        parse_enveloped(text, sentinel, schema),
        f"if({condition}, {value}, NULL)",
    )


def mark_json_strings(text: str) -> str:
    """Prefix every JSON string with the marker ``s``, so a value's first character identifies its type.

    Variants also preserve types and are faster, but a duplicate key anywhere in a variant fails the
    whole document unless the session allows duplicates. Marked values are parsed as plain strings.
    """
    return f"regexp_replace({text}, {literal(_JSON_STRING)}, '\"s$1')"


def marked_scalar(value: str) -> str:
    """Decode a marked value as a string; null unless it is a string, number or boolean."""
    prefix_cases = "CASE left(_value, 1) WHEN 's' THEN substr(_value, 2) WHEN '{' THEN NULL WHEN '[' THEN NULL"
    return let("_value", value, f"{prefix_cases} ELSE _value END")


def marked_elements(value: str) -> str:
    """Parse a marked value into its elements; null unless it is an array."""
    return let(
        "_array",
        value,
        "if(startswith(_array, '['), from_json(_array, 'ARRAY<STRING>'), NULL)",
    )


def marked_entries(value: str) -> str:
    """Parse a marked value into a map; null unless it is an object."""
    return let(
        "_object",
        value,
        "if(startswith(_object, '{'), from_json(_object, 'MAP<STRING, STRING>'), NULL)",
    )


def marked_fields(text: str) -> str:
    """Parse ``text`` into a map of marked keys and values; null unless it is exactly one JSON object."""
    return parse_json_strict(mark_json_strings(text), "MAP<STRING, STRING>")


def parse_json_path(path: str) -> list[str | int]:
    """Split a JSON path such as ``$.meta.id`` or ``$.tags[0][1]`` into keys and indexes."""
    matches = list(_PATH_STEP_PATTERN.finditer(path))
    if (
        not matches
        or matches[0][4]
        or "$" + "".join(match[0] for match in matches) != path
    ):
        raise ValueError(f"a JSON path starts with $ and a key, unlike {path!r}")
    return [match[1] or match[2] or match[3] or int(match[4]) for match in matches]


def marked_value_at_path(fields: str, path: str) -> str:
    """Return the marked value at ``path`` in :func:`marked_fields` output. Duplicate keys use the last value."""

    def lookup(entries: str, key: str) -> str:
        return f"try_element_at(filter(map_entries({entries}), _entry -> _entry.key = {literal(f's{key}')}), -1).value"

    root_key, *segments = parse_json_path(path)
    value = lookup(fields, root_key)
    for segment in segments:
        is_key = isinstance(segment, str)
        value = (
            lookup(marked_entries(value), segment)
            if is_key
            else f"get({marked_elements(value)}, {segment:d})"
        )
    return value


def scalar_text(variant: str) -> str:
    """Cast a variant to a string; null unless it is a string, number or boolean."""
    return f"if(contains(schema_of_variant({variant}), '<'), NULL, CAST({variant} AS STRING))"


def integer(text: str) -> str:
    """Cast ``text`` to BIGINT; null unless it consists only of an optional sign and decimal digits."""
    return rf"if({text} RLIKE r'\A[+-]?[0-9]+\z', try_cast({text} AS BIGINT), NULL)"


def object_schema(keys: Iterable[str], typed: Collection[str] = ()) -> str:
    """Build a struct schema for ``keys``, using VARIANT for those in ``typed`` and STRING otherwise.

    STRING fields parse much faster and are read with :func:`string_field`. Keys whose values often
    contain JSON text should be listed in ``typed`` and read with :func:`scalar_text`.
    """
    fields = (
        f"{identifier(key)}: {'VARIANT' if key in typed else 'STRING'}" for key in keys
    )
    return f"STRUCT<{', '.join(fields)}>"


def string_field(document: str, key: str, text: str) -> str:
    """Extract the scalar at ``key`` from a ``document`` parsed from ``text`` with STRING fields.

    A STRING field cannot distinguish a nested value from a string containing serialized JSON, so
    the rare value that starts with ``[`` or ``{`` is reparsed as an array or object to check its type.
    """
    field = identifier(key)
    value = f"{document}.{field}"
    is_nested = " OR ".join(
        f"startswith({value}, '{prefix}') AND from_json({text}, {literal(f'{field} {data_type}')}).{field} IS NOT NULL"
        for prefix, data_type in (("[", "ARRAY<STRING>"), ("{", "MAP<STRING, STRING>"))
    )
    return f"if({is_nested}, NULL, {value})"


def extract_path_scalars(text: str, paths: Mapping[str, str]) -> str:
    """Extract the scalars at JSON paths such as ``$.meta.id`` or ``$.tags[0][1]`` into a struct.

    ``paths`` maps output names to paths. The document is parsed once for all paths, with a fallback
    to marked-string parsing only if that fails.
    """

    def build_struct(extract: Callable[[str], str]) -> str:
        return f"named_struct({', '.join(f'{literal(name)}, {extract(path)}' for name, path in paths.items())})"

    def extract_from_variant(path: str) -> str:
        subpath = literal(_PATH_STEP_PATTERN.sub("", path, count=1))
        return scalar_text(
            f"try_variant_get(_doc.{identifier(parse_json_path(path)[0])}, {subpath})"
        )

    keys = dict.fromkeys(parse_json_path(path)[0] for path in paths.values())
    fallback = let(
        "_fields",
        marked_fields(text),
        build_struct(lambda path: marked_scalar(marked_value_at_path("_fields", path))),
    )
    # Struct field names are case-insensitive, so keys that differ only by case need the fallback.
    if len({key.lower() for key in keys}) < len(keys):
        return fallback
    document = parse_json_strict(text, object_schema(keys, typed=keys))
    return let(
        "_doc",
        document,
        f"if(_doc IS NULL, {fallback}, {build_struct(extract_from_variant)})",
    )


def field_types(text: str) -> str:
    """Return an array of ``(field, json_type)``, one per distinct top-level key; null if not an object."""
    cases = " ".join(
        f"WHEN '{prefix}' THEN '{type_name}'"
        for prefix, type_name in _TYPE_BY_START.items()
    )
    json_type = (
        f"CASE substr(coalesce(_doc[_key], 'null'), 1, 1) {cases} ELSE 'number' END"
    )
    entry = f"named_struct('field', substr(_key, 2), 'json_type', {json_type})"
    return let(
        "_doc",
        marked_fields(text),
        f"transform(array_distinct(map_keys(_doc)), _key -> {entry})",
    )


def expand_struct(struct: str) -> str:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Catalyst's predicate pushdown inlines projection expressions into filters, which would reparse
    the document for every condition. Generator expressions are not inlined.
    """
    return f"inline(array({struct}))"
