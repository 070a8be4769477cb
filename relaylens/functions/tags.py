"""Expressions for event tags, an array of ``[name, value, ...]`` arrays."""

from relaylens.functions.documents import (
    mark_json_strings,
    marked_elements,
    marked_scalar,
    parse_json_strict,
)
from relaylens.functions.sql import let, is_in

TAGS_TYPE = "ARRAY<ARRAY<STRING>>"


def marked_tags(entries: str) -> str:
    """Decode tags from an array of marked JSON values."""
    return f"transform({entries}, _tag -> transform({marked_elements('_tag')}, _item -> {marked_scalar('_item')}))"


def decode_tags(text: str) -> str:
    """Parse tags from JSON text; null unless it is a valid array.

    Non-array entries and non-scalar elements become null without affecting other values. Most tag
    lists contain only plain strings and take the fast path. The rest fall back to a slower parse
    that checks the type of every element.
    """
    has_no_nested_arrays = (
        "NOT exists(flatten({}), _item -> startswith(_item, '['))".format
    )
    fast_path = f"if(contains({text}, '{{'), NULL, {parse_json_strict(text, TAGS_TYPE, accept=has_no_nested_arrays)})"
    fallback = marked_tags(parse_json_strict(mark_json_strings(text), "ARRAY<STRING>"))
    return f"if({text} = '[]', array(), coalesce({fast_path}, {fallback}))"


def filter_tags_by_name(tags: str, *names: str) -> str:
    """Return the tags matching any of ``names``, preserving order. Never null."""
    return f"filter(coalesce({tags}, array()), _tag -> {is_in('get(_tag, 0)', names)})"


def tag_value(tags: str, name: str, position: int = 1) -> str:
    """Return the element at ``position`` in the first tag named ``name``; null if either is missing."""
    return f"get(get({filter_tags_by_name(tags, name)}, 0), {position:d})"


def extract_tag_values(tags: str, name: str, position: int = 1) -> str:
    """Return the element at ``position`` in each tag named ``name``, preserving order, duplicates and nulls."""
    return (
        f"transform({filter_tags_by_name(tags, name)}, _tag -> get(_tag, {position:d}))"
    )


def extract_target_ids(tags: str) -> str:
    """Return the event ids referenced by ``e`` tags, including duplicates."""
    return f"array_compact({extract_tag_values(tags, 'e')})"


def contacts(tags: str, owner: str) -> str:
    """Return the distinct pubkeys in a contact list, excluding nulls, empty strings and its ``owner``."""
    return f"array_except({extract_tag_values(tags, 'p')}, array(NULL, '', {owner}))"


def extract_hashtags(tags: str) -> str:
    """Return a note's distinct hashtags in lowercase."""
    lowercase_hashtags = (
        f"transform({filter_tags_by_name(tags, 't')}, _tag -> lower(get(_tag, 1)))"
    )
    return f"array_except({lowercase_hashtags}, array(NULL, ''))"


def removed_entries(before: str, after: str) -> str:
    """Return the non-null entries of ``before`` that are missing from ``after``, preserving duplicates.

    A set difference takes linear time but drops duplicates, so those are found by sorting and added
    back. Testing every entry against the other array would take quadratic time.
    """
    duplicates = let(
        "_sorted",
        f"sort_array({before})",
        "filter(_sorted, (_entry, _at) ->"
        " if(_entry = get(_sorted, _at - 1), array_contains(_gone, _entry), false))",
    )
    return let(
        "_gone",
        f"array_compact(array_except({before}, {after}))",
        f"if(size(_gone) > 0, concat(_gone, {duplicates}), _gone)",
    )
