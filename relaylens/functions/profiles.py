"""Expressions for parsing the JSON content of profile events."""

from relaylens.functions.documents import object_schema, parse_json_strict, string_field
from relaylens.functions.sql import let

# Maps each output column to its source JSON key.
PROFILE_FIELDS = {
    "username": "name",
    "description": "about",
    "display_name": "display_name",
    "picture": "picture",
    "nip05": "nip05",
}
_BLANK_IF_MISSING = ("username", "description")


def profile_fields(content: str) -> str:
    """Parse profile fields into a struct. A missing username or description defaults to an empty string."""
    field_exprs = {
        name: string_field("_doc", key, content) for name, key in PROFILE_FIELDS.items()
    }
    for name in _BLANK_IF_MISSING:
        field_exprs[name] = f"coalesce({field_exprs[name]}, '')"
    struct_args = ", ".join(f"'{name}', {expr}" for name, expr in field_exprs.items())
    return let(
        "_doc",
        parse_json_strict(content, object_schema(PROFILE_FIELDS.values())),
        f"named_struct({struct_args})",
    )
