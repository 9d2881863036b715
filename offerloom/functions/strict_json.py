"""JSON parsing that accepts exactly what the JSON standard accepts.

``from_json`` alone is too permissive for validation: it accepts single quotes and NaN, ignores text
after the closing brace, and cannot distinguish the string ``"7"`` from the number ``7``.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    try_validate_utf8,
    when,
)

from offerloom.functions.evaluation import evaluate_once
from offerloom.schema import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_STRING_TOKEN_PATTERN = r'"([^"\\]*(?:\\.[^"\\]*)*+)"'
_STRING_PREFIX = "s"
# Randomly generated per process so that producers cannot forge it.
_END_MARKER = f"_end_{secrets.token_hex(8)}"


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(raw_bytes.cast("string"))


def parse_object(text: Column, member_types: dict[str, str]) -> Column:
    """Parse a JSON object into a struct with the schema given by ``member_types``.

    Return null unless ``text`` is exactly one complete JSON object matching the schema. A member
    declared as a string accepts any value and holds it as compact JSON text.
    """
    return _parse_strict(text, f"struct<{to_ddl(member_types)}, {_END_MARKER} string>")


def parse_integer_members(object_text: Column, names: Sequence[str]) -> Column:
    """Parse the named members into a struct; each is null unless it is a 32-bit JSON integer."""
    schema = to_ddl({_STRING_PREFIX + name: "string" for name in names})
    return evaluate_once(
        from_json(_prefix_strings(object_text), schema, _STRICT_JSON_OPTIONS),
        lambda members: struct(
            *[
                members[_STRING_PREFIX + name].try_cast("int").alias(name)
                for name in names
            ]
        ),
    )


def parse_member_entries(object_text: Column) -> Column:
    """Return one entry per top-level member, or null unless the text is one complete JSON object.

    Duplicate keys keep their last value. Read the entries with ``entry_name`` and ``entry_type``.
    """

    def deduplicate_keys(members: Column) -> Column:
        keys = map_keys(members)
        entries = map_entries(members)
        deduplicated = evaluate_once(
            reverse(keys),
            lambda reversed_keys: F.filter(
                reverse(entries),
                lambda entry, index: array_position(reversed_keys, entry["key"])
                == index + 1,
            ),
        )
        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(has_duplicates, deduplicated).otherwise(entries)

    members = _parse_strict(_prefix_strings(object_text), "map<string, string>")
    return evaluate_once(members, deduplicate_keys)


def entry_name(entry: Column) -> Column:
    """Return the member name of an entry from ``parse_member_entries``."""
    return substr(entry["key"], lit(len(_STRING_PREFIX) + 1))


def entry_type(entry: Column) -> Column:
    """Return the JSON type of an entry from ``parse_member_entries``."""
    value = entry["value"]
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_strict(text: Column, object_type: str) -> Column:
    """Parse ``text`` as ``object_type`` (a struct or map), returning null on any parse error.

    The parser stops after the first value. To detect trailing content, the text is embedded in a
    wrapper document whose end marker is only reached if nothing follows the object.
    """
    document = concat(lit('{"_embedded":['), text, lit(f',{{"{_END_MARKER}":""}}]}}'))
    schema = f"_embedded array<{object_type}>, unparsed string"

    def extract_object(parsed: Column) -> Column:
        values = parsed["_embedded"]
        reached_end = (size(values) == 2) & get(values, 1)[_END_MARKER].isNotNull()
        return when(parsed["unparsed"].isNull() & reached_end, get(values, 0))

    return evaluate_once(
        from_json(document, schema, _STRICT_JSON_OPTIONS), extract_object
    )


def _prefix_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, so that strings are identifiable after parsing."""
    return regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{_STRING_PREFIX}$1"')
