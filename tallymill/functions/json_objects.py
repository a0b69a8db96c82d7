"""Strict parsing of JSON objects whose schema is not known in advance.

On its own, `from_json` ignores text after the first value and cannot distinguish "7" from 7 when
reading strings. Prefixing every JSON string before parsing solves both problems: a value that
starts with the prefix was quoted, and an unprefixed key can only come from the sentinel we append,
so reaching the sentinel proves that the object had no trailing content.

Spark's parser also rejects very long numbers and keys, and very deep nesting. The few long lines
that it rejects fall back to a Python parser.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.parsing import parse

_STRING_PREFIX = "~"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_ENVELOPE_SCHEMA = "items array<map<string, string>>, damaged string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Shorter lines cannot exceed the limits of Spark's parser.
_MIN_FALLBACK_LENGTH = 1000
_STRING_OR_BRACKET = r'(?s)"(?:[^"\\]++|\\.)*+"?|[][{}]|[^]["{}]+'


def parse_object(line: Column) -> Column:
    """Parse `line` for this module's helpers. Store the result in a column to parse only once."""
    prefixed = F.regexp_replace(line, _JSON_STRING, f'"{_STRING_PREFIX}$1')
    envelope = F.concat(F.lit('{"items":['), prefixed, F.lit(',{"end":null}]}'))
    return F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def with_fallback_parser(parsed: Column, line: Column) -> Column:
    """Return `parsed`, falling back to Python for valid objects beyond Spark's parser limits."""
    fallback_line = F.when(
        ~is_object(parsed) & (F.length(line) >= _MIN_FALLBACK_LENGTH), line
    )
    members = F.arrow_udf(_tagged_members, "map<string, string>")(fallback_line)
    items = F.array(members, F.create_map(F.lit("end"), F.lit(None).cast("string")))
    reparsed = F.struct(
        items.alias("items"), F.lit(None).cast("string").alias("damaged")
    )
    return F.when(members.isNotNull(), reparsed).otherwise(parsed)


def is_object(parsed: Column) -> Column:
    """Check that the line was exactly one standard JSON object, as required to read its members."""
    members, sentinel = (F.get(parsed["items"], index) for index in (0, 1))
    reached_end = F.map_contains_key(sentinel, "end").eqNullSafe(True)
    return parsed["damaged"].isNull() & members.isNotNull() & reached_end


def member_value(parsed: Column, name: str, type_name: str) -> Column:
    """Return the last value of `name` as string, bigint, double or boolean; null on a mismatch."""
    members = F.get(parsed["items"], 0)
    from_end = F.array_position(
        F.reverse(F.map_keys(members)), _STRING_PREFIX + name
    ).cast("int")
    value = F.get(F.map_values(members), F.size(members) - from_end)
    if type_name == "string":
        return F.when(value.startswith(_STRING_PREFIX), _strip_prefix(value))
    return parse(value, type_name)


def distinct_members(parsed: Column) -> Column:
    """Return an array of top-level members, deduplicated by name with the last occurrence kept."""
    members = F.map_entries(F.get(parsed["items"], 0))
    names = F.map_keys(F.get(parsed["items"], 0))

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(names, index + 2, F.size(names)), member["key"]
        )

    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    return F.when(has_duplicates, F.filter(members, is_last_occurrence)).otherwise(
        members
    )


def member_name(member: Column) -> Column:
    """Return a member's unescaped name."""
    return _strip_prefix(member["key"])


def member_kind(member: Column) -> Column:
    """Infer a member's type: bigint, double, boolean, string, array or struct; null for null."""
    value = member["value"]
    return (
        F.when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(parse(value, "bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )


def _strip_prefix(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_PREFIX) + 1))


def _tagged_members(lines: pa.Array) -> pa.Array:
    """Return each line's members in the `parse_object` format, or null if it is not an object."""

    def encode_value(value: object) -> bytes | None:
        if isinstance(value, str):
            return (_STRING_PREFIX + value).encode(errors="replace")
        return (
            value
            if value is None or isinstance(value, bytes)
            else json.dumps(value).encode()
        )

    def parse_members(line: str) -> list[tuple] | None:
        try:
            parsed = _parse_top_level(line)
        except ValueError:
            return None
        return (
            [(*map(encode_value, item),) for item in parsed.items()]
            if type(parsed) is dict
            else None
        )

    members_per_line = [line and parse_members(line) for line in lines.to_pylist()]
    return pa.array(members_per_line, pa.map_(pa.string(), pa.string()))


def _parse_top_level(line: str) -> object:
    """Parse a JSON value, with numbers as bytes and nested containers validated but emptied.

    Each array or object is parsed as it closes, so deep nesting cannot overflow the call stack.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON")

    parser = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=reject_constant
    )
    stack = [[]]
    for token in re.findall(_STRING_OR_BRACKET, line):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            nested = parser.decode("".join(stack.pop()))
            stack[-1].append("[]" if isinstance(nested, list) else "{}")
    if len(stack) > 2:
        raise ValueError("not exactly one value")
    return parser.decode("".join(token for level in stack for token in level))
