"""Strict JSON object parsing built on ``from_json``.

By default, ``from_json`` accepts single quotes, ``NaN`` and text after the closing brace, and it does not report
whether a value parsed as a string was quoted. These helpers add those checks without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from eventworks.functions.columns import finite, let_bind

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}

INTEGER_PATTERN = r"\A-?\d++\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
BLANK_PATTERN = r"\A[ \t\r\n]*+\z"

_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
_STRING_TAG = "s"
_AMBIGUOUS_TYPE_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?\d[-+.\deE]*+)\z)'


def parse_typed_fields(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse the given fields, or return null unless the text is exactly one well-formed object with matching types.

    Any value matches ``string``. The text is wrapped in an array between two sentinel objects to detect trailing
    content. The sentinels contain the text's hash, so the input cannot forge them to close or reopen the array.
    """
    fields_ddl = ", ".join(
        f"`{name}`: {ddl}" for name, ddl in {**field_types, "_seal": "string"}.items()
    )
    checksum = xxhash64(text).cast("string")
    sentinel = concat(lit('{"_seal":"'), checksum, lit('"}'))
    wrapped = concat(
        lit('{"_frame":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )

    def extract_if_valid(parsed: Column) -> Column:
        head, payload, tail = (get(parsed["_frame"], index) for index in range(3))
        frame_valid = (
            (size(parsed["_frame"]) == 3)
            & (head["_seal"] == checksum)
            & (tail["_seal"] == head["_seal"])
        )
        is_valid = parsed["_corrupt"].isNull() & frame_valid & payload.isNotNull()
        return when(
            is_valid, struct(*(payload[name].alias(name) for name in field_types))
        )

    return let_bind(
        from_json(
            wrapped,
            f"_frame array<struct<{fields_ddl}>>, _corrupt string",
            STRICT_JSON_OPTIONS,
        ),
        extract_if_valid,
    )


def parse_string_fields(text: Column, field_names: Iterable[str]) -> Column:
    return parse_typed_fields(text, dict.fromkeys(field_names, "string"))


def parse_tagged_fields(text: Column) -> Column:
    """Return each top-level ``key`` and ``value`` of a well-formed object, including duplicates, with strings tagged.

    Pass the key to `strip_tag` and the value to `tagged_value_type`.
    """
    return map_entries(from_json(_tag_strings(text), "map<string, string>"))


def strip_tag(tagged_string: Column) -> Column:
    return substr(tagged_string, lit(len(_STRING_TAG) + 1))


def tagged_value_type(value: Column) -> Column:
    """Infer the JSON type of a tagged value from its first character."""
    first_char = substring(value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def is_quoted(text: Column, field_name: str) -> Column:
    """Check if the last top-level field with this name is a string. Reparses the text, so use only when ambiguous."""
    tagged_name = _STRING_TAG + field_name
    return from_json(_tag_strings(text), f"`{tagged_name}` string")[
        tagged_name
    ].startswith(_STRING_TAG)


def is_string(value: Column, text: Column, field_name: str) -> Column:
    """Check if a field already parsed as ``value`` is a string, using `is_quoted` only if its type is ambiguous."""
    return when(
        value.rlike(_AMBIGUOUS_TYPE_PATTERN), is_quoted(text, field_name)
    ).otherwise(value.isNotNull())


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_TOKEN, f'"{_STRING_TAG}$1')


def to_number(text: Column) -> Column:
    """Parse a finite double, or return null. A plain cast would also accept ``1d``, ``0x1p3`` and whitespace."""
    return when(text.rlike(NUMBER_PATTERN), finite(text.try_cast("double")))


def to_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer, or return null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
