"""Serialize events to JSON messages and parse them back. All functions accept streaming and batch DataFrames.

A payload can be parsed in two ways. Both require a single JSON object whose measures are absent, null or finite
numbers, quoted or not. Keys are case-sensitive, unknown keys are ignored and duplicate keys take the last value.

* As an *event*, for totals: ``user_id`` is required and kept as a string, and a missing measure defaults to 0.
* As a *raw row*, for landing: ``user_id`` is optional but must be a 64-bit integer, and missing values stay null.

Both readers keep every row and add ``reason``, which is null for a valid payload and otherwise the first of
``empty``, ``not_object``, ``bad_user`` and ``bad_measure`` that applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    assert_true,
    coalesce,
    col,
    concat_ws,
    count,
    from_json,
    greatest,
    inline,
    lit,
    reverse,
    size,
    struct,
    to_json,
    when,
    zeroifnull,
)

from eventworks.functions import json_text
from eventworks.functions.columns import finite, let_bind
from eventworks.operators.shaping import evaluate_once
from eventworks.schemas import (
    EVENT_FIELDS,
    LOCATION_FIELDS,
    MEASURES,
    RAW_FIELDS,
    RAW_LOCATION_FIELDS,
)


def event_payload(*leading_columns: str) -> Column:
    """Serialize ``leading_columns`` and the event columns to one JSON line, omitting nulls and non-finite measures."""
    location = col("location")
    overrides = {name: finite(name) for name in MEASURES}
    overrides["location"] = when(
        location.isNotNull(),
        struct(*(location[field].alias(field) for field in LOCATION_FIELDS)),
    )
    fields = (overrides.get(name, col(name)).alias(name) for name in EVENT_FIELDS)
    return to_json(struct(*leading_columns, *fields))


def read_events(messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Add ``reason`` and the given event fields, parsed from the ``payload`` column."""
    user_id = _payload_field("user_id")
    is_string = json_text.is_string(user_id, col("payload"), "user_id")
    is_invalid_user = when(user_id.rlike(json_text.INTEGER_PATTERN), False).otherwise(
        ~is_string
    )
    values = (
        (
            zeroifnull(_payload_field(name)).alias(name)
            if name in MEASURES
            else _payload_field(name)
        )
        for name in fields
    )
    return _parse_payloads(messages, fields, LOCATION_FIELDS).select(
        *messages.columns, _rejection_reason(is_invalid_user), *values
    )


def read_raw_rows(messages: DataFrame, extra_integers: Sequence[str] = ()) -> DataFrame:
    """Add ``reason`` and the raw table's fields, plus any extra integer fields such as ``tick_id``."""
    integer_columns = {
        name: json_text.to_integer(_payload_field(name))
        for name in ("user_id", *extra_integers)
    }
    is_invalid_user = (
        _payload_field("user_id").isNotNull() & integer_columns["user_id"].isNull()
    )
    fields = (*RAW_FIELDS, *extra_integers)
    values = (
        integer_columns.get(name, _payload_field(name)).alias(name) for name in fields
    )
    return _parse_payloads(messages, fields, RAW_LOCATION_FIELDS).select(
        *messages.columns, _rejection_reason(is_invalid_user), *values
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull()).drop("reason", "payload")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull())


def drop_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Keep ``payload`` only on rejected rows, for quarantine, which makes the result much cheaper to cache."""
    return parsed.withColumn("payload", when(col("reason").isNotNull(), col("payload")))


def require_valid(parsed: DataFrame) -> DataFrame:
    """Like `accepted`, but the job fails at the first unusable message."""
    error_message = concat_ws(" ", lit("unusable message:"), "reason", "payload")
    return parsed.filter(
        assert_true(col("reason").isNull(), error_message).isNull()
    ).drop("reason", "payload")


def user_amounts(messages: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``v1`` for each valid event, along with the message's other columns."""
    return filter_valid(read_events(messages, ["user_id", "v1"]))


def unusable_events(messages: DataFrame) -> DataFrame:
    """Return the messages that `user_amounts` rejects, each with its ``reason``."""
    return filter_rejected(read_events(messages, []))


def flatten_location(df: DataFrame) -> DataFrame:
    """Replace the ``location`` struct with its fields, preserving column order."""
    return df.select(
        *("location.*" if name == "location" else name for name in df.columns)
    )


def profile_payload_fields(deliveries: DataFrame) -> DataFrame:
    """Return the count and first and last seen times for each top-level key and JSON type in object payloads."""
    payload = col("payload")
    entries = col("_members")
    json_objects = deliveries.filter(
        json_text.parse_string_fields(payload, []).isNotNull()
    )
    keys = entries["key"]
    deduplicated_entries = when(
        size(array_distinct(keys)) == size(entries), entries
    ).otherwise(
        F.filter(
            entries,
            lambda entry, index: array_position(keys, entry["key"]) == index + 1,
        )
    )
    return (
        evaluate_once(
            json_objects, _members=reverse(json_text.parse_tagged_fields(payload))
        )
        .select("publish_time", inline(deduplicated_entries))
        .withColumns(
            {
                "field": json_text.strip_tag(col("key")),
                "json_type": json_text.tagged_value_type(col("value")),
            }
        )
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("deliveries"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        .withColumn("known", col("field").isin(*EVENT_FIELDS))
    )


def _parse_payloads(
    messages: DataFrame, fields: Sequence[str], location_fields: Sequence[str]
) -> DataFrame:
    """Parse the payload into ``_members``, which is null unless it is a JSON object. Non-numeric measures become NaN.

    Nearly all payloads parse directly to the target types. Only the rest are reparsed as strings and converted.
    """
    payload = col("payload")
    field_types = dict.fromkeys(("user_id", *fields), "string") | dict.fromkeys(
        MEASURES, "double"
    )
    if "location" in field_types:
        field_types["location"] = (
            f"struct<{', '.join(f'{field}: string' for field in location_fields)}>"
        )

    def convert_field(name: str, text: Column) -> Column:
        if name in MEASURES:
            return when(
                text.isNotNull(), coalesce(json_text.to_number(text), lit(float("nan")))
            )
        if name == "location":
            return when(
                text.startswith("{") & ~json_text.is_quoted(payload, name),
                from_json(text, field_types[name]),
            )
        return text

    fallback = let_bind(
        json_text.parse_string_fields(payload, field_types),
        lambda raw: when(
            raw.isNotNull(),
            struct(
                *(convert_field(name, raw[name]).alias(name) for name in field_types)
            ),
        ),
    )
    return evaluate_once(
        messages,
        _members=coalesce(json_text.parse_typed_fields(payload, field_types), fallback),
    )


def _payload_field(name: str) -> Column:
    return col(f"_members.{name}")


def _rejection_reason(is_invalid_user: Column) -> Column:
    payload = col("payload")
    is_blank = payload.isNull() | payload.rlike(json_text.BLANK_PATTERN)
    max_abs_measure = greatest(*(F.abs(_payload_field(name)) for name in MEASURES))
    return (
        when(col("_members").isNull(), when(is_blank, "empty").otherwise("not_object"))
        .when(is_invalid_user, "bad_user")
        .when(max_abs_measure >= float("inf"), "bad_measure")
        .alias("reason")
    )
