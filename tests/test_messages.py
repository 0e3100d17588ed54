"""Tests for JSON message parsing and serialization. The payloads are synthetic, and many are deliberately malformed."""

import json
import math
import re
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from eventworks.operators import messages
from eventworks.plans import payloads
from eventworks.schemas import EVENT_FIELDS, MEASURES
from eventworks.sources.tables import read_table
from tests.support import assert_same_rows, create_df, collect_rows

TYPICAL_PAYLOAD = (
    '{"user_id":12,"actor":"kiosk","ts":"2024-12-30 08:15:02.117","v1":0.41,"v2":-2.6,"v3":7,"v4":0.9,"v5":3.2e-07,'
    '"v6":812.4,"location":{"latitude":"44.31","longitude":"-101.87","zip":"04120"}}'
)

EXPECTED_USER_AND_AMOUNT = {
    TYPICAL_PAYLOAD: ("12", 0.41),
    '{"user_id":"7","v1":"2.5"}': ("7", 2.5),
    '{"user_id":7}': ("7", 0.0),
    '{"user_id":7,"v1":null}': ("7", 0.0),
    '{"user_id":7,"v1":1,"v1":2}': ("7", 2.0),
    '{"user_id":true,"user_id":"[1]"}': ("[1]", 0.0),
    '{"user\\u005fid":"a\\"b","V1":5}': ('a"b', 0.0),
    '{"user_id":' + "9" * 60 + "}": ("9" * 60, 0.0),
    '{"user_id":7,"_corrupt":"x","_end":1,"_frame":[],"x":{"a":1,"a":2}}': ("7", 0.0),
}

EXPECTED_REJECTION_REASONS = {
    None: "empty",
    "\r\n\t ": "empty",
    " ": "not_object",
    '""': "not_object",
    '{"user_id":7}}': "not_object",
    '{"user_id":7},{"user_id":8}': "not_object",
    '{"user_id":7}]}': "not_object",
    '{"user_id":07}': "not_object",
    '{"user_id":7,"v1":NaN}': "not_object",
    '{"user_id":7,"note":"\\q"}': "not_object",
    '{"user_id":7,"actor":"a\tb"}': "not_object",
    '{"v1":"abc"}': "bad_user",
    '{"user_id":7.0}': "bad_user",
    '{"user_id":1e2}': "bad_user",
    '{"user_id":1e999}': "bad_user",
    '{"user_id":"7","user_id":{"a":1,"a":2}}': "bad_user",
    '{"user_id":7,"v1":1e999}': "bad_measure",
    '{"user_id":7,"v2":"1d"}': "bad_measure",
    '{"user_id":7,"v3":" 1"}': "bad_measure",
    '{"user_id":7,"v4":"1\\n"}': "bad_measure",
    '{"user_id":7,"v5":"Infinity"}': "bad_measure",
    '{"user_id":7,"v6":{}}': "bad_measure",
}


def read(spark, texts, reader=messages.read_events):
    return reader(create_df(spark, "payload string", [(text,) for text in texts]))


def test_parses_valid_events(spark):
    events_df = read(spark, EXPECTED_USER_AND_AMOUNT).select(
        "payload", "reason", "user_id", "v1"
    )
    assert_same_rows(
        events_df,
        [(text, None, *values) for text, values in EXPECTED_USER_AND_AMOUNT.items()],
    )


def test_invalid_events_report_first_matching_rejection_reason(spark):
    assert_same_rows(
        read(spark, EXPECTED_REJECTION_REASONS, messages.unusable_events).select(
            "payload", "reason"
        ),
        EXPECTED_REJECTION_REASONS.items(),
    )


def test_raw_rows_require_integer_user_id_and_preserve_nulls(spark):
    expected = {
        "{}": (None, None, None),
        '{"user_id":"007","v1":"2"}': (None, 7, 2.0),
        '{"user_id":-9223372036854775808}': (None, -(2**63), None),
        '{"user_id":9223372036854775808}': ("bad_user", None, None),
        '{"user_id":" 7"}': ("bad_user", None, None),
        '{"user_id":"+7"}': ("bad_user", None, None),
    }
    raw_df = read(spark, expected, messages.read_raw_rows).select(
        "payload", "reason", "user_id", "v1"
    )
    assert_same_rows(raw_df, [(text, *values) for text, values in expected.items()])


def test_location_is_null_unless_json_object(spark):
    locations = [
        '{"zip":"1\\u00e4"}',
        '"{\\"zip\\":\\"1\\"}"',
        '"{}"',
        '{"zip":"1"},"location":3',
        "{}",
    ]
    events_df = read(
        spark, [f'{{"user_id":1,"location":{location}}}' for location in locations]
    )
    assert collect_rows(
        events_df.selectExpr("location IS NOT NULL", "location.zip")
    ) == [
        (True, "1ä"),
        (False, None),
        (False, None),
        (False, None),
        (True, None),
    ]


def reference_parse_payload(text):
    """Parse a payload with the standard library and return ``reason``, plus ``user_id`` and the measures if valid."""

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_measure(value):
        if type(value) in (int, float) or (
            type(value) is str and re.fullmatch(r"[-+]?[\d.]+([eE][-+]?\d+)?", value)
        ):
            return float(value)
        return 0.0 if value is None else math.nan

    try:
        event = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        event = None
    if not isinstance(event, dict):
        return ("not_object",)
    if type(event.get("user_id")) not in (int, str):
        return ("bad_user",)
    measures = [parse_measure(event.get(name)) for name in MEASURES]
    return (
        (None, str(event["user_id"]), *measures)
        if all(map(math.isfinite, measures))
        else ("bad_measure",)
    )


def test_fuzzed_payloads_match_reference_parser(spark):
    rng, texts = Random(3), []
    for _ in range(20_000):
        text = TYPICAL_PAYLOAD
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            fragment = rng.choice(
                ["", "", *'{}[]",:\\ \t-+.e05', "null", "true", "e400", ',"v1":"3"']
            )
            text = (
                text[:position]
                + fragment
                + text[position + rng.choice([0, 0, 1, 1, 5]) :]
            )
        texts.append(text)
    for text, reason, *values in collect_rows(
        read(spark, texts).select("payload", "reason", "user_id", *MEASURES)
    ):
        assert ((reason,) if reason else (None, *values)) == reference_parse_payload(
            text
        ), text


def test_strict_mode_raises_only_on_invalid_messages(spark, awkward):
    assert messages.require_valid(read(spark, EXPECTED_USER_AND_AMOUNT)).count() == len(
        EXPECTED_USER_AND_AMOUNT
    )
    with pytest.raises(SparkRuntimeException, match="unusable message"):
        payloads.quarantine_bad_messages(spark, awkward, strict=True)


@pytest.mark.parametrize("data", ["recorded", "awkward"])
def test_encoded_messages_round_trip(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = read_table(spark, data_dir, "raw_events").toArrow().to_pylist()

    def to_json_pairs(row, field_names):
        non_null_fields = [
            (name, row[name]) for name in field_names if row[name] is not None
        ]
        return [
            (
                name,
                (
                    to_json_pairs(value, ("latitude", "longitude", "zip"))
                    if name == "location"
                    else value
                ),
            )
            for name, value in non_null_fields
            if name not in MEASURES or math.isfinite(value)
        ]

    encoded = collect_rows(payloads.encode_messages(spark, data_dir))
    assert not any("\n" in payload for _, payload in encoded)
    parsed = sorted(
        (message_id, json.loads(payload, object_pairs_hook=list))
        for message_id, payload in encoded
    )
    assert parsed == sorted(
        (row["message_id"], to_json_pairs(row, EVENT_FIELDS)) for row in rows
    )


def test_optimizer_does_not_duplicate_parsing_in_filters_or_projections(
    spark, recorded
):
    plan = (
        payloads.decode_messages(spark, recorded)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    # A single plan node contains the typed parse and its fallback; no other node parses the payload.
    assert [
        node.count('{"_frame":[') for node in plan.splitlines() if '{"_frame":[' in node
    ] == [2]


def test_rejects_json_injection_into_parser_envelope(spark):
    # The injection payloads are deliberately malformed: each tries to close, extend or reopen the enclosing array.
    valid_json = '{"user_id":1,"v1":5}'
    injection_payloads = [
        f'{valid_json},null],"x":[1',
        f'{valid_json},{{"_seal":"0"}}],"x":[1',
        f"{valid_json},{{}}]}}",
        f"{valid_json},{valid_json}",
    ]
    injection_payloads += [
        f'{{}}],"_frame":[{{}},{valid_json}',
        f'{{}}],"_frame":[{valid_json}',
    ]
    benign_payloads = ['{"user_id":1,"_seal":[1],"_frame":2,"_corrupt":"x"}']
    parsed_df = messages.read_events(
        create_df(spark, "payload string", zip(injection_payloads + benign_payloads)),
        [],
    )
    assert dict(collect_rows(parsed_df)) == dict.fromkeys(
        injection_payloads, "not_object"
    ) | dict.fromkeys(benign_payloads)
