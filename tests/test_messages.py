"""Tests for raw feed parsing. All messages, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import naive
from tests.support import timestamp_at, make_df, collect_sorted_rows
from topicpulse.functions.documents import MAX_SAFE_DEPTH
from topicpulse.functions.json_outline import prune_json
from topicpulse.operators import relay
from topicpulse.operators.messages import parse_posts, rejected_messages
from topicpulse.operators.payloads import PayloadDecoder

VALID_MESSAGE = '{"id":7,"lang":"en","text":"NDP \\"wins\\"","user":{"location":"Calgary, AB"},"x":[1.5,null]}'

EDGE_CASE_MESSAGES = [
    None,
    " \t\r\n",
    "\x0b",
    "null",
    "5",
    '"text"',
    '[{"text":"a"}]',
    "{}",
    '{"limit":{"track":1}}',
    '{"TEXT":"a"}',
    '{"quoted":{"text":"a"}}',
    '{"text":null}',
    '{"text":5}',
    '{"text":["a"]}',
    '{"text":""}',
    '{"text":"a","text":5}',
    '{"text":5,"text":"a","user":{}}',
    '{"text":"a","user":{},"user":5}',
    '{"text":"a","user":"{}"}',
    '{"text":"a","user":[]}',
    '{"text":"a","user":null}',
    '{"text":"a","user":{"x":1,"x":2}}',
    '{"text":"a"}{"text":"b"}',
    '{"text":"a"},{"text":"b"}',
    '{"text":"a"},1',
    '{"text":"a"}]',
    '{"text":"a"},0] x',
    '{"text":"a"} x',
    '{"text":"a",}',
    "{'text':'a'}",
    '{"text":"a","n":NaN}',
    '{"text":"a","n":01}',
    '{"text":"a\tb"}',
    '{"text":"a","x":"\\q"}',
    '{"text":"a"/**/}',
]


def make_messages_df(spark, values):
    return make_df(
        spark,
        "raw_messages",
        [(n, timestamp_at(), value) for n, value in enumerate(values)],
    )


def test_rejection_reasons_match_strict_parser(spark):
    rng = random.Random(1)
    truncated = [VALID_MESSAGE[:end] for end in range(len(VALID_MESSAGE) + 1)]
    offsets = [rng.randrange(len(VALID_MESSAGE)) for _ in range(1500)]
    corrupted = [
        VALID_MESSAGE[:n] + rng.choice('{}[]",:\\ 0e-') + VALID_MESSAGE[n + n % 2 :]
        for n in offsets
    ]
    values = EDGE_CASE_MESSAGES + truncated + corrupted
    reasons = dict(enumerate(map(naive.rejection_reason, values)))
    messages_df = make_messages_df(spark, values)

    assert collect_sorted_rows(
        rejected_messages(messages_df), "message_id", "reason", "scope", "value"
    ) == [
        (n, reason, "regional" if reason == "no_user" else "both", values[n])
        for n, reason in reasons.items()
        if reason
    ]
    expected_ids = [
        (n,) for n, reason in reasons.items() if reason in (None, "no_user")
    ]
    assert collect_sorted_rows(parse_posts(messages_df), "message_id") == expected_ids


def test_deeply_nested_json_does_not_fail_job(spark):
    def make_nested_json(depth):
        return '{"text":' * depth + "1" + "}" * depth

    cases = {
        make_nested_json(MAX_SAFE_DEPTH): "bad_text",
        make_nested_json(MAX_SAFE_DEPTH + 1): "bad_text",
        make_nested_json(995): "bad_text",
        make_nested_json(995)[:-1]: "not_json",
        "[" * 500 + "]" * 500: "not_object",
        "[" * 500 + "}" + "]" * 499: "not_json",
        "[" * 9999: "not_json",
        json.dumps({"text": '\\"' + "[" * 2000, "wide": [[]] * 2000}): "no_user",
    }
    rejected_df = rejected_messages(
        make_messages_df(spark, list(cases) * 200).repartition(2)
    )
    assert collect_sorted_rows(rejected_df, "message_id", "reason") == list(
        enumerate([*cases.values()] * 200)
    )


def test_ignored_fields_allow_any_depth_or_length(spark, rules):
    ignored_fields = [
        f'"app":{"[" * depth}{"]" * depth}' for depth in (401, 1000, 10_000)
    ]
    ignored_fields += [f'"app":{"7" * 1001}', f'"{"n" * 50_001}":1', '"app":1,"app":2']
    values = [f'{{"text":"old",{field},{VALID_MESSAGE[1:]}' for field in ignored_fields]
    values += [
        f"{{{field},{VALID_MESSAGE[1:]}"
        for field in [*ignored_fields, f'"app":"{"s" * 20_000_001}"']
    ]
    posts_df = parse_posts(make_messages_df(spark, values))
    assert (
        collect_sorted_rows(posts_df, "post_id", "text", "location")
        == [(7, 'NDP "wins"', "Calgary, AB")] * 13
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"

    payloads = [
        (0, 1, timestamp_at(), "regional", f'{{{field},"ON":{{"NDP":"0.5"}}}}')
        for field in ignored_fields
    ]
    decoder = PayloadDecoder(rules.tables.topic_dim, rules.tables.region_dim)
    decoded = decoder.decode(make_df(spark, "payloads", payloads)).collect()
    assert [row.cells for row in decoded] == [[("ON", "NDP", 0.5)]] * 6


JSON_FRAGMENTS = [
    *"{}[],: ",
    '"a"',
    '"\\u0061":',
    '"b":',
    "1",
    "-0.5e3",
    "01",
    "null",
    '"\\x"',
    "[]",
    '{"a":',
]


@settings(max_examples=3000, deadline=None)
@given(
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=8).map("".join),
    st.integers(0, 3),
)
def test_prune_json_keeps_top_levels_and_rejects_invalid_json(
    inner_text, nesting_depth
):
    def prune(value, levels):
        if isinstance(value, dict):
            return {
                name: prune(child, levels - 1)
                for name, child in value.items()
                if levels
            }
        return [] if isinstance(value, list) else value

    text = '{"a":0,"a":' * nesting_depth + inner_text + "}" * nesting_depth
    try:
        expected = prune(json.loads(text), 2)
    except ValueError:
        assert prune_json(text) is None
    else:
        assert json.loads(prune_json(text)) == expected


def test_fields_with_wrong_type_parse_as_null(spark):
    ids = {
        "-7": -7,
        '"7"': None,
        "7.0": None,
        "7e0": None,
        "true": None,
        "9" * 20: None,
    }
    values = [
        f'{{"text":"a","id":{literal},"lang":{literal},"user":{{"id":{literal}}}}}'
        for literal in ids
    ]
    posts_df = parse_posts(make_messages_df(spark, values))
    parsed = collect_sorted_rows(posts_df, "message_id", "post_id", "author_id", "lang")
    assert [row[1:] for row in parsed] == [
        (expected_id, expected_id, "7" if literal == '"7"' else None)
        for literal, expected_id in ids.items()
    ]


def test_only_iso_instants_parse_as_timestamps(spark):
    cases = {
        "2024-05-13T00:00:01.120Z": timestamp_at(1.12),
        "2024-05-13T02:00:00+02:00": timestamp_at(),
        "2024-05-12T23:00:00-0100": timestamp_at(),
        "2024-05-13T00:01Z": timestamp_at(60),
        "2024-05-13T00:00:00.000001999Z": timestamp_at(0.000001),
        "2024-02-30T00:00:00Z": None,
        "2024-05-13T00:00:00": None,
        "2024": None,
        "now": None,
    }
    messages_df = make_messages_df(
        spark, [f'{{"text":"a","ts":"{raw_ts}"}}' for raw_ts in cases]
    )
    assert collect_sorted_rows(parse_posts(messages_df), "message_id", "ts") == list(
        enumerate(cases.values())
    )


def test_duplicate_json_keys_use_last_value(spark):
    value = '{"text":"a","user":{"id":1},"text":"b\\n","user":{"location":"x","location":"y"}}'
    parsed_df = parse_posts(make_messages_df(spark, [value]))
    assert collect_sorted_rows(parsed_df, "text", "author_id", "location") == [
        ("b\n", None, "y")
    ]


def test_only_regional_relay_requires_location(spark, rules):
    no_location = '{"lang":"en","text":"NDP!","user":{"location":null}}'
    messages_df = make_messages_df(
        spark,
        [VALID_MESSAGE, no_location, '{"lang":"en","text":"ndp"}', '{"text":"NDP"}'],
    )
    national_df = relay.national_lines(relay.national_posts(messages_df, rules))
    regional_df = relay.regional_lines(relay.regional_posts(messages_df, rules))
    assert collect_sorted_rows(national_df) == [("NDP",), ("NDP wins",), ("ndp",)]
    assert collect_sorted_rows(regional_df) == [("NDP wins [AB]",)]
