"""The message codec: JSON edge cases give exactly one response each."""

from __future__ import annotations

import json

import pytest

from nextaction.functions.messages import EVENT_FIELDS, decode_messages, event_json, parse_payload, payload_text
from nextaction.operators.cards import SHIPPED_RULES
from nextaction.operators.decide import decide_messages
from nextaction.operators.quality import quarantine_messages, unexpected_payload_keys

# Made-up payloads for the test, each with its expected (eventId, outcome).
EDGE_CASES = [
    (None, None, "DEFAULT_NEXT_ACTION"),
    (b"", None, "DEFAULT_NEXT_ACTION"),
    (b"not json", None, "DEFAULT_NEXT_ACTION"),
    (b"{}", None, "DEFAULT_NEXT_ACTION"),
    (b'{"eventId":"a","eventCategory":"DISPUTES"', None, "DEFAULT_NEXT_ACTION"),
    (b'[{"eventId":"a"}]', None, "DEFAULT_NEXT_ACTION"),
    (b'{"EVENTID":"a"}', None, "DEFAULT_NEXT_ACTION"),
    (b'{"eventId":7}', "7", "DEFAULT_NEXT_ACTION"),
    (b'{"eventId":"a","eventId":"b"}', "b", "DEFAULT_NEXT_ACTION"),
    ('{"eventId":"é\\"x"}'.encode(), 'é"x', "DEFAULT_NEXT_ACTION"),
    (b'{"eventId":"a","nextEvent":"CC_PAYMENT_APPROVED"}', "a", "DEFAULT_NEXT_ACTION"),
    (b'{"eventId":"a","eventCategory":"DISPUTES","eventValue":"CASE_CLOSED","x":1}', "a", "DISPUTE_CASE_CLOSED"),
    (b'{"eventCategory":"DISPUTES","eventValue":"CASE_CREATED"}', None, "DISPUTE_CASE_CREATED"),
    (b'  {"eventId":"w","eventCategory":"DISPUTES","eventValue":"CASE_CREATED"}\n', "w", "DISPUTE_CASE_CREATED"),
    (b"null", None, "DEFAULT_NEXT_ACTION"),
    (b"42", None, "DEFAULT_NEXT_ACTION"),
    (b'{"eventId":"a"} ] }', None, "DEFAULT_NEXT_ACTION"),
    (b'{"eventId":"a"}],[{"b":1}', None, "DEFAULT_NEXT_ACTION"),
    (b'{"eventId":"a"},{"eventId":"b"}', None, "DEFAULT_NEXT_ACTION"),
    (b'{"eventId":"a"}]', None, "DEFAULT_NEXT_ACTION"),
    (b'\xef\xbb\xbf{"eventId":"a"}', "a", "DEFAULT_NEXT_ACTION"),
    (b'{"eventId":"a\xff\xe2\x82"}', "a\ufffd\ufffd", "DEFAULT_NEXT_ACTION"),
]


def _messages(spark, payloads):
    rows = [(p, "t", 0, i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")


def test_edge_cases_give_one_exact_response_each(spark):
    df = _messages(spark, [c[0] for c in EDGE_CASES])
    got = sorted(decide_messages(df, SHIPPED_RULES).collect(), key=lambda r: r.offset)
    assert len(got) == len(EDGE_CASES)
    for row, (_, eid, outcome) in zip(got, EDGE_CASES):
        assert row.eventId == eid
        assert row.nextEvent == outcome
        assert row.value == json.dumps({"eventId": eid, "nextEvent": outcome}, ensure_ascii=False, separators=(",", ":"))


def test_missing_id_still_gets_a_score(spark):
    df = _messages(spark, [b'{"eventCategory":"CC_TRANSACTION"}'])
    row = decide_messages(df, SHIPPED_RULES).first()
    assert row.confidence is not None
    assert row.nextEvent in ("CC_PAYMENT_APPROVED", "CC_PAYMENT_DECLINED")


def test_decode_keeps_null_and_empty(spark):
    got = sorted(decode_messages(_messages(spark, [None, b"", b"x"])).collect(), key=lambda r: r.offset)
    assert [r.value for r in got] == [None, "", "x"]


def test_camel_case_account_survives(spark):
    df = _messages(spark, [b'{"customerAccountNumber":"4000000000123","eventId":"e"}'])
    parsed = df.select(parse_payload(payload_text("value")).alias("e")).first().e
    assert parsed.customerAccountNumber == "4000000000123"


def test_roundtrip_is_lossless_on_odd_text(spark):
    # Made-up field values for the test: long, Unicode, invisible and control characters.
    odd = [
        ("1" * 13, " EST", 'id-"quoted"\\', "2026-03-02T00:00:00", "CC_TRANSACTION​", "ＶＡＬＵＥ", "x" * 20_000),
        (None, None, None, None, None, None, None),
        ("", "\t", "é\n", "日本", "\u0000", "null", "{}"),
    ]
    df = spark.createDataFrame(odd, ", ".join(f"{f} string" for f in EVENT_FIELDS))
    both = df.select(*EVENT_FIELDS, parse_payload(payload_text(event_json())).alias("b"))
    for row in both.collect():
        for f in EVENT_FIELDS:
            assert row.b[f] == row[f]


@pytest.mark.parametrize(
    "payload,reason",
    [
        (None, "null_payload"),
        (b"", "empty_payload"),
        (b"not json", "not_json_object"),
        (b'{"eventId":"a"', "not_json_object"),
        (b"[1]", "not_json_object"),
        (b"null", "not_json_object"),
        (b"7", "not_json_object"),
        (b'"text"', "not_json_object"),
        (b'{"eventId":"a"} ] }', "not_json_object"),
        (b'{"eventId":"a"}],[{"b":1}', "not_json_object"),
        (b"{}", "no_event_fields"),
        (b'{"eventid":"a","eventcategory":"X"}', "no_event_fields"),
        (b'{"eventId":null}', "no_event_fields"),
        (b'{"eventId":"a"}', None),
        (b' {"eventSource":""} ', None),
    ],
)
def test_quarantine_reason(spark, payload, reason):
    got = quarantine_messages(_messages(spark, [payload])).collect()
    if reason is None:
        assert got == []
    else:
        assert [(r.reason, r.value) for r in got] == [(reason, payload)]


def test_unexpected_keys_count_rows_not_occurrences(spark):
    df = _messages(
        spark,
        [b'{"eventId":"a","x":1,"x":2}', b'{"customeraccountnumber":"1","y":{"z":1}}', b"[{\"q\":1}]", b"nope"],
    )
    got = {r.key_name: r.rows for r in unexpected_payload_keys(df).collect()}
    assert got == {"x": 1, "customeraccountnumber": 1, "y": 1}


def test_quarantined_rows_still_get_the_default_response(spark, odd):
    from nextaction.sources import tables

    messages = tables.messages(spark, odd)
    bad = quarantine_messages(messages).select("topic", "partition", "offset").distinct()
    decided = decide_messages(messages, SHIPPED_RULES)
    answers = decided.join(bad, ["topic", "partition", "offset"], "left_semi")
    values = {r.value for r in answers.collect()}
    assert bad.count() > 0
    assert values == {'{"eventId":null,"nextEvent":"DEFAULT_NEXT_ACTION"}'}
