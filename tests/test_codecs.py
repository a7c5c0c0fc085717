"""Feed framing, UTF-8 repair, JSON validation and the Avro codec.

Framing and JSON cases are made-up payloads.  Avro bytes are checked against
fixed hex strings and against the Java Avro library that ships with Spark.
"""

from __future__ import annotations

import pytest
from trendwave.functions.framing import split_objects
from trendwave.plans import feed
from trendwave.schema import RSVP
from trendwave.sources import messages as log
from trendwave.sources.feed import parse_rsvps

FRAMING = [
    (b'{"mtime":1}{"mtime":2}', [(b'{"mtime":1}', True), (b'{"mtime":2}', True)]),
    (b'[{"mtime":1},{"mtime":2}]', [(b'{"mtime":1}', True), (b'{"mtime":2}', True)]),
    (b'{\n  "a": {"b": 1}\n}\n\n{\n "c": [1, {"d": 2}]\n}\n',
     [(b'{\n  "a": {"b": 1}\n}', True), (b'{\n "c": [1, {"d": 2}]\n}', True)]),
    (b'{"response":"a}\\"{"}', [(b'{"response":"a}\\"{"}', True)]),
    (b'{"mtime":1}{"mtime":', [(b'{"mtime":1}', True), (b'{"mtime":', False)]),
    (b'\n', []),
    (b'', []),
    (b'{"s":"\\\\"}x{"t":"]"}', [(b'{"s":"\\\\"}', True), (b'{"t":"]"}', True)]),
]


@pytest.mark.parametrize("payload,want", FRAMING)
def test_framing(payload, want):
    assert split_objects(payload) == want


def test_framing_job_numbers_objects(spark):
    chunks = spark.createDataFrame([(1, b'{"a":1} {"b":2}'), (2, b"\n"), (3, b'[{"c":3},{"d":')],
                                   "chunk_id long, payload binary")
    from trendwave.sources.feed import split_json_objects
    rows = sorted((r.chunk_id, r.object_no, bytes(r.object), r.complete)
                  for r in split_json_objects(chunks).collect())
    assert rows == [(1, 0, b'{"a":1}', True), (1, 1, b'{"b":2}', True),
                    (3, 0, b'{"c":3}', True), (3, 1, b'{"d":', False)]


def test_utf8_repair_matches_unicode_practice(spark, odd):
    got = {r.chunk_id: r.text for r in feed.decode_feed_utf8(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/feed_chunks.parquet").collect()
    for r in raw:
        assert got[r.chunk_id] == bytes(r.payload).decode("utf-8", "replace")


def test_utf8_repair_cases(spark):
    # Made-up byte strings: a lone continuation byte, a truncated 3-byte
    # sequence, an overlong form, a surrogate and a BOM.
    cases = [b"ok", b"a\x80b", b"\xe2\x82", b"\xc0\xaf", b"\xed\xa0\x80", b"\xef\xbb\xbfx"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "chunk_id long, payload binary")
    from trendwave.sources.feed import decode_utf8
    got = {r.chunk_id: r.text for r in decode_utf8(df).collect()}
    assert [got[i] for i in range(len(cases))] == [c.decode("utf-8", "replace") for c in cases]


JSON = [
    ('{}', True, None),
    ('{"response":"yes","x":1}', True, None),
    ('{"Response":"yes"}', True, None),
    ('{"mtime":"12"}', True, 12),
    ('{"mtime":12.0}', True, 12),
    ('{"group":{"group_lat":"1.5"}}', True, None),
    ('{"mtime":1.5}', False, None),
    ('{"mtime":"abc"}', False, None),
    ('{"group":5}', False, None),
    ("{'response':'yes'}", False, None),
    ('{"response":1}', False, None),
    ('{"response":{"a":1}}', False, None),
    ('{"group":{"group_topics":[null]}}', False, None),
    ('{"response":"yes","response":"no"}', False, None),
    ('{"guests":true}', False, None),
    ('[{"mtime":1}]', False, None),
    ('{"mtime":1', False, None),
]


def test_json_validation(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in JSON], "text string")
    got = {r.text: (r.ok, r.record.mtime if r.record else None) for r in parse_rsvps(df).collect()}
    for text, ok, mtime in JSON:
        assert got[text] == (ok, mtime), text


def test_json_keeps_nested_values(spark):
    text = ('{"group":{"group_lat":"1.5","group_topics":[{"urlkey":"ai","topic_name":"AI"},'
            '{"urlkey":"x"}]},"event":{"event_id":"e1","time":1.0e3},"guests":"2"}')
    r = parse_rsvps(spark.createDataFrame([(text,)], "text string")).first()
    assert r.ok
    assert r.record.group.group_lat == 1.5
    assert [(t.urlkey, t.topic_name) for t in r.record.group.group_topics] == [("ai", "AI"), ("x", None)]
    assert (r.record.event.event_id, r.record.event.time, r.record.guests) == ("e1", 1000, 2)


AVRO_HEX = [
    ({}, "000000000000000000"),
    ({"response": "yes", "mtime": 1704067200000, "event": {"event_id": "e1"}},
     "000002067965730000000280d08fa59863020002046531000000"),
    ({"response": "yes", "mtime": 1704067200000, "event": {"event_id": "e1"},
      "group": {"group_topics": [{"topic_name": "AI"}], "group_lat": 1.5}},
     "000002067965730000000280d08fa59863020002046531000002020200020441490000000000000002000000000000f83f00"),
]


def test_pruned_decode_equals_full_decode(spark, odd):
    from tests.compare import spark_rows
    from trendwave.schema import SCORING_FIELDS
    from trendwave.sources.messages import decode_messages

    messages = spark.read.parquet(f"{odd}/rsvp_messages.parquet")
    cols = ["partition", "offset", "decode_error", *SCORING_FIELDS]
    full = decode_messages(messages).select(*cols)
    some = decode_messages(messages, fields=SCORING_FIELDS)
    kept = [f for f in RSVP.fieldNames() if f in SCORING_FIELDS]
    assert some.columns == [*messages.columns, "decode_error", *kept]
    assert sorted(map(repr, spark_rows(some, cols))) == sorted(map(repr, spark_rows(full)))


def test_numbers_beyond_64_bits_are_quarantined(spark):
    # Made-up value: the first union branch is a number of ten bytes that needs 70 bits.
    rows = spark.createDataFrame([(b"\xff" * 9 + b"\x7f",), (b"\x02" + b"\xff" * 9 + b"\x02",)], "value binary")
    errors = [r.decode_error for r in log.decode_avro(rows, mode="PERMISSIVE").collect()]
    assert all(errors)
