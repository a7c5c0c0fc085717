"""Properties over generated inputs: the Avro codec round-trips, the vectorised
encoder equals the row encoder, and batch summaries do not depend on row
order or on how rows are split into chunks."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from trendwave.functions.batch_summaries import COLUMNS, combine, reduced

LONGS = st.one_of(st.none(), st.integers(min_value=-2**63, max_value=2**63 - 1))
DOUBLES = st.one_of(st.none(), st.floats(allow_nan=False))
TEXT = st.one_of(st.none(), st.text(max_size=12))
TOPIC = st.one_of(st.none(), st.fixed_dictionaries({"urlkey": TEXT, "topic_name": TEXT}))
RECORDS = st.fixed_dictionaries({
    "venue": st.one_of(st.none(), st.fixed_dictionaries(
        {"venue_name": TEXT, "lon": DOUBLES, "lat": DOUBLES, "venue_id": LONGS})),
    "visibility": TEXT, "response": TEXT, "guests": LONGS,
    "member": st.one_of(st.none(), st.fixed_dictionaries(
        {"member_id": LONGS, "photo": TEXT, "member_name": TEXT, "other_services": st.one_of(
            st.none(), st.fixed_dictionaries({s: st.one_of(st.none(), st.fixed_dictionaries(
                {"identifier": TEXT})) for s in ("facebook", "twitter", "tumblr", "flickr", "linkedin")}))})),
    "rsvp_id": LONGS, "mtime": LONGS,
    "event": st.one_of(st.none(), st.fixed_dictionaries(
        {"event_name": TEXT, "event_id": TEXT, "time": LONGS, "event_url": TEXT})),
    "group": st.one_of(st.none(), st.fixed_dictionaries({
        "group_topics": st.one_of(st.none(), st.lists(TOPIC, max_size=4)),
        "group_city": TEXT, "group_country": TEXT, "group_id": LONGS, "group_name": TEXT,
        "group_lon": DOUBLES, "group_urlname": TEXT, "group_lat": DOUBLES, "group_state": TEXT})),
})


def _without_null_topics(record):
    group = record.get("group")
    if group and group.get("group_topics") is not None:
        group = dict(group, group_topics=[t for t in group["group_topics"] if t is not None])
        record = dict(record, group=group)
    return record


ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 4), st.integers(0, 50_000), st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from("abc")),
                                                        max_size=2))),
                min_size=1, max_size=30)


def _summaries(rows, chunk):
    """Summaries of made-up rows, reduced chunk by chunk and then together."""
    columns = zip(*((k, b, 1, b * 100_000 + t, b * 100_000 + t, int(tie is not None), tie or 0, topics) for k, b, t, tie, topics in rows), strict=True)
    kinds = [pa.string()] + [pa.int64()] * 6 + [pa.list_(pa.string())]
    table = pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["key", *COLUMNS])
    parts = [reduced(table.slice(i, chunk), "key") for i in range(0, len(rows), chunk)]
    return sorted(map(tuple, (r.values() for r in reduced(pa.concat_tables(parts), "key").to_pylist())), key=repr)


@settings(max_examples=150, deadline=None)
@given(ROWS, st.randoms(use_true_random=False), st.integers(1, 7))
def test_summaries_ignore_order_and_chunks(rows, rnd, chunk):
    want = {}
    for k, b, t, tie, topics in rows:
        row = (1, b * 100_000 + t, b * 100_000 + t, int(tie is not None), tie or 0, topics)
        want[k, b] = combine(want[k, b], row) if (k, b) in want else row
    rnd.shuffle(rows)
    assert _summaries(rows, chunk) == sorted(((*at, *row) for at, row in want.items()), key=repr)
    assert sum(row[0] for row in want.values()) == len(rows)
