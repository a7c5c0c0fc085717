"""The whole programs as DataFrame chains equal the jobs built from their steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from trendwave.operators.pipelines import trend_pipeline
from trendwave.plans import feed, message_log
from trendwave.schema import RSVP_FIELDS
from trendwave.sources.messages import encode_avro


def test_trend_pipeline_equals_log_history(spark, odd):
    got = trend_pipeline(spark.read.parquet(f"{odd}/rsvp_messages.parquet"))
    want = message_log.log_score_history(spark, odd)
    assert_same_rows(spark_rows(got, want.columns), spark_rows(want))


def test_feed_trend_scores_brute_force(spark, odd):
    from trendwave.functions.batch_summaries import list_order
    from trendwave.functions.decay_fold import fold_batches

    got = feed.feed_trend_scores(spark, odd)
    records = feed.land_feed_records(spark, odd).collect()
    groups: dict = {}
    for r in records:
        if r.response != "yes" or r.mtime is None:
            continue
        key = r.event.event_id if r.event is not None else None
        groups.setdefault(key, []).append(r)
    epoch = {r.chunk_id: r.ms for r in feed._chunks(spark, odd).select(
        "chunk_id", F.unix_millis("received_at").alias("ms")).collect()}
    want = []
    for key, rows in groups.items():
        batches: dict = {}
        for r in rows:
            batches.setdefault(epoch[r.chunk_id] // 10_000, []).append(r)
        steps = []
        for b in sorted(batches):
            rs = batches[b]
            topics = [None if r.group is None or r.group.group_topics is None
                      else [None if t is None else t.topic_name for t in r.group.group_topics]
                      for r in rs]
            first = min(range(len(rs)), key=lambda i: (rs[i].mtime, rs[i].rsvp_id is not None,
                                                       rs[i].rsvp_id or 0, list_order(topics[i])))
            steps.append((b, len(rs), max(r.mtime for r in rs), topics[first]))
        for b, s in fold_batches(steps):
            want.append((key, b, None if s[0] is None else tuple(s[0]), *s[1:]))
    assert_same_rows(spark_rows(got), want)


def test_publish_replay_round_trip(spark, odd):
    import math

    from trendwave.sources.messages import decode_messages, replay_messages, to_messages, write_messages
    from trendwave.sources.workspace import new_folder

    rsvps = spark.read.parquet(f"{odd}/rsvps.parquet")
    path = new_folder(spark, "test-log")
    write_messages(to_messages(encode_avro(rsvps)), path)
    replayed = decode_messages(replay_messages(spark, "parquet", path))
    assert replayed.where(F.col("decode_error").isNotNull()).count() == 0
    assert replayed.where(F.col("topic") != "rsvp_events").count() == 0

    def plain(v):
        if isinstance(v, float):
            return ("float", "nan" if math.isnan(v) else repr(v))
        if hasattr(v, "asDict"):
            return tuple((k, plain(x)) for k, x in v.asDict().items())
        if isinstance(v, list):
            return tuple(plain(x) for x in v)
        return v

    def without_null_topics(row):
        d = row.asDict(recursive=False)
        g = d.get("group")
        if g is not None and g.group_topics is not None:
            gd = g.asDict()
            gd["group_topics"] = [t for t in g.group_topics if t is not None]
            d["group"] = type(g)(**gd)
        return tuple((k, plain(d[k])) for k in RSVP_FIELDS)

    got = sorted(map(repr, (tuple((k, plain(r[k])) for k in RSVP_FIELDS)
                           for r in replayed.select(*RSVP_FIELDS).collect())))
    want = sorted(map(repr, (without_null_topics(r) for r in rsvps.collect())))
    assert got == want
