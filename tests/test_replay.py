"""Replays from a point in time, and the readable view of a log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trendwave.operators.prepare import as_epoch_ms, as_timestamps
from trendwave.plans import message_log
from trendwave.schema import RSVP_FIELDS
from trendwave.sources import messages as log
from trendwave.sources.workspace import new_folder

T0 = dt.datetime(2025, 5, 7, 8, 0, 0)


def _publish(spark, root, batch_id, minutes):
    rows = [(bytearray(b"k%d" % m), bytearray(b"v"), "t", T0 + dt.timedelta(minutes=m)) for m in minutes]
    log.publish_batch(spark.createDataFrame(rows, "key binary, value binary, topic string, at timestamp"), batch_id, root, created="at")


def _minutes(df):
    return sorted(int((r.timestamp - T0).total_seconds()) // 60 for r in df.select("timestamp").collect())


def test_replay_opens_only_folders_with_later_messages(spark):
    # Made-up log: a late message in batch 2, and batch 1 written again after its first replay.
    root, since = new_folder(spark, "test-replay"), T0 + dt.timedelta(minutes=10)
    for batch_id, minutes in enumerate([[0, 1], [5, 9], [12, 3], [20]]):
        _publish(spark, root, batch_id, minutes)
    replayed = log.replay_messages(spark, path=root, since=since)
    assert _minutes(replayed) == [12, 20]
    assert {f.split("batch_id=")[1][0] for f in replayed.inputFiles()} == {"2", "3"}
    _publish(spark, root, 1, [5, 11])
    _publish(spark, root, 4, [30])
    assert _minutes(log.replay_messages(spark, path=root, since=since)) == [11, 12, 20, 30]
    assert _minutes(log.replay_messages(spark, path=root, since=T0 + dt.timedelta(days=1))) == []
    assert len(_minutes(log.replay_messages(spark, path=root))) == 8


def test_readable_rsvps_keep_every_time(spark, odd):
    readable = message_log.readable_rsvps(spark, odd)
    decoded = message_log.decoded_messages(spark, odd).where("decode_error IS NULL").select(*RSVP_FIELDS)
    plain = lambda df: sorted(repr(r) for r in df.collect())
    assert plain(as_epoch_ms(readable)) == plain(decoded)
    assert dict(readable.dtypes)["mtime"] == "timestamp"


def test_times_beyond_the_calendar_are_null(spark):
    # Made-up times: one in milliseconds, and one that no calendar date has.
    rows = spark.createDataFrame([(1746604800123,), (2**62,), (None,)], "mtime long")
    times = as_timestamps(rows.withColumn("event", F.struct(F.col("mtime").alias("time")))).collect()
    assert [r.mtime for r in times] == [r.event.time for r in times] == [dt.datetime(2025, 5, 7, 8, 0, 0, 123000), None, None]
