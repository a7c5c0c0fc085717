"""Raw capture files: framing in parallel equals a scan from start to end, and each object
reaches the log once."""

from __future__ import annotations

import json

import pytest

from trendwave.functions.framing import split_objects
from trendwave.sources import messages as log
from trendwave.sources.captures import frame_captures, read_captures, store_pieces
from trendwave.sources.sinks import run_to_end
from trendwave.sources.workspace import new_folder
from trendwave.streaming import jobs

DRAIN = {"availableNow": True}


@pytest.fixture
def captures(tmp_path):
    """Made-up captures: braces, quotes and separators inside strings, escapes, several layouts,
    objects longer than a piece, tails that end in and out of strings, and files with little or nothing."""
    odd = [{"a": '}{"x":{'}, {"b": 'quote " and \\ and \\" {'}, {"c": {"d": [{"e": 1}, {}]}}, {}, {"f": "x" * 700}, {"g": "é}日本"}, {"h": "\\" * 5}]
    text = [json.dumps(o, ensure_ascii=i % 2 == 0) for i, o in enumerate(odd * 9)]
    files = {"back_to_back": "".join(text), "lines": "\n".join(text) + "\n", "array": "[" + ", ".join(text) + "]", "tail": "".join(text) + '{"z": {"y": 1}',
             "in_string": "".join(text[:5]) + '{"z": "} {', "empty": "", "blank": "\n", "brace": "{", "one": "{}"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    (tmp_path / "marked").write_bytes(b"\xef\xbb\xbf" + text[0].encode() + b'{"bad": "\xff\xfe}"}' + text[1].encode())
    return tmp_path


def _scanned(folder):
    found = set()
    for path in folder.iterdir():
        at, data = 0, path.read_bytes()
        for piece, complete in split_objects(data):
            at = data.index(piece, at)
            found.add((path.name, at, piece, complete))
            at += len(piece)
    return found


@pytest.mark.parametrize("range_bytes,piece_bytes", [(1 << 27, 1 << 20), (256, 1 << 20), (1 << 27, 1), (300, 90)])
def test_framing_does_not_depend_on_cuts(spark, captures, range_bytes, piece_bytes):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(range_bytes))
    try:
        stored = store_pieces(read_captures(spark, str(captures)), new_folder(spark, "test-pieces"), piece_bytes)
    finally:
        spark.conf.set(key, before)
    got = {(r.file_name.rsplit("/", 1)[1], r.start, bytes(r.object), r.complete) for r in frame_captures(stored).collect()}
    assert got == _scanned(captures)


def test_capture_job_writes_each_object_once(spark, tmp_path):
    # Made-up answers; the third object has a wrongly typed field and the last one is unfinished.
    root, text = new_folder(spark, "test-capture-job"), '{"response":"yes","mtime":1}{"response":"no","mtime":2}{"mtime":"x"}{"mtime":3}{"mti'
    for name in "ab":
        (tmp_path / name).write_text(text)
        run_to_end(jobs.start_capture_job(spark, str(tmp_path), root, trigger=DRAIN, piece_bytes=10))
    messages = log.decode_messages(spark.read.parquet(f"{root}/messages"))
    assert sorted((r.file_name[-1], r.start, r.mtime) for r in messages.collect()) == [(f, s, m) for f in "ab" for s, m in ((0, 1), (28, 2), (68, 3))]
    assert messages.select("key").distinct().count() == messages.select("partition", "offset").distinct().count() == 6
    assert sorted((r.file_name[-1], r.start) for r in spark.read.parquet(f"{root}/quarantine").collect()) == [(f, s) for f in "ab" for s in (55, 79)]


def test_a_repeated_micro_batch_sends_the_same_messages(spark, monkeypatch):
    # The broker is a stand-in that fails after taking the first delivery.
    root, sent = new_folder(spark, "test-outbox"), []

    def broker(messages, path=None, fmt="parquet", mode="append", **options):
        sent.append((sorted(map(tuple, messages.collect())), fmt, options))
        if len(sent) == 1:
            raise ConnectionError("made up for the test")

    monkeypatch.setattr(log, "write_messages", broker)
    values = log.to_messages(spark.createDataFrame([(bytearray(b"v1"),), (bytearray(b"v2"),)], "value binary"))
    with pytest.raises(ConnectionError):
        log.publish_batch(values, 3, root, "kafka", topic="t")
    log.publish_batch(values, 3, root, "kafka", topic="t")
    assert sent[0] == sent[1] and len(sent[0][0]) == 2 and sent[0][1:] == ("kafka", {"topic": "t"})
