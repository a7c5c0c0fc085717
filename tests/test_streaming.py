"""Stream jobs equal their batch counterparts, across micro-batches and restarts.

Inputs are small made-up rows written as files, one file per micro-batch,
read back with ``maxFilesPerTrigger=1``.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tests.compare import assert_same_rows, spark_rows
from trendwave.functions.batch_summaries import COLUMNS, listed_summaries, summarised
from trendwave.functions.decay_fold import ZERO_STATE, fold_batches
from trendwave.operators import scoring, trending
from trendwave.operators.prepare import as_epoch_ms
from trendwave.sources import messages as log
from trendwave.sources.sinks import run_to_end, write_scores, write_stream
from trendwave.sources.workspace import new_folder
from trendwave.streaming import dedup, jobs, live, scores, seeded

DRAIN = {"availableNow": True}
ROWS = "event_id string, batch long, mtime long, rsvp_id long, topic_name array<string>"

# Made-up scoring rows: (event_id, batch, mtime, rsvp_id, topics).  They cover a
# null key, repeated rows, null and empty topic lists, a null element, a null
# rsvp_id, tied first rows, an idle key and a late batch (15 s back).
PARTS = [
    [("e1", 10, 100000, 1, ["a", "b"]), ("e1", 10, 101000, 2, ["x"]), ("e1", 10, 102000, 3, None),
     ("e2", 10, 100500, 4, []), (None, 10, 100100, 5, ["n"]), (None, 10, 100100, 5, ["n"]),
     ("e1", 11, 112000, 6, ["c", None]), ("e3", 11, 110000, None, ["z"]),
     ("e3", 11, 110000, 7, ["y"])],
    [("e1", 12, 121999, 8, ["d"]), ("e1", 12, 121999, 8, ["c"]), ("e2", 12, 125000, 9, None),
     ("e3", 13, 130000, 10, ["q"])],
    [("e1", 15, 151999, 11, ["e"]), ("e1", 16, 136999, 12, ["f"]), (None, 16, 160000, 13, None),
     ("e2", 16, 161000, 14, ["g", "h"])],
]


def _land(spark, parts, schema, folder):
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


def _read(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _history(spark, late="rewind"):
    rows = spark.createDataFrame([r for p in PARTS for r in p], ROWS)
    return scoring.score_history(scoring.batch_summary(rows), late=late)


@pytest.mark.parametrize("late", ["rewind", "clamp"])
def test_stream_equals_history(spark, late):
    root = new_folder(spark, "test-stream")
    _land(spark, PARTS, ROWS, f"{root}/in")
    changelog = scores.decayed_scores_stream(_read(spark, f"{root}/in", ROWS), late=late)
    run_to_end(write_scores(changelog, f"{root}/ck", fmt="parquet", path=f"{root}/out", trigger=DRAIN))
    got = spark.read.parquet(f"{root}/out")
    want = _history(spark, late)
    assert_same_rows(spark_rows(got, want.columns), spark_rows(want))


@pytest.mark.parametrize("size,backwards", [(1, False), (3, False), (5, True)])
def test_changelog_does_not_depend_on_cuts(spark, size, backwards):
    # The same rows, cut within batches and also brought in reverse, with a restart after the first part.
    rows = [r for p in PARTS for r in p][::-1 if backwards else 1]
    parts = [rows[i:i + size] for i in range(0, len(rows), size)]
    root = new_folder(spark, "test-cuts")
    for landed in (parts[:1], parts[1:]):
        _land(spark, landed, ROWS, f"{root}/in")
        changelog = scores.decayed_scores_stream(_read(spark, f"{root}/in", ROWS))
        run_to_end(write_scores(changelog, f"{root}/ck", fmt="parquet", path=f"{root}/out", trigger=DRAIN))
    got, want = scores.latest_versions(spark.read.parquet(f"{root}/out")), _history(spark)
    assert_same_rows(spark_rows(got, want.columns), spark_rows(want))


def _plain_scores(rows, late):
    """The changelog of made-up rows by the rule as it reads, in NumPy doubles."""
    found = {}
    for key, batch, mtime, rsvp_id, topics in rows:
        found.setdefault(key, {}).setdefault(batch, []).append((mtime, rsvp_id, topics))
    out = []
    with np.errstate(all="ignore"):
        for key, batches in found.items():
            score, last, count = np.float64(0), 0, 0
            for batch, members in sorted(batches.items()):
                t = max(m[0] for m in members)
                t = max(t, last) if late == "clamp" else t
                score = (score * np.float64(0.5) ** int((t - last) / 10_000) if count else 0) + 0.5 * len(members)
                last, count = t, count + len(members)
                out.append((key, batch, tuple(min(members)[2]), "nan" if np.isnan(score) else float(score), last, count))
    return sorted(out)


@pytest.mark.parametrize("late", ["rewind", "clamp"])
def test_rows_of_any_age_correct_all_later_batches(spark, late):
    # Made-up rows of seventy batches over hours, some hours late, in random order with a restart.
    # Key "w" turns its clock back by over 1024 periods, then on by over 1075: its score is infinite, then NaN.
    rng = random.Random(3)
    rows = [(k, b, b * 10_000 - rng.choice([0, 0, 0, 15_000, 400_000]), i, [f"t{i}"])
            for i, (k, b) in enumerate((k, b) for k in "xy" for b in [*range(2000, 2035), 2100, 2500, *range(5000, 5030, 2)])]
    rows += [("w", 9000, 90_000_000, 1, ["a"]), ("w", 9001, 79_000_000, 2, ["b"]), ("w", 9002, 79_500_000, 3, ["c"]), ("w", 9003, 91_000_000, 4, ["d"])]
    rng.shuffle(rows)
    parts = [rows[i:i + 12] for i in range(0, len(rows), 12)]
    root = new_folder(spark, "test-any-age")
    for landed in (parts[:4], parts[4:]):
        _land(spark, landed, ROWS, f"{root}/in")
        changelog = scores.decayed_scores_stream(_read(spark, f"{root}/in", ROWS), late=late)
        run_to_end(write_scores(changelog, f"{root}/ck", fmt="parquet", path=f"{root}/out", trigger=DRAIN))
    want = _plain_scores(rows, late)
    assert {"nan", math.inf} <= {r[3] for r in want} or late == "clamp"
    history = scoring.score_history(scoring.batch_summary(spark.createDataFrame(rows, ROWS)), late=late)
    for got in (scores.latest_versions(spark.read.parquet(f"{root}/out")), history):
        found = [(r.event_id, r.batch, tuple(r.topics), "nan" if math.isnan(r.score) else r.score, r.last_mtime, r.rsvp_count) for r in got.collect()]
        assert sorted(found) == want


def test_tasks_pass_on_one_row_per_key_and_batch(spark):
    rows = spark.createDataFrame([("hot", i % 3, i, i, ["t"]) for i in range(5000)], ROWS).repartition(4)
    passed = summarised(rows, "event_id", "batch", "mtime", "rsvp_id", "topic_name")
    assert passed.count() == 12 and passed.agg(F.sum("n")).first()[0] == 5000


def test_summaries_of_a_key_reach_its_state_in_one_row_per_task(spark):
    rows = spark.createDataFrame([(k, i % 50, i, i, ["t", None]) for i in range(1000) for k in ("hot", None)], ROWS).repartition(4)
    passed = listed_summaries(rows, "event_id", "batch", "mtime", "rsvp_id", "topic_name").collect()
    assert sorted(str(r.event_id) for r in passed) == ["None"] * 4 + ["hot"] * 4
    assert all(len(r[c]) == len(r.batch) == len(set(r.batch)) for r in passed for c in COLUMNS)
    assert sum(sum(r.n) for r in passed) == 2000


class _Parents(StatefulProcessor):
    """Per row, the parent of the process that passed it on and that of its own."""

    def init(self, handle):
        pass

    def handleInputRows(self, key, rows, timerValues):
        yield from (Row(before=r.parent, here=os.getppid()) for r in rows)

    def close(self):
        pass


def test_python_processes_serve_both_rows_and_state(spark):
    root = new_folder(spark, "test-workers")
    _land(spark, PARTS[:1], ROWS, f"{root}/in")
    rows = _read(spark, f"{root}/in", ROWS)
    scores.decayed_scores_stream(rows)
    passed = rows.select(F.lit(0).alias("parent")).mapInArrow(
        lambda batches: (b.set_column(0, "parent", pa.array([os.getppid()] * b.num_rows, pa.int32())) for b in batches), "parent int")
    seen = passed.groupBy("parent").transformWithState(_Parents(), "before int, here int", "Append", "None")
    run_to_end(write_stream(seen, f"{root}/out", f"{root}/ck", trigger=DRAIN))
    found = spark.read.parquet(f"{root}/out").collect()
    assert len(found) == len(PARTS[0]) and all(r.before == r.here for r in found)


class _CountedState:
    """A state store in memory that counts its calls."""

    def __init__(self):
        self.values, self.calls = {}, 0

    def getValueState(self, name, *schemas):
        return self

    getMapState = getValueState

    def get(self):
        return self.getValue(None)

    def update(self, value):
        self.updateValue(None, value)

    def getValue(self, key):
        self.calls += 1
        return self.values.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self.values[key] = value


def test_calls_to_the_state_do_not_grow_with_the_keys():
    state = _CountedState()
    processor = scores.DecayedScoreProcessor("k")
    processor.init(state)
    columns = Row("k", *COLUMNS)
    for batch in (10, 11, 40):
        rows = [columns(f"k{i}", [batch], [1], [batch * 10_000], [batch * 10_000], [1], [i], [None]) for i in range(500)]
        assert len(list(processor.handleInputRows((0,), iter(rows), None))) == 500
    assert state.calls <= 15


def test_stream_resumes_from_checkpoint(spark):
    root = new_folder(spark, "test-resume")
    for part in PARTS:
        _land(spark, [part], ROWS, f"{root}/in")
        changelog = scores.decayed_scores_stream(_read(spark, f"{root}/in", ROWS))
        run_to_end(write_scores(changelog, f"{root}/ck", fmt="parquet", path=f"{root}/out",
                                trigger=DRAIN))
    got = spark.read.parquet(f"{root}/out")
    want = _history(spark)
    assert_same_rows(spark_rows(got, want.columns), spark_rows(want))


def test_stream_golden_sequence(spark):
    root = new_folder(spark, "test-golden")
    parts = [[("k", 10, m, i, ["t"]) for i, m in enumerate([100000, 101000, 102000])],
             [("k", 11, 112000, 3, ["t"])], [("k", 12, 121999, 4, ["t"]), ("k", 12, 121999, 5, ["t"])],
             [("k", 15, 151999, 6, ["t"])], [("k", 16, 136999, 7, ["t"])]]
    _land(spark, parts, ROWS, f"{root}/in")
    changelog = scores.decayed_scores_stream(_read(spark, f"{root}/in", ROWS))
    run_to_end(write_scores(changelog, f"{root}/ck", fmt="parquet", path=f"{root}/out", trigger=DRAIN))
    got = [(r.score, r.last_mtime, r.rsvp_count)
           for r in spark.read.parquet(f"{root}/out").orderBy("batch").collect()]
    assert got == [(1.5, 102000, 3), (1.25, 112000, 4), (2.25, 121999, 6), (0.78125, 151999, 7),
                   (2.0625, 136999, 8)]


def test_seeded_stream_continues_seed(spark):
    root = new_folder(spark, "test-seeded")
    seed = spark.createDataFrame(
        [("e1", ["s"], 3.0, 90000, 6), ("e9", None, 1.0, 95000, 2)],
        "event_id string, topics array<string>, score double, last_mtime long, rsvp_count long")
    _land(spark, PARTS, ROWS, f"{root}/in")
    changelog = scores.decayed_scores_stream(_read(spark, f"{root}/in", ROWS), seed=seed)
    run_to_end(write_scores(changelog, f"{root}/ck", fmt="parquet", path=f"{root}/out", trigger=DRAIN))
    final = seeded.seeded_final_scores(seed, spark.read.parquet(f"{root}/out"))
    summary = scoring.batch_summary(spark.createDataFrame([r for p in PARTS for r in p], ROWS))
    steps: dict = {}
    for r in summary.orderBy("batch").collect():
        steps.setdefault(r.event_id, []).append((r.batch, r.n, r.last_mtime, r.topics))
    starts = {"e1": (["s"], 3.0, 90000, 6), "e9": (None, 1.0, 95000, 2)}
    want = []
    for key in set(steps) | set(starts):
        state = starts.get(key, ZERO_STATE)
        for _, state in fold_batches(steps.get(key, []), state):
            pass
        want.append((key, tuple(state[0]) if state[0] is not None else None, *state[1:]))
    assert_same_rows(spark_rows(final), want)


# Made-up log rows: retries share key and value with a later timestamp and a new
# offset, within a minute of the first delivery; one retry is in the same
# micro-batch, others in later ones; a null value; one value under two keys.
T0 = dt.datetime(2025, 5, 7, 8, 0, 0)
MSG = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _msg(k, v, p, o, secs):
    return (k, v, "rsvp_events", p, o, T0 + dt.timedelta(seconds=secs), 0)


MESSAGES = [
    [_msg(b"k1", b"v1", 0, 1, 1), _msg(b"k2", b"v2", 1, 1, 2), _msg(b"k1", b"v1", 1, 2, 3),
     _msg(b"k3", None, 2, 1, 4), _msg(b"k4", b"v1", 0, 2, 5)],
    [_msg(b"k2", b"v2", 0, 3, 30), _msg(b"k5", b"v5", 3, 1, 40), _msg(b"k3", None, 2, 2, 41)],
    [_msg(b"k6", b"v6", 1, 3, 200), _msg(b"k5", b"v5", 0, 4, 95)],
]


def test_dedup_stream_keeps_first_delivery(spark):
    root = new_folder(spark, "test-dedup")
    _land(spark, MESSAGES, MSG, f"{root}/in")
    first = dedup.first_deliveries_stream(_read(spark, f"{root}/in", MSG), "1 minute")
    query = write_stream(first, f"{root}/out", f"{root}/ck", trigger=DRAIN)
    run_to_end(query)
    got = spark_rows(spark.read.parquet(f"{root}/out"), ["key", "partition", "offset"])
    assert sorted(got) == sorted([(b"k1", 0, 1), (b"k2", 1, 1), (b"k3", 2, 1), (b"k4", 0, 2),
                                  (b"k5", 3, 1), (b"k6", 1, 3)])


def test_dedup_stream_keeps_late_first_deliveries_and_forgets_old_ones(spark):
    # Made-up messages: k7 is new but half an hour behind; k1 comes again long after its state expired.
    batches = [[_msg(b"k1", b"v1", 0, 1, 1)], [_msg(b"k8", b"v8", 0, 2, 2000)],
               [_msg(b"k7", b"v7", 1, 1, 200), _msg(b"k8", b"v8", 0, 3, 2030)], [_msg(b"k1", b"v1", 0, 4, 2031)]]
    root = new_folder(spark, "test-dedup-late")
    _land(spark, batches, MSG, f"{root}/in")
    first = dedup.first_deliveries_stream(_read(spark, f"{root}/in", MSG), "1 minute", buckets=1)
    run_to_end(write_stream(first, f"{root}/out", f"{root}/ck", trigger=DRAIN))
    got = spark_rows(spark.read.parquet(f"{root}/out"), ["key", "partition", "offset"])
    assert sorted(got) == [(b"k1", 0, 1), (b"k1", 0, 4), (b"k7", 1, 1), (b"k8", 0, 2)]


def test_live_ranking_equals_ranking_of_latest(spark):
    root = new_folder(spark, "test-live")
    _land(spark, PARTS, ROWS, f"{root}/in")
    changelog = scores.decayed_scores_stream(_read(spark, f"{root}/in", ROWS))
    run_to_end(live.live_top_k(changelog, f"{root}/live", f"{root}/ck", k=2, trigger=DRAIN))
    got = spark_rows(spark.read.parquet(f"{root}/live/ranking").orderBy("rank"))
    want = spark_rows(trending.top_trending(scoring.final_states(_history(spark)), 2))
    assert got == want
    assert len(got) == 2


def test_live_ranking_by_shared_time_keeps_all_contenders(spark):
    # Made-up keys in few buckets: old high scores fall behind fresh ones, by whole periods of their own.
    rng = random.Random(8)
    rows = [(f"k{rng.randrange(40)}", b, b * 10_000 + rng.randrange(10_000), i, None) for b in range(100, 130, 6) for i in range(150)]
    parts = [[r for r in rows if r[1] == b] for b in range(100, 130, 6)]
    root = new_folder(spark, "test-live-shared")
    _land(spark, parts, ROWS, f"{root}/in")
    for _ in range(2):
        changelog = scores.decayed_scores_stream(_read(spark, f"{root}/in", ROWS))
        run_to_end(live.live_top_k(changelog, f"{root}/live", f"{root}/ck", k=4, trigger=DRAIN, shared_time=True, buckets=3))
    final = scoring.final_states(scoring.score_history(scoring.batch_summary(spark.createDataFrame(rows, ROWS))))
    want = trending.top_trending(trending.scores_as_of(final), 4)
    assert_same_rows(spark_rows(spark.read.parquet(f"{root}/live/ranking")), spark_rows(want))


def test_latest_rows_of_a_bucket_are_written_as_one_file(spark):
    root = new_folder(spark, "test-live-files")
    parts = [[(f"k{i}", b, b * 10_000, i, None) for i in range(200)] for b in (10, 11)]
    _land(spark, parts, ROWS, f"{root}/in")
    changelog = scores.decayed_scores_stream(_read(spark, f"{root}/in", ROWS))
    run_to_end(live.live_top_k(changelog, f"{root}/live", f"{root}/ck", k=2, trigger=DRAIN, buckets=3))
    folders = [f.rsplit("/", 1)[0] for f in spark.read.parquet(f"{root}/live/latest").inputFiles()]
    assert len(folders) == len(set(folders)) == 6


def test_trend_job_quarantines_undecodable(spark):
    root = new_folder(spark, "test-trend-job")
    encoded = log.encode_avro(as_epoch_ms(spark.createDataFrame(
        [("yes", 100000, 1, "e1"), ("yes", 101000, 2, "e1"), ("no", 102000, 3, "e1")],
        "response string, mtime long, rsvp_id long, eid string")
        .withColumn("event", F.struct(F.lit(None).cast("string").alias("event_name"),
                                      F.col("eid").alias("event_id"),
                                      F.lit(None).cast("long").alias("time"),
                                      F.lit(None).cast("string").alias("event_url")))))
    values = [bytes(r.value) for r in encoded.collect()]
    rows = [_msg(b"a", values[0], 0, 1, 100), _msg(b"b", values[1], 0, 2, 101),
            _msg(b"c", values[2], 0, 3, 102), _msg(b"d", values[0][:5], 0, 4, 103),
            _msg(b"e", None, 0, 5, 104)]
    _land(spark, [rows], MSG, f"{root}/log")
    run_to_end(*jobs.start_trend_job(spark, f"{root}/log", root, trigger=DRAIN, maxFilesPerTrigger=1))
    got = spark.read.parquet(f"{root}/changelog").collect()
    assert [(r.event_id, r.score, r.rsvp_count) for r in got] == [("e1", 1.0, 2)]
    bad = sorted(r.offset for r in spark.read.parquet(f"{root}/quarantine").collect())
    assert bad == [4, 5]


def test_hot_key_reduced_across_many_chunks(spark):
    # Made-up rows: one key holds most of them, and Arrow batches of 7 rows
    # split each of its micro-batches into many chunks.
    hot = [[("hot", b, b * 10_000 + (i * 37) % 9_000, i, [f"t{i % 3}"]) for i in range(120)]
           for b in (10, 11, 13)]
    parts = [p + h for p, h in zip(PARTS, hot)]
    root = new_folder(spark, "test-hot")
    _land(spark, parts, ROWS, f"{root}/in")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        changelog = scores.decayed_scores_stream(_read(spark, f"{root}/in", ROWS))
        run_to_end(write_scores(changelog, f"{root}/ck", fmt="parquet", path=f"{root}/out",
                                trigger=DRAIN))
        got = spark.read.parquet(f"{root}/out")
    finally:
        spark.conf.set(key, before)
    rows = spark.createDataFrame([r for p in parts for r in p], ROWS)
    want = scoring.score_history(scoring.batch_summary(rows))
    assert_same_rows(spark_rows(got, want.columns), spark_rows(want))
    hot_rows = [r for r in spark_rows(got, ["event_id", "rsvp_count"]) if r[0] == "hot"]
    assert max(c for _, c in hot_rows) == 360


CHUNKS = "chunk_id long, file_name string, received_at timestamp, payload binary"


def test_ingested_feed_can_be_scored(spark):
    # Made-up feed: two yes answers and a no for one event.
    answers = [b'{"response":"%s","mtime":100000,"rsvp_id":%d,"event":{"event_id":"e1"}}' % (r, i) for i, r in enumerate([b"yes", b"no", b"yes"])]
    root = new_folder(spark, "test-chain")
    _land(spark, [[(1, "f1", T0, b"".join(answers))]], CHUNKS, f"{root}/feed")
    run_to_end(jobs.start_ingest_job(spark, f"{root}/feed", root, trigger=DRAIN))
    log_rows = spark.read.parquet(f"{root}/messages")
    assert log_rows.select("partition", "offset").distinct().count() == 3
    run_to_end(*jobs.start_trend_job(spark, f"{root}/messages/*", f"{root}/trends", trigger=DRAIN))
    last = spark.read.parquet(f"{root}/trends/changelog").orderBy("rsvp_count").collect()[-1]
    assert (last.event_id, last.score, last.rsvp_count) == ("e1", 1.0, 2)
