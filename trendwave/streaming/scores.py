"""Decayed trend scores kept as Structured Streaming state.

:func:`decayed_scores_stream` is the core operator: rows of accepted RSVPs are folded
by key, and the state of every key is kept with no timeout.  The changelog has one row per
key and logical batch (the ``batch`` column); idle keys emit nothing.

The logical batch is a column rather than the micro-batch itself: a trigger may cut a
batch in two, and late rows may belong to any earlier batch.  The state therefore keeps
a summary of every batch.  Rows of an earlier batch fold that batch and all later ones
again, which appends corrected changelog rows with a greater ``rsvp_count``.
:func:`latest_versions` reads a changelog with one row per key and batch: the same rows
in whatever order and cuts the stream arrived.

The summaries lie in blocks, each of which knows the score before it and the block before
it.  Rows in time order read and write the latest block only; a late row goes back along
the blocks to its own, and no further.  What it then costs is in proportion to the rows it
corrects.

Every call from Python to the state store takes far longer than folding a row.  Keys are
therefore dealt to groups by a hash, and the blocks of one time that a group's keys have are
one entry of its RocksDB map state.  A micro-batch reads and writes each entry once at most,
so the calls grow with the time that it spans, not with the number of keys.

Before the shuffle each task reduces its rows to one summary per key and batch, so a hot
key sends few of them to the task that holds its state.  Spark hands rows to and from the
state one at a time, so the summaries of a key travel as lists in one row, and so do its
changelog rows until they are parted again.

:func:`trend_stream` is the whole analyzer: message log, Avro decode,
accepted rows, batch of log time, decayed score per event.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from trendwave.defaults import ALPHA, PERIOD_MS
from trendwave.functions.batch_summaries import COLUMNS, combine, listed_summaries
from trendwave.functions.decay_fold import ZERO_STATE, step
from trendwave.operators.prepare import arrival_scoring_rows

STATE_SCHEMA = T.StructType([
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("score", T.DoubleType()),
    T.StructField("last_mtime", T.LongType()),
    T.StructField("rsvp_count", T.LongType()),
])

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: By default, Spark runs functions over tables in other Python processes than functions over state.
TRACEBACK_CONF = "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled"

#: Batches of a block.  It must not change while a checkpoint lives.
BLOCK = 32
#: Groups that keys are dealt to.  It must not change while a checkpoint lives.
GROUPS = 512
#: Number of the block that holds a seeded state; all others come after it.
SEED = -(1 << 62)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already names one.

    A query that resumes from a checkpoint keeps the store it started with.
    """
    current = spark.conf.get(PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_CONF, ROCKSDB)


def share_workers(spark: SparkSession) -> None:
    """Let the Python processes that read and reduce rows serve the state as well.

    Spark keeps a pool of processes for each set of environment variables, and shortened
    tracebacks, which functions over state don't have, are one of these.
    """
    if spark.conf.get(TRACEBACK_CONF, None) is None:
        spark.conf.set(TRACEBACK_CONF, "false")


def changelog_schema(key_field: T.StructField, batch: str = "batch") -> T.StructType:
    """Columns of a score changelog: key, batch, topics, score, last_mtime, rsvp_count."""
    return T.StructType([key_field, T.StructField(batch, T.LongType())] + list(STATE_SCHEMA.fields))


def latest_versions(changelog: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per key and batch of a stored changelog: the last correction of each."""
    w = Window.partitionBy(key, "batch").orderBy(F.desc("rsvp_count"))
    return changelog.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


class Blocks(dict):
    """A group's blocks by number, each read from the state when it is first asked for.

    A block holds for each key the block before it, the score, time and count before it, and
    its summaries by batch.  The summaries stay packed until their key is folded.
    """

    def __init__(self, stored):
        super().__init__()
        self.stored = stored
        self.changed: set[int] = set()

    def __missing__(self, number: int) -> dict:
        found = self.stored.getValue((number,))
        self[number] = pickle.loads(found[0]) if found else {}
        return self[number]

    def get_key(self, number: int, key) -> tuple[int | None, tuple, dict[int, tuple]]:
        """The block before it, the state before it, and its summaries by batch."""
        previous, *before, summaries = self[number][key]
        return previous, (None, *before), pickle.loads(summaries)

    def set_key(self, number: int, key, previous: int | None, state: tuple, summaries: dict[int, tuple]) -> None:
        self[number][key] = (previous, *state[1:], pickle.dumps(summaries))
        self.changed.add(number)

    def save(self) -> None:
        for number in sorted(self.changed):
            self.stored.updateValue((number,), (pickle.dumps(self[number]),))


class DecayedScoreProcessor(StatefulProcessor):
    """The decayed score of each key of a group after each of its batches, with optional initial values.

    Rows hold lists: in, the columns of a key's summaries; out, those of its changelog.
    """

    def __init__(self, key: str, period_ms: int = PERIOD_MS, alpha: float = ALPHA,
                 late: str = "rewind", mode: str = "all"):
        if mode not in ("all", "first"):
            raise ValueError(f"unknown mode {mode!r}; use 'all' or 'first'")
        self.rule = period_ms, alpha, late
        self.mode = mode
        self.key = key
        self.row = Row(key, "batch", *STATE_SCHEMA.names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "blocks binary")
        self.blocks = handle.getMapState("blocks", "block long", "keys binary")

    def _after(self, state: tuple, summary: tuple) -> tuple:
        n, latest, first, _, _, topics = summary
        return step(state, *((n, latest) if self.mode == "all" else (1, first)), topics, *self.rule)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new: dict[object, dict[int, dict[int, tuple]]] = {}
        for row in rows:
            of_key = new.setdefault(row[self.key], {})
            for b, *summary in zip(*(row[c] for c in COLUMNS), strict=True):
                found = of_key.setdefault(b // BLOCK, {})
                found[b] = combine(found[b], tuple(summary)) if b in found else tuple(summary)
        if not new:
            return
        stored = self.latest.get()
        latest, blocks = pickle.loads(stored[0]) if stored else {}, Blocks(self.blocks)
        for name, found in new.items():
            changed: list[tuple] = []
            latest[name] = self._fold(name, found, latest.get(name), blocks, changed)
            yield self.row(name, *map(list, zip(*changed, strict=True)))
        blocks.save()
        self.latest.update((pickle.dumps(latest),))

    def _fold(self, key, new: dict[int, dict[int, tuple]], latest: int | None, blocks: Blocks, changed: list[tuple]) -> int:
        """Add new summaries to a key's blocks and its changelog rows to ``changed``; returns its latest block."""
        start, later, at = min(new), [], latest
        while at is not None and at > start:
            later.append(at)
            at = blocks[at][key][0]
        known, state, previous = {*later, at}, ZERO_STATE, at
        if at is not None and at < start:
            _, state, summaries = blocks.get_key(at, key)
            for b in sorted(summaries):
                state = self._after(state, summaries[b])
        since = min(new[start])
        for number in sorted({*later, *new}):
            summaries: dict[int, tuple] = {}
            if number in known:
                before, own, summaries = blocks.get_key(number, key)
                if number == start:
                    previous, state = before, own
            for b, summary in new.get(number, {}).items():
                summaries[b] = combine(summaries[b], summary) if b in summaries else summary
            held = state
            for b in sorted(summaries):
                state = self._after(state, summaries[b])
                if b >= since:
                    changed.append((b, *state))
            blocks.set_key(number, key, previous, held, summaries)
            previous = number
        return previous

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        blocks, names = Blocks(self.blocks), STATE_SCHEMA.names[1:]
        for seed in initialState["seeds"]:
            blocks.set_key(SEED, seed[self.key], None, (None, *(seed[c] for c in names)), {})
        blocks.save()
        self.latest.update((pickle.dumps(dict.fromkeys(blocks[SEED], SEED)),))

    def close(self) -> None:
        pass


def decayed_scores_stream(rows: DataFrame, key: str = "event_id", batch: str = "batch",
                          time: str = "mtime", tie: str = "rsvp_id",
                          topics: str | None = "topic_name", period_ms: int = PERIOD_MS,
                          alpha: float = ALPHA, late: str = "rewind",
                          mode: str = "all", seed: DataFrame | None = None) -> DataFrame:
    """Streaming changelog of decayed scores per ``key`` (append mode).

    ``rows`` holds one row per accepted RSVP: the key, its logical batch, the
    modification time, the tie-breaking id and (optionally) the topic list.
    ``late`` is as in :func:`trendwave.operators.scoring.score_history`, which computes
    the same changelog over a stored table, and ``mode`` as in ``batch_summary`` there.
    ``seed`` has one row per key with the state that it starts from: the key, ``score``,
    ``last_mtime`` and ``rsvp_count``.
    """
    use_rocksdb_state(rows.sparkSession)
    share_workers(rows.sparkSession)
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("_group")
    initial = None if seed is None else (
        seed.groupBy(group).agg(F.collect_list(F.struct(key, *STATE_SCHEMA.names[1:])).alias("seeds")).groupBy("_group"))
    found, *columns = changelog_schema(rows.schema[key])
    lists = T.StructType([found, *(T.StructField(c.name, T.ArrayType(c.dataType)) for c in columns)])
    changes = listed_summaries(rows, key, batch, time, tie, topics).select("*", group).groupBy("_group").transformWithState(
        DecayedScoreProcessor(key, period_ms, alpha, late, mode), lists, "Append", "None", initialState=initial)
    return changes.select(key, F.inline(F.arrays_zip(*(c.name for c in columns))))


def trend_stream(decoded: DataFrame, period_ms: int = PERIOD_MS, alpha: float = ALPHA,
                 late: str = "rewind") -> DataFrame:
    """Per-event score changelog from a decoded message stream.

    ``decoded`` comes from :func:`trendwave.sources.messages.decode_messages`;
    undecodable messages and answers other than exactly ``yes`` or without
    ``mtime`` are left out (see :func:`quarantine_stream` for the former).
    """
    ok = decoded.where(F.col("decode_error").isNull())
    return decayed_scores_stream(arrival_scoring_rows(ok, "timestamp", period_ms),
                                 period_ms=period_ms, alpha=alpha, late=late)


def topic_rows(rows: DataFrame) -> DataFrame:
    """Scoring rows once per distinct non-null topic name of each row, keyed by ``topic``."""
    names = F.array_distinct(F.filter("topic_name", lambda x: x.isNotNull()))
    return rows.select(F.explode(names).alias("topic"), "batch", "mtime", "rsvp_id")


def topic_trend_stream(decoded: DataFrame, period_ms: int = PERIOD_MS, alpha: float = ALPHA,
                       late: str = "rewind") -> DataFrame:
    """Per-topic score changelog from a decoded message stream.

    Every accepted RSVP counts once for each distinct non-null topic name of
    its group (names compared exactly), so the state is kept directly per
    topic instead of being summed from event scores.  Columns: topic, batch,
    score, last_mtime, rsvp_count.
    """
    ok = decoded.where(F.col("decode_error").isNull())
    rows = topic_rows(arrival_scoring_rows(ok, "timestamp", period_ms))
    changelog = decayed_scores_stream(rows, key="topic", topics=None, period_ms=period_ms,
                                      alpha=alpha, late=late)
    return changelog.drop("topics")


def quarantine_stream(decoded: DataFrame) -> DataFrame:
    """Messages whose value is null or does not decode, with the reason."""
    bad = decoded.where(F.col("decode_error").isNotNull())
    return bad.select("partition", "offset", "timestamp", "key", "value", "decode_error")
