"""Remove passages that occur earlier in the corpus, byte for byte.

A sparse suffix index finds them.  Of all suffixes it holds those at anchors: places
that the text around them selects (the least hash of 40 bytes in some window of
100), so that equal strings have their anchors at equal places.  Suffixes are
ordered by a fingerprint of the text around the anchor, to the depth at which a
match is long enough; only equality to that depth matters here.

Each part of the index is a logarithmic family of sorted levels.  A new batch of
suffixes is sorted, merge-scanned against the levels, and what is new in it becomes
a level; levels of equal size merge.  The index keeps the earliest place of every
suffix and reports the later ones, so a passage that a third of all documents share
takes one entry.

Where the text around two anchors differs but may still hold a common string, at the
ends of copied passages, the strings themselves go through a second index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwave.llm.batches import mixed, ragged, text_slices
from trendwave.sources import read_table
from trendwave.sources.workspace import new_folder

#: Bytes of a string whose later occurrences are removed.
LENGTH = 100
#: Bytes that select an anchor, and the places for it within LENGTH.
GRAM = 40
PLACES = LENGTH - GRAM + 1
#: Bytes around an anchor that hold every string it can be the anchor of.
AROUND = PLACES - 1 + LENGTH
#: Text bytes whose suffixes a task sorts as one batch.
BATCH = 2 << 20

_SYMBOLS = mixed(np.arange(1, 258, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95


class Batch:
    """Hashes over the bytes of some texts, which are laid out with gaps between them."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.sizes = np.diff(offsets)
        self.starts = np.cumsum(self.sizes + AROUND) - self.sizes
        values = np.full(int(self.sizes.sum()) + AROUND * (len(texts) + 1), _SYMBOLS[256])
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        values[ragged(self.starts, self.sizes)] = _SYMBOLS[data]
        self._levels = [values]

    def hashes(self, length: int) -> np.ndarray:
        """A hash of the ``length`` bytes from every place on, put together from powers of two."""
        while 1 << len(self._levels) <= length:
            last, step = self._levels[-1], 1 << (len(self._levels) - 1)
            self._levels.append(last[:-step] * np.uint64(pow(_BASE, step, 1 << 64)) + last[step:])
        out, done = None, 0
        for power in range(length.bit_length() - 1, -1, -1):
            if length >> power & 1:
                level, step = self._levels[power][done:], 1 << power
                out = level if out is None else out[:len(level)] * np.uint64(pow(_BASE, step, 1 << 64)) + level
                done += step
        return mixed(out[:len(self._levels[0]) - length + 1])

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the anchors, the hash of the text at each, and for every string its anchor's hash (0: no string)."""
        gram = self.hashes(GRAM)
        least = _sliding(np.minimum, gram, PLACES)
        strings = np.maximum(self.sizes - LENGTH + 1, 0)
        inside = np.zeros(len(gram), dtype=np.uint64)
        at = ragged(self.starts, strings)
        inside[at] = least[at]
        reach = _sliding(np.maximum, np.concatenate([np.zeros(PLACES - 1, dtype=np.uint64), inside]), PLACES)
        places = np.flatnonzero((reach == gram) & (gram > 0))
        return places, gram[places], inside


def _sliding(function: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``function`` over every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        x = function(x[:-size], x[size:])
        size *= 2
    return function(x[:len(x) - (width - size)], x[width - size:])


class SuffixIndex:
    """Sorted levels of (order, anchor, document, place) with distinct orders.

    ``add`` takes a batch and returns the later of any two places with equal order.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        batch = batch[np.lexsort((batch["place"], batch["document"], batch["order"]))]
        first = np.concatenate([[True], batch["order"][1:] != batch["order"][:-1]])[:len(batch)]
        # The first of equal ones stands for them; equal places are one place given twice.
        owner = np.flatnonzero(first)[np.cumsum(first) - 1] if len(batch) else np.arange(0)
        later = [batch[~first & ((batch["document"] != batch["document"][owner]) | (batch["place"] != batch["place"][owner]))]]
        batch = batch[first]
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["order"], batch["order"]), len(level) - 1)
            known = level["order"][at] == batch["order"]
            new, old, at = batch[known], level[at[known]], at[known]
            sooner = (new["document"] < old["document"]) | ((new["document"] == old["document"]) & (new["place"] < old["place"]))
            same = (new["document"] == old["document"]) & (new["place"] == old["place"])
            level[at[sooner]] = new[sooner]
            later += [old[sooner], new[~sooner & ~same]]
            batch = batch[~known]
        while self.levels and len(batch) and len(self.levels[-1]) <= len(batch):
            batch = np.concatenate([self.levels.pop(), batch])
            batch = batch[np.argsort(batch["order"], kind="stable")]
        if len(batch):
            self.levels.append(batch)
        return np.concatenate(later)

    def undecided(self) -> np.ndarray:
        """Entries whose anchor occurs with other text around it."""
        if not self.levels:
            return np.zeros(0, dtype=ENTRY)
        rows = np.concatenate(self.levels)
        rows = rows[np.argsort(rows["anchor"], kind="stable")]
        equal = np.concatenate([[False], rows["anchor"][1:] == rows["anchor"][:-1], [False]])
        return rows[equal[1:] | equal[:-1]]


ENTRY = np.dtype([("order", "<u8"), ("anchor", "<u8"), ("document", "<i8"), ("place", "<i8")])
#: Entries travel column by column, many to a row, which compresses well.
PACKED = "part int, " + ", ".join(f"{name} binary" for name in ENTRY.names)
MARKS = "id long, low long, high long, known boolean"


def _packed(rows: np.ndarray, parts: int) -> pa.RecordBatch:
    """Entries dealt to parts by their anchor, as one row for each part."""
    part = (rows["anchor"] % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((rows["place"], rows["document"], part))
    rows, part = rows[order], part[order]
    cuts = np.flatnonzero(np.diff(part)) + 1
    runs = [(lo, hi) for lo, hi in zip([0, *cuts], [*cuts, len(rows)], strict=True) if hi > lo]
    columns = [pa.array([part[lo] for lo, _ in runs], pa.int32())]
    for name in ENTRY.names:
        values = rows[name]
        if name in ("document", "place"):
            values = np.diff(values, prepend=0)
            values[[lo for lo, _ in runs]] = rows[name][[lo for lo, _ in runs]]
        columns.append(pa.array([values[lo:hi].tobytes() for lo, hi in runs], pa.binary()))
    return pa.record_batch(columns, names=["part", *ENTRY.names])


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for row in batch.to_pylist():
        rows = np.empty(len(row["order"]) // 8, dtype=ENTRY)
        for name in ENTRY.names:
            values = np.frombuffer(row[name], dtype=ENTRY[name])
            rows[name] = np.cumsum(values) if name in ("document", "place") else values
        yield rows


def _marks(rows: np.ndarray, before: int, after: int, known: bool) -> pa.RecordBatch:
    return pa.record_batch({"id": rows["document"], "low": rows["place"] - before, "high": rows["place"] + after, "known": np.full(len(rows), known)})


def _indexed(before: int, after: int):
    """Build one part of the index and report the text around later places, ``before``
    and ``after`` each; then the undecided anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SuffixIndex()
        for batch in batches:
            waiting = list(_unpacked(batch))
            if waiting:
                yield _marks(index.add(np.concatenate(waiting)), before, after, True)
        if before:
            yield _marks(index.undecided(), 0, 0, False)

    return run


def _suffixes(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=BATCH):
            texts = Batch(part.column("text"))
            places, gram, _ = texts.anchors()
            rows = np.empty(len(places), dtype=ENTRY)
            owner = np.searchsorted(texts.starts, places, side="right") - 1
            rows["order"], rows["anchor"] = texts.hashes(AROUND)[places - PLACES + 1], gram
            rows["document"], rows["place"] = part.column("id").to_numpy()[owner], places - texts.starts[owner]
            yield _packed(rows, parts)

    return run


def _strings(parts: int):
    """All strings of the undecided anchors of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=BATCH):
            texts = Batch(part.column("text"))
            _, _, inside = texts.anchors()
            gram, whole = texts.hashes(GRAM), texts.hashes(LENGTH)
            lists = part.column("anchors")
            anchors = lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(texts.starts, lists.value_lengths().to_numpy(zero_copy_only=False))
            at = (anchors[:, None] - np.arange(PLACES)).ravel()
            at = np.unique(at[inside[at] == np.repeat(gram[anchors], PLACES)])
            owner = np.searchsorted(texts.starts, at, side="right") - 1
            rows = np.empty(len(at), dtype=ENTRY)
            rows["order"], rows["anchor"] = whole[at], inside[at]
            rows["document"], rows["place"] = part.column("id").to_numpy()[owner], at - texts.starts[owner]
            yield _packed(rows, parts)

    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in text_slices(batches):
        kept, removed = [], []
        for text, marks in zip(batch.column("text").to_pylist(), batch.column("marks"), strict=True):
            spans: list[dict[str, int]] = []
            if marks.is_valid and len(marks.values):
                low, high = (np.clip(marks.values.field(k).to_numpy(), 0, len(text)) for k in (0, 1))
                order = np.argsort(low)
                low, reach = low[order], np.maximum.accumulate(high[order])
                new = np.flatnonzero(np.concatenate([[True], low[1:] > reach[:-1]]))
                spans = [{"start": a, "end": b} for a, b in zip(low[new].tolist(), reach[np.append(new[1:], len(low)) - 1].tolist(), strict=True)]
            ends = [0, *(s["end"] for s in spans)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(text)], strict=True)))
            removed.append(spans)
        yield pa.record_batch([batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))], names=["id", "kept", "removed"])


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """Each document without the bytes of any 100-byte string that starts earlier.

    Earlier is a smaller ``key``, or the same document and a smaller offset;
    strings are judged on the input, and never cross documents.  Returns ``key``,
    ``kept`` (the remaining bytes) and ``removed`` (maximal spans of bytes).

    A null text counts as empty, and short texts stay whole.  Keys are integers;
    rows that share one are taken as one document given twice, so they don't
    remove each other, and rows without one stay whole.  Other columns are not
    read.  An empty table gives an empty result.  ``parts`` is the number of parts
    of the index, by default four for each shuffle partition; each must fit in a
    task's memory.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "repeated-text")
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    named = rows.where("id IS NOT NULL")
    named.mapInArrow(_suffixes(parts), PACKED).repartition("part").mapInArrow(_indexed(PLACES - 1, LENGTH), MARKS).write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")
    undecided = marks.where("NOT known").groupBy("id").agg(F.collect_set("low").alias("anchors"))
    strings = named.join(undecided, "id").mapInArrow(_strings(parts), PACKED).repartition("part").mapInArrow(_indexed(0, LENGTH), MARKS)
    spans = marks.where("known").unionByName(strings).groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("marks"))
    return rows.join(spans, "id", "left").mapInArrow(_cut_out, "id long, kept binary, removed array<struct<start: long, end: long>>").withColumnRenamed("id", key)


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sizes and digests of all ``documents`` without repeated passages."""
    cut = remove_repeated_text(read_table(spark, table_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
