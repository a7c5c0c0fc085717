"""Score texts with a stupid-backoff n-gram model of the whole corpus.

Documents are dealt to chunks, and each chunk explodes into its distinct n-grams.  These
meet in count tables partitioned by n-gram hash, where every chunk's n-grams are joined to
the counts over all chunks.  The counts go back to the chunk's texts and are summed per
document.

N-grams travel packed, one row for each chunk and part of the count tables: sorted hashes
as differences.  So a frequent n-gram costs one entry per chunk, and a rare one six
bytes.  Chunks and parts are sized by the corpus, which bounds a task's memory at any
number of shuffle partitions.

Each occurrence is left out of its own counts; else every n-gram would be known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwave.llm.batches import mixed, word_hashes
from trendwave.sources import read_table

ORDER = 3
#: Factor for each step to a shorter n-gram.
BACKOFF = 0.4
#: Count of a word that occurs nowhere else.
UNSEEN = 0.5
#: Text bytes of a chunk; a longer text is held whole.
CHUNK_BYTES = 4 << 20
ASKED = "part long, chunk long, n long, hashes binary, counts binary"
ANSWERED = "chunk long, part long, n long, totals binary"


def _ngrams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes (order x words) of the n-grams that end at each word, the length of the
    longest one there, and the number of words of each text."""
    words, counts = word_hashes(texts.combine_chunks())
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = np.empty((order, len(words)), dtype=np.uint64)
    for n in range(order):
        grams[n] = mixed(words + np.uint64(n)) if n == 0 else mixed(grams[n - 1] + np.roll(words, n) * np.uint64(0x9E3779B97F4A7C15))
    return grams, np.minimum(place + 1, order), counts


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed planes: all lowest bytes, then all second ones, as far as needed."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), dtype=np.uint8)
    planes = pa.decompress(data[1:], decompressed_size=n * data[0], codec="zstd")
    wide[:, :data[0]] = np.frombuffer(planes, dtype=np.uint8).reshape(data[0], n).T
    return wide.view("<u8").ravel()


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = ORDER, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``key``, ``n_words``, ``log_score`` (natural logarithm, summed over the words) and
    ``mean_log_score`` of every document, under counts over all documents.

    A text without words, or null, has a sum of 0 and a null mean.  Repeated rows
    are scored as they come and all count; null keys stay.  Other columns are not
    read, and an empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(text)).alias("bytes"), F.sum(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).alias("words")).first()
    n_words, chunks = size.words or 0, (size.bytes or 0) // chunk_bytes + 1
    part_bits = max(1, (chunks - 1).bit_length())
    shift = np.uint64(64 - part_bits)
    dealt = docs.select(F.pmod(F.xxhash64(key, text), F.lit(chunks)).alias("chunk"), F.col(key).alias("id"), F.col(text).alias("text"))

    def ask(chunk: pa.Table) -> pa.Table:
        grams, longest, _ = _ngrams(chunk.column("text"), order)
        hashes, counts = np.unique(grams[np.arange(order)[:, None] < longest], return_counts=True)
        part = hashes >> shift
        starts = np.flatnonzero(np.diff(part, prepend=~part[:1]))
        spans = list(zip(starts, [*starts[1:], len(part)], strict=True)) if len(part) else []
        gaps = np.diff(hashes, prepend=np.uint64(0))
        gaps[starts] = hashes[starts] - (part[starts] << shift)
        return pa.table({
            "part": pa.array(part[starts].astype(np.int64)),
            "chunk": pa.array([chunk.column("chunk")[0].as_py()] * len(spans), pa.int64()),
            "n": pa.array([hi - lo for lo, hi in spans], pa.int64()),
            "hashes": pa.array([_pack(gaps[lo:hi]) for lo, hi in spans], pa.binary()),
            "counts": pa.array([_pack(counts[lo:hi]) for lo, hi in spans], pa.binary())})

    def count(part: pa.Table) -> pa.Table:
        sizes = part.column("n").to_pylist()
        unpacked = lambda name: [_unpack(x, n) for x, n in zip(part.column(name).to_pylist(), sizes, strict=True)]
        _, index = np.unique(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in unpacked("hashes")]), return_inverse=True)
        totals = np.bincount(index, weights=np.concatenate(unpacked("counts"))).astype(np.uint64)[index]
        return part.select(["chunk", "part", "n"]).append_column(
            "totals", pa.array([_pack(x) for x in np.split(totals, np.cumsum(sizes)[:-1])], pa.binary()))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams, longest, counts = _ngrams(texts.column("text"), order)
        real = np.arange(order)[:, None] < longest
        others = np.zeros(grams.shape)
        if len(longest):
            answers = answers.sort_by("part")
            totals = np.concatenate([_unpack(x, n) for x, n in zip(answers.column("totals").to_pylist(), answers.column("n").to_pylist(), strict=True)])
            others[real] = totals[np.unique(grams[real], return_inverse=True)[1]] - 1.0
        value = np.log(np.maximum(others[0], UNSEEN) / max(n_words, 1))
        for n in range(1, order):
            value += np.where(longest > n, np.log(BACKOFF), 0)
            known = others[n] > 0
            value[known] = np.log(others[n][known] / np.roll(others[n - 1], 1)[known])
        sums = np.diff(np.concatenate([[0], np.cumsum(value)])[np.concatenate([[0], np.cumsum(counts)])])
        mean = pa.array(sums / np.maximum(counts, 1), mask=counts == 0)
        return pa.table([texts.column("id"), pa.array(counts), pa.array(sums), mean], names=["id", "n_words", "log_score", "mean_log_score"])

    by_chunk = dealt.groupBy("chunk")
    answers = by_chunk.applyInArrow(ask, ASKED).groupBy("part").applyInArrow(count, ANSWERED)
    scores = f"id {dealt.schema['id'].dataType.simpleString()}, n_words long, log_score double, mean_log_score double"
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(score, scores).withColumnRenamed("id", key)


def scored_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return score_texts(read_table(spark, table_dir, "documents"))
