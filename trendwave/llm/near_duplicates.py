"""Group near-duplicate documents with ProbMinHash.

A text is the multiset of its five-word shingles, weighted by how often each
occurs.  Every shingle arrives at random registers at the times of a Poisson process
whose rate is its weight; a register keeps its first arrival, and a text is done as
soon as no later arrival can come first anywhere.  Two texts agree in a register
with the probability Jaccard similarity of their weighted shingles.

Equal texts are grouped first, by fingerprint, and one of each goes on.  Bands of
registers propose buckets of similar texts, and the whole signatures estimate their
similarity.  Texts that may be similar by these estimates, directly or through others,
meet in one place with their words, and there the exact similarity decides.  In both steps
a text that is reached looks only for those not reached yet, so a group of many copies
takes one pass, and what is written grows with the texts and not with their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwave.llm.batches import mixed, ragged, runs, shingles, text_slices, word_hashes
from trendwave.llm.components import connected_components
from trendwave.sources import read_table
from trendwave.sources.workspace import new_folder

WIDTH = 5
REGISTERS = 256
BANDS, ROWS = 24, 6
#: Least similarity of a link, and the standard error of its estimate there.
SIMILARITY, ERROR = 0.8, 0.025
#: Texts of one bucket, and bytes of whole texts, that a task compares at once.
BUCKET_PART, PART_BYTES = 4096, 8 << 20
#: Bytes of text whose words are looked at together.
SLICE_BYTES = 1 << 20
#: Texts of a part through which the parts of a split bucket are connected.
HUBS = 8


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, registers: int = REGISTERS) -> np.ndarray:
    """Signatures (n x registers) of ``n`` weighted sets; an empty set has zeros."""
    first = np.full(n * registers, np.inf)
    signature = np.zeros(n * registers, dtype=np.uint64)
    last = np.full(n, np.inf)
    time, step = np.zeros(len(elements)), 0
    while len(elements):
        step += 1
        draw = mixed(elements + np.uint64(step * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights
        alive = time < last[owner]
        elements, weights, owner, time, draw = (x[alive] for x in (elements, weights, owner, time, draw))
        slot = owner * registers + (mixed(draw) % np.uint64(registers)).astype(np.int64)
        sooner = time < first[slot]
        np.minimum.at(first, slot[sooner], time[sooner])
        won = sooner & (time == first[slot])
        signature[slot[won]] = elements[won]
        last = first.reshape(n, registers).max(axis=1)
    return signature.reshape(n, registers)


def _weighted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted by text: hashes, texts and how often each occurs."""
    found, owner = shingles(*word_hashes(texts), WIDTH)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])])[:len(found)])
    return found[new], owner[new], np.diff(np.append(new, len(found)))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, max_bytes=2 * SLICE_BYTES):
        texts = part.column("text")
        found, owner, weights = _weighted(texts)
        counts = np.bincount(owner, minlength=part.num_rows)  # 0 for texts without words
        signature = prob_min_hash(found, weights.astype(float), owner, part.num_rows)
        band = np.zeros((part.num_rows, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + signature[:, k:BANDS * ROWS:ROWS])
        short = (mixed(signature) >> np.uint64(48)).astype("<u2")
        yield pa.record_batch({
            "id": part.column("id"),
            "fingerprint": pa.array([hashlib.blake2b(t.encode() if c else b"", digest_size=16).digest() for t, c in zip(texts.to_pylist(), counts, strict=True)], pa.binary()),
            "signature": pa.array([row.tobytes() if c else None for row, c in zip(short, counts, strict=True)], pa.binary()),
            "buckets": pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS, pa.array(band.view(np.int64).ravel()))})


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two multisets: the sum, over the elements i of
    both, of 1 / sum over all j of max(a_j / a_i, b_j / b_i)."""
    known, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(part, minlength=len(known)).astype(float) for part in (at[:len(a)], at[len(a):]))
    # By rising a_j / b_j, the first term is the larger one from i on, the second before i.
    order = np.argsort(x / np.maximum(y, 1e-9))
    x, y = x[order], y[order]
    after, before = np.cumsum(x[::-1])[::-1], np.cumsum(y) - y
    both = (x > 0) & (y > 0)
    return float((1 / (after[both] / x[both] + before[both] / y[both])).sum())


class _Exact:
    """The shingles of a group's texts, to compare one of them with many."""

    def __init__(self, texts: pa.Array):
        hashes, owners, weights, first = [], [], [], 0
        for part in text_slices([pa.record_batch([texts], names=["text"])], max_bytes=SLICE_BYTES):
            found, owner, times = _weighted(part.column("text"))
            hashes.append(found)
            owners.append(owner + first)
            weights.append(times)
            first += part.num_rows
        owner, self.weights = np.concatenate(owners), np.concatenate(weights)
        known, codes = np.unique(np.concatenate(hashes), return_inverse=True)
        self.codes = codes.astype(np.int32)
        self.starts = np.searchsorted(owner, np.arange(len(texts)))
        self.sizes = np.searchsorted(owner, np.arange(len(texts)), side="right") - self.starts
        self.repeats = np.bincount(owner, weights=self.weights > 1, minlength=len(texts)) > 0
        self.marked = np.zeros(len(known), bool)

    def _multiset(self, i: int) -> np.ndarray:
        part = slice(self.starts[i], self.starts[i] + self.sizes[i])
        return np.repeat(self.codes[part], self.weights[part])

    def near(self, at: int, left: np.ndarray) -> np.ndarray:
        """Which of the texts ``left`` are similar enough to the text ``at``."""
        own = self.codes[self.starts[at]:self.starts[at] + self.sizes[at]]
        self.marked[own] = True
        ends = np.cumsum(self.sizes[left])
        shared = np.concatenate([[0], np.cumsum(self.marked[self.codes[ragged(self.starts[left], self.sizes[left])]])])
        shared = shared[ends] - shared[ends - self.sizes[left]]
        self.marked[own] = False
        # Where no shingle repeats, the similarity is the share of common ones.
        near = shared >= (SIMILARITY - 1e-9) * (len(own) + self.sizes[left] - shared)
        for k in np.flatnonzero((self.repeats[left] | self.repeats[at]) & (shared > 0)):
            near[k] = similarity(self._multiset(at), self._multiset(left[k])) >= SIMILARITY - 1e-9
        return near


def _estimated(signatures: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
    """As :meth:`_Exact.near`, but by the signatures, and generous by four standard errors."""
    rows = np.frombuffer(b"".join(signatures.to_pylist()), dtype="<u2").reshape(-1, REGISTERS)
    return lambda at, left: (rows[left] == rows[at]).mean(axis=1) >= SIMILARITY - 4 * ERROR


def _link(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that join all similar texts of a group, and a few texts of its largest part.

    Each text that is reached looks for further ones among those not reached yet, so
    texts that are joined already are never compared.
    """
    links, largest, left = [], [], np.arange(size)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        for at in reached:
            if not len(left):
                break
            found = near(at, left)
            links += [(at, int(x)) for x in left[found]]
            reached += left[found].tolist()
            left = left[~found]
        largest = max(largest, reached, key=len)
    return links, largest[:HUBS]


def _linked(compare: Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` function: links within each (bucket, part); rows come sorted by these.
    Rows with a null ``b`` name the texts through which the parts of a bucket can connect."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "place"):
            ids, bucket = rows.column("id").to_numpy(), rows.column("bucket")[0].as_py()
            links, hubs = _link(len(ids), compare(rows.column("content").combine_chunks()))
            if rows.column("part")[0].as_py() < 0:
                hubs = []
            a, b = ids[[x for x, _ in links] + hubs], ids[[y for _, y in links]].tolist() + [None] * len(hubs)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([bucket] * len(a), pa.int64())], names=["a", "b", "bucket"])
    return run


def _apart(members: DataFrame, found: DataFrame, part_size: int) -> DataFrame:
    """Texts of split buckets (``id``, ``bucket``, ``part``) to compare once more.

    ``found`` links most of such a bucket into one component already.  Only a text
    outside the largest one can have a link that was missed, so each of these meets
    every part of its bucket.
    """
    joined = connected_components(found)
    labelled = (members.join(joined, "id", "left")
                .select("id", "bucket", "part", "weight", "size", F.coalesce("component", "id").alias("component")))
    sizes = labelled.groupBy("bucket", "component").agg(F.sum("weight").alias("n"), F.first("size").alias("size"))
    cells = (sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        F.ceil(F.first("size") / part_size).alias("parts"),
        F.ceil((F.sum("n") - F.max("n")) / part_size).alias("blocks")).where("blocks > 0"))
    placed = labelled.join(cells, "bucket")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks"))
    own = placed.select("id", "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "part", "blocks")
    others = (placed.where("component != largest")
              .select("id", "bucket", block.alias("block"), F.col("part").alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "blocks")
              .where("part != own").drop("own"))
    return own.unionByName(others).select("id", "bucket", (F.col("part") * F.col("blocks") + F.col("block")).cast("long").alias("part"))


def _links(placed: DataFrame, content: DataFrame, compare: Callable, part_size: int, folder: str) -> DataFrame:
    """Links (``a``, ``b``) that join all similar texts of each bucket.

    ``placed`` has ``id``, ``bucket`` and ``weight``, and ``content`` what ``compare`` reads of
    each ``id``.  Buckets of more than ``part_size`` are split over several tasks.
    """
    spark = placed.sparkSession
    full = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("weight").alias("size")).where("n > 1").drop("n")
    parts = F.when(F.col("size") > part_size, F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / part_size))).otherwise(-1).cast("long")
    members = placed.join(full, "bucket").withColumn("part", parts)

    def link(chosen: DataFrame, name: str) -> DataFrame:
        rows = chosen.join(content, "id").select("bucket", "part", "id", "content", F.xxhash64("bucket", "part").alias("place"))
        (rows.repartition("bucket", "part").sortWithinPartitions("place", "id")
         .mapInArrow(_linked(compare), "a long, b long, bucket long").write.parquet(f"{folder}/{name}"))
        return spark.read.parquet(f"{folder}/{name}")

    links = link(members, "within")
    found, across = links.where("b IS NOT NULL").select("a", "b"), links.where("b IS NULL")
    if not across.isEmpty():
        found = found.unionByName(link(across.select(F.col("a").alias("id"), "bucket", F.lit(-1).cast("long").alias("part")), "across").select("a", "b"))
        again = link(_apart(members.where("part >= 0"), found, part_size), "apart")
        found = found.unionByName(again.where("b IS NOT NULL").select("a", "b"))
    return found


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", part_size: int = BUCKET_PART, part_bytes: int = PART_BYTES) -> DataFrame:
    """``key`` and ``group_id``, the least key of its group, for every document.

    Documents are linked from a similarity of 0.8 on, and links chain.  Texts of
    fewer than five words are near-duplicates only of texts with the same words.
    Null texts and those without words are equal to each other.  Keys are integers; rows that
    share one are one document, and rows without one are left out.  Other columns
    are not read.  An empty table gives an empty result.  ``part_size`` texts of a
    bucket, or ``part_bytes`` of whole texts, are compared in one task; they bound memory
    and don't change the groups.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    rows.mapInArrow(_signed, "id long, fingerprint binary, signature binary, buckets array<long>").write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    texts = signed.groupBy("fingerprint").agg(F.min("id").alias("first"))
    one = signed.join(texts, (signed["id"] == texts["first"]) & (signed["fingerprint"] == texts["fingerprint"]), "left_semi").where("signature IS NOT NULL")
    placed = one.select("id", F.explode("buckets").alias("bucket"), F.lit(1).alias("weight"))
    maybe = _links(placed, one.select("id", F.col("signature").alias("content")), _estimated, part_size, f"{folder}/estimated")
    alike = connected_components(maybe).select("id", F.col("component").alias("bucket"))
    # Only the texts that may have a near-duplicate are read again.
    rows.join(alike, "id", "left_semi").select("id", F.col("text").alias("content"), F.octet_length("text").alias("weight")).write.parquet(f"{folder}/alike")
    content = spark.read.parquet(f"{folder}/alike")
    found = _links(alike.join(content.select("id", "weight"), "id"), content.drop("weight"), lambda part: _Exact(part).near, part_bytes, f"{folder}/exact")
    same = signed.join(texts, "fingerprint").where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    # Documents that share a key under different texts connect those texts through the key itself.
    groups = connected_components(found.unionByName(same))
    return (signed.select("id").distinct().join(groups, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("component", "id").alias("group_id")))


def grouped_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The near-duplicate group of each of the ``documents``."""
    return near_duplicate_groups(read_table(spark, table_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of each group of near-duplicates, with its own columns.

    Of rows that share its ``doc_id``, one stays.  Rows without a ``doc_id`` belong to no
    group and all stay.
    """
    firsts = near_duplicate_groups(docs).where("doc_id = group_id").select("doc_id")
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    kept = docs.join(firsts, "doc_id", "left_semi")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), "text"))
    one = kept.join(repeated, "doc_id", "left_semi").withColumn("place in its id", place).where("`place in its id` = 1").drop("place in its id")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(one).unionByName(docs.where("doc_id IS NULL"))
