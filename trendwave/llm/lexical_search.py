"""Find the documents that share the most telling terms with each item of a query set.

Documents are reduced to the terms that some item holds, ordered from rare to frequent.
A task puts these vectors into a prefix tree, where documents that begin alike share a
path.  A subtree knows the largest count of every term in it and the least length factor
of its documents, which together bound the score that any of its documents can reach for
an item.  The tree is searched depth first; an item leaves a subtree as soon as that bound
is below its tenth-best score so far, and a subtree that all items have left is skipped.
At a single document the bound is the score itself.

The score sums ``weight * (10^9 * tf div (1000 * tf + 8 * m))`` over the shared terms, with
``m = 10 + 90 * length * documents div total length`` and integer arithmetic throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwave.llm.batches import text_slices
from trendwave.sources import read_table
from trendwave.sources.workspace import new_folder

BEST = 10
#: Items that are searched in one pass over the documents.
ITEMS_PER_PASS = 512
#: Documents of one tree.
TREE = 8192
SLICE_BYTES = 4 << 20
#: Letters and digits are kept, capitals as small letters; other ASCII parts terms.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text, then for every text and term of ``vocabulary``
    that meet: the text, the term and how often, sorted by text."""
    plain = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = plain.buffers()
    offsets = np.frombuffer(offsets, np.int64)[plain.offset:plain.offset + len(plain) + 1]
    folded = (data.to_pybytes() if data else b"")[offsets[0]:offsets[-1]].translate(_FOLDED)
    lists = pc.split_pattern(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(plain), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(folded)]), b" ")
    coded = lists.flatten().dictionary_encode()
    number = pc.fill_null(pc.index_in(coded.dictionary, vocabulary.cast(pa.large_binary())), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    real = pc.not_equal(coded.dictionary, b"").to_numpy(zero_copy_only=False)[codes]
    starts = lists.offsets.to_numpy(zero_copy_only=False)
    lengths = np.diff(np.concatenate([[0], np.cumsum(real)])[starts - starts[0]])
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    known = number[codes] >= 0
    pairs, counts = np.unique(owner[known] * len(vocabulary) + number[codes[known]], return_counts=True)
    return lengths, *np.divmod(pairs, len(vocabulary)), counts


class _Search:
    """The best documents of every item so far, and the search of one tree after another."""

    def __init__(self, weights: np.ndarray, best: int):
        # Terms x items; 0 where an item lacks the term.  Doubles hold these whole numbers
        # and the sums made of them exactly.
        self.weights = weights.astype(np.float64)
        self.score = np.zeros((weights.shape[1], best), np.int64)
        self.found = np.zeros((weights.shape[1], best), np.int64)

    def tree(self, ids: np.ndarray, factors: np.ndarray, vectors: list[np.ndarray], counts: list[np.ndarray]) -> None:
        """Search documents given by their terms, from rare to frequent, and counts."""
        keys = [v.astype(">i4").tobytes() for v in vectors]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.ids, self.factors = ids[order], factors[order]
        sizes = np.array([len(vectors[i]) for i in order])
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        self.terms = np.concatenate([vectors[i] for i in order])
        self.counts = np.concatenate([counts[i] for i in order])
        # The terms that each document shares with the one before it: where paths part.
        self.shared = np.zeros(len(order) + 1, np.int64)
        for i in range(1, len(order)):
            a, b = self.terms[self.ends[i - 1]:self.ends[i]], self.terms[self.ends[i]:self.ends[i + 1]]
            n = min(len(a), len(b))
            differ = a[:n] != b[:n]
            self.shared[i] = differ.argmax() if differ.any() else n
        stack = [(0, len(order), np.arange(self.weights.shape[1]))]
        while stack:
            low, high, items = stack.pop()
            items = self._visit(low, high, items)
            if len(items) and high - low > 1:
                depth = self.shared[low + 1:high].min()
                cuts = low + 1 + np.flatnonzero(self.shared[low + 1:high] == depth)
                stack += [(a, b, items) for a, b in zip([low, *cuts], [*cuts, high], strict=True)]

    def _visit(self, low: int, high: int, items: np.ndarray) -> np.ndarray:
        """The items that a subtree can still improve; a single document is entered for them."""
        part = slice(self.ends[low], self.ends[high])
        terms, most = self.terms[part], self.counts[part]
        if high - low > 1:
            order = np.lexsort((most, terms))
            last = np.flatnonzero(np.append(np.diff(terms[order]) != 0, True))
            terms, most = terms[order[last]], most[order[last]]
        value = 1_000_000_000 * most // (1000 * most + 8 * self.factors[low:high].min())
        bound = (value.astype(np.float64) @ self.weights[terms[:, None], items]).astype(np.int64)
        least = self.score[items, -1]
        if high - low > 1:
            return items[bound >= np.maximum(least, 1)]
        better = (bound > least) | ((bound == least) & (bound > 0) & (self.ids[low] < self.found[items, -1]))
        for item, score in zip(items[better].tolist(), bound[better].tolist(), strict=True):
            scores, found = np.append(self.score[item], score), np.append(self.found[item], self.ids[low])
            order = np.lexsort((found, -scores))[:-1]
            self.score[item], self.found[item] = scores[order], found[order]
        return items[:0]


def _one_pass(docs: DataFrame, items: list[tuple], best: int, folder: str) -> DataFrame:
    """``item``, ``id`` and ``score`` of the candidates for the best documents of ``items``."""
    spark, texts = docs.sparkSession, pa.array([text for _, text in items], pa.string())
    words = pc.split_pattern(pa.array([(t or "").encode().translate(_FOLDED) for t in texts.to_pylist()], pa.binary()), b" ")
    vocabulary = pa.array(sorted({w for ws in words.to_pylist() for w in ws if w}), pa.binary())
    _, item, term, _ = term_counts(texts, vocabulary)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            lengths, owner, terms, counts = term_counts(part.column("text"), vocabulary)
            offsets = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.record_batch([part.column("id"), pa.array(lengths, pa.int64()), *lists], names=["id", "length", "terms", "counts"])

    docs.mapInArrow(reduced, "id long, length long, terms array<int>, counts array<int>").write.parquet(folder)
    rows = spark.read.parquet(folder)
    n, total = rows.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for r in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of the items
        frequency[r.term] = r["count"]
    rank = np.argsort(np.lexsort((np.arange(len(frequency)), frequency)))
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    weights = np.zeros((len(vocabulary), len(items)), np.int64)
    weights[rank[term], item] = weight[term]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, held = _Search(weights, best), []

        def grow() -> None:
            rows = pa.Table.from_batches(held)
            lists = rows.column("terms").combine_chunks()
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
            terms = rank[lists.flatten().to_numpy(zero_copy_only=False)]
            counts = rows.column("counts").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.lexsort((terms, np.repeat(np.arange(rows.num_rows), np.diff(ends))))
            split = lambda x: np.split(x[order], ends[1:-1])
            factors = 10 + 90 * rows.column("length").to_numpy() * n // max(total, 1)
            search.tree(rows.column("id").to_numpy(), factors, split(terms), split(counts))
            held.clear()

        for batch in batches:
            for low in range(0, batch.num_rows, TREE):
                held.append(batch.slice(low, TREE))
                if sum(b.num_rows for b in held) >= TREE:
                    grow()
        if held:
            grow()
        item, place = np.nonzero(search.score)
        yield pa.record_batch([pa.array(item), pa.array(search.found[item, place]), pa.array(search.score[item, place])], names=["item", "id", "score"])

    names = F.array(*(F.lit(key) for key, _ in items))
    return (rows.where("size(terms) > 0").mapInArrow(searched, "item long, id long, score long")
            .select(names[F.col("item").cast("int")].alias("item"), "id", "score"))


def search(docs: DataFrame, items: DataFrame, best: int = BEST, key: str = "doc_id", text: str = "text",
           item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``best`` documents of each item: ``item``, ``rank`` (from 1), ``key`` and ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in
    lower case.  Equal scores go by the smaller key, and documents without a shared term are
    not listed, so an item may have fewer.  Null texts have no terms.  Repeated rows count as
    documents of their own; those without a key are left out, and so are items without one.
    Empty tables give an empty result.  Items come to the driver ``ITEMS_PER_PASS`` at a time,
    each time for one pass over the documents.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "lexical-search")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    found, waiting, passes = None, [], 0
    asked = items.select(F.col(item), F.col(item_text)).where(F.col(item).isNotNull()).toLocalIterator()
    while True:
        row = next(asked, None)
        if row is not None:
            waiting.append(tuple(row))
        if waiting and (row is None or len(waiting) == ITEMS_PER_PASS):
            part = _one_pass(rows, waiting, best, f"{folder}/{passes}")
            found, waiting, passes = part if found is None else found.unionByName(part), [], passes + 1
        if row is None:
            break
    if found is None:
        found = items.select(F.col(item).alias("item"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")


def documents_for_benchmark(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten ``documents`` that match each item of ``benchmark`` best."""
    return search(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
