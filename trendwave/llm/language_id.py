"""Tell the language of a text with error-correcting output codes.

Every language has a codeword of plus and minus ones.  For each bit, a binary classifier
over character n-grams tells the languages with a plus there from the others.  A text's
language is the one whose codeword loses least against the classifiers' answers, where a
classifier counts for a language by how often it was right about it.  Codewords differ in
half of their bits, so a few wrong classifiers don't decide; texts whose two best codewords
are close are flagged as ambiguous.

The classifiers compare how common each n-gram is on both sides (naive Bayes), fitted on
one half of a bounded sample of labelled rows and weighed on the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendwave.llm.batches import text_slices
from trendwave.sources import read_table
from trendwave.sources.workspace import new_folder

#: Labelled rows per language that the classifiers are fitted on, about.
SAMPLE = 2000
#: Bits of the hash that an n-gram of four bytes is counted under.
HASH_BITS = 16
SLICE_BYTES = 2 << 20
UNKNOWN = "und"
#: Probability below which a language is called ambiguous.
CLEAR = 0.9
#: ASCII other than letters reads as a space.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def codewords(languages: int) -> np.ndarray:
    """A codeword (row) per language: rows of a Hadamard matrix, without columns where all agree."""
    matrix = np.ones((1, 1), np.int8)
    while len(matrix) < 2 * languages:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    chosen = matrix[1:languages + 1]
    return chosen[:, (chosen != chosen[0]).any(axis=0)]


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of four bytes of every lower-cased text, and where each text's start.
    Runs that start with two spaces are left out."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), "    ", "").cast(pa.large_binary())
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64)[padded.offset:padded.offset + len(padded) + 1]
    data = np.frombuffer(data.to_pybytes()[offsets[0]:offsets[-1]].translate(_LETTERS), np.uint8)
    code = data[:-3].astype(np.uint32)
    for k in range(1, 4):
        code |= data[k:len(data) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    # The padding keeps texts apart: no run that starts in one text and ends in the next is kept.
    kept = (code & np.uint32(0xFFFF)) != 0x2020
    starts = np.concatenate([[0], np.cumsum(kept)])[np.minimum(offsets[:-1] - offsets[0], len(kept))]
    return (code[kept] * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS), starts


@dataclass
class Model:
    """Languages with their codewords, n-gram weights per bit, and trust in each bit per language."""
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def answers(self, texts: pa.Array) -> np.ndarray:
        """Every classifier's answer (texts x bits): its mean evidence, larger for longer texts."""
        found, starts = ngrams(texts)
        sizes = np.diff(np.append(starts, len(found)))
        out, some = np.zeros((len(texts), len(self.weights))), sizes > 0
        for bit, weights in enumerate(self.weights):
            if some.any():
                out[some, bit] = np.add.reduceat(weights[found], starts[some], dtype=np.float64) / np.sqrt(sizes[some])
        return out

    def decode(self, answers: np.ndarray) -> np.ndarray:
        """Probability of each language (texts x languages), from the weighted logistic losses."""
        loss = np.stack([(np.logaddexp(0, -answers * code) * trust).sum(axis=1) for code, trust in zip(self.codes, self.trust, strict=True)], axis=1)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _sample(labelled: DataFrame, size: int) -> tuple[DataFrame, list[str]]:
    """About ``size`` rows of each language, chosen by a hash of the key, and the languages.
    Only one row per language comes to the driver."""
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return labelled.limit(0), []
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, size / n)))[F.col("lang")]
    place = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return labelled.where(place < share), sorted(counts)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model:
    """Fit the classifiers on ``docs`` whose language is known and whose text has a letter."""
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "language-id")
    labelled = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    chosen, languages = _sample(labelled, sample)
    codes = codewords(max(1, len(languages)))
    if not languages:
        return Model([], codes, np.zeros((0, 1 << HASH_BITS), np.float32), np.zeros((0, 0)))
    half = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2))
    chosen.select("lang", "text", half.alias("half")).repartition("lang").write.parquet(f"{folder}/sample")
    rows = spark.read.parquet(f"{folder}/sample")
    number = {name: i for i, name in enumerate(languages)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for part in text_slices(batches, "text", SLICE_BYTES):
            names = part.column("lang").to_numpy(zero_copy_only=False)
            for name in set(names):
                grams, _ = ngrams(part.column("text").filter(pa.array(names == name)))
                found[name] = found.get(name, 0) + np.bincount(grams, minlength=1 << HASH_BITS)
        yield pa.record_batch({"lang": pa.array(found.keys(), pa.string()), "counts": pa.array([c.astype("<i8").tobytes() for c in found.values()], pa.binary())})

    counts = np.ones((len(languages), 1 << HASH_BITS))
    for r in rows.where("half = 0").select("lang", "text").coalesce(8).mapInArrow(counted, "lang string, counts binary").toLocalIterator():
        counts[number[r.lang]] += np.frombuffer(r.counts, "<i8")
    shares = counts / counts.sum(axis=1, keepdims=True)
    weights = np.stack([np.log(shares[code > 0].mean(axis=0) / shares[code < 0].mean(axis=0)) for code in codes.T]).astype(np.float32) if codes.size else np.zeros((0, 1 << HASH_BITS), np.float32)
    model = Model(languages, codes, weights, np.ones(codes.shape))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, right = np.zeros(len(languages), np.int64), np.zeros(codes.shape, np.int64)
        for part in text_slices(batches, "text", SLICE_BYTES):
            own = np.array([number[x] for x in part.column("lang").to_pylist()])
            np.add.at(total, own, 1)
            np.add.at(right, own, model.answers(part.column("text")) * codes[own] > 0)
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary()), "right": pa.array([right.tobytes()], pa.binary())})

    total, right = np.ones(len(languages)), np.ones(codes.shape)
    for r in rows.where("half = 1").select("lang", "text").coalesce(8).mapInArrow(judged, "total binary, right binary").toLocalIterator():
        total += np.frombuffer(r.total, np.int64)
        right += np.frombuffer(r.right, np.int64).reshape(codes.shape)
    trust = right / total[:, None]
    model.trust = trust / trust.mean(axis=1, keepdims=True) if codes.size else trust
    return model


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its probability, 0 to 1) and ``ambiguous``.

    A text that is null or has no letter is ``und`` with a score of 0, and so is every text
    under a model without languages.  Whole texts are read, each on its own, so repeated
    rows get equal results.  Columns of ``docs`` with the new names are replaced.
    """
    new = ("lang_pred", "score", "ambiguous")
    kept = [c for c in docs.columns if c not in new]
    plain = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.when(has_letter(F.col(f"`{text}`")), F.col(f"`{text}`")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            known = part.column("text").is_valid().to_numpy(zero_copy_only=False) & bool(model.languages)
            names, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
            if known.any():
                odds = model.decode(model.answers(part.column("text").filter(pa.array(known))))
                names[known], score[known] = np.array(model.languages, object)[odds.argmax(axis=1)], odds.max(axis=1)
            yield pa.record_batch([part.column("row"), pa.array(names, pa.string()), pa.array(score), pa.array(score < CLEAR)], names=["row", *new])

    kinds = (T.StringType(), T.DoubleType(), T.BooleanType())
    schema = T.StructType([plain.schema["row"], *(T.StructField(name, kind) for name, kind in zip(new, kinds, strict=True))])
    return plain.mapInArrow(run, schema).select("row.*", *new)


def identified_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from two thirds of them."""
    docs = read_table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
