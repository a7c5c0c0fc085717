"""Pack tokenised documents into fixed-length training sequences.

Harmonic packing: documents fall into classes by how many of their length fit a sequence,
and a sequence of class ``k`` takes exactly ``k`` whole documents.  The gap that they leave
is filled from documents that are longer than a sequence and must be cut anyway, or else by
cutting the largest one that waits.  Small gaps stay, so that no document is cut into scraps.
Every task fills its own sequences without talking to others; there is no shuffle.
"""

from __future__ import annotations

import functools
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwave.llm.batches import ragged, text_slices
from trendwave.sources import read_table

CAPACITY = 4096
END_ID = 2
#: Ids of the smallest piece that a document is cut into, and the largest gap that stays.
LEAST = 64
#: Classes of documents; those that would fit a sequence more often are in the last one.
CLASSES = 64
#: Distinct parts of words whose ids a worker process remembers before it starts afresh.
REMEMBERED_PARTS = 1 << 20


#: Where the tokenizer separates a word: contractions, letters, single digits, the rest.
PARTS = regex.compile(r"'[sStTmMdD]|'[rRvV][eE]|'[lL][lL]|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordEncoder:
    """Token ids of whole texts under a tokenizer that drops white space.

    Such a tokenizer never joins text across a space, and it separates letters,
    digits and signs within a word.  A text's ids are therefore those of these
    parts, one after the other, and each distinct part is encoded once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        #: For single parts in lower-case ASCII, which need no normalising or splitting.
        self._plain = Tokenizer.from_file(path)
        self._plain.normalizer = normalizers.Sequence([])
        self._plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._special = tuple(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        self._parts: dict[str, bytes] = {}

    def _has_special(self, word: str) -> bool:
        return "<" in word and any(t in word for t in self._special)

    def _split(self, word: str) -> list[str]:
        """Parts of a word; the whole word where normalisation could move a boundary."""
        if self._has_special(word):
            return [word]
        if word.isascii():
            return PARTS.findall(word.lower())
        if "\u0130" in word or not is_normalized("NFC", word):
            return [word]
        return PARTS.findall(word)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        known = self._parts
        if len(known) > REMEMBERED_PARTS:
            known.clear()
        split = {w: self._split(w) for w in words if w not in known}
        new = {p for parts in split.values() for p in parts} - known.keys()
        plain = [p for p in new if p.isascii() and p == p.lower() and not self._has_special(p)]
        for tokenizer, parts in ((self._plain, plain), (self._tokenizer, list(new.difference(plain)))):
            for part, found in zip(parts, tokenizer.encode_batch_fast(parts, add_special_tokens=False), strict=True):
                known[part] = np.array(found.ids, dtype="<u4").tobytes()
        return [known[w] if w in known else b"".join([known[p] for p in split[w]]) for w in words]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) and the number of ids of each text; null counts as empty."""
        plain = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        lists = pc.split_pattern(plain, " ")
        coded = lists.flatten().dictionary_encode()
        ids = self._encode_words(coded.dictionary.to_pylist())
        pool = np.frombuffer(b"".join(ids), dtype="<u4")
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        codes = coded.indices.to_numpy(zero_copy_only=False)
        counts = sizes[codes]
        before = np.concatenate([[0], np.cumsum(counts)])
        offsets = lists.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
        per_text = np.diff(before[offsets - offsets[0]])
        return pool[ragged((np.cumsum(sizes) - sizes)[codes], counts)], per_text


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file, shared by the tasks that run there."""
    return WordEncoder(path)


@dataclass(slots=True)
class Piece:
    """Part of a document's ids: all of them, unless they don't fit a sequence or fill a gap."""
    key: object
    ids: np.ndarray
    start: int
    end: int

    def __len__(self) -> int:
        return self.end - self.start


class Packer:
    """Sequences of whole documents in harmonic classes, with the gaps filled from few cut ones.

    Its memory is bounded: a class waits for fewer pieces than fill a sequence.
    """

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least = capacity, min(least, capacity)
        self.classes: dict[int, list[Piece]] = defaultdict(list)
        self.long: list[Piece] = []  # documents that no sequence can hold

    def add(self, piece: Piece) -> None:
        if len(piece) > self.capacity:
            self.long.append(piece)
        else:
            self.classes[min(self.capacity // len(piece), CLASSES)].append(piece)

    def _cut(self, piece: Piece, room: int) -> list[Piece]:
        """``piece`` in two, the first for ``room``; neither is a scrap.  One if that can't be."""
        size = min(room, len(piece) - self.least)
        if size < self.least:
            return [piece]
        middle = piece.start + size
        return [Piece(piece.key, piece.ids, piece.start, middle), Piece(piece.key, piece.ids, middle, piece.end)]

    def _filled(self, sequence: list[Piece]) -> list[Piece]:
        """``sequence`` with its gap filled from a long document, or else from the largest one waiting."""
        room = self.capacity - sum(map(len, sequence))
        while room >= self.least:
            held = self.long or self.classes[min((k for k, v in self.classes.items() if v), default=1)]
            if not held:
                break
            piece = held.pop()
            if len(piece) > room:
                piece, *rest = self._cut(piece, room)
                if not rest:
                    held.append(piece)
                    break
                self.add(rest[0])
            sequence.append(piece)
            room -= len(piece)
        return sequence

    def full(self) -> Iterator[list[Piece]]:
        """All sequences that can be filled now, those of small documents first."""
        for k in range(CLASSES, 0, -1):
            while len(self.classes[k]) >= k:
                held = self.classes[k]
                taken, held[-k:] = held[-k:], []
                yield self._filled(taken)
        while self.long:
            first, *rest = self._cut(self.long.pop(), self.capacity)
            for piece in rest:
                self.add(piece)
            yield [first]

    def rest(self) -> Iterator[list[Piece]]:
        """Sequences of what still waits at the end, the largest first; only the last has much padding."""
        yield from self.full()
        while any(self.classes.values()):
            sequence, room = [], self.capacity
            for k in sorted(self.classes):
                held = self.classes[k]
                while held and len(held[-1]) <= room:
                    sequence.append(held.pop())
                    room -= len(sequence[-1])
            yield self._filled(sequence)


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY, end_id: int = END_ID, least: int = LEAST) -> DataFrame:
    """Pieces of all documents with their place in a training sequence.

    Returns ``key``, ``start`` and ``length`` (the piece within its document's
    ids), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end
    id), ``sequence_id`` and ``offset`` (the piece within its sequence).  A null
    or empty text has the end id alone.  Repeated rows and keys are packed as
    they come, a null key stays null, other columns are not read, and an empty
    table gives an empty result.  No cut leaves a piece of under ``least`` ids, so a
    sequence may stay that many short of ``capacity``; each task's last one may stay shorter.
    """
    kind = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = word_encoder(tokenizer_path), Packer(capacity, least)
        next_id, key_type = TaskContext.get().partitionId() << 40, None

        def placed(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows, number, offset = [], [], []
            for sequence in sequences:
                at = 0
                for piece in sequence:
                    rows.append(piece)
                    number.append(next_id)
                    offset.append(at)
                    at += len(piece)
                next_id += 1
            if rows:
                yield pa.record_batch({
                    "key": pa.array([p.key for p in rows], key_type), "start": pa.array([p.start for p in rows], pa.int64()),
                    "length": pa.array([len(p) for p in rows], pa.int64()), "ids": pa.array([p.ids[p.start:p.end].tobytes() for p in rows], pa.binary()),
                    "doc_tokens": pa.array([len(p.ids) for p in rows], pa.int64()), "sequence_id": pa.array(number, pa.int64()), "offset": pa.array(offset, pa.int64())})

        for part in text_slices(batches):
            key_type = part.column("key").type
            ids, counts = encode(part.column("text"))
            ends = np.cumsum(counts)
            for name, low, high in zip(part.column("key").to_pylist(), ends - counts, ends, strict=True):
                packer.add(Piece(name, np.append(ids[low:high], np.uint32(end_id)).astype("<u4"), 0, int(high - low) + 1))
            yield from placed(packer.full())
        yield from placed(packer.rest())

    return kind.mapInArrow(fill, f"key {kind.schema['key'].dataType.simpleString()}, {PIECES}").withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, table_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 4096 tokens; each piece
    carries the CRC-32 of its ids.  The tokenizer defaults to ``word_bpe_49k.json``
    in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, table_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
