"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

#: Text bytes handled at once inside a task; one longer text is a slice of its own.
SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``max_bytes`` of ``column`` each,
    so a task's working memory follows the slice and not the batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(group)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(lo, hi - lo)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and the number of words of each.

    Words are runs of anything but ASCII white space; null counts as empty.
    """
    plain = pc.fill_null(texts, "")
    for space in "\t\n\x0b\f\r":
        plain = pc.replace_substring(plain, space, " ")
    lists = pc.split_pattern(plain, " ")
    coded = lists.flatten().dictionary_encode()
    known = hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    offsets = lists.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    return known[codes[real]], np.diff(np.concatenate([[0], np.cumsum(real)])[offsets - offsets[0]])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and the text of each.
    A text with fewer words has one shingle of all its words; one without words has none."""
    ends, total = np.cumsum(counts), len(words)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(total) - (ends - counts)[owner]
    keep = place <= np.maximum(counts[owner] - width, 0)
    at, owner = np.flatnonzero(keep), owner[keep]
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        inside = at + k < ends[owner]
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, words[np.minimum(at + k, total - 1)], np.uint64(0)) + np.uint64(1)) if total else out
    return out, owner


def runs(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Whole runs of rows that are equal in ``column``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        if held and held[-1].column(column)[0].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for lo, hi in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(lo, hi - lo)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)
