"""Split a byte payload into the JSON objects it holds.

Objects may be back to back, separated by white space, or elements of a
top-level array.  An object runs from a ``{`` to its matching ``}``; braces
inside double-quoted strings (backslash escapes honoured) do not count, and
bytes between objects are skipped.  An object still open at the end of the
payload is returned with ``complete=False``.

The scanner jumps between the only significant bytes (braces, quotes and
backslashes) with a compiled regular expression, so its cost is a few steps
per structural byte, not per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SIGNIFICANT = re.compile(rb'[{}"\\]')
_ESCAPED = re.compile(rb"\\.", re.DOTALL)
_OPEN, _CLOSE, _QUOTE, _BACKSLASH = 0x7B, 0x7D, 0x22, 0x5C
#: Bytes of objects that are passed on at once; those of one payload stay together.
SLICE_BYTES = 1 << 20


def pieces(data: bytes, depth: int = 0, in_string: bool = False) -> Iterator[tuple[int, int, bool, bool]]:
    """``(start, end, opens, closes)`` of each object of ``data``, in order.

    ``data`` may begin inside an object, ``depth`` braces deep and perhaps in a string; its
    piece then doesn't open.  The piece of an object that is open at the end doesn't close.
    """
    start, pos, opens = 0, 0, not depth
    while True:
        if opens:
            start = data.find(b"{", pos)
            if start < 0:
                return
            depth, in_string, pos = 1, False, start + 1
        while depth:
            m = _SIGNIFICANT.search(data, pos)
            if m is None:
                if start < len(data):
                    yield start, len(data), opens, False
                return
            c = data[m.start()]
            pos = m.end()
            if in_string:
                if c == _BACKSLASH:
                    pos += 1
                elif c == _QUOTE:
                    in_string = False
            elif c == _QUOTE:
                in_string = True
            elif c == _OPEN:
                depth += 1
            elif c == _CLOSE:
                depth -= 1
        yield start, pos, opens, True
        opens = True


def split_objects(payload: bytes) -> list[tuple[bytes, bool]]:
    """``(object bytes, complete)`` for each object of ``payload``, in order."""
    return [(payload[start:end], closes) for start, end, _, closes in pieces(payload)]


def balance(data: bytes) -> tuple[bool, int, int]:
    """Whether ``data`` turns a string on or off, and by how many braces it goes deeper if it
    begins outside of a string, and if it begins inside one."""
    plain = np.frombuffer(_ESCAPED.sub(b"", data), np.uint8)
    inside = np.cumsum(plain == _QUOTE) % 2
    deeper = (plain == _OPEN).astype(np.int64) - (plain == _CLOSE)
    return bool(len(inside) and inside[-1]), int(deeper[inside == 0].sum()), int(deeper[inside == 1].sum())


def split_batches(payload_col: str, keep: list[str]):
    """``mapInArrow`` function: one output row per object of each payload.

    Objects are passed on as they are found, so a task holds few of them, however many
    payloads come in a batch.
    """
    def rows(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        index, numbers, objects, complete = zip(*found, strict=True)
        take = pa.array(index, pa.int64())
        cols = [batch.column(c).take(take) for c in keep]
        cols += [pa.array(numbers, pa.int32()), pa.array(objects, pa.binary()),
                 pa.array(complete, pa.bool_())]
        return pa.RecordBatch.from_arrays(cols, names=keep + ["object_no", "object", "complete"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for i, payload in enumerate(batch.column(payload_col)):
                p = payload.as_py()
                if p is None:
                    continue
                found += [(i, j, *split) for j, split in enumerate(split_objects(p))]
                size += len(p)
                if found and size >= SLICE_BYTES:
                    yield rows(batch, found)
                    found, size = [], 0
            if found:
                yield rows(batch, found)
    return run
