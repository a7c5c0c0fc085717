"""Decode a column of Avro datums field by field instead of row by row.

Every value has a cursor into the column's bytes.  A field is read for all rows that
hold it in a few NumPy passes, which move their cursors on together, so the cost per
value is that of vectorised code.  The wire layout and what makes a value invalid are
those of :mod:`trendwave.functions.avro`.

Lists advance by one item of all rows at a time.  Values with lists longer than
``LONG_LIST`` would leave few rows per pass; they go to the row decoder.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from trendwave.functions.avro import AvroDecodeError, arrow_type, pruned, record_decoder

LONG_LIST = 64
#: Why a value was given up; the last kind is no error but leaves it to the row decoder.
IN_NUMBER, OVER_64_BITS, OVER_TEN_BYTES, IN_FIELD, BAD_BRANCH, LEFT = range(1, 7)
REASONS = {IN_NUMBER: "value ends inside a number", OVER_64_BITS: "number longer than 64 bits",
           OVER_TEN_BYTES: "number longer than ten bytes", IN_FIELD: "value ends inside a field"}


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class _Cursors:
    """Read positions of all values of a column.  Rows are given as index arrays; those
    that turn out invalid are dropped from what a read returns."""

    def __init__(self, values: pa.BinaryArray):
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
        # One more byte than there is lets a cursor at the very end be looked at.
        self.data = np.append(np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), np.uint8(0))
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.fault = np.zeros(len(values), np.int8)
        self.detail: dict[int, str] = {}

    def longs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next number of each row: the rows that have one, and their numbers."""
        bits, going = np.zeros(len(rows), np.uint64), np.arange(len(rows))
        for k in range(10):
            active = rows[going]
            short = self.at[active] >= self.end[active]
            self.fault[active[short]] = IN_NUMBER
            going, active = going[~short], active[~short]
            byte = self.data[self.at[active]]
            self.at[active] += 1
            if k == 9:
                self.fault[active[byte > 1]] = OVER_64_BITS
            bits[going] |= (byte & np.uint8(0x7F)).astype(np.uint64) << np.uint64(7 * k)
            going = going[byte > 0x7F]
            if not len(going):
                break
        good = self.fault[rows] == 0
        bits = bits[good]
        return rows[good], (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(np.int64)

    def spans(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Move over ``lengths`` bytes: the rows that have them, their starts and lengths."""
        good = (lengths >= 0) & (lengths <= self.end[rows] - self.at[rows])
        self.fault[rows[~good]] = IN_FIELD
        rows, lengths = rows[good], lengths[good]
        starts = self.at[rows]
        self.at[rows] += lengths
        return rows, starts, lengths


#: A reader takes the cursors and the rows at a field, and returns the rows that held a
#: valid value with these values (None where they are only read past).
Reader = Callable[[_Cursors, np.ndarray], tuple[np.ndarray, pa.Array | None]]


def _strings(keep: bool) -> Reader:
    def read(cursors: _Cursors, rows: np.ndarray) -> tuple[np.ndarray, pa.Array | None]:
        rows, starts, lengths = cursors.spans(*cursors.longs(rows))
        if not keep:
            return rows, None
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        data = cursors.data[_runs(starts, lengths)]
        raw = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            return rows, raw.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no UTF-8 become replacement characters
            return rows, pa.array([v.decode("utf-8", "replace") for v in raw.to_pylist()], pa.string())
    return read


def _doubles(keep: bool) -> Reader:
    def read(cursors: _Cursors, rows: np.ndarray) -> tuple[np.ndarray, pa.Array | None]:
        rows, starts, lengths = cursors.spans(rows, np.full(len(rows), 8))
        return rows, pa.array(cursors.data[_runs(starts, lengths)].view("<f8")) if keep else None
    return read


def _numbers(keep: bool) -> Reader:
    def read(cursors: _Cursors, rows: np.ndarray) -> tuple[np.ndarray, pa.Array | None]:
        rows, values = cursors.longs(rows)
        return rows, pa.array(values) if keep else None
    return read


def _placed(values: pa.Array, at: np.ndarray, rows: np.ndarray) -> pa.Array:
    """``values`` of the rows ``at``, for all ``rows``; null for the others.  Both are sorted."""
    index = np.minimum(np.searchsorted(at, rows), max(len(at) - 1, 0))
    found = at[index] == rows if len(at) else np.zeros(len(rows), bool)
    return values.take(pa.array(index, mask=~found))


def _record(schema: T.StructType, keep: bool, fields: set[str] | None = None) -> Reader:
    kept = [keep and (fields is None or f.name in fields) for f in schema.fields]
    parts = [(f.name, k, _reader(f.dataType, k)) for f, k in zip(schema.fields, kept, strict=True)]
    kinds = [pa.field(f.name, arrow_type(f.dataType)) for f, k in zip(schema.fields, kept, strict=True) if k]

    def read(cursors: _Cursors, rows: np.ndarray) -> tuple[np.ndarray, pa.Array | None]:
        found = []
        for name, wanted, reader in parts:
            rows, branch = cursors.longs(rows)
            odd = (branch != 0) & (branch != 1)
            for row, value in zip(rows[odd].tolist(), branch[odd].tolist(), strict=True):
                cursors.fault[row], cursors.detail[row] = BAD_BRANCH, f"bad union branch {value} in {name}"
            at, values = reader(cursors, rows[branch == 1])
            rows = rows[cursors.fault[rows] == 0]
            if wanted:
                found.append((at, values))
        if not keep:
            return rows, None
        return rows, pa.StructArray.from_arrays([_placed(values, at, rows) for at, values in found], fields=kinds)
    return read


def _list(item: T.DataType, keep: bool) -> Reader:
    reader, kind = _reader(item, keep), arrow_type(item)

    def read(cursors: _Cursors, rows: np.ndarray) -> tuple[np.ndarray, pa.Array | None]:
        left, open_rows, found = np.zeros(len(cursors.at), np.int64), rows, []
        for turn in range(LONG_LIST + 1):
            # Rows at the end of a block read the size of the next one; 0 ends the list.
            new, size = cursors.longs(open_rows[left[open_rows] == 0])
            sized = new[size < 0]
            cursors.longs(sized)  # the block's size in bytes
            left[new] = np.abs(size)
            open_rows = open_rows[(cursors.fault[open_rows] == 0) & (left[open_rows] != 0)]
            if not len(open_rows):
                break
            if turn == LONG_LIST:
                cursors.fault[open_rows] = LEFT
                break
            open_rows, values = reader(cursors, open_rows)
            left[open_rows] -= 1
            found.append((open_rows, values))
        rows = rows[cursors.fault[rows] == 0]
        if not keep:
            return rows, None
        owners = np.concatenate([np.zeros(0, np.int64), *(at for at, _ in found)])
        order = np.argsort(owners, kind="stable")
        order = order[cursors.fault[owners[order]] == 0]
        items = pa.concat_arrays([values for _, values in found]) if found else pa.array([], kind)
        offsets = np.searchsorted(owners[order], np.append(rows, len(cursors.at))).astype(np.int32)
        return rows, pa.ListArray.from_arrays(pa.array(offsets), items.take(pa.array(order)))
    return read


def _reader(dtype: T.DataType, keep: bool) -> Reader:
    if isinstance(dtype, T.StructType):
        return _record(dtype, keep)
    if isinstance(dtype, T.ArrayType):
        return _list(dtype.elementType, keep)
    return {T.LongType: _numbers, T.DoubleType: _doubles, T.StringType: _strings}[type(dtype)](keep)


def column_decoder(schema: T.StructType, fields=None) -> Callable[[pa.BinaryArray], tuple[pa.Array, pa.Array]]:
    """Decoder of the first datum of every value of a binary column.

    Returns the records and why each value was rejected (null for the good ones).  Bytes
    after a datum are ignored; ``fields`` limits the records to those top-level fields.
    """
    reader = _record(schema, True, None if fields is None else set(fields))
    kind = arrow_type(pruned(schema, fields))
    by_row = record_decoder(schema, fields)

    def decode(values: pa.BinaryArray) -> tuple[pa.Array, pa.Array]:
        cursors, everyone = _Cursors(values), np.arange(len(values))
        given = values.is_valid().to_numpy(zero_copy_only=False)
        good, records = reader(cursors, everyone[given])
        errors: dict[int, str] = dict.fromkeys(everyone[~given].tolist(), "null value")
        late, decoded = [], []
        for row in np.flatnonzero(cursors.fault).tolist():
            fault = int(cursors.fault[row])
            if fault != LEFT:
                errors[row] = cursors.detail.get(row) or REASONS[fault]
                continue
            try:
                decoded.append(by_row(values[row].as_py()))
                late.append(row)
            except (AvroDecodeError, struct.error) as e:
                errors[row] = str(e)
        if late:
            at = np.concatenate([good, late]).astype(np.int64)
            order = np.argsort(at)
            records = pa.concat_arrays([records.cast(kind), pa.array(decoded, kind)]).take(pa.array(order))
            good = at[order]
        reasons = pa.array([errors.get(i) for i in range(len(values))], pa.string()) if errors else pa.nulls(len(values), pa.string())
        return _placed(records, good, everyone).cast(kind), reasons
    return decode


def decode_batches(schema: T.StructType, value_col: str, keep: list[str], out_col: str = "record", fields=None):
    """``mapInArrow`` function: decode ``value_col`` into ``out_col`` and ``decode_error``.

    A null value or one that is not a complete datum gives a null record and
    the reason in ``decode_error``.  ``fields`` limits the record to those
    top-level fields.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = column_decoder(schema, fields)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *decode(batch.column(value_col))],
                                             names=[*keep, out_col, "decode_error"])
    return run
