"""Summaries of a key's rows per batch: how many, the latest time, and the first row.

The first row is the one with the least ``(time, tie)``, a null tie coming first, and
then the least topic list.  A row is a summary of itself and summaries of the same key
and batch combine in any order, so rows can be reduced where they are read, again in
the task that holds a key's state, and once more when later rows join a stored batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns of a summary after its key: the batch, rows, latest time, then the first
#: row's time, whether it has a tie-breaking id, that id and its topic list.
COLUMNS = ("batch", "n", "latest", "first", "has_tie", "tie", "topics")
#: Rows that a task gathers before it reduces them.
GATHERED = 50_000


def as_summaries(rows: DataFrame, key: str, batch: str, time: str, tie: str, topics: str | None) -> DataFrame:
    """Every row as a summary of itself; without ``topics`` the topic lists are null."""
    long = lambda name: F.col(name).cast("long")
    names = F.col(topics) if topics else F.lit(None)
    return rows.select(F.col(key), long(batch).alias("batch"), F.lit(1).cast("long").alias("n"), long(time).alias("latest"),
                       long(time).alias("first"), F.col(tie).isNotNull().cast("long").alias("has_tie"),
                       F.coalesce(long(tie), F.lit(0).cast("long")).alias("tie"), names.cast("array<string>").alias("topics"))


def list_order(values: list | None) -> tuple:
    """Sort key of a string list as Spark orders arrays: null first, then element by
    element with null elements first, a prefix before what it begins."""
    return () if values is None else (1, *((0, "") if x is None else (1, x) for x in values))


def combine(a: tuple, b: tuple) -> tuple:
    """The summary of two summaries of one batch (``COLUMNS`` without the batch)."""
    first = min(a, b, key=lambda s: (s[2:5], list_order(s[5])))
    return (a[0] + b[0], max(a[1], b[1]), *first[2:])


def reduced(rows: pa.Table, key: str) -> pa.Table:
    """One summary for each key and batch of ``rows``, which are summaries too."""
    if rows.num_rows < 2:
        return rows
    code = rows.column(key).combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    batch, n, latest, first, has_tie, tie = (rows.column(c).to_numpy() for c in COLUMNS[:6])
    order = np.lexsort((tie, has_tie, first, batch, code))
    same_batch = (np.diff(code[order]) == 0) & (np.diff(batch[order]) == 0)
    starts = np.flatnonzero(np.concatenate([[True], ~same_batch]))
    chosen = order[starts]
    # Rows that tie with a first row in time and id are told apart by their topics.
    tied = same_batch & (np.diff(first[order]) == 0) & (np.diff(has_tie[order]) == 0) & (np.diff(tie[order]) == 0)
    for i in np.flatnonzero(np.append(tied, False)[starts]):
        end = starts[i] + 1
        while end <= len(tied) and tied[end - 1]:
            end += 1
        among = order[starts[i]:end]
        lists = rows.column("topics").take(pa.array(among)).to_pylist()
        chosen[i] = among[min(range(len(among)), key=lambda j: list_order(lists[j]))]
    out = rows.take(pa.array(chosen))
    for name, values in (("n", np.add.reduceat(n[order], starts)), ("latest", np.maximum.reduceat(latest[order], starts))):
        out = out.set_column(out.schema.get_field_index(name), out.schema.field(name), pa.array(values))
    return out


def listed(rows: pa.Table, key: str) -> pa.Table:
    """One row for each key of ``rows``, with the columns of its summaries as lists of equal length."""
    code = rows.column(key).combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    order = np.argsort(code, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(code[order]) != 0]))
    ordered, bounds = rows.take(pa.array(order)), pa.array(np.append(starts, len(order)), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, ordered.column(c).combine_chunks()) for c in COLUMNS]
    return pa.table([ordered.column(key).take(pa.array(starts)), *lists], names=[key, *COLUMNS])


def list_task(key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` function: as :func:`reduce_task`, with the summaries of a key in one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in reduce_task(key)(batches):
            if batch.num_rows:
                yield from listed(pa.Table.from_batches([batch]), key).to_batches()
    return run


def reduce_task(key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` function: few summaries for each key and batch in a task's input.

    Where keys and batches repeat, there is one for each.  Where most rows have their own,
    what was gathered is passed on, so a task never holds more than ``GATHERED`` rows or so.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            if batch.num_rows:
                held.append(reduced(pa.Table.from_batches([batch]), key))
                size += held[-1].num_rows
            if size > GATHERED:
                held = [reduced(pa.concat_tables(held), key)]
                size = held[0].num_rows
                if size > GATHERED // 2:
                    yield from held[0].to_batches()
                    held, size = [], 0
        if held:
            yield from reduced(pa.concat_tables(held), key).to_batches()
    return run


def summarised(rows: DataFrame, key: str, batch: str, time: str, tie: str, topics: str | None) -> DataFrame:
    """Summaries of ``rows``, reduced within each task and not across tasks.

    Needs no shuffle and no state, so it works on streams: of a key that holds a large
    share of all rows, each task passes on one row per batch.
    """
    staged = as_summaries(rows, key, batch, time, tie, topics)
    return staged.mapInArrow(reduce_task(key), staged.schema)


def listed_summaries(rows: DataFrame, key: str, batch: str, time: str, tie: str, topics: str | None) -> DataFrame:
    """:func:`summarised` rows with the summaries of a key in lists: few rows, which a
    function that takes them one by one reads many times faster."""
    staged = as_summaries(rows, key, batch, time, tie, topics)
    out = T.StructType([staged.schema[key], *(T.StructField(c, T.ArrayType(staged.schema[c].dataType)) for c in COLUMNS)])
    return staged.mapInArrow(list_task(key), out)
