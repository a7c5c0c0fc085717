"""How many members two items share, counted over many item sets at once.

Each set lists the items of ``members`` members in ascending order, so the pair of two
items always comes up in the same order, in whichever set and task it is met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Set entries that a task gathers before it counts their pairs.
GATHERED = 2 << 20
#: Pairs that are passed on at once, about.
SLICE = 50_000


def _counted(sets: pa.Table) -> Iterator[pa.RecordBatch]:
    lists = sets.column("items").combine_chunks()
    named = lists.flatten().dictionary_encode()
    names, item = named.dictionary, named.indices.to_numpy()
    lengths = lists.value_lengths().to_numpy()
    members = np.repeat(sets.column("members").to_numpy(), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(item)) - 1  # entries after it in its set
    order = np.argsort(item, kind="stable")
    first, second, shared, size = [], [], [], 0
    for number, places in enumerate(np.split(order, np.cumsum(np.bincount(item))[:-1])):
        after = left[places]
        # One entry after the other that follows the item in any of its sets.
        ends = np.cumsum(after)
        others = item[np.arange(ends[-1]) + np.repeat(places + 1 - (ends - after), after)]
        count = np.bincount(others, np.repeat(members[places], after))
        found = np.flatnonzero(count)
        first.append(np.full(len(found), number))
        second.append(found)
        shared.append(count[found].astype(np.int64))
        size += len(found)
        if size >= SLICE or number == len(names) - 1:
            one, other = (names.take(pa.array(np.concatenate(x))) for x in (first, second))
            yield pa.record_batch({"item": one, "other": other, "shared": pa.array(np.concatenate(shared))})
            first, second, shared, size = [], [], [], 0


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` function: ``item``, ``other`` and ``shared`` members of the pairs in a
    task's sets (``items`` and ``members``).  A pair may come up several times, to be summed."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("items").flatten())
        if size >= GATHERED:
            yield from _counted(pa.Table.from_batches(held))
            held, size = [], 0
    if size:
        yield from _counted(pa.Table.from_batches(held))
