"""Reducing rows to summaries within a task."""

from __future__ import annotations

import pyarrow as pa

from trendwave.functions import batch_summaries


def test_summaries_of_many_keys_are_passed_on_while_rows_still_come(monkeypatch):
    monkeypatch.setattr(batch_summaries, "GATHERED", 100)
    read = 0

    def rows(keys):
        nonlocal read
        for key in keys:
            read += 1
            yield pa.record_batch({
                "key": [f"{key}-{i}" for i in range(50)], **{c: pa.array([1] * 50, pa.int64()) for c in batch_summaries.COLUMNS[:-1]},
                "topics": pa.array([["a"]] * 50, pa.list_(pa.string()))})

    reduced = batch_summaries.reduce_task("key")
    first = next(reduced(rows(range(20))))
    assert first.num_rows == 150 and read == 3
    # Repeated keys still end as one row each.
    assert sum(b.num_rows for b in reduced(rows([0] * 20))) == 50
