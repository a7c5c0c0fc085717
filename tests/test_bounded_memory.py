"""Tasks hold a bounded part of their input, however much of it there is."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from trendwave.functions import framing
from trendwave.sources.tables import BATCH_BYTES, spread


def test_objects_are_passed_on_before_all_payloads_are_framed():
    payload = b'{"a": "' + b"x" * (framing.SLICE_BYTES // 4) + b'"} {"b": 1}'
    batch = pa.record_batch({"id": list(range(10)), "payload": [*[payload] * 9, None]})
    out = list(framing.split_batches("payload", ["id"])(iter([batch])))
    assert len(out) == 3
    assert all(part.column("object").nbytes < 2 * framing.SLICE_BYTES for part in out)
    found = pa.Table.from_batches(out)
    assert found.column("id").to_pylist() == [i for i in range(9) for _ in range(2)]
    assert found.column("object_no").to_pylist() == [0, 1] * 9


def test_workers_get_batches_bounded_by_bytes(spark):
    wide = spark.range(3000).select(F.repeat(F.lit("0123456789"), 1000).alias("text"))
    sizes = spread(wide.coalesce(1)).coalesce(1).mapInArrow(lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size long")
    found = [r.size for r in sizes.collect()]
    assert sum(found) > 3 * BATCH_BYTES and max(found) < 1.1 * BATCH_BYTES


def test_a_worker_holds_few_megabytes_of_a_large_feed(spark):
    chunks = spark.range(200).select("id", F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), 100_000), F.lit('"}')).cast("binary").alias("payload"))
    given = spread(chunks.coalesce(1)).coalesce(1).mapInArrow(lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size long")
    assert max(r.size for r in given.collect()) < 3_000_000
    payload = b'{"a": "' + b"x" * 100_000 + b'"}'
    framed = framing.split_batches("payload", [])(iter([pa.record_batch({"payload": [payload] * 80})]))
    assert max(part.nbytes for part in framed) < 2_000_000
