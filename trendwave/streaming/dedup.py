"""Drop producer retries from a message stream.

A retry repeats an earlier message's key and value bytes exactly, with a
later log timestamp and a new offset.  The stream keeps, per distinct
(key, value), the delivery with least ``(timestamp, partition, offset)`` and
remembers that it was seen until its bucket has seen a message later than its
timestamp plus ``expire`` plus ``lag``; then it is forgotten.  Retries that come
within ``expire`` of their first delivery are therefore caught while the log's
partitions are less than ``lag`` apart.  A message that was never seen before is
always passed on, however late it comes: no watermark drops input.

Messages are identified by the SHA-256 digest of their length-prefixed key
and value, and spread over a fixed number of hash buckets (``BUCKETS``).  Each bucket's
state holds the digests it has seen within the window, and a micro-batch
is handled per bucket with vectorised pandas, so the cost per call is
shared by all the messages of a bucket instead of paid per message.  The
number of buckets is fixed by the checkpoint once a query has started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Hash buckets of the seen-message state.  The bucket of a message must not
# change while a checkpoint lives, so this is a fixed number, not a setting
# read from the session.  Work inside a bucket is vectorised, so a bucket can
# take many messages per micro-batch; raise it when a stream needs more than
# this many tasks for its state.
BUCKETS = 64

SEEN = T.StructType([
    T.StructField("digests", T.ArrayType(T.StringType())),
    T.StructField("first_ms", T.ArrayType(T.LongType())),
])
OUT_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def _interval_ms(text: str) -> int:
    amount, unit = text.split()
    scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000}
    return int(float(amount) * scale[unit.rstrip("s")])


def _length_prefix(c: Column) -> Column:
    # Fixed-width length (or -1 for null), so concatenations cannot collide.
    return F.lpad(F.coalesce(F.length(c), F.lit(-1)).cast("string"), 11, "0").cast("binary")


def message_digest(key: str = "key", value: str = "value") -> Column:
    """SHA-256 (hex) of a message's key and value bytes, nulls kept distinct."""
    empty = F.lit(b"").cast("binary")
    return F.sha2(F.concat(_length_prefix(F.col(key)), F.coalesce(F.col(key), empty),
                           _length_prefix(F.col(value)), F.coalesce(F.col(value), empty)), 256)


def _earliest(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row per digest: the delivery with least (timestamp, partition, offset)."""
    order = np.lexsort((pdf["offset"].to_numpy(), pdf["partition"].to_numpy(),
                        pdf["ts_ms"].to_numpy(), pdf["digest"].to_numpy()))
    ordered = pdf.iloc[order]
    return ordered[~ordered["digest"].duplicated(keep="first")]


def first_deliveries_stream(messages: DataFrame, expire: str = "1 minute",
                            buckets: int = BUCKETS, lag: str = "10 minutes") -> DataFrame:
    """First delivery of every distinct (key, value) of a message stream (append mode).

    Output columns: key, value, partition, offset, timestamp.  ``buckets`` must
    stay the same for the life of the query's checkpoint.
    """
    keep_ms = _interval_ms(expire) + _interval_ms(lag)
    n = int(buckets)
    schema = T.StructType([messages.schema[c] for c in OUT_COLUMNS])
    digest = message_digest()
    staged = (messages.select(*OUT_COLUMNS)
                      .withColumn("ts_ms", F.unix_millis("timestamp"))
                      .withColumn("digest", digest)
                      .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(n)).cast("int")))

    def keep_first(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen, first_ms = ([], []) if not state.exists else (list(state.get[0]), list(state.get[1]))
        best = None
        for pdf in chunks:
            if len(pdf):
                part = _earliest(pdf)
                best = part if best is None else _earliest(pd.concat([best, part]))
        new = None
        if best is not None:
            new = best[~best["digest"].isin(set(seen))]
            seen += new["digest"].tolist()
            first_ms += [int(t) for t in new["ts_ms"].tolist()]
        if seen:
            latest = max(first_ms)
            keep = [i for i, t in enumerate(first_ms) if t + keep_ms >= latest]
            state.update(([seen[i] for i in keep], [first_ms[i] for i in keep]))
        if new is not None and len(new):
            yield new[OUT_COLUMNS]

    return staged.groupBy("bucket").applyInPandasWithState(
        keep_first, schema, SEEN, "append", GroupStateTimeout.NoTimeout)
