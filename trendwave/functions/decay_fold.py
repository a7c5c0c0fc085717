"""The sequential score update, used where the closed form cannot be.

One step, for a key whose batch holds ``n`` accepted rows with largest
modification time ``t``::

    k          = trunc((t - last_mtime) / period_ms)      # toward zero
    score      = score * (1 - alpha) ** k + alpha * n
    last_mtime = t                                        # may move back
    rsvp_count = rsvp_count + n

The arithmetic is IEEE double precision, as on the JVM: a large negative ``k``
overflows the factor to ``+Infinity``, and a large positive one underflows it to 0.
An infinite score stays infinite until such an underflow makes it NaN, and then it
stays NaN.  A zero score stays zero before its batch term is added.

The stream state functions and the history over stored tables share these steps, so
they agree exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from trendwave.defaults import ALPHA, PERIOD_MS

ZERO_STATE = (None, 0.0, 0, 0)  # topics, score, last_mtime, rsvp_count


def trunc_periods(t: int, last: int, period_ms: int) -> int:
    """Whole periods from ``last`` to ``t``, truncated toward zero."""
    d = t - last
    return d // period_ms if d >= 0 else -((-d) // period_ms)


def decay(score: float, k: int, alpha: float) -> float:
    """``score * (1 - alpha) ** k`` in IEEE doubles; a zero score stays zero."""
    if score == 0.0:
        return score
    try:
        return score * (1.0 - alpha) ** k
    except (OverflowError, ZeroDivisionError):  # Python's names for an infinite power
        return score * float("inf")


def step(state: tuple, n: int, t: int, topics, period_ms: int = PERIOD_MS,
         alpha: float = ALPHA, late: str = "rewind") -> tuple:
    """Apply one batch to a ``(topics, score, last_mtime, rsvp_count)`` state.

    ``late="clamp"`` keeps the clock at the largest time seen, so a late
    batch adds its rows without decaying or rewinding.
    """
    _, score, last, count = state
    if late == "clamp":
        t = max(t, last)
    elif late != "rewind":
        raise ValueError(f"unknown late policy {late!r}; use 'rewind' or 'clamp'")
    return topics, decay(score, trunc_periods(t, last, period_ms), alpha) + alpha * n, t, count + n


def fold_batches(batches: Iterable[tuple], state: tuple = ZERO_STATE,
                 period_ms: int = PERIOD_MS, alpha: float = ALPHA,
                 late: str = "rewind") -> Iterator[tuple]:
    """Fold ``(batch, n, t, topics)`` tuples, already in batch order.

    Yields ``(batch, state)`` after every step.
    """
    for batch, n, t, topics in batches:
        state = step(state, n, t, topics, period_ms, alpha, late)
        yield batch, state


def fold_sorted(key: str, period_ms: int = PERIOD_MS, alpha: float = ALPHA,
                late: str = "rewind") -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` function: the state after every batch, for rows sorted by key and batch.

    Rows hold the key, ``n`` and ``last_mtime``; further columns pass through, and
    ``score``, ``last_mtime`` and ``rsvp_count`` are set.  Only the state of the current
    key is carried from one record batch to the next, however long its history.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = object(), ZERO_STATE
        for rows in batches:
            if not rows.num_rows:
                continue
            coded = rows.column(key).dictionary_encode()
            codes = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
            counts, times, out = rows.column("n").to_pylist(), rows.column("last_mtime").to_pylist(), []
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                value = rows.column(key)[lo].as_py()
                if value != at:
                    at, state = value, ZERO_STATE
                for n, t in zip(counts[lo:hi], times[lo:hi], strict=True):
                    state = step(state, n, t, None, period_ms, alpha, late)
                    out.append(state[1:])
            score, last, count = zip(*out, strict=True)
            kept = [c for c in rows.schema.names if c not in ("n", "last_mtime")]
            yield pa.record_batch([*(rows.column(c) for c in kept), pa.array(score, pa.float64()), pa.array(last, pa.int64()), pa.array(count, pa.int64())],
                                  names=[*kept, "score", "last_mtime", "rsvp_count"])
    return run
