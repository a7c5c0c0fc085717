"""Scalar column expressions of the trend score.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work on static and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendwave.defaults import ALPHA, PERIOD_MS, YES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(a: Column | str, b: int) -> Column:
    """Integral division truncated toward zero (Spark's ``div``), exact on longs."""
    return F.call_function("div", _col(a).cast("long"), F.lit(int(b)).cast("long"))


def floor_div(a: Column | str, b: int) -> Column:
    """Integral division rounded toward negative infinity, exact on longs."""
    a = _col(a).cast("long")
    return trunc_div(a - F.pmod(a, F.lit(int(b)).cast("long")), b)


def elapsed_periods(t0: Column | str, t1: Column | str, period_ms: int = PERIOD_MS) -> Column:
    """Whole periods from ``t0`` to ``t1``, truncated toward zero.

    ``-15000`` ms gives ``-1`` (a floor would give ``-2``), so a batch that is
    at least one period late yields a negative count.
    """
    return trunc_div(_col(t1).cast("long") - _col(t0).cast("long"), period_ms)


def decay_factor(periods: Column | str, alpha: float = ALPHA) -> Column:
    """Factor ``(1 - alpha) ** periods`` by which a score decays.

    ``pow`` is exact for ``alpha = 0.5``; a large negative period count
    overflows to ``+Infinity`` and a large positive one underflows to ``0.0``.
    """
    return F.pow(F.lit(1.0 - float(alpha)), _col(periods).cast("double"))


def batch_of(time_ms: Column | str, period_ms: int = PERIOD_MS) -> Column:
    """Batch number ``floor(time_ms / period_ms)`` of an epoch-millisecond time."""
    return floor_div(time_ms, period_ms)


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (``timestamp_ntz`` is read as UTC)."""
    c = _col(ts)
    return F.unix_millis(c.cast("timestamp"))


def topic_names(group: Column | str = "group") -> Column:
    """Topic names of a group's topic list, in order.

    A null entry or a null name gives a null element, an empty list an empty
    array, and a null list or null group a null array.
    """
    return _col(group).getField("group_topics").getField("topic_name")


def is_accepted(response: Column | str = "response", mtime: Column | str = "mtime",
                value: str = YES) -> Column:
    """Rows that count towards a score: the answer is exactly ``value`` and the
    modification time is known.  Case and surrounding spaces matter."""
    return (_col(response) == F.lit(value)) & _col(mtime).isNotNull()
