"""Column expressions and per-record codecs used by the operators."""

from trendwave.functions.scalars import (
    batch_of,
    decay_factor,
    elapsed_periods,
    epoch_ms,
    floor_div,
    is_accepted,
    topic_names,
    trunc_div,
)

__all__ = [
    "batch_of",
    "decay_factor",
    "elapsed_periods",
    "epoch_ms",
    "floor_div",
    "is_accepted",
    "topic_names",
    "trunc_div",
]
