"""The backtest of decay periods against a plain loop over all hours."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows
from trendwave.operators.backtest import backtest_periods
from trendwave.plans.rsvp_tables import decay_period_backtest

HOUR = 3_600_000
PERIODS = (10_000, 60_000, 600_000, HOUR)


def _plain(rows, periods=PERIODS):
    by_hour = defaultdict(Counter)
    for event, t in rows:
        by_hour[t // HOUR][event] += 1
    top = lambda scores: {e for e, _ in sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10]}
    tested = sorted(by_hour)[1:]
    outcomes = {h: top(by_hour[h]) for h in tested}
    total, result = sum(map(len, outcomes.values())), []
    for p in periods:
        batches = defaultdict(list)
        for event, t in rows:
            batches[t // p, event].append(t)
        hits = 0
        for h in tested:
            state = {}
            for (batch, event), times in sorted(batches.items()):
                if batch * p < h * HOUR:
                    score, last = state.get(event, (0.0, 0))
                    state[event] = score * 0.5 ** ((max(times) - last) // p) + 0.5 * len(times), max(times)
            hits += len(outcomes[h] & top({e: s * 0.5 ** ((h * HOUR - last) // p) for e, (s, last) in state.items()}))
        result.append((p, len(tested), total, hits, hits / total if total else None))
    return result


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backtest_equals_plain_loop(spark, request, which):
    table_dir = request.getfixturevalue(which)
    rows = duck_rows(table_dir, "SELECT event.event_id AS e, mtime FROM rsvps WHERE response = 'yes' AND mtime IS NOT NULL AND event.event_id IS NOT NULL")
    got = sorted(map(tuple, decay_period_backtest(spark, table_dir).collect()))
    assert got == _plain(rows) and got[0][3]


def test_quiet_hours_faded_scores_and_empty_input(spark):
    # Made-up events: more than ten at once, a gap of a month in which every score fades to 0, and a null key.
    rows = [(f"e{i:02}", i * 1000 + r) for i in range(15) for r in range(i % 4 + 1)]
    rows += [(f"e{i:02}", 2 * HOUR + i) for i in range(5, 9)] + [(f"e{i:02}", 800 * HOUR + i) for i in range(3)] + [("e01", 801 * HOUR)]
    frame = spark.createDataFrame([*rows, (None, 5)], "event_id string, mtime long").withColumn("rsvp_id", F.lit(1))
    assert sorted(map(tuple, backtest_periods(frame, PERIODS).collect())) == _plain(rows)
    assert sorted(map(tuple, backtest_periods(frame.where("mtime < 0"), PERIODS).collect())) == [(p, 0, 0, 0, None) for p in PERIODS]
    with pytest.raises(ValueError):
        backtest_periods(frame, (7_000,))
