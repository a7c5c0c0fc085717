"""Decayed scores over the stored RSVP table, checked against a recursive
DuckDB fold and against the sequential step rule."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck_rows, spark_rows
from trendwave.functions.decay_fold import ZERO_STATE, fold_batches
from trendwave.operators import scoring
from trendwave.plans import rsvp_tables as R

CASES = [
    (R.event_decayed_scores, R.EVENT_DECAYED_SCORES_SQL, 1e-12),
    (R.event_score_history, R.EVENT_SCORE_HISTORY_SQL, 1e-12),
    (R.event_scores_custom_decay, R.EVENT_SCORES_CUSTOM_DECAY_SQL, 1e-12),
    (R.city_decayed_scores, R.CITY_DECAYED_SCORES_SQL, 1e-12),
    (R.event_scores_first_row, R.EVENT_SCORES_FIRST_ROW_SQL, 1e-12),
    (R.group_decayed_scores, R.GROUP_DECAYED_SCORES_SQL, 1e-12),
    (R.topic_decayed_scores, R.TOPIC_DECAYED_SCORES_SQL, 1e-12),
    (R.event_scores_as_of, R.EVENT_SCORES_AS_OF_SQL, 1e-12),
    (R.topic_scores, R.TOPIC_SCORES_SQL, 1e-12),
    (R.top_trending_events, R.TOP_TRENDING_EVENTS_SQL, 1e-12),
    (R.top_trending_topics, R.TOP_TRENDING_TOPICS_SQL, 1e-12),
    (R.top_trending_by_country, R.TOP_TRENDING_BY_COUNTRY_SQL, 1e-12),
    (R.event_batch_summary, R.EVENT_BATCH_SUMMARY_SQL, 0),
    (R.event_running_counts, R.EVENT_RUNNING_COUNTS_SQL, 0),
    (R.event_decay_steps, R.EVENT_DECAY_STEPS_SQL, 0),
    (R.project_yes_rsvps, R.PROJECT_YES_RSVPS_SQL, 0),
    (R.rsvp_topic_names, R.RSVP_TOPIC_NAMES_SQL, 0),
]


@pytest.mark.parametrize("fn,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which, fn, sql, rel):
    table_dir = request.getfixturevalue(which)
    df = fn(spark, table_dir)
    assert_same_rows(spark_rows(df), duck_rows(table_dir, sql, cols=df.columns), rel)


# Made-up rows for one key: (batch, mtime) pairs of a golden sequence.
GOLDEN = [(10, 100000), (10, 101000), (10, 102000), (11, 112000), (12, 121999), (12, 121999),
          (15, 151999), (13, 136999)]


def _golden_df(spark, order):
    rows = [("e1", b, m, i, ["t"]) for i, (b, m) in enumerate(GOLDEN)]
    rows = [rows[i] for i in order]
    return spark.createDataFrame(rows, "event_id string, batch long, mtime long, rsvp_id long, topic_name array<string>")


def test_golden_sequence(spark):
    # The late batch (136999 after 151999) is fed as batch 16 so that it comes last.
    df = _golden_df(spark, range(len(GOLDEN))).withColumn(
        "batch", F.when(F.col("mtime") == 136999, 16).otherwise(F.col("batch")))
    hist = scoring.score_history(scoring.batch_summary(df)).orderBy("batch").collect()
    assert [(r.score, r.last_mtime, r.rsvp_count) for r in hist] == [
        (1.5, 102000, 3), (1.25, 112000, 4), (2.25, 121999, 6), (0.78125, 151999, 7),
        (2.0625, 136999, 8)]
    first = scoring.score_history(scoring.batch_summary(df, mode="first")).orderBy("batch").collect()
    assert [(r.score, r.last_mtime, r.rsvp_count) for r in first] == [
        (0.5, 100000, 1), (0.75, 112000, 2), (1.25, 121999, 3), (0.65625, 151999, 4),
        (1.8125, 136999, 5)]
    clamp = scoring.score_history(scoring.batch_summary(df), late="clamp").orderBy("batch").collect()
    assert [(r.score, r.last_mtime) for r in clamp][-1] == (1.28125, 151999)
    final = scoring.decayed_scores(scoring.batch_summary(df), late="clamp").collect()[0]
    assert (final.score, final.last_mtime, final.rsvp_count) == (1.28125, 151999, 8)
    final = scoring.decayed_scores(scoring.batch_summary(df)).collect()[0]
    assert (final.score, final.last_mtime, final.rsvp_count) == (2.0625, 136999, 8)


def test_order_and_partitioning_do_not_matter(spark):
    a = scoring.decayed_scores(scoring.batch_summary(_golden_df(spark, range(len(GOLDEN)))))
    b = scoring.decayed_scores(scoring.batch_summary(
        _golden_df(spark, reversed(range(len(GOLDEN)))).repartition(5)))
    assert spark_rows(a) == spark_rows(b)


def test_closed_form_equals_fold(spark, sf01):
    hist = scoring.final_states(R.event_score_history(spark, sf01)).drop("batch")
    closed = R.event_decayed_scores(spark, sf01)
    assert_same_rows(spark_rows(closed, hist.columns), spark_rows(hist), 1e-12)


def test_fold_overflow_is_infinite_until_it_is_nan():
    steps = [(0, 1, 20_000_000, None), (1, 1, 10_000, None), (2, 1, 10_000_000, None),
             (3, 1, 30_000_000, None), (4, 1, 30_005_000, None)]
    states = [s for _, s in fold_batches(steps, ZERO_STATE)]
    # 1999 periods back overflows the factor, and the score, to +Infinity ...
    assert states[1][1] == float("inf")
    # ... which a later batch 999 periods ahead keeps infinite,
    assert states[2][1] == float("inf")
    # until one 2000 periods ahead, whose factor underflows to 0, makes it NaN for good.
    assert math.isnan(states[3][1])
    assert math.isnan(states[4][1])
    # The first batch of a key decays a zero score: zero, whatever the factor.
    assert [s for _, s in fold_batches([(0, 2, -10**12, None)], ZERO_STATE)][0][1] == 1.0


def test_closed_form_has_no_python(spark, sf001):
    plan = R.event_decayed_scores(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
