"""Reports, current answers and sketches over the stored RSVP table."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from trendwave.plans import message_log as M
from trendwave.plans import rsvp_tables as R

CASES = [
    (R.yes_rsvps_by_country, R.YES_RSVPS_BY_COUNTRY_SQL),
    (R.topic_name_variants, R.TOPIC_NAME_VARIANTS_SQL),
    (R.rsvp_null_report, R.RSVP_NULL_REPORT_SQL),
    (R.current_yes_counts, R.CURRENT_YES_COUNTS_SQL),
    (R.event_profiles, R.EVENT_PROFILES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_statement(spark, request, which, fn, sql):
    table_dir = request.getfixturevalue(which)
    df = fn(spark, table_dir)
    assert_same_rows(spark_rows(df), duck_rows(table_dir, sql, cols=df.columns))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_duplicate_messages_match_duckdb_statement(spark, request, which):
    table_dir = request.getfixturevalue(which)
    df = M.duplicate_messages(spark, table_dir)
    want = duck_rows(table_dir, M.DUPLICATE_MESSAGES_SQL, tables=("rsvp_messages",), cols=df.columns)
    assert_same_rows(spark_rows(df), want)


def _exact(table_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW rsvps AS SELECT * FROM '{table_dir}/rsvps.parquet'")
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


def _within(est, exact, share=0.99):
    ok = [abs(est[k] - v) <= max(2, 0.05 * v) for k, v in exact.items()]
    assert sum(ok) >= share * len(ok)
    assert all(abs(est[k] - v) <= 0.15 * v + 2 for k, v in exact.items())


def test_approx_distinct_members(spark, sf01):
    got = {r.event_id: r.members for r in R.approx_members_per_event(spark, sf01).collect()}
    exact = _exact(sf01, "SELECT event.event_id, count(DISTINCT member.member_id) FROM rsvps "
                         "WHERE response = 'yes' GROUP BY 1")
    assert set(got) == set(exact)
    _within(got, exact)


def test_approx_distinct_events_per_topic(spark, sf01):
    got = {r.topic: r.events for r in R.approx_events_per_topic(spark, sf01).collect()}
    exact = _exact(sf01, "SELECT t, count(DISTINCT e) FROM (SELECT event.event_id AS e, "
                         "unnest(list_distinct(list_transform(\"group\".group_topics, lambda x: x.topic_name))) AS t "
                         "FROM rsvps WHERE response = 'yes') WHERE t IS NOT NULL GROUP BY 1")
    assert set(got) == set(exact)
    _within(got, exact)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_heavy_hitters(spark, request, which):
    table_dir = request.getfixturevalue(which)
    got = {r.topic: r.est_rows for r in R.approx_top_topics(spark, table_dir).collect()}
    rows = R.project_yes_rsvps(spark, table_dir).select("topic_name").collect()
    true = Counter(t for r in rows for t in set(r.topic_name or []) if t is not None)
    n = sum(true.values())
    for t, c in true.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.005 * n:
            assert t not in got
    for t, e in got.items():
        assert abs(e - true[t]) <= 0.001 * n


def test_score_quantiles(spark, sf01):
    scores = sorted(r.score for r in R.event_decayed_scores(spark, sf01).collect())
    n = len(scores)
    for r in R.approx_score_quantiles(spark, sf01).collect():
        assert r.score in scores
        below = sum(s < r.score for s in scores)
        at_or_below = sum(s <= r.score for s in scores)
        assert below <= r.q * n + 0.01 * n and at_or_below >= r.q * n - 0.01 * n
