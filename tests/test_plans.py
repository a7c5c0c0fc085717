"""Physical plans: scores and rankings stay in the JVM, filters and column
pruning reach the Parquet scan, and top-k avoids a global sort."""

from __future__ import annotations

import pytest

from trendwave.operators import scoring
from trendwave.plans import rsvp_tables as R

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInArrow",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [R.event_decayed_scores, R.topic_scores, R.top_trending_events,
                                R.top_trending_topics, R.top_trending_by_country,
                                R.city_decayed_scores, R.topic_decayed_scores],
                         ids=lambda f: f.__name__)
def test_no_python_in_scores_and_rankings(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(R.top_trending_events(spark, sf001))
    assert "PushedFilters: [IsNotNull(response), EqualTo(response,yes), IsNotNull(mtime)]" in plan
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("member", "venue", "visibility", "guests", "group_city"):
        assert unused not in schema


def test_top_k_is_a_partial_top_k(spark, sf001):
    plan = _plan(R.top_trending_events(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_summary_without_topics_is_a_hash_aggregate(spark, sf001):
    rows = R._event_rows(spark, sf001)
    plan = _plan(scoring.batch_summary(rows, topics=None))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("fn", [R.top_trending_by_country, R.group_decayed_scores],
                         ids=lambda f: f.__name__)
def test_joins_of_per_key_tables_never_broadcast(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_null_report_shuffles_fingerprints_not_rows(spark, sf001):
    plan = _plan(R.rsvp_null_report(spark, sf001))
    assert "hashpartitioning(_h1" in plan
