"""Related topics and trending events nearby, against DuckDB statements and plain loops."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from trendwave.functions import pair_counts
from trendwave.operators.discovery import hottest_nearby, related
from trendwave.plans import discovery as D


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_related_topics_match_statement(spark, request, which):
    table_dir = request.getfixturevalue(which)
    got = D.related_topics(spark, table_dir)
    assert_same_rows(spark_rows(got), duck_rows(table_dir, D.RELATED_TOPICS_SQL, cols=got.columns))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trending_nearby_matches_statement(spark, request, which):
    table_dir = request.getfixturevalue(which)
    by_rank = lambda rows: {r[:2]: r[2:] for r in rows}
    got = by_rank(spark_rows(D.trending_nearby(spark, table_dir)))
    want = by_rank(duck_rows(table_dir, D.TRENDING_NEARBY_SQL, cols=["event_id", "rank", "nearby_event_id", "score", "distance_km"]))
    assert got.keys() == want.keys() and got
    for at, (near, score, km) in want.items():
        assert got[at] == (near, pytest.approx(score, rel=1e-12), pytest.approx(km, abs=1e-3))


def test_related_counts_members_once(spark):
    # Made-up followers: repeated rows, nulls, and a topic that shares nobody.
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 3), ("c", 1), ("c", 2), ("d", 9), (None, 1), ("a", None)]
    got = related(spark.createDataFrame(rows, "topic string, member long"), "topic", "member", k=1)
    assert sorted(map(tuple, got.collect())) == [("a", 1, "c", 2, 1.0), ("b", 1, "a", 1, 1 / 3), ("c", 1, "a", 2, 1.0)]


def test_pairs_of_many_sets_are_counted_before_they_are_passed_on(monkeypatch):
    # Made-up sets over few items: the pairs passed on don't grow with the sets.
    rng = random.Random(2)
    sets = [(sorted(rng.sample("abcdefgh", rng.randrange(1, 8))), rng.randrange(1, 4)) for _ in range(3000)]
    want = Counter()
    for items, members in sets:
        want.update(dict.fromkeys(itertools.combinations(items, 2), members))
    batches = [pa.record_batch({"items": [s[0] for s in part], "members": [s[1] for s in part]}) for part in itertools.batched(sets, 500)]
    for gathered, most in ((1 << 20, 1), (4000, 4)):
        monkeypatch.setattr(pair_counts, "GATHERED", gathered)
        rows = [tuple(r.values()) for b in pair_counts.count_pairs(iter(batches)) for r in b.to_pylist()]
        got = Counter()
        for item, other, shared in rows:
            got[item, other] += shared
        assert got == want and len(rows) <= most * 28


def _km(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2))


def test_nearby_reaches_over_the_meridian_and_asks_again_in_crowds(spark):
    # Made-up places: around the 180th meridian and a pole, and a crowd whose hottest events are just out of reach.
    rng = random.Random(1)
    places = [(rng.uniform(-0.2, 0.2), (180 + rng.uniform(-0.2, 0.2) + 180) % 360 - 180) for _ in range(40)]
    places += [(rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(30)]
    crowd = [(50 + rng.uniform(0, 0.02), 8.0) for _ in range(300)] + [(50.235, 8.0), (50.3, 8.0)]
    rows = [(f"e{i}", *p, float(rng.randrange(5))) for i, p in enumerate(places)]
    rows += [(f"c{i}", *p, 1000.0 - 40_000 * (p[0] - 50)) for i, p in enumerate(crowd)]
    want = []
    for name, *own, _ in rows:
        near = sorted((-s, other) for other, *p, s in rows if other != name and _km(own, p) <= 25)[:3]
        want += [(name, i, other, -s) for i, (s, other) in enumerate(near, 1)]
    got = hottest_nearby(spark.createDataFrame(rows, "event_id string, lat double, lon double, score double"))
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(want)
