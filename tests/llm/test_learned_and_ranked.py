"""Clustering, language identification and lexical search against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendwave.llm import lexical_search
from trendwave.llm.language_id import codewords, fit, identify, ngrams
from trendwave.llm.lexical_search import search
from trendwave.llm.vector_clusters import assign, cluster, nearest_centroids, whole_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _ranking(texts, items, best):
    found = {i: Counter(_terms(t)) for i, t in texts.items()}
    n, total = sum(map(bool, found.values())), sum(sum(c.values()) for c in found.values())
    df = Counter(w for c in found.values() for w in c)
    for item, text in items.items():
        scores = []
        for i, c in found.items():
            m = 10 + 90 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(_terms(text)) & c.keys())
            scores += [(-score, i)] if score else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1))


@pytest.mark.parametrize("tree,per_pass", [(8192, 512), (7, 3)])
def test_search_equals_brute_force(spark, docs, texts, monkeypatch, tree, per_pass):
    # Items hold parts of texts, odd signs, a repeated item, an unknown word, an empty and a null text.
    monkeypatch.setattr(lexical_search, "TREE", tree)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", per_pass)
    items = {i: " ".join(texts[i].split()[5:25]).title() for i in range(0, 50, 6)} | {90: texts[50], 91: "DÉJÀ日本語 déjà vu, <s>same-line</s>", 92: "zzz", 93: "", 94: None, 95: texts[50], 96: texts[66]}
    asked = spark.createDataFrame([(i, t, "x") for i, t in items.items()], "item_id long, text string, id string")
    got = sorted(map(tuple, search(docs, asked, best=4).collect()))
    assert got == sorted(_ranking(texts, items, 4))
    assert search(docs, asked.limit(0)).count() == search(docs.limit(0), asked).count() == 0


def test_search_counts_repeated_rows_and_leaves_out_rows_without_key(spark):
    rows = [(5, "red fox"), (5, "red fox"), (None, "red fox"), (3, "red fox"), (1, "blue")]
    found = search(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, "Fox!")], "item_id long, text string"))
    assert [(r.rank, r.doc_id) for r in found.orderBy("rank").collect()] == [(1, 3), (2, 5), (3, 5)]


def test_nearest_centroids_equal_all_distances():
    rng = np.random.default_rng(5)
    for spread in (1, 3, 1000):
        vectors, centroids = rng.integers(-spread, spread + 1, (500, 8)), rng.integers(-spread, spread + 1, (20, 8))
        centroids[7] = centroids[2]
        vectors[:5], vectors[5] = centroids[:5], 50 * spread
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        number, best = nearest_centroids(vectors, centroids)
        assert (number == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    # Made-up vectors with copies, and rows that cannot be clustered: null, short, and with null or odd components.
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 3, 1) for _ in range(4)], "x") for i in range(200)]
    rows += [(200 + i, rows[0][1], "x") for i in range(50)] + [(None, [0.5] * 4, "x")]
    odd = [(900, None, "x"), (901, [1.0], "x"), (902, [1.0, None, 1.0, 1.0], "x"), (903, [math.nan] * 4, "x"), (904, [1.0, -math.inf, 0.0, 0.0], "x"), (905, [1e300] * 4, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, vector string").repartition(3)
    vectors = {i: [math.floor(8 * x) for x in v] for i, v, _ in rows}
    centroids = [vectors[i] for i in range(199, 194, -1)]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        own = {i: nearest(v)[1] for i, v in vectors.items()}
        members = [[vectors[i] for i in vectors if own[i] == k] for k in range(5)]
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    usable = whole_vectors(table, 4, scale=8)
    found, fitted = cluster(usable, F.when(F.col("id") < 200, -F.col("id")), clusters=5)
    assert fitted.tolist() == centroids
    assert {r.id: (r.distance, r.cluster) for r in found.collect()} == {i: nearest(v) for i, v in vectors.items()}
    assert cluster(usable.limit(0), F.col("id"))[0].count() == 0 and assign(usable.limit(0), fitted).count() == 0


def test_codewords_differ_in_half_of_their_bits():
    for n in range(2, 20):
        codes = codewords(n).astype(int)
        assert len(codes) == n and all((codes[a] != codes[b]).sum() >= n / 2 for a in range(n) for b in range(a))


def test_ngrams_stay_within_texts():
    texts = ["Élan ab", None, "", "x", " 12 ", "no  no"]
    found, starts = ngrams(pa.array(["skipped", *texts]).slice(1))
    alone = [ngrams(pa.array([t], pa.string()))[0].tolist() for t in texts]
    assert found.tolist() == sum(alone, []) and starts.tolist() == np.cumsum([0, *map(len, alone)])[:-1].tolist()
    assert [len(a) for a in alone[1:]] == [0, 0, 2, 0, 6]


def test_languages_of_held_out_texts(spark):
    # Made-up languages: each draws its words from letters of its own taste.
    rng = random.Random(4)
    taste = {"aa": "aaeilnst", "bb": "bbeoklmst", "cc": "ccaeionrz", "dd": "ddaeuéñst", "ee": "eeghwnoty"}
    word = {lang: ["".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(80)] for lang, letters in taste.items()}
    rows = [(i, " ".join(rng.choices(word[lang], k=rng.randrange(5, 60))), lang, "x") for i, lang in enumerate(rng.choices(list(taste), [9, 3, 3, 3, 1], k=900))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)
    model = fit(table.where("doc_id % 3 != 0"), sample=100)
    odd = spark.createDataFrame([(-1, None, "aa", "x"), (-2, "12 -- 3", "aa", "x"), (-3, "", None, "x"), (None, rows[0][1], None, "x")], table.schema)
    found = identify(table.where("doc_id % 3 = 0").unionByName(odd), model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score", "ambiguous"]
    got = found.collect()
    assert [(r.lang_pred, r.score) for r in sorted(got[:], key=lambda r: r.doc_id or 0) if (r.doc_id or 0) < 0] == [("und", 0.0)] * 3
    judged = [r.lang == r.lang_pred for r in got if (r.doc_id or -1) >= 0 and r.lang]
    assert np.mean(judged) > 0.97 and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in identify(table, fit(table.limit(0))).collect()} == {"und"}
    assert {r.lang_pred for r in identify(table, fit(table.where("lang = 'cc'"))).collect()} == {"cc"}
