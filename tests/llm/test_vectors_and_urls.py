"""Nearest neighbours against all pairs, and URL lists against their log."""

from __future__ import annotations

from datetime import datetime

import numpy as np

from crashlens.llm import neighbours, url_filters


def test_neighbours_reach_most_of_the_true_ones(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 12))
    vectors[100:140] = vectors[100]  # copies tie
    rows = [(i, x.tolist(), "x") for i, x in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [0.0] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [1.0, None] * 6, "x"), (904, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 10 = 0"), 20).collect()
    hits = 0
    for query in range(0, 600, 10):
        scores = (vectors * vectors[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:20]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 21))
        assert all(np.isclose(r[2], vectors[r[1]] @ vectors[query]) for r in own)
        hits += len({r[1] for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 60 * 20 and len(found) == 1200


def test_neighbours_of_few_or_no_vectors(spark):
    layout = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0])], layout)
    assert [tuple(r) for r in neighbours.nearest_vectors(few, few.where("vec_id = 1"), 20).orderBy("rank").collect()] == [
        (1, 1, 2, 1.0), (1, 2, 3, 0.0)]
    none = spark.createDataFrame([], layout)
    assert neighbours.nearest_vectors(none, none, 20).count() == 0


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_urls_are_judged_by_the_list_of_their_moment(spark):
    day = lambda n: datetime(2023, 1 + n // 28, 1 + n % 28)
    entries = spark.createDataFrame(
        [("Bad.example.", day(10), True), ("bad.example", day(60), False), ("bad.example", day(90), True),
         ("ok.example/ads", day(0), True), ("never.example", day(5), False), (None, day(0), True), ("x.example", None, True)],
        "pattern string, listed_at timestamp, listed boolean")
    cases = [("http://bad.example/a", 9, None), ("http://bad.example/a", 10, "bad.example"), ("https://u@www.BAD.example:80/", 59, "bad.example"),
             ("http://bad.example", 60, None), ("http://bad.example?x", 200, "bad.example"), ("http://notbad.example/", 20, None),
             ("http://ok.example/ads/1?q", 3, "ok.example/ads"), ("http://ok.example/adsense", 3, None), ("no address", 3, None),
             (None, 3, None), ("http://never.example/", 9, None)]
    rows = [(url, day(n), i, "old") for i, (url, n, _) in enumerate(cases)] + [("http://bad.example/", None, 99, "old")]
    out = url_filters.filter_urls(spark.createDataFrame(rows, "url string, fetched_at timestamp, i int, blocked string"), entries).collect()
    assert {r.i: r.blocked_by for r in out} == {**{i: x[2] for i, x in enumerate(cases)}, 99: None}
    assert all(r.blocked == (r.blocked_by is not None) for r in out)
    none = spark.createDataFrame([], "url string, fetched_at timestamp")
    assert url_filters.filter_urls(none, entries).count() == 0
