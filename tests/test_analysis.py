"""Nearest sensor, Poisson regression and approximate distinct counts against exact
computations: brute force over all pairs, Newton's method in numpy, exact counts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from crashlens.operators.nearest import nearest
from crashlens.operators.regression import poisson_fit
from crashlens.plans import audits
from tests.compare import duck_over


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    # Random points, plus targets near the poles and across the date line.
    targets = [(i, float(rng.uniform(-80, 80)), float(rng.uniform(-180, 180))) for i in range(60)]
    targets += [(100, 89.9, 10.0), (101, -89.5, -170.0), (102, 0.0, 179.99), (103, 10.0, -179.95)]
    cands = [(1000 + i, float(rng.uniform(-85, 85)), float(rng.uniform(-180, 180))) for i in range(40)]
    cands += [(2000, 0.0, -179.99), (2001, 88.0, -100.0), (2002, 10.0, 179.95), (2003, 10.0, 179.95)]
    t = spark.createDataFrame(targets, "area_id bigint, latitude double, longitude double")
    c = spark.createDataFrame(cands, "sensor_id bigint, latitude double, longitude double")
    got = {r.area_id: (r.sensor_id, r.distance_km) for r in nearest(t, c, "area_id", "sensor_id").collect()}
    assert set(got) == {i for i, _, _ in targets}
    for i, lat, lon in targets:
        best = min((_haversine(lat, lon, clat, clon), cid) for cid, clat, clon in cands)
        assert got[i][0] == best[1], (i, got[i], best)
        assert got[i][1] == pytest.approx(best[0], rel=1e-9)


def test_nearest_without_candidates_is_empty(spark):
    t = spark.createDataFrame([(1, 0.0, 0.0)], "area_id bigint, latitude double, longitude double")
    c = spark.createDataFrame([], "sensor_id bigint, latitude double, longitude double")
    assert nearest(t, c, "area_id", "sensor_id").count() == 0


def _newton_poisson(x, y, iters=100):
    X = np.column_stack([np.ones(len(y)), x])
    beta = np.zeros(X.shape[1])
    beta[0] = math.log(max(y.mean(), 1e-9))
    for _ in range(iters):
        mu = np.exp(X @ beta)
        step = np.linalg.solve(X.T @ (X * mu[:, None]), X.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_poisson_fit_matches_newton(spark):
    rng = np.random.default_rng(3)
    n = 4000
    x1 = rng.uniform(0, 30, n)
    x2 = rng.uniform(-0.005, 0.06, n)
    y = rng.poisson(np.exp(0.2 + 0.01 * x1 + 4.0 * x2)).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)],
                               "precip_sum double, mean_ozone_ppm double, crashes double")
    rows = {r.term: (r.coefficient, r.n_rows) for r in
            poisson_fit(df, "crashes", ["precip_sum", "mean_ozone_ppm"]).collect()}
    expected = _newton_poisson(np.column_stack([x1, x2]), y)
    for term, value in zip(["intercept", "precip_sum", "mean_ozone_ppm"], expected):
        assert rows[term][0] == pytest.approx(value, rel=1e-5, abs=1e-7)
        assert rows[term][1] == n


def test_distinct_cases_estimate_within_five_percent(spark, odd):
    got = {(r.state_code, r.year): r.approx_cases
           for r in audits.distinct_cases_approx(spark, odd).collect()}
    con = duck_over(odd)
    from crashlens.plans.sql_statements import SQL_DIR
    shared = (SQL_DIR / "stored_tables.sql").read_text()
    exact = dict(((s, y), n) for s, y, n in con.execute(
        f"WITH {shared} SELECT state_code, year, count(DISTINCT state_case) FROM crash_flat "
        "WHERE state_case IS NOT NULL AND year IS NOT NULL GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)
