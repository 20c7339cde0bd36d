"""Random inputs against plain-Python restatements of the rules.

The responses are generated for the test: random daily arrays with nulls, NaN,
text and bad dates, and random fetch histories with ties and landed copies.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from crashlens.operators.flatten import weather_flatten
from crashlens.operators.latest import latest_per_key
from crashlens.sources import responses


def _element(rng: random.Random) -> str:
    return rng.choice(["null", "NaN", '"abc"', '"2.5"', str(round(rng.uniform(-5, 40), 1)), "0",
                       str(rng.randint(0, 30))])


def _as_double(token: str):
    value = json.loads(token.replace("NaN", '"nan"')) if token != "NaN" else float("nan")
    if value is None:
        return None
    try:
        number = float(value)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(number) else number


def test_weather_flatten_equals_python_parse(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for rid in range(1, 121):
        n = rng.randint(0, 6)
        days = [rng.choice(["2021-03-0%d" % (i + 1), "2021-3-%d" % (i + 1), "x"]) for i in range(n)]
        cols = [[_element(rng) for _ in range(n)] for _ in range(5)]
        names = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum", "rain_sum",
                 "snowfall_sum"]
        daily = ", ".join([f'"time": {json.dumps(days)}'] +
                          [f'"{k}": [{", ".join(v)}]' for k, v in zip(names, cols)])
        body = '{"latitude": 31.5, "longitude": -90.25, "daily": {' + daily + '}}'
        rows.append((rid, 1, dt.datetime(2024, 1, 1), 200, body))
        for i in range(n):
            try:
                day = dt.date.fromisoformat(days[i]) if len(days[i]) == 10 else None
            except ValueError:
                day = None
            expected.append((rid, day, *[_as_double(c[i]) for c in cols]))
    df = spark.createDataFrame(rows, "response_id bigint, area_id bigint, fetched_at timestamp, "
                                     "status int, body string")
    flat = weather_flatten(responses.accepted(responses.classify_weather(df)))
    got = [(r.response_id, r.date, r.temp_max_F, r.temp_min_F, r.precip_sum, r.rain_sum,
            r.snowfall_sum) for r in flat.collect()]
    key = lambda t: tuple("" if v is None else str(v) for v in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_latest_per_key_equals_python_pick(spark):
    rng = random.Random(9)
    rows = []
    for rid in range(1, 400):
        key = rng.randint(1, 25)
        fetched = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 5))
        value = rng.choice([None, rng.uniform(0, 10)])
        rows.append((key, fetched, rid, value))
        if rng.random() < 0.2:
            rows.append((key, fetched, rid, value))  # a landed copy
    df = spark.createDataFrame(rows, "k int, fetched_at timestamp, response_id bigint, v double")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["v"]).collect()}
    best = {}
    for k, fetched, rid, value in rows:
        if k not in best or (fetched, rid) > best[k][:2]:
            best[k] = (fetched, rid, value)
    assert got == {k: v[2] for k, v in best.items()}
