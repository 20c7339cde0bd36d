"""Throttled bulk lookups with stand-in fetch functions (no network)."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest

from crashlens.plans import lookups
from crashlens.plans.requests import fetch_requests, write_fetch_requests
from tests.landing import at, write_all
from tests.test_payloads import _crow, _detail, _weather, _wrow, body


CRASHES = "state_case string, year int, state_code int"
DATES = "state_case string, year int, month string, day string"


def service(asked, released, fail_after=None):
    """Made-up answers: ``released`` cases have a date, others none yet; the service is gone after some requests."""
    def ask(requests):
        rows = requests.collect()
        if fail_after is not None and len(asked) + len(rows) > fail_after:
            raise ConnectionError("service gone")
        asked.extend(r.state_case for r in rows)
        answers = [(r.state_case, r.case_year, r.state_code, at(1), 200,
                    _detail(r.state_case, r.case_year, int(r.state_case in released), month=3, day=4)) for r in rows]
        return requests.sparkSession.createDataFrame(
            answers, "state_case string, case_year int, state_code int, fetched_at timestamp, status int, body string")
    return ask


def test_a_stopped_round_asks_no_case_twice_and_the_next_one_only_pending_cases(spark, scratch):
    cases = [str(n) for n in range(40)]
    crashes = spark.createDataFrame([(c, 2021, 47) for c in cases] + [("7", 2022, 47)], CRASHES)
    cache = spark.createDataFrame([("0", 2020, "01", "01"), (None, None, None, None)], DATES)
    released, asked = set(cases[1:30]), []
    with pytest.raises(ConnectionError):
        lookups.run_round(spark, crashes, cache, scratch, service(asked, released, fail_after=25), step=8)
    assert 0 < len(asked) <= 25
    result = {r.state_case: r for r in lookups.run_round(spark, crashes, cache, scratch, service(asked, released), step=8).collect()}
    assert sorted(asked) == sorted(cases[1:]) == sorted(result)
    assert all((r.year, r.month, r.day) == ((2021, "03", "04") if c in released else (None, None, None)) for c, r in result.items())
    answers = lookups.landed_answers(spark, scratch).collect()
    assert len({r.response_id for r in answers}) == len(answers) == 39
    assert lookups.known_case_dates(spark, cache, scratch).count() == 2 + len(released)

    again = []
    second = lookups.run_round(spark, crashes, cache, scratch, service(again, set(cases)))
    assert sorted(again) == sorted(cases[30:]) and second.where("year = 2021").count() == 10
    assert lookups.run_round(spark, crashes, cache, scratch, service(again, set())).isEmpty() and len(again) == 10


AREA = {"area_id": 1, "state_code": 47, "county_code": 157, "area_name": "A", "latitude": 31.0, "longitude": -90.0,
        "timezone": "America/Chicago", "sensor_id": 7}
SPAN = (dt.date(2019, 12, 30), dt.date(2022, 1, 3))


def _page(rid, page, readings, status=200):
    return {"response_id": rid, "sensor_id": 7, "page": page, "page_limit": 10, "fetched_at": at(1), "status": status,
            "body": json.dumps({"results": [{"value": 1}] * readings})}


def test_requests_cover_gaps_at_the_start_in_the_middle_and_at_the_end(spark, scratch):
    days = [str(dt.date(2020, 1, 1) + dt.timedelta(days=n)) for n in range(731)]
    days = [d for d in days if d not in ("2020-02-28", "2020-02-29", "2020-03-01", "2020-05-05")]
    landed = write_all(scratch, {
        "areas": [AREA, {**AREA, "area_id": 2, "sensor_id": None}],
        "weather_payloads": [_wrow(1, at(1), 200, _weather(days, *[[1.0] * len(days)] * 5))],
        # the list from 2020 is empty but an answer; the one from 2022 failed
        "crash_payloads": [{**_crow(1, at(1), 200, body({"Results": [[]]})), "from_year": 2020, "to_year": 2020},
                           {**_crow(2, at(1), 503, ""), "from_year": 2022, "to_year": 2022}],
        "sensor_pages": [_page(1, 2, 3), _page(2, 4, 1), _page(3, 5, 0), _page(4, 3, 9, 401), _page(5, 9, 0)]})
    found = fetch_requests(spark, landed, SPAN).collect()
    assert sorted((str(r.start_date), str(r.end_date)) for r in found if r.source == "weather" and r.area_id == 1) == [
        ("2019-12-30", "2019-12-31"), ("2020-02-28", "2020-03-01"), ("2020-05-05", "2020-05-05"), ("2022-01-01", "2022-01-03")]
    assert [(r.start_date, r.end_date, r.latitude) for r in found if r.area_id == 2] == [(*SPAN, 31.0)]
    assert sorted((r.state_code, r.county_code, r.from_year, r.to_year) for r in found if r.source == "crash") == [
        (47, 157, 2019, 2019), (47, 157, 2021, 2022)]
    assert sorted((r.sensor_id, r.page) for r in found if r.source == "sensor") == [(7, 1), (7, 3)]

    write_fetch_requests(spark, landed, f"{scratch}/out", SPAN)
    urls = {name: [r.url for r in spark.read.parquet(f"{scratch}/out/{name}").collect()] for name in ("weather", "crash", "sensor")}
    assert any("start_date=2020-02-28&end_date=2020-03-01" in u and "America%2FChicago" in u for u in urls["weather"])
    assert any("fromCaseYear=2021&toCaseYear=2022&state=47&county=157" in u for u in urls["crash"])
    assert any("sensors/7/days?limit=1000&page=3" in u for u in urls["sensor"])
