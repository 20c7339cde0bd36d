"""Validation and flattening of landed responses, on hand-built edge cases.

All bodies below are made up for the tests; they follow the shapes the services
send, including the broken ones (error bodies, HTML, truncated JSON).
"""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F
from crashlens.functions.values import as_double, as_int
from crashlens.sources import responses
from tests.landing import at, body, write_all

AREAS = [{"area_id": 1, "state_code": 47, "county_code": 157, "area_name": "A",
          "latitude": 31.0, "longitude": -90.0, "timezone": "America/Chicago", "sensor_id": 7}]
SENSORS = [{"sensor_id": 7, "location_name": "S", "latitude": 31.0, "longitude": -90.1,
            "parameter": "o3", "units": "ppm", "first_day": dt.date(2018, 1, 1), "last_day": None}]


def _weather(time, tmax, tmin, precip, rain, snow, lat=31.25, lon=-90.0):
    daily = {"time": time, "temperature_2m_max": tmax, "temperature_2m_min": tmin,
             "precipitation_sum": precip, "rain_sum": rain, "snowfall_sum": snow}
    return body({"latitude": lat, "longitude": lon, "daily": daily})


def _wrow(rid, fetched, status, text):
    return {"response_id": rid, "area_id": 1, "latitude": 31.0, "longitude": -90.0,
            "start_date": "2021-01-01", "end_date": "2021-01-31", "fetched_at": fetched,
            "status": status, "body": text}


WEATHER = [
    # Null, NaN, text and a bad date inside otherwise good arrays.
    _wrow(1, at(1), 200,
          '{"latitude": 31.25, "longitude": -90.0, "daily": {"time": ["2021-01-01", "2021-01-02", "2021-1-03"],'
          ' "temperature_2m_max": [50.0, null, 52.0], "temperature_2m_min": [30.0, 31.0, NaN],'
          ' "precipitation_sum": [0.0, 2.5, "abc"], "rain_sum": [0.0, 2.5, 1.0], "snowfall_sum": [0, 0, 0]}}'),
    # A later fetch revising 2021-01-01.
    _wrow(2, at(5), 200, _weather(["2021-01-01"], [55.0], [30.0], [1.0], [1.0], [0.0])),
    _wrow(3, at(2), 200, _weather(["2021-01-05", "2021-01-06"], [1.0], [1.0, 2.0], [0.0, 0.0],
                                  [0.0, 0.0], [0.0, 0.0])),
    _wrow(4, at(2), 400, body({"error": True, "reason": "bad variable"})),
    _wrow(5, at(2), 200, body({"error": True, "reason": "bad variable"})),
    _wrow(6, at(2), 200, '{"latitude": 31.25, "daily": {"time": ["2021-01-0'),
    _wrow(7, at(2), 504, "<html><body>upstream unavailable</body></html>"),
    _wrow(8, at(2), 200, "[1, 2, 3]"),
    _wrow(9, at(2), 200, body({"latitude": 1.0})),
    _wrow(10, at(2), 200, _weather(["2021-01-09"], [1.0], [1.0], [0.0], [0.0], [0.0]) + " junk"),
    _wrow(11, at(2), 200, _weather(["2021-01-09"], [1.0], [1.0], [0.0], [0.0], [0.0]) + "\n "),
]
WEATHER.append(dict(WEATHER[0]))  # the same response landed twice


def _crash_record(case, year, fatals, vehicles, as_text=True, road="MAIN ST  "):
    rec = {"CITY": 0, "CITYNAME": "NOT APPLICABLE", "COUNTY": 157, "COUNTYNAME": "SOME COUNTY",
           "CaseYear": year, "FATALS": fatals, "LATITUDE": 31.5, "LONGITUD": -90.5, "STATE": 47,
           "STATENAME": "Somestate", "ST_CASE": case, "TOTALVEHICLES": vehicles, "TWAY_ID": road,
           "TWAY_ID2": None, "VE_FORMS": vehicles}
    if as_text:
        rec = {k: (str(v) if isinstance(v, (int, float)) else v) for k, v in rec.items()}
    return rec


def _crow(rid, fetched, status, text):
    return {"response_id": rid, "state_code": 47, "county_code": 157, "from_year": 2021,
            "to_year": 2021, "fetched_at": fetched, "status": status, "body": text}


CRASH = [
    _crow(11, at(1), 200, body({"Count": 3, "Results": [[
        _crash_record(470000000001, 2021, 1, 2), _crash_record(470000000002, 2021, 2, 1),
        _crash_record(470000000002, 2021, 2, 1)], ["junk", 5]]})),
    # A later list with numbers as JSON numbers and a revised fatality count.
    _crow(12, at(3), 200, body({"Count": 1, "Results": [[
        _crash_record(470000000001, 2021, 3, 2, as_text=False, road="Straße Ñandú")]]})),
    _crow(13, at(3), 200, body({"Count": 0, "Results": [[]]})),
    _crow(14, at(3), 200, body({"Count": 0, "Results": []})),
    _crow(15, at(3), 503, "Service Unavailable"),
    _crow(16, at(3), 200, "<!DOCTYPE html><html><head><title>Rejected</title></head></html>"),
    _crow(17, at(3), 200, body({"Count": 0, "Message": "no results"})),
]


def _detail(case, year, count, month=None, day=None, extra=0):
    sets = [] if count == 0 else [{"CrashResultSet": {"YEAR": str(year), "MONTH": month, "DAY": day,
                                                      "Vehicles": [{"VEH_NO": 1}]}}] * (1 + extra)
    return body({"Count": count, "Message": "ok", "Results": [sets]})


def _drow(rid, case, year, fetched, status, text):
    return {"response_id": rid, "state_case": case, "case_year": year, "state_code": 47,
            "fetched_at": fetched, "status": status, "body": text}


DETAIL = [
    _drow(21, "470000000001", 2021, at(2), 200, _detail("1", 2021, 1, month="1", day=4)),
    _drow(22, "470000000002", 2021, at(2), 200, _detail("2", 2021, 0)),
    _drow(23, "470000000002", 2021, at(3), 200, _detail("2", 2021, 2, month="05", day="06", extra=1)),
    _drow(24, "470000000003", 2021, at(3), 200, _detail("3", 2021, 1, month=3, day="99")),
    _drow(25, "470000000004", 2021, at(3), 429,
          "<html><head><title>503 Service Temporarily Unavailable</title></head></html>"),
    _drow(26, "470000000005", 2021, at(3), 200, body({"Message": "no count"})),
    _drow(27, "470000000006", 2021, at(3), 200, _detail("6", 2021, 1, month=None, day="x")),
]

SENSOR = [
    {"response_id": 31, "sensor_id": 7, "page": 1, "page_limit": 100, "fetched_at": at(1),
     "status": 200, "body":
        '{"meta": {"page": 1}, "results": ['
        '{"value": 0.02, "parameter": {"name": "o3", "units": "ppm"},'
        ' "period": {"datetime_from": {"local": "2024-03-01T23:30:00-05:00"}}, "summary": {"min": 0.01, "max": 0.03}},'
        '{"value": null, "parameter": {"name": "o3", "units": "ppm"},'
        ' "period": {"datetime_from": {"local": "2024-03-02T00:00:00-05:00"}}, "summary": {"min": null, "max": null}},'
        '{"value": -0.001, "parameter": {"name": "pm25", "units": "µg/m³"},'
        ' "period": {"datetime_from": {"local": "2024-03-03T00:00:00-05:00"}}, "summary": {"min": NaN, "max": 0.1}}]}'},
    {"response_id": 32, "sensor_id": 7, "page": 2, "page_limit": 100, "fetched_at": at(1),
     "status": 401, "body": body({"detail": "Unauthorized: invalid credentials"})},
]

CACHE = [{"state_case": "470000000009", "year": 2020, "month": "01", "day": "02"},
         {"state_case": None, "year": None, "month": None, "day": None}]


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    return write_all(folder, {"weather_payloads": WEATHER, "crash_payloads": CRASH,
                              "detail_payloads": DETAIL, "sensor_pages": SENSOR,
                              "case_cache": CACHE, "areas": AREAS, "air_sensors": SENSORS})


WHOLE_DAY = ('{"daily":{"time":["2021-01-01"],"temperature_2m_max":[1],"temperature_2m_min":[1],"precipitation_sum":[NaN],'
             '"rain_sum":[0],"snowfall_sum":[0]},%s}')


@pytest.mark.parametrize("classify,text,reason", [
    (responses.classify_crash, '{"Results":[[]]}', None),
    (responses.classify_crash, '{"Results":[[]]} \n', None),
    (responses.classify_crash, '{"Message":"} x","Results":[[]]}', None),
    (responses.classify_crash, '{"Results":[[]]}{"x":1}', "body is not one JSON object"),
    (responses.classify_crash, '{"Results":[[]]} x}', "body is not one JSON object"),
    (responses.classify_crash, '[{"Results":[[]]}]', "body is not one JSON object"),
    (responses.classify_crash, '{"Results":"[[]]"}', "no Results array"),
    (responses.classify_weather, '{"error":null,"daily":{}}', "service error"),
    (responses.classify_detail, '{"Count":null}', None),
    (responses.classify_detail, '{"Results":[]}', "no Count member"),
    (responses.classify_crash, '{"Results":[[]]}, {"x":1}', "body is not one JSON object"),
    (responses.classify_crash, '{"Results":[[]]},{}', "body is not one JSON object"),
    (responses.classify_crash, '{"Results":[[]]}}', "body is not one JSON object"),
    (responses.classify_crash, '{"Results":[[]]}]', "body is not one JSON object"),
    (responses.classify_crash, '{"Results":[[]]', "body is not one JSON object"),
    (responses.classify_crash, '', "body is not one JSON object"),
    (responses.classify_crash, None, "body is not one JSON object"),
    (responses.classify_crash, 'null', "body is not one JSON object"),
    (responses.classify_crash, '{"Results":"[[]]","other":{"Results":[[]]}}', "no Results array"),
    (responses.classify_crash, '{"Results":null}', "no Results array"),
    (responses.classify_crash, '{"Results":[[{"ST_CASE":NaN}],"junk"]}', None),
    (responses.classify_weather, WHOLE_DAY % '"note":{"error":null}', None),
    (responses.classify_weather, WHOLE_DAY % '"error":null', "service error"),
    (responses.classify_weather, WHOLE_DAY % '"error":false', "service error"),
    (responses.classify_weather, '{"daily":[1]}', "a daily array is missing"),
    (responses.classify_detail, '{"Results":[{"Count":null}]}', "no Count member"),
    (responses.classify_detail, '{"Count":0,"Results":"none"}', None),
    (responses.classify_sensor, '{"results":[5,{"value":1}]}', None),
    (responses.classify_sensor, '{"results":{"results":[]}}', "no results array"),
])
def test_strict_validation(spark, classify, text, reason):
    rows = spark.createDataFrame([(1, 200, text)], "response_id long, status int, body string")
    assert classify(rows).first().reject_reason == reason


def test_number_forms(spark):
    texts = ["2.5d", "2.5", "NaN", "-1e5", "2.0", "7", "1f", "x"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(
        as_double(F.col("t")), as_int(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(None, None), (2.5, None), (None, None), (-1e5, None), (2.0, 2), (7.0, 7), (None, None), (None, None)]
