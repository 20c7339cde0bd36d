"""Double listings, hotspots and past reports, on made-up crashes and against plain versions."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
import random

import duckdb
from pyspark.sql import functions as F

from crashlens.operators import conditions, enrich
from crashlens.plans import history, reports
from tests.compare import LANDED, assert_same_rows

CRASHES = "state_case string, year int, latitude double, longitude double, fatals int, vehicles int"
DATES = "state_case string, year int, month string, day string"


def km(a, b):
    p, q, gap = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    return 2 * 6371.0 * math.asin(math.sqrt(min(1, math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(gap / 2) ** 2)))


def plan_of(frame):
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        frame.explain()
    return printed.getvalue()


def test_dates_of_crashes_are_joined_without_gathering_them(spark):
    crashes = spark.sql("SELECT * FROM VALUES ('1', 2021, 5), ('2', 2021, 5) AS t(state_case, year, state_code)")
    dates = spark.sql("SELECT * FROM VALUES ('1', 2021, '01', '05'), ('3', 2021, '01', '06') AS t(state_case, year, month, day)")
    pending = enrich.pending_cases(crashes, dates)
    answers = spark.sql("SELECT *, 1 AS fetched_at, 1 AS response_id FROM VALUES ('2', 2021, 2021, '02', '03'), ('3', 2021, 2021, '02', '04') "
                        "AS t(state_case, case_year, year, month, day)")
    found = enrich.new_case_dates(pending, answers)
    assert "Broadcast" not in plan_of(found)
    assert [tuple(r) for r in found.collect()] == [("2", 2021, "02", "03")]


def test_crashes_meet_their_days_without_being_gathered(spark):
    crashes = spark.sql("SELECT *, 'x' AS city, 'x' AS county, 'x' AS state, 1 AS fatals, 'x' AS road_occurred, 2 AS vehicles "
                        "FROM VALUES (7L, '1'), (8L, '2') AS t(area_id, state_case)")
    dates = spark.sql("SELECT * FROM VALUES ('1', 2021, '01', '05'), ('3', 2021, '01', '06') AS t(state_case, year, month, day)")
    weather = spark.sql("SELECT * FROM VALUES (7L, DATE'2021-01-05', 1D), (7L, DATE'2021-01-06', 0D) AS t(area_id, date, precip_sum)")
    days = conditions.banded_days(weather, conditions.dated_crashes(crashes, dates), "date", "precip_sum", F.col("precip_sum"), "band")
    assert "Broadcast" not in plan_of(days)
    assert sorted((r.band, r.crashes, r.vehicles_sum) for r in days.collect()) == [(0.0, 0, 0), (1.0, 1, 2)]


def plain_hotspots(crashes, reach=0.2, least=5):
    near = {c: [d for d in crashes if km(c[2:4], d[2:4]) <= reach] for c in crashes}
    dense = {c for c in crashes if len(near[c]) >= least}
    spot = {}
    for start in sorted(dense):
        todo = [start] if start not in spot else []
        while todo:
            c = todo.pop()
            if c not in spot:
                spot[c] = start[:2]
                todo += [d for d in near[c] if d in dense]
    for c in set(crashes) - dense:
        around = [(km(c[2:4], d[2:4]), spot[d]) for d in near[c] if d in dense]
        if around:
            spot[c] = min(around)[1]
    return {key: (sum(s == key for s in spot.values()), sum(c[4] or 0 for c, s in spot.items() if s == key)) for key in set(spot.values())}


def test_past_reports_equal_reports_over_what_was_landed_then(spark, odd, scratch):
    dates = [dt.date(2023, 1, 1), dt.date(2024, 7, 1), dt.date(2026, 1, 1)]
    past = history.report_history(spark, odd, dates).persist()
    for day in dates[1:]:
        os.makedirs(f"{scratch}/{day}")
        for name in LANDED:
            rows = f"SELECT * FROM read_parquet('{odd}/{name}.parquet')"
            if "payloads" in name or name == "sensor_pages":
                rows += f" WHERE fetched_at < TIMESTAMPTZ '{day} 00:00:00+00'"
            duckdb.execute(f"COPY ({rows}) TO '{scratch}/{day}/{name}.parquet'")
        for measure, report in (("precip", reports.crashes_precip_freq), ("ozone", reports.crashes_ozone_freq)):
            expected = report(spark, f"{scratch}/{day}").toPandas()
            found = past.where((F.col("as_of") == day) & (F.col("measure") == measure)).drop("as_of", "measure")
            assert len(expected) >= 3
            assert_same_rows(expected, found.withColumnRenamed("band", expected.columns[0]).toPandas())
    assert past.where("as_of = '2023-01-01'").isEmpty()
