"""Exposure operators on a few rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from crashlens.operators import exposure


def _january(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def test_dry_spells_before_rain(spark):
    rain = {1: 5.0, 2: 0.0, 3: 0.0, 4: 1.0, 5: 2.0, 7: 0.0, 8: 3.0, 9: None, 10: 0.0, 11: 1.0, 12: -1.0, 13: 1.0}
    weather = spark.createDataFrame([(1, _january(d), x) for d, x in rain.items()], "area_id long, date date, precip_sum double")
    got = {r.date.day: r.dry_days for r in exposure.dry_days_before_rain(weather).collect()}
    # known only if the spell begins after a wet day: not at the first day, a missing one, a NULL or a negative one
    assert got == {1: None, 4: 2, 5: 0, 8: None, 11: None, 13: None}


def test_road_names_ignore_case_and_spaces(spark):
    names = spark.createDataFrame([("  Main   ST ",), ("RUA SÃO",), ("   ",), (None,)], "x string")
    assert [r[0] for r in names.select(exposure.road_name(F.col("x"))).collect()] == ["main st", "rua são", None, None]


def test_rate_ratio_of_one_stratum(spark):
    days = [(1, _january(1), 3.0, None, 2), (1, _january(8), 1.0, None, 2), (1, _january(15), 0.0, None, 1),
            (1, _january(22), 0.0, None, 1), (1, _january(29), None, None, 9)]
    daily = spark.createDataFrame(days, "area_id long, date date, precip_sum double, mean_ozone_ppm double, crashes long")
    got = {r.exposure: tuple(r)[1:] for r in exposure.matched_rate_ratios(daily).collect()}
    spread = math.exp(1.96 * math.sqrt(0.75))
    assert got["wet"] == pytest.approx((2, 4, 2, 2, 2.0, 2 / spread, 2 * spread))
    assert got["ozone"] == (0, 0, 0, 0, None, None, None)
