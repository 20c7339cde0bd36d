"""The report operators on a hand-worked fixture with every band edge.

One area; nine days of weather and ozone; eight case-date rows including two
crashes on one day, an undated crash, a crash on a day without weather, a NULL
measure and a stale store entry, which adds nothing. Expected values were worked out by hand from
the report rules. The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens.functions.bands import ozone_band, precip_band
from crashlens.operators import conditions as C

D = dt.date
DAYS = [D(2023, 12, 31), D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4),
        D(2024, 1, 5), D(2024, 1, 6), D(2024, 1, 7), D(2024, 1, 8)]
PRECIP = [None, 0.0, 0.0, 0.1, 2.5, 10.0, 20.0, None, -1.0]   # 2023-12-31 has no weather row
OZONE = [0.030, 0.019, 0.020, 0.039, 0.040, None, -0.001, None, None]  # the last two have no row
HAS_WEATHER = [False, True, True, True, True, True, True, True, True]
HAS_OZONE = [True, True, True, True, True, True, True, False, False]

CRASHES = [("1", 1, 2), ("2", 2, 1), ("3", 1, 3), ("4", 3, None), ("5", 1, 1), ("6", 1, 4),
           ("7", 1, 2)]
DATES = [("1", D(2024, 1, 1)), ("2", D(2024, 1, 1)), ("3", D(2024, 1, 4)), ("4", D(2024, 1, 6)),
         ("6", D(2023, 12, 31)), ("7", D(2024, 1, 7)), ("99", D(2024, 1, 4))]

# The stale store entry (case 99) matches no crash, so it adds no row to its day.
EXPECTED_PRECIP = [
    ("2.5mm-10mm", 1, 1, 1.0, 1.0, 3.0),
    (">20mm", 1, 1, 1.0, 3.0, None),
    ("0mm", 2, 3, 2 / 3, 1.5, 1.5),
    (None, 1, 2, 0.5, 1.0, 2.0),
    ("0mm-2.5mm", 0, 1, 0.0, None, None),
    ("10mm-20mm", 0, 1, 0.0, None, None),
]
EXPECTED_OZONE = [
    ("<0.02", 3, 3, 1.0, 2.0, 1.5),
    (">0.04", 1, 1, 1.0, 1.0, 3.0),
    ("0.1-0.04", 1, 3, 1 / 3, 1.0, 4.0),
    (None, 0, 1, 0.0, None, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    weather = spark.createDataFrame(
        [(1, d, p, 60.0, 40.0, p, 0.0) for d, p, has in zip(DAYS, PRECIP, HAS_WEATHER) if has],
        "area_id bigint, date date, precip_sum double, temp_max_F double, temp_min_F double, "
        "rain_sum double, snowfall_sum double")
    ozone = spark.createDataFrame(
        [(1, d, o, 0.0, 0.1) for d, o, has in zip(DAYS, OZONE, HAS_OZONE) if has],
        "area_id bigint, datetime date, mean_ozone_ppm double, min_ozone_ppm double, "
        "max_ozone_ppm double")
    crashes = spark.createDataFrame(
        [(c, 2024, 1, "city", "county", "state", f, v, "road") for c, f, v in CRASHES],
        "state_case string, year int, area_id bigint, city string, county string, state string, "
        "fatals int, vehicles int, road_occurred string")
    dates = spark.createDataFrame(
        [(c, d.year, f"{d.month:02d}", f"{d.day:02d}") for c, d in DATES],
        "state_case string, year int, month string, day string")
    pairs = C.dated_crashes(crashes, dates)
    return weather, ozone, pairs


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert (x == pytest.approx(y)) if isinstance(y, float) else (x == y), (ra, rb)


def test_attach_and_list_days(tables):
    weather, ozone, pairs = tables
    w_measures = ["temp_max_F", "temp_min_F", "precip_sum", "rain_sum", "snowfall_sum"]
    o_measures = ["mean_ozone_ppm", "min_ozone_ppm", "max_ozone_ppm"]
    crash_weather = C.attach_conditions(pairs, weather, "date", w_measures)
    crash_ozone = C.attach_conditions(pairs, ozone, "datetime", o_measures)
    assert sorted(r.state_case for r in crash_weather.collect()) == ["1", "2", "3", "4", "7"]
    assert sorted(r.state_case for r in crash_ozone.collect()) == ["1", "2", "3", "4", "6"]
    assert C.days_with_crashes(weather, pairs, "date", w_measures).count() == 9
    assert C.days_with_crashes(ozone, pairs, "datetime", o_measures).count() == 8


def test_precipitation_report_in_order(tables):
    weather, _, pairs = tables
    banded = C.banded_days(weather, pairs, "date", "precip_sum",
                           precip_band(F.col("precip_sum")), "precipitation_buckets")
    report = C.order_report(C.condition_frequency(banded, "precipitation_buckets"),
                            "precipitation_buckets")
    _close(_rows(report), EXPECTED_PRECIP)


def test_ozone_report_in_order(tables):
    _, ozone, pairs = tables
    banded = C.banded_days(ozone, pairs, "datetime", "mean_ozone_ppm",
                           ozone_band(F.col("mean_ozone_ppm")), "ozone_buckets")
    report = C.order_report(C.condition_frequency(banded, "ozone_buckets"), "ozone_buckets")
    _close(_rows(report), EXPECTED_OZONE)


def test_report_laws_hold(tables):
    weather, _, pairs = tables
    w_measures = ["temp_max_F", "temp_min_F", "precip_sum", "rain_sum", "snowfall_sum"]
    listing = C.days_with_crashes(weather, pairs, "date", w_measures)
    banded = C.banded_days(weather, pairs, "date", "precip_sum",
                           precip_band(F.col("precip_sum")), "precipitation_buckets")
    report = C.condition_frequency(banded, "precipitation_buckets").collect()
    assert sum(r.total_days for r in report) == listing.count()
    assert sum(r.crash_count for r in report) == C.attach_conditions(
        pairs, weather, "date", w_measures).count()
    assert all(0.0 <= r.crash_freq <= 1.0 for r in report)


def test_band_edges():
    from crashlens.functions.bands import OZONE_BANDS, PRECIP_BANDS
    assert [b.label for b in PRECIP_BANDS] == ["0mm", "0mm-2.5mm", "2.5mm-10mm", "10mm-20mm", ">20mm"]
    assert [b.label for b in OZONE_BANDS] == ["<0.02", "0.1-0.04", ">0.04"]


def test_year_shift_clamps_leap_day(spark):
    from crashlens.functions.values import shift_years
    got = spark.range(1).select(shift_years(F.lit(D(2024, 2, 29)), -3).alias("d")).first().d
    assert got == D(2021, 2, 28)


def _precip_label(x):
    if x is None:
        return None
    if x == 0:
        return "0mm"
    if 0 < x < 2.5:
        return "0mm-2.5mm"
    if 2.5 <= x < 10:
        return "2.5mm-10mm"
    if 10 <= x < 20:
        return "10mm-20mm"
    if x >= 20:
        return ">20mm"
    return None


def _ozone_label(x):
    if x is None:
        return None
    if x < 0.02:
        return "<0.02"
    if x < 0.04:
        return "0.1-0.04"
    return ">0.04"


def test_bands_equal_plain_rules_on_random_and_edge_values(spark):
    import random
    rng = random.Random(11)
    values = [None, 0.0, -0.0, 2.5, 10.0, 20.0, 0.02, 0.04, -1.0, 1e-12, 19.999999, 0.0399999]
    values += [rng.uniform(-5, 40) for _ in range(300)] + [rng.uniform(-0.01, 0.08) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", precip_band(F.col("x")).alias("p"), ozone_band(F.col("x")).alias("o")).collect()
    for r in rows:
        assert r.p == _precip_label(r.x), r
        assert r.o == _ozone_label(r.x), r
