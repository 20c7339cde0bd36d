"""Runs that add to and correct stored tables, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens.plans import accumulate
from crashlens.plans.accumulate import accumulating_load, current_table, finished_runs, load_run
from crashlens.plans.inputs import Inputs
from tests.compare import assert_same_rows
from tests.landing import at, write_all
from tests.test_payloads import AREAS, CRASH, _crash_record, _crow, _detail, _drow, _weather, _wrow, body


def _day(rid, fetched, precip, day="2021-01-01"):
    return _wrow(rid, fetched, 200, _weather([day], [50.0], [30.0], [precip], [precip], [None]))


def _counts(spark, warehouse):
    return {(r.run, r.table_name): (r.inserted, r.updated, r.row_count) for r in finished_runs(spark, warehouse).collect()}


def test_runs_add_and_correct_rows_and_keep_the_rest(spark, scratch):
    landed = write_all(scratch, {
        "areas": AREAS,
        "case_cache": [{"state_case": None, "year": None, "month": None, "day": None}] * 2,
        "weather_payloads": [
            _day(1, at(1), 0.0), _day(2, at(1), 5.0, "2021-01-02"),
            _day(3, at(11), 0.0), _day(4, at(11), 7.0, "2021-01-02"), _day(5, at(11), 1.0, "2021-01-03"),
            _wrow(6, at(21), 503, "down")],
        "crash_payloads": [
            _crow(1, at(12), 200, body({"Results": [[_crash_record(470000000001, 2021, 1, 2)]]})),
            _crow(2, at(22), 200, body({"Results": [[_crash_record(470000000001, 2021, 2, 2)]]}))],
        # released before the crash was listed
        "detail_payloads": [_drow(1, "470000000001", 2021, at(2), 200, _detail("1", 2021, 1, month=3, day=4))]})
    warehouse = f"{scratch}/warehouse"
    accumulating_load(spark, landed, warehouse, cuts=(dt.date(2024, 1, 10), dt.date(2024, 1, 20)))
    assert _counts(spark, warehouse) == {
        (1, "weather"): (2, 0, 2), (1, "crashes"): (0, 0, 0), (1, "gtech_ozone"): (0, 0, 0), (1, "case_specifics"): (0, 0, 2),
        (2, "weather"): (1, 1, 3), (2, "crashes"): (1, 0, 1), (2, "gtech_ozone"): (0, 0, 0), (2, "case_specifics"): (1, 0, 3),
        (3, "weather"): (0, 0, 3), (3, "crashes"): (0, 1, 1), (3, "gtech_ozone"): (0, 0, 0), (3, "case_specifics"): (0, 0, 3)}
    assert {r.date.day: r.precip_sum for r in current_table(spark, warehouse, "weather").collect()} == {1: 0.0, 2: 7.0, 3: 1.0}
    assert [tuple(r) for r in current_table(spark, warehouse, "case_specifics").dropna().collect()] == [("470000000001", 2021, "03", "04")]
    accumulating_load(spark, landed, warehouse, cuts=(dt.date(2024, 1, 10), dt.date(2024, 1, 20)))  # all runs are finished
    assert len(_counts(spark, warehouse)) == 12


@pytest.mark.parametrize("stop_at", ["add_batch", "_add_case_dates"])
def test_a_stopped_run_ends_with_the_same_tables(spark, tiny, scratch, monkeypatch, stop_at):
    i = Inputs(spark, tiny)
    landed = {name: i.landed(name) for name in ("weather_payloads", "crash_payloads", "detail_payloads", "sensor_pages")}
    whole, calls = getattr(accumulate, stop_at), []

    def stopping(*args):
        calls.append(1)
        out = whole(*args)
        if len(calls) == (2 if stop_at == "add_batch" else 1):
            raise KeyboardInterrupt  # the run dies after this write
        return out

    monkeypatch.setattr(accumulate, stop_at, stopping)
    with pytest.raises(KeyboardInterrupt):
        load_run(spark, landed, i.case_cache, scratch, 1)
    assert not _counts(spark, scratch)
    load_run(spark, landed, i.case_cache, scratch, 1)
    assert_same_rows(i.case_dates.toPandas(), current_table(spark, scratch, "case_specifics").toPandas())
    assert_same_rows(i.weather.toPandas(), current_table(spark, scratch, "weather").toPandas())
    assert _counts(spark, scratch)[(1, "crashes")] == (i.crashes.count(), 0, i.crashes.count())


def test_compaction_changes_no_table_and_no_count(spark, scratch, monkeypatch):
    monkeypatch.setattr(accumulate, "COMPACT_EVERY", 1)
    landed = write_all(scratch, {"areas": AREAS, "crash_payloads": CRASH, "weather_payloads": [
        _day(1, at(1), 0.0), _day(2, at(11), 3.0), _day(3, at(5), 9.0)]})
    accumulating_load(spark, landed, f"{scratch}/w", cuts=(dt.date(2024, 1, 4), dt.date(2024, 1, 10)))
    counts = _counts(spark, f"{scratch}/w")
    assert [counts[(run, "weather")] for run in (1, 2, 3)] == [(1, 0, 1), (0, 1, 1), (0, 1, 1)]
    assert current_table(spark, f"{scratch}/w", "weather").agg(F.sum("precip_sum")).first()[0] == 3.0
