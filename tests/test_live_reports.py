"""Live band reports equal the batch reports, whatever the order of arrival, and survive a stop."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from crashlens.plans import reports
from crashlens.streaming.live_reports import live_band_reports
from tests.compare import assert_same_rows

SOURCES = ("weather_payloads", "crash_payloads", "detail_payloads", "sensor_pages")
# Parts of each source in order of arrival: newer fetches first for some, crash lists last.
ARRIVALS = [{"weather_payloads": 1, "detail_payloads": 0}, {"crash_payloads": 1, "sensor_pages": 0, "weather_payloads": 0},
            {"crash_payloads": 0, "detail_payloads": 1, "sensor_pages": 1}]


def dying(create):
    """Makes tables without rows, and dies instead of making the row that the journal gets."""
    def make(rows, *args):
        if rows:
            raise KeyboardInterrupt
        return create(rows, *args)
    return make


def assert_reports_equal(spark, landed, live):
    for measure, report in (("precip", reports.crashes_precip_freq), ("ozone", reports.crashes_ozone_freq)):
        expected = report(spark, landed).toPandas()
        found = live.where(F.col("measure") == measure).drop("measure")
        assert_same_rows(expected, found.withColumnRenamed("band", expected.columns[0]).toPandas())


def test_reports_follow_any_order_of_arrival(spark, odd, scratch, monkeypatch):
    landed, store = f"{scratch}/landed", f"{scratch}/store"
    for name in SOURCES:
        os.makedirs(f"{landed}/{name}.parquet")
    for name in ("areas", "case_cache", "air_sensors"):
        shutil.copy(f"{odd}/{name}.parquet", landed)
    for step, parts in enumerate(ARRIVALS):
        for name, late in parts.items():
            median = f"(SELECT median(fetched_at) FROM read_parquet('{odd}/{name}.parquet'))"
            duckdb.execute(f"COPY (SELECT * FROM read_parquet('{odd}/{name}.parquet') WHERE (fetched_at >= {median}) = {bool(late)}) "
                           f"TO '{landed}/{name}.parquet/part-{late}.parquet'")
        if step == 1:  # the run dies after its changes are written and before they count
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(spark, "createDataFrame", dying(spark.createDataFrame))
                live_band_reports(spark, landed, store)
            assert len(os.listdir(f"{store}/day_counts")) == 2
        if step:
            assert_reports_equal(spark, landed, live_band_reports(spark, landed, store))
        else:
            live_band_reports(spark, landed, store)
    assert_reports_equal(spark, odd, live_band_reports(spark, landed, store))
