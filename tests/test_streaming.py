"""Streaming upserts equal the batch tables, whatever order responses arrive in.

The landed rows of the small test tables are split into several files, newest
fetches first, so older responses arrive late. A stream processes the first
files, stops, and is started again on the same store after the rest landed.
"""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from crashlens.streaming.stores import (
    case_dates_stream, crash_store_stream, ozone_store_stream, weather_store_stream)
from tests.landing import at

STATIC = ["areas", "air_sensors", "case_cache", "weather_payloads", "crash_payloads",
          "detail_payloads", "sensor_pages"]


def _land(src: str, dst: str, streamed: str, parts: int, first: int) -> callable:
    """Copy the tables; write ``streamed`` as ``parts`` files, only the first ``first`` now."""
    for name in STATIC:
        if name != streamed:
            shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    table = pq.read_table(f"{src}/{streamed}.parquet")
    order = np.argsort(-table.column("fetched_at").cast(pa.int64()).to_numpy(), kind="stable")
    table = table.take(pa.array(order))
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    folder = Path(f"{dst}/{streamed}.parquet")
    folder.mkdir()

    def write(indices):
        for i in indices:
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), folder / f"part-{i:03d}.parquet")

    write(range(first))
    return lambda: write(range(first, parts))


def test_replayed_batch_and_compaction_change_nothing(spark, scratch):
    import datetime as dt

    from crashlens.streaming import upsert_log as U

    ddl = U.candidate_ddl("k int", "v double")
    t = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(1, t, 10, 1.0), (2, t, 11, 2.0)], ddl)
    later = spark.createDataFrame([(1, t + dt.timedelta(hours=1), 12, 3.0),
                                   (2, t - dt.timedelta(hours=1), 13, 9.0)], ddl)
    store = f"{scratch}/store"
    U.write_batch(first, U.log_path(store), 0)
    U.write_batch(first, U.log_path(store), 0)  # the same batch again, as after a failure
    U.compact(spark, store, ["k"], ["v"], ddl, upto=0)
    U.write_batch(later, U.log_path(store), 1)
    got = {r.k: r.v for r in U.merged(spark, store, ["k"], ["v"], ddl).collect()}
    assert got == {1: 3.0, 2: 2.0}
