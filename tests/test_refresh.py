"""The whole batch run: stored tables, views, reruns and a missing source."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from crashlens.plans.refresh import MissingSourceError, refresh
from tests.landing import write_all


def test_refresh_stops_before_writing_without_weather(spark, scratch):
    landed = write_all(f"{scratch}", {})
    warehouse = f"{scratch}/warehouse"
    with pytest.raises(MissingSourceError):
        refresh(spark, landed, warehouse)
    assert not os.path.exists(warehouse)
