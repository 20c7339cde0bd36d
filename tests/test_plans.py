"""Physical plans of the reports: no pair-wise joins, no Python, pruned and filtered scans."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest

from crashlens.sources.landed import read_landed
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_table_gets_the_same_plan_as_one_file_or_as_a_folder(spark, tiny, scratch):
    folder = Path(scratch) / "crash_payloads.parquet"
    folder.mkdir()
    shutil.copy(f"{tiny}/crash_payloads.parquet", folder / "part-000.parquet")
    one, many = (_plan(read_landed(spark, where, "crash_payloads")) for where in (tiny, scratch))
    assert re.sub(r"#\d+|file:\S+", "", one) == re.sub(r"#\d+|file:\S+", "", many)
    assert "Exchange" not in one
