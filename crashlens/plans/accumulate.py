"""Loading newly landed responses into stored tables that keep everything earlier runs stored.

A run needs only its own responses; older ones may have been archived. Each source has an append-only log of versions under
``<warehouse>/stores`` (see ``crashlens.streaming.upsert_log``), so a run writes the rows it brings and rewrites nothing;
the logs are compacted now and then. Case dates are a log as well: the landed case-date table first, then the dates that each
run adds. Dates released before their crash is listed wait in the store of released dates.

``<warehouse>/runs`` records what each finished run added and changed. A run started again after a stop appends the same
versions once more, which changes no table, and adds only the case dates still missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.operators import enrich
from crashlens.plans.inputs import Inputs
from crashlens.session import work_path
from crashlens.sources.landed import read_or_empty
from crashlens.streaming import upsert_log as U
from crashlens.streaming.stores import COMPACT_EVERY, KINDS, add_batch, released_dates

RUNS = "run int, table_name string, inserted bigint, updated bigint, row_count bigint"
#: Stored tables and the logs they are merged from.
TABLES = {"weather": "weather", "crashes": "crashes", "gtech_ozone": "ozone"}
DATE_LOG = f"{S.CASE_SPECIFICS_TABLE}, batch_id bigint, attempt string"


def store_path(warehouse: str, kind: str) -> str:
    return f"{warehouse.rstrip('/')}/stores/{kind}"


def finished_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """What every finished run added and changed: ``run, table_name, inserted, updated, row_count``."""
    return read_or_empty(spark, f"{warehouse.rstrip('/')}/runs", RUNS).distinct()


def current_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored table as of the last run; crashes come without their area."""
    if name == "case_specifics":
        return _case_dates(spark, warehouse).drop("batch_id", "attempt")
    kind = KINDS[TABLES[name]]
    return U.merged(spark, store_path(warehouse, TABLES[name]), kind.keys, kind.values, kind.ddl)


def _case_dates(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_or_empty(spark, store_path(warehouse, "case_specifics"), DATE_LOG)


def _add_case_dates(spark: SparkSession, warehouse: str, case_cache: DataFrame, run: int) -> tuple[int, int, int]:
    """Append the dates released for crashes that lack one; return what the run added, changed (nothing) and holds."""
    store, columns = store_path(warehouse, "case_specifics"), ["state_case", "year", "month", "day"]
    first = _case_dates(spark, warehouse).where("batch_id = 0").select(*columns)
    U.write_batch(case_cache.select(*columns).exceptAll(first), store, 0)  # all of it at first, then what a stopped run left
    pending = enrich.pending_cases(current_table(spark, warehouse, "crashes"), current_table(spark, warehouse, "case_specifics"))
    U.write_batch(enrich.new_case_dates(pending, released_dates(spark, store_path(warehouse, "case_dates"))), store, run)
    added, total = _case_dates(spark, warehouse).where(F.col("batch_id") <= run).agg(
        F.count_if(F.col("batch_id") == run), F.count("*")).first()
    return added, 0, total


def load_run(spark: SparkSession, landed: Mapping[str, DataFrame], case_cache: DataFrame, warehouse: str, run: int) -> None:
    """Load the responses of one run (numbered from 1), given by the name of their landed table.

    A source may be missing or have nothing to accept: its table stays as it was. A finished run is not loaded again.
    """
    if not finished_runs(spark, warehouse).where(F.col("run") == run).isEmpty():
        return
    for kind, source in KINDS.items():
        if source.landed in landed:
            add_batch(kind, spark, landed[source.landed], store_path(warehouse, kind), run)
    changes = {}
    for name, kind in TABLES.items():
        k = KINDS[kind]
        changes[name] = U.batch_changes(spark, store_path(warehouse, kind), k.keys, k.values, k.ddl, run)
    changes["case_specifics"] = _add_case_dates(spark, warehouse, case_cache, run)
    spark.createDataFrame([(run, name, *counts) for name, counts in changes.items()], RUNS).coalesce(1).write.mode(
        "append").parquet(f"{warehouse.rstrip('/')}/runs")
    if run % COMPACT_EVERY == 0:
        for kind, k in KINDS.items():
            U.compact(spark, store_path(warehouse, kind), k.keys, k.values, k.ddl, upto=run)


def accumulating_load(spark: SparkSession, folder: str, warehouse: str | None = None,
                      cuts: Sequence[dt.date] = (dt.date(2024, 7, 1), dt.date(2025, 1, 1))) -> DataFrame:
    """Load the landed responses run by run, cut at 00:00 UTC of the given days by their fetch, and report each run."""
    inputs, warehouse = Inputs(spark, folder), warehouse or work_path(spark, "warehouse")
    days = [None, *cuts, None]
    for run, (start, end) in enumerate(zip(days, days[1:]), start=1):
        landed = {}
        for source in KINDS.values():
            rows = inputs.landed(source.landed)
            for day, inside in ((start, F.col("fetched_at").__ge__), (end, F.col("fetched_at").__lt__)):
                if day:
                    rows = rows.where(inside(F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))))
            landed[source.landed] = rows
        load_run(spark, landed, inputs.case_cache, warehouse, run)
    return finished_runs(spark, warehouse)
