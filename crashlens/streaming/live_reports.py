"""Both headline band reports, kept current while responses of all four services land.

Each source has its store of versions (``crashlens.streaming.stores``), which takes new responses as a stream. What the reports need of
crashes is a rollup by area and day. It is kept as a log of changes: when a crash or its date is new or revised, the log takes back what
its case counted before and adds what it counts now. Only the cases named by new responses are worked out again. A revised day needs no
such step, as its band is read from its current version.

A change counts once ``journal`` names it, together with the batches it covers. A run that stops before that is repeated from there, and
what it had written stays unread. The areas and the landed case-date table must stay the same as long as a store is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.bands import ozone_band, precip_band
from crashlens.operators import conditions, enrich, latest
from crashlens.plans.inputs import Inputs
from crashlens.session import work_path
from crashlens.sources.landed import read_or_empty
from crashlens.streaming import upsert_log as U
from crashlens.streaming.stores import FILES_PER_BATCH, KINDS, read_store, update_store

JOURNAL = "attempt string, crashes bigint, case_dates bigint"
CHANGES = "area_id bigint, date date, " + ", ".join(f"{c} bigint" for c in conditions.ROLLUP) + ", attempt string"
#: Stores whose rows decide which crashes a day has.
CASE_STORES = ("crashes", "case_dates")


def _versions(spark: SparkSession, store: str, kind: str) -> DataFrame:
    return U.candidates(spark, f"{store}/{kind}", KINDS[kind].ddl)


def _day_counts(spark: SparkSession, i: Inputs, store: str, cases: DataFrame, upto: dict[str, int]) -> DataFrame:
    """What ``cases`` count on each area's days, by the versions of the batches up to ``upto``."""
    current = {}
    for kind in CASE_STORES:
        rows = _versions(spark, store, kind).where(F.col("batch_id") <= upto[kind]).join(cases, "state_case", "left_semi")
        current[kind] = latest.latest_per_key(rows, KINDS[kind].keys, KINDS[kind].values, keep_order=True)
    crashes = current["crashes"].join(latest.area_of_county(i.areas), ["state_code", "county_code"], "left")
    cache = i.case_cache.join(cases, "state_case", "left_semi").select("state_case", "year", "month", "day")
    dates = cache.unionByName(enrich.new_case_dates(enrich.pending_cases(crashes, cache), current["case_dates"]))
    return conditions.crashes_per_day(conditions.dated_crashes(crashes, dates))


def update_day_counts(spark: SparkSession, folder: str, store: str) -> None:
    """Bring the rollup up to date with everything the stores have taken in since the last change."""
    journal = read_or_empty(spark, f"{store}/journal", JOURNAL)
    done = journal.agg(*[F.coalesce(F.max(kind), F.lit(-1)).alias(kind) for kind in CASE_STORES]).first().asDict()
    upto = {kind: _versions(spark, store, kind).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0] for kind in CASE_STORES}
    if upto == done:
        return
    new = [_versions(spark, store, kind).where(F.col("batch_id") > done[kind]).select("state_case") for kind in CASE_STORES]
    cases, i = new[0].union(new[1]).distinct(), Inputs(spark, folder)
    before = _day_counts(spark, i, store, cases, done).select("area_id", "date", *[(-F.coalesce(c, F.lit(0))).alias(c) for c in conditions.ROLLUP])
    change = _day_counts(spark, i, store, cases, upto).unionByName(before).groupBy("area_id", "date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in conditions.ROLLUP])
    attempt = uuid.uuid4().hex
    change.where(" OR ".join(f"{c} <> 0" for c in conditions.ROLLUP)).write.parquet(f"{store}/day_counts/attempt={attempt}")
    spark.createDataFrame([(attempt, *upto.values())], JOURNAL).coalesce(1).write.mode("append").parquet(f"{store}/journal")


def read_band_reports(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Both reports as of the last update: ``measure`` (``precip`` or ``ozone``), ``band`` and their figures."""
    counted = read_or_empty(spark, f"{store}/journal", JOURNAL).select("attempt")
    per_day = read_or_empty(spark, f"{store}/day_counts", CHANGES).join(counted, "attempt", "left_semi").groupBy("area_id", "date").agg(
        *[F.sum(c).alias(c) for c in conditions.ROLLUP])
    weather = read_store("weather", spark, folder, f"{store}/weather")
    ozone = conditions.ozone_series(read_store("ozone", spark, folder, f"{store}/ozone"), Inputs(spark, folder).areas)
    days = conditions.banded_rollup(weather, per_day, "date", "precip_sum", precip_band(F.col("precip_sum")), "band").withColumn(
        "measure", F.lit("precip")).unionByName(conditions.banded_rollup(
            ozone, per_day, "datetime", "mean_ozone_ppm", ozone_band(F.col("mean_ozone_ppm")), "band").withColumn("measure", F.lit("ozone")))
    return conditions.condition_frequency(days, "band", by=["measure"])


def live_band_reports(spark: SparkSession, folder: str, store: str | None = None,
                      max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Take in all responses landed since the last run and return both reports. Run it again on ``store`` as often as wanted."""
    store = (store or work_path(spark, "live-reports")).rstrip("/")
    for kind in KINDS:
        # without compaction, which would forget what a case counted before
        update_store(kind, spark, folder, f"{store}/{kind}", max_files_per_trigger, compact_every=None)
    update_day_counts(spark, folder, store)
    return read_band_reports(spark, folder, store)
