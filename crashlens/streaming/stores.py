"""Streaming versions of the stored-table upserts.

Each store watches one landed source, validates and flattens every micro-batch,
quarantines rejected responses, and upserts the batch into its store (see
``crashlens.streaming.upsert_log``). A store runs either until it has caught up
with what has landed (``weather_store_stream``, ``crash_store_stream``,
``ozone_store_stream``, ``case_dates_stream``) or continuously (``start_store``). Started again on the same
store it resumes from its checkpoint, and its table equals the batch job's table
over the same landed rows, whatever order they arrived in.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens import schemas as S
from crashlens.operators import flatten, latest
from crashlens.plans.inputs import Inputs
from crashlens.session import work_path
from crashlens.sources import responses
from crashlens.sources.landed import read_landed_stream
from crashlens.streaming import upsert_log as U

# Batches between two compactions of a store's log.
COMPACT_EVERY = 20
# Files that one batch takes at most, so that a backlog never has to fit in memory at once.
FILES_PER_BATCH = 64

CRASH_COLUMNS = ["state_case", "year", "area_id", "state_code", "county_code", "city", "county",
                 "fatals", "latitude", "longitude", "state", "vehicles", "road_occurred"]


@dataclass(frozen=True)
class StoreKind:
    landed: str
    source: str
    classify: Callable[[DataFrame], DataFrame]
    keys: list[str]
    values: list[str]
    ddl: str


KINDS = {
    "weather": StoreKind(
        "weather_payloads", "weather", responses.classify_weather, ["area_id", "date"],
        ["latitude", "longitude", *S.WEATHER_MEASURES],
        U.candidate_ddl("area_id bigint, date date",
                        "latitude double, longitude double, temp_max_F double, "
                        "temp_min_F double, precip_sum double, rain_sum double, "
                        "snowfall_sum double")),
    "crashes": StoreKind(
        "crash_payloads", "crash", responses.classify_crash, ["state_case", "year"],
        ["state_code", "county_code", "city", "county", "fatals", "latitude", "longitude",
         "state", "vehicles", "road_occurred"],
        U.candidate_ddl("state_case string, year int",
                        "state_code int, county_code int, city string, county string, "
                        "fatals int, latitude double, longitude double, state string, "
                        "vehicles int, road_occurred string")),
    "case_dates": StoreKind(
        "detail_payloads", "detail", responses.classify_detail, ["state_case", "case_year"],
        ["year", "month", "day"],
        U.candidate_ddl("state_case string, case_year int", "year int, month string, day string")),
    "ozone": StoreKind(
        "sensor_pages", "sensor", responses.classify_sensor, ["sensor_id", "datetime"],
        ["mean_values", "minimum_value", "maximum_value", "name", "units"],
        U.candidate_ddl("sensor_id bigint, datetime date",
                        "mean_values double, minimum_value double, maximum_value double, "
                        "name string, units string")),
}


def _candidates(kind: str, accepted: DataFrame) -> DataFrame:
    """The latest candidate per key of a batch's accepted responses.

    The case-date store keeps every released date, whether or not its crash is listed yet; which of them
    belong to the table is decided when it is read.
    """
    rows = {
        "weather": flatten.weather_flatten,
        "crashes": flatten.crashes_normalize,
        "case_dates": flatten.case_dates_extract,
        "ozone": flatten.ozone_flatten,
    }[kind](accepted, distinct_responses=False)
    k = KINDS[kind]
    return U.batch_candidates(rows.dropna(subset=[c for c in k.keys if c not in ("area_id", "sensor_id")]),
                              k.keys, k.values)


def add_batch(kind: str, spark: SparkSession, batch: DataFrame, store: str, batch_id: int) -> None:
    """Validate one batch of landed responses, quarantine the rejected ones and append the rest to the store's log."""
    k = KINDS[kind]
    classified = k.classify(batch).drop("body").persist()  # the parsed fields are a small part of it
    try:
        U.write_batch(responses.rejects(classified, k.source), U.quarantine_path(store), batch_id)
        U.write_batch(_candidates(kind, responses.accepted(classified)), U.log_path(store), batch_id)
    finally:
        classified.unpersist()


def _run(kind: str, spark: SparkSession, folder: str, store: str,
         max_files_per_trigger: int | None, compact_every: int | None,
         every: str | None) -> StreamingQuery | None:
    k = KINDS[kind]
    stream = read_landed_stream(spark, folder, k.landed, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(kind, spark, batch, store, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            U.compact(spark, store, k.keys, k.values, k.ddl, upto=batch_id)

    if every:
        return U.start(stream, handle, f"{store}/checkpoint", every)
    U.run_until_caught_up(stream, handle, f"{store}/checkpoint")
    return None


def released_dates(spark: SparkSession, store: str) -> DataFrame:
    """Every date in a case-date store with its request key and fetch, crashes not listed yet included."""
    k = KINDS["case_dates"]
    return latest.latest_per_key(U.candidates(spark, store, k.ddl), k.keys, k.values, keep_order=True)


def read_store(kind: str, spark: SparkSession, folder: str, store: str) -> DataFrame:
    """The current table of a store (``kind``: weather, crashes, case_dates or ozone)."""
    k = KINDS[kind]
    current = U.merged(spark, store, k.keys, k.values, k.ddl)
    if kind == "crashes":
        areas = latest.area_of_county(Inputs(spark, folder).areas)
        return current.join(areas, ["state_code", "county_code"], "left").select(*CRASH_COLUMNS)
    if kind == "case_dates":
        inputs = Inputs(spark, folder)
        wanted = inputs.pending.select("state_case", F.col("year").alias("case_year"))
        new = current.join(wanted, ["state_case", "case_year"], "left_semi")
        columns = ["state_case", "year", "month", "day"]
        return inputs.case_cache.select(*columns).unionByName(new.select(*columns))
    return current


def start_store(kind: str, spark: SparkSession, folder: str, store: str,
                every: str = "1 minute", compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Run one store's upsert continuously, taking new landings every ``every``."""
    return _run(kind, spark, folder, store, FILES_PER_BATCH, compact_every, every)


def update_store(kind: str, spark: SparkSession, folder: str, store: str,
                 max_files_per_trigger: int | None = FILES_PER_BATCH,
                 compact_every: int | None = COMPACT_EVERY) -> None:
    """Take all responses into ``store`` that have landed since its last run, then stop."""
    _run(kind, spark, folder, store, max_files_per_trigger, compact_every, None)


def _catch_up(kind: str, spark: SparkSession, folder: str, store: str | None,
              max_files_per_trigger: int | None, compact_every: int | None) -> DataFrame:
    store = store or work_path(spark, f"{kind}-store")
    update_store(kind, spark, folder, store, max_files_per_trigger, compact_every)
    return read_store(kind, spark, folder, store)


def weather_store_stream(spark: SparkSession, folder: str, store: str | None = None,
                         max_files_per_trigger: int | None = FILES_PER_BATCH,
                         compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Bring the stored daily weather table up to date with the landed weather responses."""
    return _catch_up("weather", spark, folder, store, max_files_per_trigger, compact_every)


def crash_store_stream(spark: SparkSession, folder: str, store: str | None = None,
                       max_files_per_trigger: int | None = FILES_PER_BATCH,
                       compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Bring the stored crash table up to date with the landed crash lists (by case and year)."""
    return _catch_up("crashes", spark, folder, store, max_files_per_trigger, compact_every)


def ozone_store_stream(spark: SparkSession, folder: str, store: str | None = None,
                       max_files_per_trigger: int | None = FILES_PER_BATCH,
                       compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Bring the stored daily ozone readings up to date with the landed sensor pages."""
    return _catch_up("ozone", spark, folder, store, max_files_per_trigger, compact_every)


def case_dates_stream(spark: SparkSession, folder: str, store: str | None = None,
                      max_files_per_trigger: int | None = FILES_PER_BATCH,
                      compact_every: int | None = COMPACT_EVERY) -> DataFrame:
    """Add released crash dates to the case-date store as detail lookups land (append-only)."""
    return _catch_up("case_dates", spark, folder, store, max_files_per_trigger, compact_every)
