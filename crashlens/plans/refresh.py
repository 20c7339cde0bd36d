"""The whole batch run: validate, flatten, enrich, store, and define the report views.

``refresh_crash_conditions`` writes four tables under a warehouse folder. Each landed source has an upsert store
there (see ``crashlens.streaming.stores``), so a run parses only responses that are new, and rows of
earlier runs stay when their landed files are archived:

* ``weather``, ``crashes``, ``gtech_ozone`` are published from their stores;
* ``case_specifics`` starts as the landed case-date table and is only appended to: a run adds the released dates
  of crashes that it lacks. A run after a stopped one adds whatever is still missing.

Rejected responses go to ``quarantine``. If the weather, crash-list or sensor
source has no accepted response, nothing is written and the run fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import schemas as S
from crashlens.functions.bands import ozone_band, precip_band
from crashlens.operators import conditions as C
from crashlens.operators import enrich
from crashlens.plans.inputs import OZONE_MEASURES, WEATHER_MEASURES, Inputs
from crashlens.session import work_path
from crashlens.sources import responses
from crashlens.sources.landed import read_or_empty
from crashlens.streaming.stores import KINDS, read_store, released_dates, update_store
from crashlens.streaming.upsert_log import quarantine

STORED = {
    "weather": S.WEATHER_TABLE,
    "crashes": S.CRASHES_TABLE,
    "case_specifics": S.CASE_SPECIFICS_TABLE,
    "gtech_ozone": S.OZONE_TABLE,
}
VIEW_NAMES = ["crash_weather", "weather_crashes_by_day", "crashes_precip_freq", "crash_ozone",
              "ozone_crashes_by_day", "crashes_ozone_freq"]


class MissingSourceError(RuntimeError):
    """A main source has no accepted response, so the run must not write anything."""


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _columns(ddl: str) -> list[str]:
    return [part.split()[0] for part in ddl.split(",")]


def read_stored(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored table with its declared schema (an empty one if it was never written)."""
    return read_or_empty(spark, table_path(warehouse, name), STORED[name])


def register_views(spark: SparkSession, warehouse: str) -> list[str]:
    """Register the stored tables and the six report views as temporary views.

    Registering only defines plans: no data is read until a view is queried.
    """
    tables = {name: read_stored(spark, warehouse, name) for name in STORED}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    areas = read_or_empty(spark, table_path(warehouse, "areas"), S.LANDED_DDL["areas"])
    pairs = C.dated_crashes(tables["crashes"], tables["case_specifics"])
    weather = tables["weather"].select("area_id", "date", *WEATHER_MEASURES)
    ozone = C.ozone_series(tables["gtech_ozone"], areas)
    precip = C.banded_days(weather, pairs, "date", "precip_sum",
                           precip_band(F.col("precip_sum")), "precipitation_buckets")
    ozone_b = C.banded_days(ozone, pairs, "datetime", "mean_ozone_ppm",
                            ozone_band(F.col("mean_ozone_ppm")), "ozone_buckets")
    views = {
        "crash_weather": C.attach_conditions(pairs, weather, "date", WEATHER_MEASURES),
        "weather_crashes_by_day": C.days_with_crashes(weather, pairs, "date", WEATHER_MEASURES),
        "crashes_precip_freq": C.order_report(
            C.condition_frequency(precip, "precipitation_buckets"), "precipitation_buckets"),
        "crash_ozone": C.attach_conditions(pairs, ozone, "datetime", OZONE_MEASURES),
        "ozone_crashes_by_day": C.days_with_crashes(ozone, pairs, "datetime", OZONE_MEASURES),
        "crashes_ozone_freq": C.order_report(
            C.condition_frequency(ozone_b, "ozone_buckets"), "ozone_buckets"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def refresh(spark: SparkSession, folder: str, warehouse: str) -> dict[str, int]:
    """Run the batch job from the landed tables under ``folder`` into ``warehouse``."""
    i = Inputs(spark, folder)
    for source, classified in (("weather", i.weather_classified), ("crash", i.crash_classified),
                               ("sensor", i.sensor_classified)):
        if responses.accepted(classified).isEmpty():
            raise MissingSourceError(f"no accepted {source} response; nothing was written")

    stores = {kind: f"{warehouse}/stores/{kind}" for kind in KINDS}
    for kind, store in stores.items():
        update_store(kind, spark, folder, store)
    rejected = [quarantine(spark, store) for store in stores.values()]
    reduce(DataFrame.unionByName, rejected).write.mode("overwrite").parquet(table_path(warehouse, "quarantine"))
    i.areas.write.mode("overwrite").parquet(table_path(warehouse, "areas"))
    for name, kind in (("weather", "weather"), ("crashes", "crashes"), ("gtech_ozone", "ozone")):
        read_store(kind, spark, folder, stores[kind]).select(*_columns(STORED[name])).write.mode(
            "overwrite").parquet(table_path(warehouse, name))

    stored = read_stored(spark, warehouse, "case_specifics")
    unseeded = i.case_cache.select(*stored.columns).exceptAll(stored)  # all of it at first, or what a stopped run left
    pending = enrich.pending_cases(read_stored(spark, warehouse, "crashes"), stored.unionByName(unseeded))
    released = released_dates(spark, stores["case_dates"])
    unseeded.unionByName(enrich.new_case_dates(pending, released)).write.mode("append").parquet(
        table_path(warehouse, "case_specifics"))

    register_views(spark, warehouse)
    return {name: read_stored(spark, warehouse, name).count() for name in STORED}


def refresh_crash_conditions(spark: SparkSession, folder: str,
                             warehouse: str | None = None) -> DataFrame:
    """Run the batch job and return ``table_name, row_count`` for the four stored tables.

    Without ``warehouse`` the tables go to a new folder under the shared checkpoint root.
    """
    counts = refresh(spark, folder, warehouse or work_path(spark, "warehouse"))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)
