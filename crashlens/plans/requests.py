"""What to ask the outside services next: requests for everything the landed data still lacks.

Missing days and years are merged into unbroken runs, so that one request covers each. ``write_fetch_requests`` writes one request
table per source with the address of each request, ready for ``crashlens.sources.lookup.bulk_lookup``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.audits import coverage_gaps
from crashlens.operators.gaps import unbroken_runs
from crashlens.plans.audits import DATA_SPAN
from crashlens.plans.inputs import Inputs
from crashlens.sources import lookup, responses

REQUESTS = ("source string, area_id bigint, latitude double, longitude double, start_date date, end_date date, state_code int, "
            "county_code int, from_year int, to_year int, sensor_id bigint, page int")
Span = tuple[dt.date, dt.date]


def weather_requests(i: Inputs, span: Span = DATA_SPAN) -> DataFrame:
    """One request per area and unbroken run of days without stored weather."""
    gaps = coverage_gaps(i.areas.select("area_id"), i.weather, ["area_id"], "date", *span)
    runs = unbroken_runs(gaps, ["area_id"], "date", F.unix_date("date"), "start_date", "end_date")
    return runs.join(i.areas.select("area_id", "latitude", "longitude", "timezone"), "area_id")


def crash_requests(i: Inputs, span: Span = DATA_SPAN) -> DataFrame:
    """One request per county and unbroken run of case years that no accepted response covers, be its list empty or not."""
    keys, first, last = ["state_code", "county_code"], span[0].year, span[1].year
    low, high = F.greatest("from_year", F.lit(first)), F.least("to_year", F.lit(last))
    covered = i.accepted("crash_payloads", responses.classify_crash).where(low <= high).select(
        *keys, F.explode(F.sequence(low, high)).alias("year"))
    years = i.areas.select(*keys).dropna().distinct().select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    return unbroken_runs(years.join(covered, [*keys, "year"], "left_anti"), keys, "year", F.col("year"), "from_year", "to_year")


def sensor_requests(i: Inputs) -> DataFrame:
    """One request per chosen sensor and page never answered, up to the page after the last one that held readings."""
    pages = i.accepted("sensor_pages", responses.classify_sensor).where("page >= 1").select(
        "sensor_id", "page", (F.size("parsed.results") > 0).alias("filled")).groupBy("sensor_id", "page").agg(F.max("filled").alias("filled"))
    ends = pages.where("filled").groupBy("sensor_id").agg(F.max("page").alias("last"))
    wanted = i.area_sensor_ids().join(ends, "sensor_id", "left").select(
        "sensor_id", F.explode(F.sequence(F.lit(1), F.coalesce("last", F.lit(0)) + 1)).alias("page"))
    return wanted.join(pages, ["sensor_id", "page"], "left_anti")


def fetch_requests(spark: SparkSession, folder: str, span: Span = DATA_SPAN) -> DataFrame:
    """The next requests for weather, crash lists and sensor pages; columns that a source does not use are NULL."""
    i = Inputs(spark, folder)
    out = spark.createDataFrame([], REQUESTS)
    for source, rows in (("weather", weather_requests(i, span).drop("timezone")), ("crash", crash_requests(i, span)),
                         ("sensor", sensor_requests(i))):
        out = out.unionByName(rows.withColumn("source", F.lit(source)), allowMissingColumns=True)
    return out


def write_fetch_requests(spark: SparkSession, folder: str, out: str, span: Span = DATA_SPAN, page_limit: int = 1000) -> None:
    """Write the request tables ``<out>/weather``, ``<out>/crash`` and ``<out>/sensor``, each request with its ``url``."""
    i = Inputs(spark, folder)
    tables = {
        "weather": weather_requests(i, span).withColumn("url", lookup.weather_url()),
        "crash": crash_requests(i, span).withColumn("url", lookup.crash_list_url()),
        "sensor": sensor_requests(i).withColumn("page_limit", F.lit(page_limit)).withColumn("url", lookup.sensor_page_url()),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{out.rstrip('/')}/{name}")
