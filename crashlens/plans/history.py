"""Both headline band reports as they stood at past dates.

Every landed response is parsed once. Of the versions fetched between two of the dates the latest counts, from the later date on until
the next version. Only then is a row repeated for its dates, with the few columns that the reports use, and the date becomes a leading
key of every join and report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.bands import ozone_band, precip_band
from crashlens.operators import conditions, enrich, latest
from crashlens.plans.inputs import Inputs

QUARTERS = [dt.date(2024 + q // 4, q % 4 * 3 + 1, 1) for q in range(1, 9)]
BY = ["as_of"]


def stored_at(rows: DataFrame, dates: Sequence[dt.date], keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The table of latest versions at the first moment (UTC) of each of ``dates``, which ascend (column ``as_of``).

    A key has at most one version between two dates, so the windows are as small as the list of dates.
    """
    starts = F.array(*[F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)) for d in dates])
    begun = F.size(F.filter(starts, lambda start: start <= F.col("fetched_at")))  # dates that never see the row
    fetched = rows.dropna(subset=["fetched_at", *keys]).withColumn("begun", begun).where(F.col("begun") < len(dates))
    versions = latest.latest_per_key(fetched, [*keys, "begun"], values, keep_order=True)
    following = F.lead("begun", 1, len(dates)).over(Window.partitionBy(*keys).orderBy("begun"))
    days = F.slice(F.array(*[F.lit(d) for d in dates]), F.col("begun") + 1, F.col("following") - F.col("begun"))
    return versions.withColumn("following", following).select(F.explode(days).alias("as_of"), *keys, *latest.ORDER, *values)


def report_history(spark: SparkSession, folder: str, dates: Sequence[dt.date] = QUARTERS) -> DataFrame:
    """Crash frequency and severity per past date, measure (``precip`` or ``ozone``) and band."""
    i, dates = Inputs(spark, folder), sorted(set(dates))
    crashes = latest.with_areas(stored_at(i.crash_flat(False), dates, ["state_case", "year"], latest.CRASH_VALUES), i.areas, BY)
    released = stored_at(i.detail_dates(False), dates, ["state_case", "case_year"], ["year", "month", "day"])
    new_dates = enrich.new_case_dates(enrich.pending_cases(crashes, i.case_cache, BY), released, BY)
    always = i.case_cache.select(F.explode(F.array(*[F.lit(d) for d in dates])).alias("as_of"), "*")
    pairs = conditions.dated_crashes(crashes, always.unionByName(new_dates), BY)

    weather = stored_at(i.weather_flat(False), dates, ["area_id", "date"], latest.WEATHER_VALUES)
    ozone = conditions.ozone_series(stored_at(i.ozone_flat(False), dates, ["sensor_id", "datetime"], latest.OZONE_VALUES), i.areas, BY)
    days = conditions.banded_days(weather, pairs, "date", "precip_sum", precip_band(F.col("precip_sum")), "band", BY).withColumn(
        "measure", F.lit("precip")).unionByName(conditions.banded_days(
            ozone, pairs, "datetime", "mean_ozone_ppm", ozone_band(F.col("mean_ozone_ppm")), "band", BY).withColumn("measure", F.lit("ozone")))
    return conditions.condition_frequency(days, "band", by=["as_of", "measure"])
