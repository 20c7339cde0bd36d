"""Data-quality audits over the stored tables and the landed responses.

Keys are declared but never enforced, so these reports make breaches visible
instead of silently removing rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.values import date_from_text, date_text
from crashlens.operators.joins import join_growing

def key_report(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Duplicate key values and rows with a NULL key part of one table, in one aggregate.

    ``key_value`` is the key as text, composite parts joined with ``|``; rows with
    any NULL part share one NULL key group, reported once as ``null_key``.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    key_value = F.when(~any_null, F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    counts = df.groupBy(key_value.alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    flagged = counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
    kind = F.when(F.col("key_value").isNull(), "null_key").otherwise("duplicate")
    return flagged.select(F.lit(table_name).alias("table_name"), kind.alias("kind"),
                          "key_value", "row_count")


def orphan_report(child: DataFrame, parent: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-null child keys with no parent row, with the child rows holding each."""
    present = parent.select(key).where(F.col(key).isNotNull())
    return (join_growing(child.where(F.col(key).isNotNull()), present, key, "left_anti")
            .groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), F.lit("orphan").alias("kind"),
                    F.col(key).alias("key_value"), "row_count"))


def case_number_reuse(crashes: DataFrame) -> DataFrame:
    """Case numbers that occur with two or more distinct years, with those years in order."""
    years = (crashes.where(F.col("year").isNotNull())
             .groupBy("state_case").agg(F.sort_array(F.collect_set("year")).alias("years")))
    return (years.where(F.size("years") >= 2)
            .select("state_case", "years", F.size("years").cast("bigint").alias("n_years")))


def invalid_case_dates(case_dates: DataFrame) -> DataFrame:
    """Stored dates that are not a real calendar day and so can never meet a measured day."""
    two_digits = r"\A[0-9]{2}\z"
    rows = case_dates.where(F.col("state_case").isNotNull())
    valid = (F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
             & F.col("month").rlike(two_digits) & F.col("day").rlike(two_digits)
             & date_from_text(date_text(F.col("year"), F.col("month"), F.col("day"))).isNotNull())
    return rows.where(~F.coalesce(valid, F.lit(False))).select("state_case", "year", "month", "day")


def weather_revisions(flat: DataFrame) -> DataFrame:
    """Area-days whose fetched weather values differ between fetches."""
    values = F.struct("temp_max_F", "temp_min_F", "precip_sum", "rain_sum", "snowfall_sum")
    agg = (flat.where(F.col("date").isNotNull()).groupBy("area_id", "date")
           .agg(F.count_distinct(values).alias("n_versions"),
                F.count_distinct("response_id").alias("n_fetches")))
    return agg.where(F.col("n_versions") >= 2)


def units_audit(ozone: DataFrame, areas: DataFrame) -> DataFrame:
    """Parameter names and units carried by each sensor's stored readings."""
    area_sensors = (areas.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
                    .withColumn("area_sensor", F.lit(True)))
    agg = ozone.groupBy("sensor_id", "name", "units").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("datetime").alias("first_day"),
        F.max("datetime").alias("last_day"))
    joined = agg.join(area_sensors, "sensor_id", "left")
    return joined.select("sensor_id", "name", "units", "n_days", "first_day", "last_day",
                         F.coalesce("area_sensor", F.lit(False)).alias("area_sensor"))


def calendar(owners: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every owner row repeated once per day of ``[start, end]`` as column ``date``."""
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return owners.select("*", F.explode(days).alias("date"))


def coverage_gaps(owners: DataFrame, stored: DataFrame, keys: Sequence[str], stored_day: str,
                  start: dt.date, end: dt.date) -> DataFrame:
    """Days of the span for which ``stored`` has no row for the owner's keys."""
    have = stored.select(*keys, F.col(stored_day).alias("date"))
    return join_growing(calendar(owners, start, end), have, [*keys, "date"], "left_anti")


def county_year_counts(crashes: DataFrame) -> DataFrame:
    """Stored crashes, fatalities and vehicles per state, county and case year."""
    return crashes.groupBy("state_code", "county_code", "year").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.coalesce(F.sum("fatals"), F.lit(0)).alias("fatals"),
        F.coalesce(F.sum("vehicles"), F.lit(0)).alias("vehicles"))


def approx_distinct_cases(flat: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct case numbers per state and case year.

    Sketches merge map-side, so repeated listings and a hot state cost one sketch
    per split; a relative standard deviation of 1% keeps estimates well inside 5%.
    """
    rows = flat.where(F.col("state_case").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy("state_code", "year").agg(
        F.approx_count_distinct("state_case", relative_sd).cast("double").alias("approx_cases"))
