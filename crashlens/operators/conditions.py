"""Crashes against daily conditions: the six report views as three general operators.

* ``attach_conditions``  - each dated crash with its area's measures of that day (inner)
* ``days_with_crashes``  - each measured day of an area with the crashes of that day (left)
* ``condition_frequency`` - crash frequency and severity per condition band

A *daily series* is a DataFrame keyed by ``(area_id, <day column>)`` holding one
row per area and day (weather, or an area's ozone sensor readings). Crashes meet
a day through their stored case date: the case number alone links a crash to its
date rows, and the date text ``year-month-day`` must equal the day's
``YYYY-MM-DD`` text, so a date with day 99 never meets a day.

``condition_frequency`` does not expand the by-day listing. It first rolls the
dated crashes up per area and day (a partial aggregate, small and skew-proof),
joins that rollup one-to-one to the series, and only then groups by band. The
counts equal those over the listing: a day adds ``max(crashes, 1)`` rows to
``total_days`` and ``crashes`` to ``crash_count``, and means are rebuilt from
sums and non-null counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.values import date_from_text, date_text
from crashlens.operators.joins import join_growing
from crashlens.operators.latest import latest_per_key

CRASH_COLUMNS = ["city", "county", "state", "fatals", "road_occurred", "vehicles"]
# What crashes_per_day counts.
ROLLUP = ["crashes", "fatals_sum", "fatals_n", "vehicles_sum", "vehicles_n"]


def dated_crashes(crashes: DataFrame, case_dates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Crash/date pairs whose date is a real day: ``area_id, state_case, date`` and crash columns.

    ``crashes`` rows without an area and date rows without a case number take no
    part. A case number reused across years takes every date stored for it. With ``by`` columns,
    which both tables then have, only rows that agree in them meet.
    """
    located = crashes.where(F.col("area_id").isNotNull()).select(
        *by, "area_id", "state_case", *CRASH_COLUMNS)
    days = _real_days(case_dates, *by)
    return join_growing(located, days, [*by, "state_case"]).select(*by, "area_id", "state_case", "date", *CRASH_COLUMNS)


def _real_days(dates: DataFrame, *more: str) -> DataFrame:
    """``state_case, date`` (and ``more`` columns) of the date rows that name a case and a real day."""
    day = date_from_text(date_text(F.col("year"), F.col("month"), F.col("day")))
    return dates.select(*more, "state_case", day.alias("date")).where(F.col("state_case").isNotNull() & F.col("date").isNotNull())


def newly_dated_crashes(crashes: DataFrame, case_cache: DataFrame, extracted: DataFrame) -> DataFrame:
    """``dated_crashes`` over the case-date table extended by this run's released dates, from one pass over ``crashes``.

    A case without a stored date takes the one released for its smallest year (see ``operators.enrich``). That year is
    worked out beside the crash rows, so the crash table is not read once more to find out which cases are pending.
    """
    known = case_cache.select("state_case").where(F.col("state_case").isNotNull())
    released = latest_per_key(join_growing(extracted, known, "state_case", "left_anti"), ["state_case", "case_year"], ["year", "month", "day"])
    days = _real_days(case_cache.withColumn("case_year", F.lit(None).cast("int")), "case_year").unionByName(_real_days(released, "case_year"))
    first_year = F.min("year").over(Window.partitionBy("state_case"))
    listed = crashes.select("area_id", "state_case", *CRASH_COLUMNS, first_year.alias("first_year")).where(F.col("area_id").isNotNull())
    meets = F.col("case_year").isNull() | (F.col("case_year") == F.col("first_year"))
    return join_growing(listed, days, "state_case").where(meets).select("area_id", "state_case", "date", *CRASH_COLUMNS)


def ozone_series(ozone: DataFrame, areas: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each area's ozone readings: rows of its chosen sensor, renamed to the report's names."""
    chosen = areas.where(F.col("sensor_id").isNotNull()).select("area_id", "sensor_id")
    return ozone.join(chosen, "sensor_id").select(
        *by, "area_id", "datetime",
        F.col("mean_values").alias("mean_ozone_ppm"),
        F.col("minimum_value").alias("min_ozone_ppm"),
        F.col("maximum_value").alias("max_ozone_ppm"))


def attach_conditions(pairs: DataFrame, series: DataFrame, day: str,
                      measures: Sequence[str]) -> DataFrame:
    """Each dated crash with the series row of its area and day; crashes without one drop out."""
    right = series.select("area_id", F.col(day).alias("date"), *measures)
    joined = join_growing(pairs, right, ["area_id", "date"])
    return joined.select("area_id", "state_case", F.col("date").alias(day), *CRASH_COLUMNS, *measures)


def days_with_crashes(series: DataFrame, pairs: DataFrame, day: str,
                      measures: Sequence[str]) -> DataFrame:
    """Every series row with each crash of its area and day, or once with NULL crash columns."""
    left = series.select("area_id", F.col(day).alias("date"), *measures)
    # an outer join could not split the crashes of one busy area and day over tasks, an inner join can
    free = join_growing(left, pairs.select("area_id", "date").distinct(), ["area_id", "date"], "left_anti")
    joined = join_growing(left, pairs, ["area_id", "date"]).unionByName(free, allowMissingColumns=True)
    return joined.select("area_id", F.col("date").alias(day), *measures, "state_case", *CRASH_COLUMNS)


def crashes_per_day(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per area and day: crash rows and the sums and non-null counts of fatalities and vehicles."""
    return pairs.groupBy(*by, "area_id", "date").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.sum("fatals").alias("fatals_sum"),
        F.count("fatals").alias("fatals_n"),
        F.sum("vehicles").alias("vehicles_sum"),
        F.count("vehicles").alias("vehicles_n"),
    )


def banded_days(series: DataFrame, pairs: DataFrame, day: str, measure: str,
                band: Column, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per series row: its band and the rollup of its crashes (0 when none)."""
    return banded_rollup(series, crashes_per_day(pairs, by), day, measure, band, label, by)


def banded_rollup(series: DataFrame, per_day: DataFrame, day: str, measure: str,
                  band: Column, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Like banded_days, from crashes already rolled up by ``crashes_per_day``."""
    left = series.select(*by, "area_id", F.col(day).alias("date"), F.col(measure))
    joined = join_growing(left, per_day, [*by, "area_id", "date"], "left")
    return joined.select(*by, "area_id", "date", band.alias(label), *[F.coalesce(c, F.lit(0)).alias(c) for c in ROLLUP])


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def condition_frequency(banded: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Crash frequency and severity per band (and per ``by`` columns), joined-row denominator.

    ``total_days`` counts rows of the by-day listing, so a day with three crashes
    counts three times and ``crash_freq`` stays within 0..1.
    """
    agg = banded.groupBy(*by, label).agg(
        F.sum("crashes").alias("crash_count"),
        F.sum(F.greatest(F.col("crashes"), F.lit(1))).alias("total_days"),
        F.sum("fatals_sum").alias("fs"), F.sum("fatals_n").alias("fn"),
        F.sum("vehicles_sum").alias("vs"), F.sum("vehicles_n").alias("vn"))
    return agg.select(
        *by, label, "crash_count", "total_days",
        (F.col("crash_count") / F.col("total_days")).alias("crash_freq"),
        _ratio(F.col("fs"), F.col("fn")).alias("avg_fatals"),
        _ratio(F.col("vs"), F.col("vn")).alias("avg_vehicles_involved"))


def frequency_per_distinct_day(banded: DataFrame, label: str) -> DataFrame:
    """Crashes per distinct area-day in each band (may exceed 1)."""
    agg = banded.groupBy(label).agg(
        F.sum("crashes").alias("crash_count"),
        # The series holds one row per area and day, so its rows are the distinct days.
        F.count(F.lit(1)).alias("distinct_days"))
    return agg.select(label, "crash_count", "distinct_days",
                      (F.col("crash_count") / F.col("distinct_days")).alias("crashes_per_day"))


def order_report(report: DataFrame, label: str) -> DataFrame:
    """Most frequent band first; ties by label, the NULL band last."""
    return report.orderBy(F.desc("crash_freq"), F.asc_nulls_last(label))
