"""Crash risk of wet and high-ozone days: dry spells, roads, matched days, and conditions reported at the scene."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.bands import OZONE_BANDS, precip_band
from crashlens.functions.values import date_from_text, date_text
from crashlens.operators.joins import join_growing
from crashlens.operators.latest import latest_per_key


def dry_days_before_rain(weather: DataFrame) -> DataFrame:
    """``area_id, date, dry_days`` of every wet day: the days without rain right before it.

    dry_days is NULL when the spell begins at a day without a usable measurement. The windows hold one
    area's days, so their size is bounded by the calendar.
    """
    by_day = Window.partitionBy("area_id").orderBy("date")
    rain = F.col("precip_sum")
    days = weather.select("area_id", "date", "precip_sum", F.coalesce(
        F.lag("date").over(by_day) < F.date_sub("date", 1), F.lag("date").over(by_day).isNull()).alias("after_gap"))
    # where a spell that reaches back to this row ends, and whether with rain
    end = F.when(F.coalesce(rain != 0, F.lit(True)), F.struct("date", F.coalesce(rain > 0, F.lit(False)).alias("wet"))).when(
        F.col("after_gap"), F.struct("date", F.lit(False).alias("wet")))
    before = F.last(end, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return days.withColumn("end", before).where(rain > 0).select("area_id", "date", F.when(
        ~F.col("after_gap") & F.col("end.wet"), F.date_diff("date", "end.date") - 1).alias("dry_days"))


def crashes_by_dry_spell(weather: DataFrame, counts: DataFrame) -> DataFrame:
    """Wet days and their crashes by the length of the dry spell before; ``counts`` are daily crash counts."""
    wet = join_growing(dry_days_before_rain(weather), counts.select("area_id", "date", "crashes", "fatals"), ["area_id", "date"], "left")
    return wet.groupBy("dry_days").agg(
        F.count(F.lit(1)).alias("wet_days"),
        F.coalesce(F.sum("crashes"), F.lit(0)).alias("crashes"),
        F.coalesce(F.sum("fatals"), F.lit(0)).alias("fatals"),
    ).withColumn("crashes_per_day", F.col("crashes") / F.col("wet_days"))


def road_name(text: Column) -> Column:
    """A road's name in lower case with single spaces; NULL if nothing is left."""
    name = F.btrim(F.regexp_replace(F.lower(text), " +", " "), F.lit(" "))
    return F.when(name != "", name)


def wet_risk_by_road(crash_weather: DataFrame, weather: DataFrame) -> DataFrame:
    """Per area and road, crashes on wet and dry days and the ratio of their daily rates.

    The ratio is NULL without wet days, dry days or crashes on dry days.
    """
    wet, dry = F.col("precip_sum") > 0, F.col("precip_sum") == 0
    roads = crash_weather.where(wet | dry).select("area_id", road_name(F.col("road_occurred")).alias("road"), "precip_sum").where(
        "road is not null").groupBy("area_id", "road").agg(F.count_if(wet).alias("wet_crashes"), F.count_if(dry).alias("dry_crashes"))
    days = weather.groupBy("area_id").agg(F.count_if(wet).alias("wet_days"), F.count_if(dry).alias("dry_days"))
    usable = (F.col("wet_days") > 0) & (F.col("dry_days") > 0) & (F.col("dry_crashes") > 0)
    return roads.join(days, "area_id").select("*", F.when(
        usable, F.expr("(wet_crashes / wet_days) / (dry_crashes / dry_days)")).alias("wet_rate_ratio"))


def matched_rate_ratios(daily: DataFrame) -> DataFrame:
    """Mantel-Haenszel crash rate ratios of wet and of high-ozone days, one row each.

    ``daily`` has one row per area and day. Exposed days are compared with other days of the same area, month and
    weekday. The ratio and its 95 % interval are NULL when either weighted sum is zero.
    """
    high = OZONE_BANDS[-1].low
    exposures = {"wet": F.when(F.col("precip_sum") >= 0, F.col("precip_sum") > 0), "ozone": F.col("mean_ozone_ppm") >= high}
    rows = daily.select("area_id", F.trunc("date", "month").alias("month"), F.weekday("date").alias("weekday"), "crashes", F.explode(
        F.array(*(F.struct(F.lit(k).alias("exposure"), v.alias("exposed")) for k, v in exposures.items()))).alias("x"))
    on, off = F.col("x.exposed"), ~F.col("x.exposed")
    strata = rows.where("x.exposed is not null").groupBy("x.exposure", "area_id", "month", "weekday").agg(
        F.count_if(on).alias("n1"), F.count_if(off).alias("n0"),
        F.sum(F.when(on, F.col("crashes")).otherwise(0)).alias("a"), F.sum(F.when(off, F.col("crashes")).otherwise(0)).alias("b"))
    sums = {"exposed_days": "n1", "exposed_crashes": "a", "other_days": "n0", "other_crashes": "b", "s1": "a * n0 / (n1 + n0)",
            "s0": "b * n1 / (n1 + n0)", "v": "(a + b) * n1 * n0 / ((n1 + n0) * (n1 + n0))"}
    # an aggregate without keys has a row even if there are no days
    totals = strata.agg(*(F.struct(F.lit(k).alias("exposure"), *(
        F.coalesce(F.sum(F.when(F.col("exposure") == k, F.expr(sql))), F.lit(0)).alias(name) for name, sql in sums.items())
    ).alias(k) for k in exposures))
    ratio, spread = F.when((F.col("s1") > 0) & (F.col("s0") > 0), F.col("s1") / F.col("s0")), F.expr("1.96 * sqrt(v / (s1 * s0))")
    return totals.select(F.inline(F.array(*exposures))).select(
        "exposure", "exposed_days", "exposed_crashes", "other_days", "other_crashes", ratio.alias("rate_ratio"),
        F.when(ratio.isNotNull(), ratio * F.exp(-spread)).alias("ci_low"),
        F.when(ratio.isNotNull(), ratio * F.exp(spread)).alias("ci_high"))


def measured_cases(cases: DataFrame, crashes: DataFrame, weather: DataFrame, value: str) -> DataFrame:
    """``value`` of each released case with the precipitation band of its area's day.

    Of several documents for a case the latest counts. Cases without an area, a real date or a measured day drop out.
    """
    latest = latest_per_key(cases, ["state_case", "case_year"], ["year", "month", "day", value])
    dated = latest.select("state_case", "case_year", date_from_text(date_text(
        F.col("year"), F.col("month"), F.col("day"))).alias("date"), value)
    places = crashes.select("state_case", F.col("year").alias("case_year"), "area_id")
    placed = join_growing(dated, places, ["state_case", "case_year"])
    return join_growing(placed, weather.select("area_id", "date", "precip_sum"), ["area_id", "date"]).select(value, precip_band(F.col("precip_sum")).alias("precipitation_buckets"))


def shares(df: DataFrame, whole: str, part: str, count: str) -> DataFrame:
    """Rows per (``whole``, ``part``) as column ``count``, and their share of all rows with the same ``whole``."""
    counted = df.groupBy(whole, part).agg(F.count(F.lit(1)).alias(count))
    return counted.withColumn("share", F.col(count) / F.sum(count).over(Window.partitionBy(whole)))
