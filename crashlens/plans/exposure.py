"""Exposure jobs: how crashes depend on rain and ozone, and what was reported at the scene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import conditions, daily, exposure
from crashlens.plans.inputs import WEATHER_MEASURES, Inputs


def first_rain_crash_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes on wet days by the number of dry days before."""
    i = Inputs(spark, folder)
    return exposure.crashes_by_dry_spell(i.weather, daily.daily_crash_counts(i.pairs))


def road_wet_risk(spark: SparkSession, folder: str) -> DataFrame:
    """For every road, how much more often it sees crashes on wet days than on dry days."""
    i = Inputs(spark, folder)
    crash_weather = conditions.attach_conditions(i.pairs, i.weather_series, "date", WEATHER_MEASURES)
    return exposure.wet_risk_by_road(crash_weather, i.weather)


def matched_exposure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Crash rate ratios of wet and high-ozone days against comparable days."""
    i = Inputs(spark, folder)
    return exposure.matched_rate_ratios(
        daily.area_daily_conditions(i.weather, i.ozone_series, daily.daily_crash_counts(i.pairs)))


def reported_vs_measured_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Measured precipitation bands by the weather reported at the scene."""
    i = Inputs(spark, folder)
    cases = exposure.measured_cases(i.released_cases, i.crashes, i.weather, "reported_weather")
    return exposure.shares(cases, "reported_weather", "precipitation_buckets", "crashes")


def injury_severity_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Persons in crashes by injury severity and precipitation band."""
    i = Inputs(spark, folder)
    cases = exposure.measured_cases(i.released_cases, i.crashes, i.weather, "injuries")
    persons = cases.select("precipitation_buckets", F.explode("injuries").alias("injury_severity"))
    return exposure.shares(persons, "precipitation_buckets", "injury_severity", "persons")
