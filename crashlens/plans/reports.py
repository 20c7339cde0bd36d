"""Report jobs: crashes against the day's weather and ozone.

The six established reports (``crash_weather``, ``weather_crashes_by_day``,
``crashes_precip_freq`` and their ozone counterparts) plus per-area and
distinct-day variants and the band labels themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.bands import ozone_band, precip_band
from crashlens.operators import conditions as C
from crashlens.plans.inputs import OZONE_MEASURES, WEATHER_MEASURES, Inputs

PRECIP_LABEL = "precipitation_buckets"
OZONE_LABEL = "ozone_buckets"


def _precip_banded(inputs: Inputs) -> DataFrame:
    return C.banded_days(inputs.weather_series, inputs.pairs, "date", "precip_sum",
                         precip_band(F.col("precip_sum")), PRECIP_LABEL)


def _ozone_banded(inputs: Inputs) -> DataFrame:
    return C.banded_days(inputs.ozone_series, inputs.pairs, "datetime", "mean_ozone_ppm",
                         ozone_band(F.col("mean_ozone_ppm")), OZONE_LABEL)


def crash_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated crash with its own area's weather of that day."""
    i = Inputs(spark, folder)
    return C.attach_conditions(i.pairs, i.weather_series, "date", WEATHER_MEASURES)


def weather_crashes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored weather day of every area with its crashes, crash-free days kept."""
    i = Inputs(spark, folder)
    return C.days_with_crashes(i.weather_series, i.pairs, "date", WEATHER_MEASURES)


def crashes_precip_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Crash frequency and severity by precipitation band over all areas' weather days."""
    banded = _precip_banded(Inputs(spark, folder))
    return C.order_report(C.condition_frequency(banded, PRECIP_LABEL), PRECIP_LABEL)


def crash_ozone(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated crash with its area's ozone reading of that day."""
    i = Inputs(spark, folder)
    return C.attach_conditions(i.pairs, i.ozone_series, "datetime", OZONE_MEASURES)


def ozone_crashes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every ozone reading day of every area with its crashes, crash-free days kept."""
    i = Inputs(spark, folder)
    return C.days_with_crashes(i.ozone_series, i.pairs, "datetime", OZONE_MEASURES)


def crashes_ozone_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Crash frequency and severity by ozone band over all areas' reading days."""
    banded = _ozone_banded(Inputs(spark, folder))
    return C.order_report(C.condition_frequency(banded, OZONE_LABEL), OZONE_LABEL)


def area_precip_freq(spark: SparkSession, folder: str) -> DataFrame:
    """The precipitation-band report for every area separately."""
    banded = _precip_banded(Inputs(spark, folder))
    return C.condition_frequency(banded, PRECIP_LABEL, by=["area_id"])


def area_ozone_freq(spark: SparkSession, folder: str) -> DataFrame:
    """The ozone-band report for every area separately."""
    banded = _ozone_banded(Inputs(spark, folder))
    return C.condition_frequency(banded, OZONE_LABEL, by=["area_id"])


def precip_freq_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The precipitation-band report per area and calendar year of the weather day."""
    banded = _precip_banded(Inputs(spark, folder)).withColumn("year", F.year("date"))
    return C.condition_frequency(banded, PRECIP_LABEL, by=["area_id", "year"])


def precip_freq_distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation bands with crashes per distinct area-day."""
    return C.frequency_per_distinct_day(_precip_banded(Inputs(spark, folder)), PRECIP_LABEL)


def ozone_freq_distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ozone bands with crashes per distinct area-day."""
    return C.frequency_per_distinct_day(_ozone_banded(Inputs(spark, folder)), OZONE_LABEL)


def precip_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored weather day labelled with its precipitation band."""
    w = Inputs(spark, folder).weather
    return w.select("area_id", "date", "precip_sum",
                    precip_band(F.col("precip_sum")).alias(PRECIP_LABEL))


def ozone_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored daily sensor reading labelled with its ozone band."""
    o = Inputs(spark, folder).ozone
    return o.select("sensor_id", "datetime", "mean_values",
                    ozone_band(F.col("mean_values")).alias(OZONE_LABEL))
