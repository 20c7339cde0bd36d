"""Range and page selection over the stored tables.

Fetching used to ask the services for a trailing date range and for one fixed
page of sensor readings. Here the same selections run over everything landed:
the date filters reach the scans, and paging numbers each sensor's days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.values import shift_years
from crashlens.plans.inputs import Inputs

# Run date of the landed fetches, used when a caller names none.
DEFAULT_AS_OF = dt.date(2024, 6, 30)
# Weather window: from three to two years before the run date, both ends included.
WEATHER_YEARS_BACK = (3, 2)
# Crash window: case years from three years before the run year through the run year.
CRASH_YEARS_BACK = 3
# One page of sensor readings: page size and page number (from 1).
PAGE_SIZE = 1000
PAGE_NUMBER = 2


def weather_window(as_of: dt.date) -> tuple:
    start_back, end_back = WEATHER_YEARS_BACK
    day = F.lit(as_of)
    return shift_years(day, -start_back), shift_years(day, -end_back)


def trailing_window_weather(spark: SparkSession, folder: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stored weather days from three to two years before ``as_of``."""
    start, end = weather_window(as_of)
    return Inputs(spark, folder).weather.where(F.col("date").between(start, end))


def trailing_window_crashes(spark: SparkSession, folder: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stored crashes whose case year lies in the three years before the run year or in it."""
    crashes = Inputs(spark, folder).crashes
    return crashes.where(F.col("year").between(as_of.year - CRASH_YEARS_BACK, as_of.year))


def trailing_window_ozone(spark: SparkSession, folder: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every area sensor's stored readings inside the weather window, from all landed pages."""
    i = Inputs(spark, folder)
    start, end = weather_window(as_of)
    in_window = i.ozone.where(F.col("datetime").between(start, end))
    return in_window.join(i.area_sensor_ids(), "sensor_id", "left_semi")


def sensor_page(spark: SparkSession, folder: str, page_size: int = PAGE_SIZE,
                page: int = PAGE_NUMBER) -> DataFrame:
    """Page ``page`` of each sensor's stored readings in day order, ``page_size`` days a page.

    The numbering window is partitioned by sensor, and a sensor holds at most one
    row per day, so a partition is bounded by the length of the record.
    """
    ozone = Inputs(spark, folder).ozone
    numbered = ozone.withColumn(
        "_n", F.row_number().over(Window.partitionBy("sensor_id").orderBy("datetime")))
    first = (page - 1) * page_size + 1
    return numbered.where(F.col("_n").between(first, page * page_size)).drop("_n")
