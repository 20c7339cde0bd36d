"""The job's inputs and the stored tables derived from them, built lazily.

``Inputs(spark, folder)`` reads the landed tables under ``folder`` and exposes
each derived table as a DataFrame plan. Nothing runs until a job triggers an
action, and every job sees one plan, which lets Catalyst prune columns and push
filters down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import schemas as S
from crashlens.operators import conditions, enrich, flatten, latest
from crashlens.sources import responses
from crashlens.sources.landed import landed_path, read_landed, read_or_empty

WEATHER_MEASURES = S.WEATHER_MEASURES
OZONE_MEASURES = ["mean_ozone_ppm", "min_ozone_ppm", "max_ozone_ppm"]


class Inputs:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    # -- landed tables -------------------------------------------------------
    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.folder, name)

    @cached_property
    def areas(self) -> DataFrame:
        return self.landed("areas")

    @cached_property
    def air_sensors(self) -> DataFrame:
        return self.landed("air_sensors")

    @cached_property
    def case_cache(self) -> DataFrame:
        return read_or_empty(self.spark, landed_path(self.folder, "case_cache"),
                             S.CASE_SPECIFICS_TABLE)

    # -- validated responses -------------------------------------------------
    @cached_property
    def weather_classified(self) -> DataFrame:
        return responses.classify_weather(self.landed("weather_payloads"))

    @cached_property
    def crash_classified(self) -> DataFrame:
        return responses.classify_crash(self.landed("crash_payloads"))

    @cached_property
    def detail_classified(self) -> DataFrame:
        return responses.classify_detail(self.landed("detail_payloads"))

    @cached_property
    def sensor_classified(self) -> DataFrame:
        return responses.classify_sensor(self.landed("sensor_pages"))

    def classified(self) -> dict[str, DataFrame]:
        return {"weather": self.weather_classified, "crash": self.crash_classified,
                "detail": self.detail_classified, "sensor": self.sensor_classified}

    # -- accepted responses --------------------------------------------------
    def accepted(self, name: str, classify) -> DataFrame:
        """Accepted responses of one source. Only status-200 rows can be accepted, so
        that test reaches the Parquet scan and no error body is ever parsed."""
        ok = self.landed(name).where(F.col("status") == 200)
        return responses.accepted(classify(ok))

    # -- flattened responses -------------------------------------------------
    def weather_flat(self, distinct_responses: bool = True) -> DataFrame:
        return flatten.weather_flatten(
            self.accepted("weather_payloads", responses.classify_weather), distinct_responses)

    def crash_flat(self, distinct_responses: bool = True) -> DataFrame:
        return flatten.crashes_normalize(
            self.accepted("crash_payloads", responses.classify_crash), distinct_responses)

    def detail_dates(self, distinct_responses: bool = True) -> DataFrame:
        return flatten.case_dates_extract(
            self.accepted("detail_payloads", responses.classify_detail), distinct_responses)

    @cached_property
    def released_cases(self) -> DataFrame:
        return flatten.released_cases(self.accepted(
            "detail_payloads", lambda df: responses.classify_detail(df, S.SCENE_BODY)))

    def ozone_flat(self, distinct_responses: bool = True) -> DataFrame:
        return flatten.ozone_flatten(
            self.accepted("sensor_pages", responses.classify_sensor), distinct_responses)

    # -- stored tables -------------------------------------------------------
    @cached_property
    def weather(self) -> DataFrame:
        return latest.weather_latest(self.weather_flat(distinct_responses=False))

    @cached_property
    def crashes(self) -> DataFrame:
        return latest.crash_latest(self.crash_flat(distinct_responses=False), self.areas)

    @cached_property
    def ozone(self) -> DataFrame:
        return latest.ozone_latest(self.ozone_flat(distinct_responses=False))

    @cached_property
    def pending(self) -> DataFrame:
        return enrich.pending_cases(self.crashes, self.case_cache)

    @cached_property
    def case_dates(self) -> DataFrame:
        return enrich.incremental_case_dates(self.case_cache, self.pending,
                                             self.detail_dates(distinct_responses=False))

    # -- report inputs -------------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        return conditions.newly_dated_crashes(self.crashes, self.case_cache, self.detail_dates(distinct_responses=False))

    @cached_property
    def weather_series(self) -> DataFrame:
        return self.weather.select("area_id", "date", *WEATHER_MEASURES)

    @cached_property
    def ozone_series(self) -> DataFrame:
        return conditions.ozone_series(self.ozone, self.areas)

    def area_sensor_ids(self) -> DataFrame:
        return self.areas.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
