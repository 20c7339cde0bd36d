"""Audit jobs: key breaches, reused case numbers, impossible dates, revisions, units,
coverage gaps, per-county counts and cheap distinct-case monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import audits
from crashlens.plans.inputs import Inputs

# Days the landed data is expected to cover.
DATA_SPAN = (dt.date(2019, 1, 1), dt.date(2023, 12, 31))

# Stored table names with their declared keys (the crash table is keyed by case number alone).
DECLARED_KEYS = {
    "crashes": ["state_case"],
    "case_specifics": ["state_case"],
    "weather": ["area_id", "date"],
    "gtech_ozone": ["sensor_id", "datetime"],
}


def stored_tables(i: Inputs) -> dict[str, DataFrame]:
    return {"weather": i.weather, "crashes": i.crashes, "case_specifics": i.case_dates,
            "gtech_ozone": i.ozone}


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys, NULL keys and case dates without a crash, in the stored tables."""
    tables = stored_tables(Inputs(spark, folder))
    out = audits.orphan_report(tables["case_specifics"], tables["crashes"], "case_specifics",
                               "state_case")
    for name, keys in DECLARED_KEYS.items():
        out = out.unionByName(audits.key_report(tables[name], name, keys))
    return out


def case_number_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Case numbers naming different crashes in different years."""
    return audits.case_number_reuse(Inputs(spark, folder).crashes)


def invalid_case_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored case dates that are not a real calendar day."""
    return audits.invalid_case_dates(Inputs(spark, folder).case_dates)


def weather_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Area-days whose weather differs between fetches."""
    return audits.weather_revisions(Inputs(spark, folder).weather_flat(distinct_responses=False))


def ozone_units_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter names and units of each sensor's stored readings."""
    i = Inputs(spark, folder)
    return audits.units_audit(i.ozone, i.areas)


def weather_coverage_gaps(spark: SparkSession, folder: str,
                          span: tuple[dt.date, dt.date] = DATA_SPAN) -> DataFrame:
    """Days of the data span for which an area has no stored weather."""
    i = Inputs(spark, folder)
    gaps = audits.coverage_gaps(i.areas.select("area_id"), i.weather, ["area_id"], "date", *span)
    return gaps.select("area_id", "date")


def ozone_coverage_gaps(spark: SparkSession, folder: str,
                        span: tuple[dt.date, dt.date] = DATA_SPAN) -> DataFrame:
    """Days of the data span for which an area's chosen sensor has no stored reading."""
    i = Inputs(spark, folder)
    owners = i.areas.where(F.col("sensor_id").isNotNull()).select("area_id", "sensor_id")
    gaps = audits.coverage_gaps(owners, i.ozone, ["sensor_id"], "datetime", *span)
    return gaps.select("area_id", "sensor_id", "date")


def crashes_by_county_year(spark: SparkSession, folder: str) -> DataFrame:
    """Stored crashes, fatalities and vehicles per state, county and case year."""
    return audits.county_year_counts(Inputs(spark, folder).crashes)


def distinct_cases_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct case numbers per state and case year across all landed crash lists."""
    return audits.approx_distinct_cases(Inputs(spark, folder).crash_flat(distinct_responses=False))
