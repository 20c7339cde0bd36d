"""Incremental enrichment of crashes with their dates.

The case-date store doubles as the record of cases already resolved: a crash
whose case number is in the store is never looked up again, and entries are
never updated or evicted. New dates are appended, so the job never overwrites
the table it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import join_growing
from crashlens.operators.latest import latest_per_key


def pending_cases(crashes: DataFrame, case_dates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Crashes whose case number has no row in ``case_dates``: one request per case number.

    The match is on ``state_case`` alone, whatever the year; NULL store rows match
    nothing. A number listed in several years is requested once, for its smallest
    year, with the state code of that crash row. With ``by`` columns, each of their values has its own crash table.
    """
    known = case_dates.select("state_case").where(F.col("state_case").isNotNull())
    unseen = join_growing(crashes, known, "state_case", "left_anti")
    first = F.min(F.struct("year", "state_code")).alias("first")
    return (unseen.groupBy(*by, "state_case").agg(first)
            .select(*by, "state_case", F.col("first.year").alias("year"),
                    F.col("first.state_code").alias("state_code")))


def new_case_dates(pending: DataFrame, extracted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dates for pending cases only, from released detail responses.

    A response counts for a pending case when its request names the same case
    number and the pending year. Of several, the latest fetch wins.
    """
    wanted = pending.select(*by, "state_case", F.col("year").alias("case_year"))
    matched = join_growing(extracted, wanted, [*by, "state_case", "case_year"], "left_semi")
    latest = latest_per_key(matched, [*by, "state_case"], ["year", "month", "day"])
    return latest.select(*by, "state_case", "year", "month", "day")


def incremental_case_dates(case_cache: DataFrame, pending: DataFrame,
                           extracted: DataFrame) -> DataFrame:
    """The whole new case-date table: every stored row unchanged plus the new dates."""
    stored = case_cache.select("state_case", "year", "month", "day")
    return stored.unionByName(new_case_dates(pending, extracted))
