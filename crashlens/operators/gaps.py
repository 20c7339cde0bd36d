"""Maximal unbroken runs among missing days, years or pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unbroken_runs(missing: DataFrame, keys: Sequence[str], value: str, number: Column, first: str, last: str) -> DataFrame:
    """``keys, first, last``: the ends of every run of ``value`` without a hole, per key.

    ``number`` is the value as an integer that grows by one from each value to the next. Values must not repeat within a key; one
    key holds at most as many as the span that was searched.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(value))
    return missing.withColumn("_run", number - place).groupBy(*keys, "_run").agg(
        F.min(value).alias(first), F.max(value).alias(last)).drop("_run")
