"""Joins of tables that both grow with the landed responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def join_growing(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` as a sort-merge join, which never gathers a whole side in the driver.

    Rows parsed from JSON bodies take up many times what the compressed files suggest, so Spark would take a large table for
    a small one and broadcast it.
    """
    return left.join(right.hint("merge"), on, how)
