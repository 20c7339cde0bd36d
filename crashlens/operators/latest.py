"""Latest-version merges: one current row per key from many fetches.

A key's current row is the candidate with the latest ``fetched_at``, ties going
to the larger ``response_id``. The pick is an ordinary grouped ``max`` over a
struct led by the ordering columns, so Spark combines candidates map-side before
the shuffle and a hot key costs one row per input split, not one per fetch.
Landed copies of a response are identical candidates, so no separate
de-duplication pass is needed. Running the merge again over its own output and
the same inputs yields the same rows, which makes it an idempotent upsert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schemas as S

ORDER = ("fetched_at", "response_id")
# What the stored tables keep besides their keys.
WEATHER_VALUES = ["latitude", "longitude", *S.WEATHER_MEASURES]
OZONE_VALUES = ["mean_values", "minimum_value", "maximum_value", "name", "units"]
CRASH_VALUES = ["state_code", "county_code", "city", "county", "fatals", "latitude",
                "longitude", "state", "vehicles", "road_occurred"]


def latest_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order: Sequence[str] = ORDER, keep_order: bool = False) -> DataFrame:
    """Keep, for every key, the values of the candidate that is greatest by ``order``.

    With ``keep_order`` the ordering columns are returned too, so the result can be
    merged again later (an incremental upsert keeps them in its log).
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values]))
    kept = [*order, *values] if keep_order else list(values)
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col(f"_best.{v}").alias(v) for v in kept]))


def weather_latest(flat: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The stored weather table: one row per area and day (and per ``by`` columns)."""
    return latest_per_key(flat.where(F.col("date").isNotNull()), [*by, "area_id", "date"], WEATHER_VALUES)


def ozone_latest(flat: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The stored daily readings table: one row per sensor and day (and per ``by`` columns)."""
    return latest_per_key(flat.where(F.col("datetime").isNotNull()),
                          [*by, "sensor_id", "datetime"], OZONE_VALUES)


def area_of_county(areas: DataFrame) -> DataFrame:
    """One area per (state_code, county_code); the smallest id if a county has several."""
    return areas.groupBy("state_code", "county_code").agg(F.min("area_id").alias("area_id"))


def crash_latest(normalized: DataFrame, areas: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The stored crash table: one row per (state_case, year) (and per ``by`` columns), with its area.

    A case number reused in another year is a different crash. The area is found
    by the request's state and county codes; the area table holds one row per
    county, so the planner broadcasts it when its measured size allows.
    """
    latest = latest_per_key(
        normalized.where(F.col("state_case").isNotNull() & F.col("year").isNotNull()),
        [*by, "state_case", "year"], CRASH_VALUES)
    return with_areas(latest, areas, by)


def with_areas(crashes: DataFrame, areas: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stored crashes with the area of their request's county."""
    joined = crashes.join(area_of_county(areas), ["state_code", "county_code"], "left")
    return joined.select(*by, "state_case", "year", "area_id", "state_code", "county_code", "city",
                         "county", "fatals", "latitude", "longitude", "state", "vehicles",
                         "road_occurred")
