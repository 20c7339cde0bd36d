"""Condition bands used by the frequency reports.

A band is a searched CASE without a fallback branch: a value that meets no rule
(NULL, or a negative precipitation) gets a NULL band, which the reports keep as
a group of its own. Each rule is a half-open range ``[low, high)`` with ``None``
for an open end; ``exact`` marks a single-value band.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    label: str
    low: float | None = None
    high: float | None = None
    exact: float | None = None
    low_open: bool = False


# Daily precipitation bands in mm: exactly 0, (0, 2.5), [2.5, 10), [10, 20), 20 and above.
PRECIP_BANDS = (
    Band("0mm", exact=0.0),
    Band("0mm-2.5mm", low=0.0, high=2.5, low_open=True),
    Band("2.5mm-10mm", low=2.5, high=10.0),
    Band("10mm-20mm", low=10.0, high=20.0),
    Band(">20mm", low=20.0),
)

# Daily mean ozone bands in ppm: below 0.02 (negatives included), [0.02, 0.04), 0.04 and
# above. The middle label reads "0.1-0.04" in the established reports and is kept as is.
OZONE_BANDS = (
    Band("<0.02", high=0.02),
    Band("0.1-0.04", low=0.02, high=0.04),
    Band(">0.04", low=0.04),
)


def _rule(value: Column, band: Band) -> Column:
    if band.exact is not None:
        return value == F.lit(band.exact)
    cond = F.lit(True)
    if band.low is not None:
        cond = cond & ((value > F.lit(band.low)) if band.low_open else (value >= F.lit(band.low)))
    if band.high is not None:
        cond = cond & (value < F.lit(band.high))
    return cond


def band_of(value: Column, bands: tuple[Band, ...]) -> Column:
    """Label of the first band whose rule holds, NULL when none does."""
    expr = None
    for band in bands:
        cond = _rule(value, band)
        expr = F.when(cond, F.lit(band.label)) if expr is None else expr.when(cond, F.lit(band.label))
    return expr


def precip_band(value: Column) -> Column:
    return band_of(value, PRECIP_BANDS)


def ozone_band(value: Column) -> Column:
    return band_of(value, OZONE_BANDS)
