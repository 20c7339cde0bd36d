"""Typing of payload leaves and date parts.

Payload leaves arrive as strings (see ``crashlens.schemas``). These helpers turn
them into typed values without ever failing a row: text that does not parse gives
NULL, never an error and never the text ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def as_double(text: Column) -> Column:
    """A JSON number given as a number or as text, as a double; NaN and junk give NULL.

    Bare ``NaN``/``Infinity`` tokens reach a string field with quotes around them,
    hence the trim; infinities are kept and NaN becomes NULL.
    """
    number = F.btrim(text, F.lit('"'))
    typed = number.rlike(r"[0-9.][dDfF]\s*$|[xX]")  # number forms of programming languages, not of JSON
    return F.when(~typed, F.nanvl(number.try_cast("double"), F.lit(None).cast("double")))


def as_int(text: Column) -> Column:
    """A JSON integer given as a number (also ``2.0``) or as text; anything else gives NULL."""
    return F.regexp_replace(text, r"\.0+$", "").try_cast("int")


def as_integer_text(text: Column) -> Column:
    """Canonical text of an integer key given as a number or as text (``"0470"`` -> ``"470"``)."""
    return text.try_cast("bigint").cast("string")


def two_digit(text: Column) -> Column:
    """An integer date part written with at least two digits: ``"3"``, ``3`` and ``"03"`` give ``"03"``."""
    n = as_int(text)
    return F.when(n.isNotNull(), F.format_string("%02d", n))


def date_text(year: Column, month: Column, day: Column) -> Column:
    """``year-month-day`` joined with dashes; NULL when any part is NULL."""
    return F.concat(year.cast("string"), F.lit("-"), month, F.lit("-"), day)


def date_from_text(text: Column) -> Column:
    """The date whose ``YYYY-MM-DD`` text equals ``text`` exactly, else NULL.

    Strict parsing rejects ``2019-1-5``, day 99 and 31 April; the round trip also
    rejects any text that parses but does not print back identically.
    """
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(F.date_format(parsed, "yyyy-MM-dd") == text, parsed)


def shift_years(day: Column, years: int) -> Column:
    """The same calendar day ``years`` earlier (negative) or later; 29 February becomes the 28th."""
    return F.add_months(day, 12 * years)
