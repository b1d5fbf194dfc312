"""Date keys and month parsing.

Tracking records carry the month as free text. Two rules read it:

* the calendar rule accepts only a Spanish month name (case and accents
  ignored, blanks not) and reads anything else as January;
* the fact rule does the same, but also reads a text of ASCII digits as its
  number ("03" is March, "13" stays 13 and later matches no calendar day, nor
  does a number too large to hold, which reads as the largest integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import NAME_COLLATION

# Spanish month names, January to December.
SPANISH_MONTHS = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
                  "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` integer key of a date or timestamp (null stays null)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_from_parts(year: Column | str, month: Column | str, day: int = 1) -> Column:
    """``year*10000 + month*100 + day`` computed in 64 bits (no overflow)."""
    return _col(year).cast("bigint") * 10000 + _col(month).cast("bigint") * 100 + F.lit(day)


def _spanish_month_number(text: Column) -> Column:
    folded = F.collate(text, NAME_COLLATION)
    expr = None
    for number, name in enumerate(SPANISH_MONTHS, start=1):
        cond = folded == F.lit(name)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def calendar_month(text: Column | str) -> Column:
    """Month number by Spanish name, ignoring case and accents; otherwise 1."""
    return F.coalesce(_spanish_month_number(_col(text)), F.lit(1)).cast("int")


def fact_month(text: Column | str) -> Column:
    """Like :func:`calendar_month`, but an all-digit text reads as its integer."""
    text = _col(text)
    digits = F.when(text.rlike(r"^[0-9]+\z"), F.coalesce(text.try_cast("int"), F.lit(2**31 - 1)))
    return F.coalesce(_spanish_month_number(text), digits, F.lit(1)).cast("int")


def is_canonical_month(text: Column | str) -> Column:
    """True only for an exactly written, capitalised Spanish month name."""
    return F.coalesce(_col(text).isin(SPANISH_MONTHS), F.lit(False))


def month_start(year: Column | str, month: Column) -> Column:
    """First day of ``month`` in ``year``; null when the date does not exist."""
    return F.try_to_date(F.concat_ws("-", _col(year).cast("string"), month.cast("string"),
                                     F.lit("01")), "y-M-dd")


def english_month_name(d: Column | str) -> Column:
    """Full English month name ("January")."""
    return F.date_format(_col(d), "MMMM")
