"""Lenient casts from raw text fields.

Every cast returns NULL instead of failing, so one bad field never stops a
job and quarantine rules can name the field that failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, LF, vertical tab, form feed, CR.
_WS_CHARS = " \t\n\x0B\f\r"


def trim_ascii(c: Column) -> Column:
    """Strip ASCII whitespace from both ends (a character-set trim, no regex)."""
    return F.trim(c, F.lit(_WS_CHARS))


def lenient_int(c: Column) -> Column:
    """Integer part of a plain decimal text (``'1.5'`` → 1, ``' 7 '`` → 7, ``'-2.9'`` → -2).

    Exponents, letters, empty text and values outside INT give NULL.
    """
    t = trim_ascii(c)
    return F.when(
        t.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?\z"),
        F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("int"),
    )


def decimal_float(c: Column) -> Column:
    """A decimal text with optional sign, fraction and exponent as FLOAT, else NULL."""
    t = trim_ascii(c)
    return F.when(
        t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
        t.try_cast("float"),
    )


def plain_integer(c: Column, to_type: str = "int") -> Column:
    """An optional sign followed by ASCII digits, as ``to_type``; NULL otherwise."""
    t = trim_ascii(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast(to_type))


def digit_run(c: Column, to_type: str = "bigint") -> Column:
    """A non-empty run of ASCII digits (after trimming) as ``to_type``; NULL otherwise."""
    t = trim_ascii(c)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast(to_type))
