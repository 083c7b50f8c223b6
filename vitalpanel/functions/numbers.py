"""Lenient numeric parsing that never throws under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c) -> Column:
    """Text read as a double after trimming; empty or junk text gives null ('35.0' is 35.0)."""
    s = F.trim(_col(c).cast("string"))
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def to_whole(c, kind: str = "bigint") -> Column:
    """Text read as a whole number; fractional, empty or junk text gives null."""
    v = to_number(c)
    return F.when(v == F.floor(v), v.try_cast(kind))


def parse_locale_number(c) -> Column:
    """Number written with '.' thousands and ',' decimals.

    Trim, drop the dots and read the comma as the decimal point. When that fails,
    keep only digits, '.', ',' and '-' and try again; otherwise null.
    So '1.234,5' is 1234.5 and a footnote such as '12.345(1)' absorbs its digit.
    """
    s = F.trim(_col(c).cast("string"))
    first = F.translate(F.regexp_replace(s, r"\.", ""), ",", ".")
    kept = F.regexp_replace(s, r"[^0-9.,\-]+", "")
    second = F.translate(F.regexp_replace(kept, r"\.", ""), ",", ".")
    return F.coalesce(
        F.when(first.rlike(_DECIMAL), first.try_cast("double")),
        F.when(second.rlike(_DECIMAL), second.try_cast("double")),
    )


def rate_per_thousand(count, population) -> Column:
    """count / population * 1000; null when the population is null or zero."""
    return F.try_divide(_col(count).cast("double"), _col(population).cast("double")) * F.lit(1000.0)
