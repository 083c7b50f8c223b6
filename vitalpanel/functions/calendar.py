"""Monthly calendar expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(period) -> Column:
    """Year of a ``YYYYMM`` text period as int (null when not numeric)."""
    return F.substring(_col(period), 1, 4).try_cast("int")


def period_month(period) -> Column:
    """Two-digit month of a ``YYYYMM`` text period, kept only when it is 01..12."""
    mm = F.substring(_col(period), 5, 2)
    return F.when(mm.isin([f"{m:02d}" for m in range(1, 13)]), mm)


def month_start(year, month) -> Column:
    """First day of the month; an invalid year or month gives null."""
    y = _col(year).try_cast("int")
    m = _col(month).try_cast("int")
    return F.when(m.between(1, 12) & y.between(1, 9999), F.make_date(y, m, F.lit(1)))


def month_sin(month) -> Column:
    return F.sin(F.lit(2 * math.pi) * _col(month).try_cast("double") / F.lit(12.0))


def month_cos(month) -> Column:
    return F.cos(F.lit(2 * math.pi) * _col(month).try_cast("double") / F.lit(12.0))
