"""One row per key, with an explicit order deciding the survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "__winner__"


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: Sequence[str],
                   last: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """For each key, the ``keep`` columns of the row that sorts first (or last) by ``order``.

    Runs as one grouped aggregate of ``min``/``max`` over a struct of (order..., keep...),
    so duplicates collapse map-side before the shuffle and no window sort of the whole
    table is needed. Remaining ties go to the kept values themselves, so the result is
    deterministic. ``carried`` names columns that have one value per key; each is an
    aggregate of its own, so those that nobody reads later are never shuffled.
    """
    payload = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]
    ordering = [o.alias(f"o{i}") for i, o in enumerate(order)]
    agg = F.max if last else F.min
    packed = df.groupBy(*keys).agg(agg(F.struct(*ordering, *payload)).alias(_WINNER), *[F.min(c).alias(c) for c in carried])
    return packed.select(*keys, *[F.col(f"{_WINNER}.k{i}").alias(c) for i, c in enumerate(keep)], *carried)


def flag_rank(c: str, order: Sequence[str]) -> Column:
    """Position of a flag value in a preferred order; other values, then null, come last."""
    expr = F.when(F.col(c).isNull(), F.lit(len(order) + 1))
    for i, value in enumerate(order):
        expr = expr.when(F.col(c) == value, F.lit(i))
    return expr.otherwise(F.lit(len(order)))
