"""Per-series window features. Frames count rows, not calendar months.

A series is a set of key columns; its rows run by an order (year, month). One
exchange by the series key serves every window over the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(key: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*key).orderBy(*[F.col(c).asc() for c in order])


def time_index(key, order) -> Column:
    """1-based position of the row in its series."""
    return F.row_number().over(series_window(key, order))


def lag_value(value: str, k: int, key, order) -> Column:
    return F.lag(value, k).over(series_window(key, order))


def lead_value(value: str, key, order, k: int = 1) -> Column:
    return F.lead(value, k).over(series_window(key, order))


def rolling_mean(value: str, n: int, key, order, include_current: bool = True) -> Column:
    """Mean of the last ``n`` rows (including the current one, or the ``n`` before it).

    Null unless all ``n`` rows exist and hold a non-null value.
    """
    w = series_window(key, order)
    frame = w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)
    return F.when(F.count(F.col(value)).over(frame) == n, F.avg(F.col(value)).over(frame))


def fill_forward_back(c: str, key, order) -> Column:
    """Attribute filled forward, then backward, within its group."""
    w = series_window(key, order)
    return F.coalesce(
        F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.first(c, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)),
    )


def last_per_series(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, n: int = 6,
                    out_prefix: str = "last_") -> DataFrame:
    """Per series: its latest row's order values and value, the latest non-null value,
    and the last ``n`` values oldest first (nulls kept).

    A descending row number bounds the recent values to ``n`` per series before they are
    gathered, so no series is ever collected whole.
    """
    ordered = F.struct(*[F.col(c) for c in order])
    newest_first = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    ranked = df.withColumn("__rn", F.row_number().over(newest_first))
    recent = F.collect_list(F.when(F.col("__rn") <= n, F.struct(ordered.alias("o"), F.col(value).alias("v"))))
    latest_nonnull = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), ordered))
    agg = ranked.groupBy(*key).agg(
        F.max(ordered).alias("__last"),
        F.max_by(F.col(value), ordered).alias(f"{out_prefix}rate"),
        latest_nonnull.alias(f"{out_prefix}nonnull_rate"),
        F.sort_array(recent).alias("__pairs"),
    )
    return agg.select(
        *key, *[F.col(f"__last.{c}").alias(f"{out_prefix}{c}") for c in order],
        f"{out_prefix}rate", f"{out_prefix}nonnull_rate",
        F.transform("__pairs", lambda p: p.v).alias("recent"),
    )
