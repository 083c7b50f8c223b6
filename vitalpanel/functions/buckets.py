"""Labelled, right-closed buckets for population and physician rate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Population bucket edges and their labels (right-closed, the lowest edge included).
POPULATION_EDGES = [0, 10000, 20000, 30000, 40000, 50000, 70000, 100000, 200000,
                    300000, 400000, 500000, 700000, 1000000, 1500000]
POPULATION_LABELS = ["0-10k", "10-20k", "20-30k", "30-40k", "40-50k", "50-70k", "70-100k",
                     "100-200k", "200-300k", "300-400k", "400-500k", "500-700k", "700k-1M", "1M-1.5M"]

# Rate buckets: 50 bins of 0.01 from 0 to 0.5, then one open bin above 0.5.
RATE_STEP_BINS = 50


def rate_labels() -> list[str]:
    labels = [f"{i / 100:.3f}-{(i + 1) / 100:.3f}" for i in range(RATE_STEP_BINS)]
    return labels + ["0.5+"]


def indicator_name(label: str) -> str:
    """Column name of a population bucket indicator: '1M-1.5M' -> 'bucket_1m_1_5m'."""
    return "bucket_" + label.lower().replace("-", "_").replace(".", "_")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def right_closed_index(c, edges) -> Column:
    """1-based bin of a value among right-closed bins with the lowest edge included.

    The index counts the edges strictly below the value (at least 1); values below
    the first edge, above the last, or null get null.
    """
    v = _col(c).cast("double")
    inside = v.isNotNull() & (v >= F.lit(float(edges[0])))
    if edges[-1] != float("inf"):
        inside = inside & (v <= F.lit(float(edges[-1])))
    below = sum((F.when(v > F.lit(float(e)), 1).otherwise(0) for e in edges[:-1]), F.lit(0))
    return F.when(inside, F.greatest(below, F.lit(1)).cast("int"))


def population_bucket_index(c) -> Column:
    return right_closed_index(c, POPULATION_EDGES)


def rate_edges() -> list[float]:
    """0, 0.01, ..., 0.50, then infinity."""
    return [i / 100.0 for i in range(RATE_STEP_BINS + 1)] + [float("inf")]


def rate_bucket_index(c) -> Column:
    return right_closed_index(c, rate_edges())


def label_of(index: Column, labels: list[str]) -> Column:
    """The label at a 1-based bucket index; null for a null index."""
    expr = None
    for i, label in enumerate(labels):
        expr = (F.when(index == i + 1, F.lit(label)) if expr is None
                else expr.when(index == i + 1, F.lit(label)))
    return expr
