"""Exact Shapley values of boosted trees: how much each feature adds to a row's score.

In the game behind them a set of known features is worth the score that the trees give when a split on an unknown
feature returns the mean of its branches, weighted by the training rows that reached each. A leaf then counts fully
when the row meets its conditions on a feature, or by the branches' share when the feature is unknown. So a leaf's
part depends only on which of its few features' conditions the row meets, and is looked up in a table made once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Step = tuple[int, float, bool]


@dataclass(frozen=True)
class Leaf:
    """A leaf's value and the way to it: each split's feature, its threshold and whether the way goes to the smaller side."""

    value: float
    way: tuple[Step, ...]


@dataclass(frozen=True)
class LeafTable:
    """What a leaf adds for each of its features, by the features whose conditions (above ``low``, up to ``high``) a row meets."""

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    parts: np.ndarray
    base: float


def boosted_leaves(model: PipelineModel) -> list[Leaf]:
    """The leaves of all trees of a boosted binary classifier. Their values add up to ln(p / (1 - p))."""
    boosted = model.stages[-1]
    leaves = []

    def visit(node, weight: float, way: tuple[Step, ...]) -> None:
        if node.subtreeDepth() == 0:
            leaves.append(Leaf(2 * weight * node.prediction(), way))
            return
        split = node.split()
        step = split.featureIndex(), split.threshold()
        visit(node.leftChild(), weight, (*way, (*step, True)))
        visit(node.rightChild(), weight, (*way, (*step, False)))

    for tree, weight in zip(boosted.trees, boosted.treeWeights):
        visit(tree._call_java("rootNode"), weight, ())
    return leaves


def _bounds(leaf: Leaf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A leaf's features and, for each, the interval that all its conditions leave."""
    limits: dict[int, tuple[float, float]] = {}
    for feature, threshold, smaller in leaf.way:
        low, high = limits.get(feature, (-np.inf, np.inf))
        limits[feature] = (low, min(high, threshold)) if smaller else (max(low, threshold), high)
    low, high = np.array(list(limits.values()), float).reshape(-1, 2).T
    return np.array(list(limits), int), low, high


def count_rows(rows: DataFrame, features: Sequence[str], leaves: Sequence[Leaf], missing: float) -> np.ndarray:
    """How many rows reach each leaf."""
    bounds = [_bounds(leaf) for leaf in leaves]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(bounds), np.int64)
        for batch in batches:
            values = batch.fillna(missing).to_numpy(float)
            for place, (own, low, high) in enumerate(bounds):
                total[place] += ((values[:, own] > low) & (values[:, own] <= high)).all(1).sum()
        yield pd.DataFrame({"leaf": np.arange(len(total)), "n": total})

    sums = (rows.select(*(F.col(f).cast("double") for f in features)).mapInPandas(count, "leaf long, n long")
            .groupBy("leaf").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(len(leaves), np.int64)
    for row in sums:
        counts[row.leaf] = row.n
    return counts


def _shares(leaves: Sequence[Leaf], counts: Sequence[int]) -> list[np.ndarray]:
    """For every leaf of one tree, the share of rows that take its branch at each split on the way."""
    reached: dict[tuple[Step, ...], int] = {}
    for leaf, count in zip(leaves, counts):
        for depth in range(len(leaf.way) + 1):
            reached[leaf.way[:depth]] = reached.get(leaf.way[:depth], 0) + int(count)
    return [np.array([reached[leaf.way[:d + 1]] / reached[leaf.way[:d]] if reached[leaf.way[:d]] else 0.5 for d in range(len(leaf.way))])
            for leaf in leaves]


def _table(leaf: Leaf, shares: np.ndarray) -> LeafTable:
    features, low, high = _bounds(leaf)
    unknown = np.array([np.prod([s for s, (f, *_) in zip(shares, leaf.way) if f == feature]) for feature in features])
    size = len(features)
    parts = np.zeros((1 << size, size))
    for met in range(1 << size):
        known = np.array([met >> i & 1 for i in range(size)], float)
        for own in range(size):
            others = [i for i in range(size) if i != own]
            total = sum(factorial(n) * factorial(size - n - 1) / factorial(size)
                        * np.prod(known[list(chosen)]) * np.prod(unknown[[i for i in others if i not in chosen]])
                        for n in range(size) for chosen in combinations(others, n))
            parts[met, own] = leaf.value * (known[own] - unknown[own]) * total
    return LeafTable(features, low, high, parts, leaf.value * float(np.prod(unknown)))


def leaf_tables(leaves: Sequence[Leaf], counts: np.ndarray) -> list[LeafTable]:
    """Tables for the leaves of all trees, given the training rows that reach each; a tree's leaves follow one another."""
    tables: list[LeafTable] = []
    start = 0
    while start < len(leaves):
        end = start + 1
        # Depth first, a tree ends with the leaf that goes to the greater side at every split.
        while any(smaller for *_, smaller in leaves[end - 1].way):
            end += 1
        own = leaves[start:end]
        tables += [_table(leaf, shares) for leaf, shares in zip(own, _shares(own, counts[start:end]))]
        start = end
    return tables


def contributions(values: np.ndarray, tables: Sequence[LeafTable]) -> np.ndarray:
    """Shapley values of every row (first axis) and feature (second axis)."""
    out = np.zeros(values.shape)
    for table in tables:
        own = values[:, table.features]
        met = ((own > table.low) & (own <= table.high)) @ (1 << np.arange(len(table.features)))
        out[:, table.features] += table.parts[met]
    return out


def explain_rows(rows: DataFrame, features: Sequence[str], tables: Sequence[LeafTable], missing: float) -> DataFrame:
    """``rows`` once per feature, with ``feature``, its ``value`` and ``contribution``, and the ``base`` that all rows share."""
    shared = rows.sparkSession.sparkContext.broadcast(list(tables))
    base = float(sum(table.base for table in tables))
    kept = [c for c in rows.columns if c not in features]
    plain = rows.select(*kept, *(F.col(f).cast("double").alias(f) for f in features))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(parts=list(contributions(batch[list(features)].fillna(missing).to_numpy(float), shared.value)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    told = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col("parts")[i].alias("contribution"))
                     for i, f in enumerate(features)))
    return (plain.mapInPandas(explain, f"{schema}, parts array<double>").select(*kept, F.explode(told).alias("told"))
            .select(*kept, "told.*", F.lit(base).alias("base")))
