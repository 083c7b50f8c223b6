"""Profiling aggregates: null shares, summary statistics, shares, histograms, densities,
box statistics and correlation matrices. Each is one or two grouped aggregates; no row
is ever pulled to the driver, only scalars such as a column's range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _long_rows(wide: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str) -> DataFrame:
    """One row per name from a single-row frame whose columns are ``{i}__{field}``."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"{i}__{f}").alias(f) for f in fields])
        for i, n in enumerate(names)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage of rows for every column (0 for an empty table)."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{i}__nulls") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    for i in range(len(cols)):
        wide = wide.withColumn(
            f"{i}__null_pct",
            F.coalesce(F.try_divide(F.col(f"{i}__nulls").cast("double") * 100.0, F.col("__rows").cast("double")),
                       F.lit(0.0)),
        )
    return _long_rows(wide, cols, ["nulls", "null_pct"], "column_name")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max per column."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{i}__count"),
            F.avg(v).alias(f"{i}__mean"),
            F.stddev_samp(v).alias(f"{i}__std"),
            F.min(v).alias(f"{i}__min"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{i}__q"),
            F.max(v).alias(f"{i}__max"),
        ]
    wide = df.agg(*aggs)
    for i in range(len(cols)):
        wide = wide.withColumns({
            f"{i}__std": F.when(F.col(f"{i}__count") >= 2, F.col(f"{i}__std")),
            f"{i}__q25": F.col(f"{i}__q")[0], f"{i}__q50": F.col(f"{i}__q")[1], f"{i}__q75": F.col(f"{i}__q")[2],
        })
    return _long_rows(wide, cols, ["count", "mean", "std", "min", "q25", "q50", "q75", "max"], "column_name")


def share_below(values: Column, limit: float) -> list[Column]:
    """n non-null values, those strictly below ``limit`` and their percentage (null when n = 0)."""
    n = F.count(values)
    below = F.count_if(values < F.lit(limit))
    return [n.alias("n"), below.alias("n_below"),
            F.try_divide(below.cast("double") * 100.0, n.cast("double")).alias("pct_below")]


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from the minimum to the maximum; the last bin also holds the maximum.

    Empty bins are kept. When every value is equal, all fall in bin 1.
    """
    spark = df.sparkSession
    v = F.col(value).cast("double")
    stats = df.agg(F.min(v), F.max(v), F.count(v)).first()
    lo, hi, total = stats[0], stats[1], stats[2]
    bin_schema = "bin int, lo double, hi double, count bigint, pct double"
    if not total:
        return spark.createDataFrame([], bin_schema)
    width = (hi - lo) / bins
    index = F.lit(1) if width == 0 else F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.where(v.isNotNull()).groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) * 100.0 / F.lit(float(total))).alias("pct"),
    )


def kernel_density(df: DataFrame, value: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density on ``grid`` even points from min to max, Scott bandwidth s * n^(-1/5).

    Each task adds up the kernels of its own values at every grid point (a NumPy
    batch times grid product), and a small aggregate sums the partial curves. No
    pairs are materialised and no value reaches the driver.
    """
    spark = df.sparkSession
    v = F.col(value).cast("double")
    stats = df.agg(F.count(v), F.stddev_samp(v), F.min(v), F.max(v)).first()
    n, s, lo, hi = stats
    out_schema = "j int, x double, density double"
    if not n or n < 2 or not s or s == 0:
        return spark.createDataFrame([], out_schema)
    h = s * n ** (-0.2)
    xs = np.linspace(lo, hi, grid) if grid > 1 else np.array([lo])
    norm = 1.0 / (h * math.sqrt(2 * math.pi))

    def partial_curves(batches):
        acc = np.zeros(len(xs))
        for pdf in batches:
            vals = pdf["v"].to_numpy(dtype=float)
            for start in range(0, len(vals), 4096):
                chunk = vals[start:start + 4096]
                z = (xs[None, :] - chunk[:, None]) / h
                acc += np.exp(-0.5 * z * z).sum(axis=0)
        yield pd.DataFrame({"j": np.arange(len(xs), dtype=np.int32), "s": acc})

    partial = df.select(v.alias("v")).where(F.col("v").isNotNull()).mapInPandas(partial_curves, "j int, s double")
    summed = partial.groupBy("j").agg(F.sum("s").alias("s"))
    grid_df = spark.createDataFrame(
        pd.DataFrame({"j": np.arange(len(xs), dtype=np.int32), "x": xs}), "j int, x double")
    return grid_df.join(summed, "j", "left").select(
        "j", "x", (F.coalesce(F.col("s"), F.lit(0.0)) * F.lit(norm / n)).alias("density"))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count per group."""
    v = F.col(value).cast("double")
    base = df.where(v.isNotNull() & F.col(group).isNotNull()).select(F.col(group), v.alias("__v"))
    quart = base.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("__v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("__q"),
    ).select(group, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    fences = quart.select(group, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__hi"))
    inside = base.join(F.broadcast(fences), group)
    whiskers = inside.groupBy(group).agg(
        F.min(F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))).alias("whisker_lo"),
        F.max(F.when(F.col("__v") <= F.col("__hi"), F.col("__v"))).alias("whisker_hi"),
        F.count_if((F.col("__v") < F.col("__lo")) | (F.col("__v") > F.col("__hi"))).alias("n_outliers"),
    )
    return quart.join(whiskers, group).select(
        group, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of columns, with pairwise deletion of nulls.

    Null when fewer than two complete pairs or when either column is constant over them.
    Computed once per unordered pair in a single aggregate and mirrored.
    """
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = F.col(f"`{cols[i]}`").cast("double"), F.col(f"`{cols[j]}`").cast("double")
        aggs += [
            F.count_if(a.isNotNull() & b.isNotNull()).alias(f"n_{i}_{j}"),
            F.regr_sxy(a, b).alias(f"sxy_{i}_{j}"),
            F.regr_sxx(a, b).alias(f"sxx_{i}_{j}"),
            F.regr_syy(a, b).alias(f"syy_{i}_{j}"),
        ]
    wide = df.agg(*aggs)
    structs = []
    for i, j in pairs:
        corr = F.when(
            F.col(f"n_{i}_{j}") >= 2,
            F.try_divide(F.col(f"sxy_{i}_{j}"), F.sqrt(F.col(f"sxx_{i}_{j}") * F.col(f"syy_{i}_{j}"))),
        )
        corr = F.when(F.isnan(corr), None).otherwise(corr)
        for x, y in {(i, j), (j, i)}:
            structs.append(F.struct(F.lit(cols[x]).alias("col_a"), F.lit(cols[y]).alias("col_b"),
                                    corr.alias("corr"), F.col(f"n_{i}_{j}").alias("n")))
    return wide.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], T._parse_datatype_string(schema))
