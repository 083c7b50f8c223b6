"""Per-series model features and time-aware splits.

A series is (city, specialty) of the panel; its rows run by (year, month) and the
windows count rows, not calendar months, so a lag steps over a missing month. The
cohort filter, when any, runs before the windows. All windows share one partitioning
by series, so the feature table costs a single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.functions.calendar import month_cos, month_sin
from vitalpanel.operators.windows import lag_value, lead_value, rolling_mean, series_window, time_index
from vitalpanel.plans.analytics import panel_date
from vitalpanel.schemas import MONTH_ORDER, RATE, SERIES

FEATURE_COLUMNS = ["CO_MUNICIPIO_SEM_DIGITO", "DS_ATIVIDADE_PROFISSIONAL", "YYYY", "MM", RATE,
                   "POPULACAO_MENSAL", "POPULACAO", "GROWTH_PCT", "date", "time_index", "lag1", "lag2", "lag3",
                   "diff1", "rolling3", "rolling6", "rolling12", "rolling24", "mes_sin", "mes_cos",
                   "pop_growth_interaction", "y_next"]


def feature_table(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lags, differences, rolling means, season and next value for every row.

    ``rolling3/12/24`` include the current rate; ``rolling6`` covers the six rates before
    it. Each rolling mean is null unless all its rates exist and are non-null.
    """
    key, order = SERIES, MONTH_ORDER
    lag1 = lag_value(RATE, 1, key, order)
    feats = rows.select(
        *SERIES, "YYYY", "MM", RATE, "POPULACAO_MENSAL", "POPULACAO", "GROWTH_PCT", *keep,
        panel_date().alias("date"),
        time_index(key, order).cast("int").alias("time_index"),
        lag1.alias("lag1"),
        lag_value(RATE, 2, key, order).alias("lag2"),
        lag_value(RATE, 3, key, order).alias("lag3"),
        (F.col(RATE) - lag1).alias("diff1"),
        rolling_mean(RATE, 3, key, order).alias("rolling3"),
        rolling_mean(RATE, 6, key, order, include_current=False).alias("rolling6"),
        rolling_mean(RATE, 12, key, order).alias("rolling12"),
        rolling_mean(RATE, 24, key, order).alias("rolling24"),
        month_sin(F.col("MM")).alias("mes_sin"),
        month_cos(F.col("MM")).alias("mes_cos"),
        (F.col("POPULACAO_MENSAL").cast("double") * F.col("GROWTH_PCT")).alias("pop_growth_interaction"),
        lead_value(RATE, key, order).alias("y_next"),
    )
    return feats


def lead_label(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Next row's rate and the label ``y_next < threshold`` (null when there is no next value)."""
    y_next = lead_value(RATE, SERIES, MONTH_ORDER)
    labelled = rows.select(*SERIES, "YYYY", "MM", RATE, y_next.alias("y_next"))
    return labelled.withColumn(
        "label", F.when(F.col("y_next").isNotNull(), (F.col("y_next") < threshold).cast("int")))


def rolling_past_mean(rows: DataFrame, n: int = 6) -> DataFrame:
    """Mean of the ``n`` rates before each row; never includes the current one."""
    return rows.select(*SERIES, "YYYY", "MM", RATE,
                       rolling_mean(RATE, n, SERIES, MONTH_ORDER, include_current=False).alias("rolling_past"))


def split_last_months(features: DataFrame, months: int = 6, date: str = "date") -> DataFrame:
    """'validation' for dates on or after (latest date - ``months`` months), else 'train'.

    The cut is global: one scalar aggregate, then a literal in the filter.
    """
    latest = features.agg(F.max(date)).first()[0]
    if latest is None:
        return features.withColumn("split", F.lit(None).cast("string"))
    cut = F.add_months(F.lit(latest), -months)
    return features.withColumn("split", F.when(F.col(date) >= cut, "validation").otherwise("train"))


def split_by_rows(rows: DataFrame, group: str = "CO_MUNICIPIO_SEM_DIGITO", fraction: float = 0.8,
                  min_rows: int = 12, date: str = "date", tiebreak: str = "DS_ATIVIDADE_PROFISSIONAL") -> DataFrame:
    """Per group, the first floor(fraction * n) rows by date (then ``tiebreak``) train, the rest test.

    Groups with fewer than ``min_rows`` rows give no rows.
    """
    w = Window.partitionBy(group).orderBy(F.col(date).asc(), F.col(tiebreak).asc())
    n = F.count(F.lit(1)).over(Window.partitionBy(group))
    ranked = rows.withColumns({"__pos": F.row_number().over(w), "__n": n})
    return ranked.where(F.col("__n") >= min_rows).withColumn(
        "split", F.when(F.col("__pos") <= F.floor(F.col("__n") * fraction), "train").otherwise("test")
    ).drop("__pos", "__n")


def split_by_dates(rows: DataFrame, fraction: float = 0.8, date: str = "date") -> DataFrame:
    """Global date split: the cut is sorted distinct date number floor(fraction * n), 0-based;
    train is before it, test from it on."""
    dates = rows.select(date).distinct()
    n = dates.count()
    if n == 0:
        return rows.withColumn("split", F.lit(None).cast("string"))
    k = int(n * fraction)
    cut = dates.orderBy(date).offset(k).limit(1).first()[0] if k < n else None
    if cut is None:
        return rows.withColumn("split", F.lit("train"))
    return rows.withColumn("split", F.when(F.col(date) < F.lit(cut), "train").otherwise("test"))


__all__ = ["feature_table", "lead_label", "rolling_past_mean", "split_last_months", "split_by_rows",
           "split_by_dates", "series_window"]
