"""Monitors of the panel: drift of the models' features and lasting changes in a city's supply."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.functions.calendar import month_start
from vitalpanel.operators.segmentation import regime_starts
from vitalpanel.plans.analytics import panel_date
from vitalpanel.plans.modelling import ridge_rows
from vitalpanel.schemas import SERIES

MEASURES = ["lag1", "lag2", "lag3", "rolling6", "diff1", "POPULACAO", "GROWTH_PCT", "label"]
#: Size of the quantile sketches: ranks are off by about a thousandth.
SKETCH_SIZE = 4096
STEPS = 500


def monthly_summaries(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per month (``date``) and measure: number of values, their sum and a quantile sketch that can be merged with others."""
    label = F.when(F.col("y_next").isNotNull(), (F.col("y_next") < threshold).cast("double"))
    measures = F.array(*(F.struct(F.lit(m).alias("measure"), (label if m == "label" else F.col(m).cast("double")).alias("value"))
                         for m in MEASURES))
    return (rows.select("date", "split", F.explode(measures).alias("m")).select("date", "split", "m.*").groupBy("date", "split", "measure")
            .agg(F.count("value").alias("n"), F.sum("value").alias("total"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")))


def drift_report(panel: DataFrame, summary_path: str) -> DataFrame:
    """How far each validation month's values of every measure have moved from those of the training months.

    The summaries stay at ``summary_path``, one folder per month, so that later reports can merge them without reading the
    rows again.
    """
    spark = panel.sparkSession
    monthly_summaries(ridge_rows(panel)).write.mode("overwrite").partitionBy("date").parquet(summary_path)
    return compare_months(spark.read.parquet(summary_path).withColumn("date", F.col("date").cast("date")))


def compare_months(summaries: DataFrame) -> DataFrame:
    """Each validation month against all training months.

    ``distance`` is the largest difference between both cumulative distributions, read from the sketches; for the label it
    is the difference of the means.
    """
    train = (summaries.where("split = 'train'").groupBy("measure").agg(
        F.sum("n").alias("n_train"), F.sum("total").alias("total_train"), F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch"))).alias("sketch_train")))
    months = (summaries.where("split = 'validation'").withColumnsRenamed({"n": "n_month", "total": "total_month"})
              .join(F.broadcast(train), "measure", "left").withColumn("n_train", F.coalesce("n_train", F.lit(0).cast("bigint"))))
    mean_train = F.when(F.col("n_train") > 0, F.col("total_train") / F.col("n_train"))
    mean_month = F.when(F.col("n_month") > 0, F.col("total_month") / F.col("n_month"))
    return (months.join(_distances(months.where("n_month > 0 AND n_train > 0")), ["date", "measure"], "left").select(
        "date", "measure", "n_train", "n_month", mean_train.alias("mean_train"), mean_month.alias("mean_month"),
        F.when(F.col("measure") == "label", F.abs(mean_train - mean_month)).otherwise(F.col("distance")).alias("distance")))


def _rises(sketch: str, height: int) -> Column:
    """The quantiles of a sketch, at each of which its cumulative distribution rises by ``height`` steps."""
    ranks = F.array(*(F.lit(i / STEPS) for i in range(1, STEPS + 1)))
    return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("x"), F.lit(height).alias("height")))


def _distances(months: DataFrame) -> DataFrame:
    """Largest difference of two cumulative distributions."""
    so_far = F.sum("height").over(Window.partitionBy("date", "measure").orderBy("x"))
    return (months.select("date", "measure", F.explode(F.concat(_rises("sketch", 1), _rises("sketch_train", -1))).alias("rise"))
            .select("date", "measure", "rise.*").withColumn("apart", F.abs(so_far))
            .groupBy("date", "measure").agg((F.max("apart") / STEPS).alias("distance")))


REGIMES = ("CO_MUNICIPIO_SEM_DIGITO bigint, DS_ATIVIDADE_PROFISSIONAL string, regime int, first_month date, last_month date, "
           "n_months int, rate double, change double")


def _regimes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for city, specialty, months in batch.itertuples(index=False):
            dates = [month["date"] for month in months]
            counts = np.array([month["count"] for month in months], float)
            people = np.array([month["people"] for month in months], float)
            starts = regime_starts(counts, people)
            before = None
            for place, (start, end) in enumerate(zip(starts, [*starts[1:], len(months)]), 1):
                rate = 1000 * counts[start:end].sum() / people[start:end].sum()
                rows.append((city, specialty, place, dates[start], dates[end - 1], end - start, rate, None if before is None else rate - before))
                before = rate
        yield pd.DataFrame(rows, columns=[part.split()[0] for part in REGIMES.split(", ")])


def regime_changes(panel: DataFrame, population: DataFrame) -> DataFrame:
    """The periods of constant supply of every series, from its first month to the panel's last.

    Months without a row count no physician. Series with a month whose population is unknown or zero give no rows.
    """
    counts = (panel.withColumn("date", panel_date()).where("date IS NOT NULL").groupBy(*SERIES, "date")
              .agg(F.sum("TOTAL_PROFISSIONAIS").alias("count")))
    city = SERIES[0]
    people = population.groupBy(city, month_start("YYYY", "MM").alias("date")).agg(F.max("POPULACAO_MENSAL").alias("people"))
    last = counts.agg(F.max("date")).first()[0]
    if last is None:
        return panel.sparkSession.createDataFrame([], REGIMES)
    spans = counts.groupBy(*SERIES).agg(F.min("date").alias("first"))
    months = spans.select(*SERIES, F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("date"))
    filled = (months.join(counts, [*SERIES, "date"], "left").join(people, [city, "date"], "left")
              .withColumn("count", F.coalesce("count", F.lit(0))))
    series = filled.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("date", "count", "people"))).alias("months"),
                                         F.bool_and(F.coalesce(F.col("people") > 0, F.lit(False))).alias("known"))
    return series.where("known").select(*SERIES, "months").mapInPandas(_regimes, REGIMES)
