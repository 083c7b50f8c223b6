"""Model fitting on Spark: pooled least squares (MLlib), standardized ridge with exact
leave-one-out selection, boosted trees, and per-group least squares.

Only fixed-size summaries (Gram matrices, coefficients, per-alpha error sums) reach
the driver; rows stay on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Pooled least squares ---------------------------------------------------------------------------

def ols_pipeline(categorical: Sequence[str], numeric: Sequence[str], label: str,
                 prediction: str = "prediction") -> Pipeline:
    """One-hot categories (learnt on the training rows, unseen values all zero) plus numeric
    columns, fitted by least squares with an intercept.

    The full one-hot blocks and the intercept are collinear; a vanishing ridge term, on columns
    of equal scale, picks the minimum-norm solution, whose predictions for seen categories are the unique
    least-squares fitted values.
    """
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", dropLast=True,
                                    handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    stages.append(VectorAssembler(inputCols=encoded + list(numeric), outputCol="features", handleInvalid="error"))
    stages.append(LinearRegression(featuresCol="features", labelCol=label, predictionCol=prediction,
                                   regParam=1e-10, elasticNetParam=0.0, standardization=True,
                                   solver="normal", fitIntercept=True))
    return Pipeline(stages=stages)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def linear_terms(model: PipelineModel, categorical: Sequence[str], numeric: Sequence[str]) -> dict:
    """Intercept, numeric coefficients and per-category coefficients of a fitted OLS pipeline."""
    lr = model.stages[-1]
    coef = lr.coefficients.toArray()
    pos = 0
    categories = {}
    indexers = [s for s in model.stages if hasattr(s, "labels")]
    encoders = [s for s in model.stages if hasattr(s, "categorySizes")]
    for c, indexer, encoder in zip(categorical, indexers, encoders):
        categories[c] = {lab: float(coef[pos + i]) for i, lab in enumerate(indexer.labels)}
        pos += encoder.categorySizes[0]
    numeric_coef = {n: float(coef[pos + i]) for i, n in enumerate(numeric)}
    return {"intercept": float(lr.intercept), "numeric": numeric_coef, "categories": categories}


# Standardized ridge with leave-one-out ----------------------------------------------------------

def ridge_alphas() -> list[float]:
    """21 log-spaced penalties 10^(-3 + 0.3 i), i = 0..20 (1e-3 to 1e3)."""
    return [10.0 ** (-3 + 0.3 * i) for i in range(21)]


def _moments(df: DataFrame, features: Sequence[str], label: str):
    n_mean = df.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("y"),
                    *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)]).first()
    n = int(n_mean["n"])
    if n == 0:
        raise ValueError("no training rows")
    mu = np.array([float(n_mean[f"m{i}"]) for i in range(len(features))])
    y_bar = float(n_mean["y"])
    centred = [(F.col(c) - F.lit(mu[i])) for i, c in enumerate(features)]
    yc = F.col(label) - F.lit(y_bar)
    k = len(features)
    aggs = [F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(centred[i] * yc).alias(f"cy{i}") for i in range(k)]
    row = df.agg(*aggs).first()
    cxx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cxx[i, j] = cxx[j, i] = float(row[f"c{i}_{j}"])
    cxy = np.array([float(row[f"cy{i}"]) for i in range(k)])
    return n, mu, y_bar, cxx, cxy


def fit_ridge_loo(df: DataFrame, features: Sequence[str], label: str, alphas: Sequence[float] | None = None):
    """Ridge on standardized features with an unpenalized intercept; alpha by exact LOO error.

    Two aggregates give the means and the centred Gram matrix; the driver solves one
    k x k system per alpha; a third pass over the rows (Arrow batches on the executors)
    adds up each alpha's leave-one-out squared residuals e_i / (1 - h_i), where the
    leverage h_i includes 1/n for the intercept. Ties go to the smaller alpha.
    """
    alphas = list(alphas or ridge_alphas())
    n, mu, y_bar, cxx, cxy = _moments(df, features, label)
    sd = np.sqrt(np.diag(cxx) / n)
    scale = np.where(sd > 0, sd, 1.0)
    gram = cxx / np.outer(scale, scale)
    zy = cxy / scale
    k = len(features)
    inverses, betas = [], []
    for a in alphas:
        inv = np.linalg.inv(gram + a * np.eye(k))
        inverses.append(inv)
        betas.append(inv @ zy)
    inv_stack = np.stack(inverses)
    beta_stack = np.stack(betas)

    def loo_sums(batches):
        acc = np.zeros(len(alphas))
        for pdf in batches:
            x = pdf[list(features)].to_numpy(dtype=float)
            z = (x - mu) / scale
            yc = pdf[label].to_numpy(dtype=float) - y_bar
            for i in range(len(alphas)):
                h = 1.0 / n + np.einsum("ij,jk,ik->i", z, inv_stack[i], z)
                e = yc - z @ beta_stack[i]
                acc[i] += np.sum((e / (1.0 - h)) ** 2)
        yield pd.DataFrame({"i": np.arange(len(alphas), dtype=np.int32), "sse": acc})

    sums = (
        df.select(*features, label).mapInPandas(loo_sums, "i int, sse double")
        .groupBy("i").agg(F.sum("sse").alias("sse")).collect()
    )
    mse = {int(r["i"]): float(r["sse"]) / n for r in sums}
    best = min(range(len(alphas)), key=lambda i: (mse[i], alphas[i]))
    return {
        "alpha": alphas[best], "intercept": y_bar, "coefficients": beta_stack[best].tolist(),
        "center": mu.tolist(), "scale": scale.tolist(), "features": list(features), "loo_mse": mse[best],
    }


def ridge_prediction(fit: dict):
    """Column expression of a standardized ridge fit's prediction."""
    expr = F.lit(fit["intercept"])
    for c, b, m, s in zip(fit["features"], fit["coefficients"], fit["center"], fit["scale"]):
        expr = expr + F.lit(b) * (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
    return expr


# Boosted trees --------------------------------------------------------------------------------

MISSING = -1.0e9


def fit_boosted_classifier(train: DataFrame, features: Sequence[str], label: str, weight: str,
                           max_iter: int = 60, seed: int = 42):
    """Gradient-boosted trees: learning rate 0.05, at most 32 leaves (depth 5), 90% of
    features and 80% of rows per tree, at least 50 rows per leaf.

    Missing feature values become a sentinel far below every real value, so a split can
    send them to their own side.
    """
    assembler = VectorAssembler(inputCols=[f"{c}__f" for c in features], outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol=label, weightCol=weight, stepSize=0.05, maxDepth=5,
                        subsamplingRate=0.8, featureSubsetStrategy="0.9", minInstancesPerNode=50,
                        maxIter=max_iter, seed=seed, maxBins=64)
    pipe = Pipeline(stages=[assembler, gbt])
    return pipe.fit(with_sentinels(train, features))


def with_sentinels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({f"{c}__f": F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in features})


def positive_probability(model: PipelineModel, df: DataFrame, features: Sequence[str], out: str = "p") -> DataFrame:
    scored = model.transform(with_sentinels(df, features))
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction", *[f"{c}__f" for c in features])


# Per-group least squares ----------------------------------------------------------------------

def lstsq_fit(x: np.ndarray, y: np.ndarray):
    """Least squares with an intercept, minimum-norm on the centred design."""
    x_mean = x.mean(axis=0)
    y_mean = y.mean()
    beta, *_ = np.linalg.lstsq(x - x_mean, y - y_mean, rcond=None)
    return y_mean - x_mean @ beta, beta


def regression_errors(y: np.ndarray, pred: np.ndarray):
    err = y - pred
    mae = float(np.mean(np.abs(err))) if len(y) else None
    rmse = float(np.sqrt(np.mean(err * err))) if len(y) else None
    varies = len(y) > 0 and np.min(y) < np.max(y)
    r2 = float(1 - np.sum(err * err) / np.sum((y - np.mean(y)) ** 2)) if varies else None
    return mae, rmse, r2
