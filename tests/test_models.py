"""Splits, metrics, recursive forecasts and the ridge fit against closed forms."""

import datetime as dt
import random

import numpy as np
import pytest

from vitalpanel.operators import models
from vitalpanel.plans.features import split_by_dates, split_last_months


def months(n):
    return [dt.date(2024 + (m // 12), m % 12 + 1, 1) for m in range(n)]


def test_date_splits(spark):
    df = spark.createDataFrame([(d,) for d in months(10)], "date date")
    last = split_last_months(df).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in last} == {"train": 3, "validation": 7}
    by_dates = split_by_dates(df).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in by_dates} == {"train": 8, "test": 2}


def test_ridge_matches_closed_form_and_brute_force_loo(spark):
    rng = np.random.default_rng(3)
    n, k = 60, 3
    x = rng.normal(size=(n, k)) * [1.0, 10.0, 0.1]
    x[:, 2] = 5.0  # a constant feature keeps scale 1
    y = x[:, 0] * 0.5 - x[:, 1] * 0.02 + rng.normal(scale=0.3, size=n)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, y double").repartition(3)
    fit = models.fit_ridge_loo(df, ["a", "b", "c"], "y")
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - mu) / sd

    def solve(zz, yy, alpha):
        zc = zz - zz.mean(axis=0)
        beta = np.linalg.solve(zc.T @ zc + alpha * np.eye(k), zc.T @ (yy - yy.mean()))
        return yy.mean() - zz.mean(axis=0) @ beta, beta

    def loo(alpha):
        errs = []
        for i in range(n):
            keep = np.arange(n) != i
            b0, beta = solve(z[keep], y[keep], alpha)
            errs.append(y[i] - b0 - z[i] @ beta)
        return np.mean(np.square(errs))

    alphas = models.ridge_alphas()
    best = min(alphas, key=lambda a: (round(loo(a), 12), a))
    assert fit["alpha"] == pytest.approx(best)
    _, beta = solve(z, y, fit["alpha"])
    assert np.allclose(fit["coefficients"], beta, atol=1e-8)
    assert fit["intercept"] == pytest.approx(y.mean())
    assert fit["loo_mse"] == pytest.approx(loo(fit["alpha"]), rel=1e-8)
