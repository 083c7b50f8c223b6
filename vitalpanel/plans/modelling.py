"""Model jobs over the density panel: the pooled model with its gate, the ridge forecaster,
the shortage classifier, and per-series and per-city comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.operators import metrics, mixed, models, shapley
from vitalpanel.operators.forest import RandomForestRegressor
from vitalpanel.plans import analytics
from vitalpanel.plans.features import feature_table, split_by_rows, split_by_dates, split_last_months
from vitalpanel.schemas import RATE, SERIES
from vitalpanel.sources.staging import stage

POOLED_CATEGORIES = ["NO_MUNICIPIO", "DS_ATIVIDADE_PROFISSIONAL"]
POOLED_NUMERIC = ["POPULACAO_MENSAL", "GROWTH_PCT", "lag1", "rolling3", "time_index"]
RIDGE_FEATURES = ["lag1", "lag2", "lag3", "rolling6", "diff1", "POPULACAO", "GROWTH_PCT", "mes_sin", "mes_cos"]
CLASSIFIER_FEATURES = [f for f in RIDGE_FEATURES if f != "lag1"]
SERIES_OLS_FEATURES = ["POPULACAO_MENSAL", "GROWTH_PCT", "lag1", "rolling3", "time_index"]


# Pooled linear model ----------------------------------------------------------------------------

def modelling_rows(panel: DataFrame, min_population: int = 50000, max_rate: float = 10.0,
                   excluded: Sequence[str] = ()) -> DataFrame:
    """Cohort rows with time_index, lag1 and rolling3 computed inside the cohort; incomplete rows dropped."""
    cohort = analytics.model_cohort(panel, min_population, max_rate, excluded)
    feats = feature_table(cohort, keep=("NO_MUNICIPIO",))
    needed = POOLED_CATEGORIES + POOLED_NUMERIC + [RATE]
    return feats.dropna(subset=needed)


def train_density_model(panel: DataFrame, model_path: str | None, excluded: Sequence[str] = (),
                        thresholds: dict | None = None, legacy_gate: bool = False):
    """Fit the pooled model on the date split, gate it on the test rows, save it if it passes.

    Returns ``(gate_rows, model, passed)``.
    """
    rows = split_by_dates(modelling_rows(panel, excluded=excluded)).cache()
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = models.ols_pipeline(POOLED_CATEGORIES, POOLED_NUMERIC, RATE).fit(train)
    scored = model.transform(test)
    gate = metrics.quality_gate(metrics.regression_metrics(scored, RATE, "prediction"), thresholds, legacy_gate)
    gate = gate.cache()
    passed = all(r["passed"] for r in gate.collect())
    if passed and model_path:
        models.save_model(model, model_path)
    rows.unpersist()
    return gate, model, passed


def score_saved_model(panel: DataFrame, model_path: str) -> DataFrame:
    """Every modelling row scored by the saved pooled model."""
    model = models.load_model(model_path)
    rows = modelling_rows(panel)
    return model.transform(rows).select(*SERIES, "date", F.col("prediction").cast("double"))


# Ridge forecaster -------------------------------------------------------------------------------

def ridge_rows(panel: DataFrame) -> DataFrame:
    """Growing large-city cohort with its features and the global last-seven-months split."""
    return split_last_months(feature_table(analytics.growing_cohort(panel), keep=("NO_MUNICIPIO",)))


def complete(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def fit_ridge_cv(panel: DataFrame) -> dict:
    rows = ridge_rows(panel)
    train = complete(rows.where(F.col("split") == "train"), RIDGE_FEATURES + ["y_next"])
    return models.fit_ridge_loo(train, RIDGE_FEATURES, "y_next")


def ridge_terms(fit: dict, spark) -> DataFrame:
    """One row per term: intercept, then each feature with its centre, scale and coefficient."""
    rows = [("intercept", None, None, float(fit["intercept"]), float(fit["alpha"]))]
    for c, m, s, b in zip(fit["features"], fit["center"], fit["scale"], fit["coefficients"]):
        rows.append((c, float(m), float(s), float(b), float(fit["alpha"])))
    return spark.createDataFrame(rows, "term string, center double, scale double, coefficient double, alpha double")


def ridge_validation(panel: DataFrame, fit: dict | None = None, threshold: float = 0.5) -> DataFrame:
    """Validation rows with every feature and y_next, the ridge forecast and both labels."""
    fit = fit or fit_ridge_cv(panel)
    rows = complete(ridge_rows(panel).where(F.col("split") == "validation"), RIDGE_FEATURES + ["y_next"])
    scored = rows.withColumn("forecast", models.ridge_prediction(fit))
    return scored.withColumns({
        "y_true": (F.col("y_next") < threshold).cast("int"),
        "y_pred": (F.col("forecast") < threshold).cast("int"),
        "score": -F.col("forecast"),
    })


# Shortage classifier ----------------------------------------------------------------------------

def train_shortage_classifier(panel: DataFrame, threshold: float = 0.5, max_iter: int = 60):
    """Boosted trees for next month's shortage label.

    Returns the training rows, the validation rows with their probability ``p``, and the model, which is None when the
    training rows hold a single class.
    """
    rows = ridge_rows(panel).where(F.col("y_next").isNotNull()).withColumn(
        "label", (F.col("y_next") < threshold).cast("double"))
    train = rows.where(F.col("split") == "train")
    counts = train.agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).first()
    pos, neg = int(counts["pos"]), int(counts["neg"])
    weight = neg / (pos + 1e-9)
    train = train.withColumn("w", F.when(F.col("label") == 1, F.lit(weight)).otherwise(F.lit(1.0)))
    validation = rows.where(F.col("split") == "validation")
    if pos == 0 or neg == 0:
        return train, validation.withColumn("p", F.lit(1.0 if pos > 0 else 0.0)), None
    model = models.fit_boosted_classifier(train, CLASSIFIER_FEATURES, "label", "w", max_iter=max_iter)
    return train, models.positive_probability(model, validation, CLASSIFIER_FEATURES), model


def fit_shortage_classifier(panel: DataFrame, threshold: float = 0.5, max_iter: int = 60) -> DataFrame:
    """Validation rows of the shortage classifier with probability and alert."""
    _, scored, _ = train_shortage_classifier(panel, threshold, max_iter)
    return scored.select(*SERIES, "date", F.col("label").cast("int").alias("y_true"), F.col("p").cast("double"),
                         (F.col("p") >= 0.3).alias("alert"))


def explain_alerts(panel: DataFrame, threshold: float = 0.5, max_iter: int = 60) -> DataFrame:
    """How much each feature adds to the classifier's score ln(p / (1 - p)) of every validation row.

    ``base`` and a row's contributions add up to its score. Without a model, because all training rows are of one class,
    nothing contributes and ``base`` is the infinite score of a sure answer.
    """
    train, scored, model = train_shortage_classifier(panel, threshold, max_iter)
    rows = scored.select(*SERIES, "date", F.col("p").cast("double").alias("p"), *CLASSIFIER_FEATURES)
    tables = []
    if model is not None:
        leaves = shapley.boosted_leaves(model)
        tables = shapley.leaf_tables(leaves, shapley.count_rows(train, CLASSIFIER_FEATURES, leaves, models.MISSING))
    told = shapley.explain_rows(rows, CLASSIFIER_FEATURES, tables, models.MISSING)
    if model is None:
        told = told.withColumn("base", F.when(F.col("p") > 0, float("inf")).otherwise(float("-inf")))
    return told.select(*SERIES, "date", "feature", "value", "contribution", "base", "p")


# City effects -----------------------------------------------------------------------------------

EFFECT_TERMS = ["POPULACAO_MENSAL", "GROWTH_PCT", "time_index"]
CITY, SPECIALTY = SERIES


def _sums_per_city(train: DataFrame, scaled: Sequence, rate) -> tuple[mixed.GroupSums, list, list]:
    """Sums for the mixed model, with a term per specialty before the numeric ones; and the cities and specialties in order.

    One aggregate per city and specialty leaves the executors, so its size is that of these two lists, not of the rows.
    """
    k = len(scaled)
    products = [F.sum(scaled[i] * scaled[j]) for i in range(k) for j in range(k)]
    cells = train.groupBy(CITY, SPECIALTY).agg(F.count("*"), F.sum(rate), F.sum(rate * rate), *(F.sum(x) for x in scaled),
                                               *(F.sum(x * rate) for x in scaled), *products).collect()
    cities, specialties = sorted({cell[0] for cell in cells}), sorted({cell[1] for cell in cells})
    place = {c: i for i, c in enumerate(cities)}, {s: i for i, s in enumerate(specialties)}
    size = len(specialties) + k
    terms, targets, rows, city_targets = np.zeros((size, size)), np.zeros(size), np.zeros(len(cities)), np.zeros(len(cities))
    city_terms, squares = np.zeros((len(cities), size)), 0.0
    for city, specialty, n, total, square, *sums in cells:
        c, s = place[0][city], place[1][specialty]
        numeric = np.array(sums[:k], float)
        rows[c] += n
        city_targets[c] += total
        squares += square
        city_terms[c, s] += n
        city_terms[c, -k:] += numeric
        terms[s, s] += n
        terms[s, -k:] += numeric
        terms[-k:, s] += numeric
        terms[-k:, -k:] += np.reshape(sums[2 * k:], (k, k))
        targets[s] += total
        targets[-k:] += sums[k:2 * k]
    return mixed.GroupSums(terms, targets, squares, rows, city_terms, city_targets), cities, specialties


def fit_city_effects(panel: DataFrame, max_rate: float = 10.0) -> DataFrame:
    """A global linear model of the rate with an effect per city, tested with and without that effect.

    Effects of cities with few rows are drawn towards 0, and cities without training rows have none. Rows of specialties
    that were never trained on are not tested.
    """
    spark = panel.sparkSession
    schema = (f"{CITY} bigint, n_train bigint, n_test bigint, mean_residual double, effect double, MAE_global double, MAE_city double")
    rows = stage(split_by_dates(feature_table(panel).where(F.col("GROWTH_PCT").isNotNull() & (F.col(RATE) <= max_rate)))
                 .select(CITY, SPECIALTY, RATE, *EFFECT_TERMS, "split"), "effect-rows")
    train = rows.where(F.col("split") == "train")
    moments = train.agg(F.avg(RATE), *(f(c) for c in EFFECT_TERMS for f in (F.avg, F.stddev_pop))).first()
    if moments[0] is None:
        return spark.createDataFrame([], schema)
    scaled = [(F.col(c).cast("double") - moments[1 + 2 * i]) / (moments[2 + 2 * i] or 1.0) for i, c in enumerate(EFFECT_TERMS)]
    sums, cities, specialties = _sums_per_city(train, scaled, F.col(RATE) - moments[0])
    fit = mixed.fit_group_effects(sums)
    levels = spark.createDataFrame([(s, float(b) + moments[0]) for s, b in zip(specialties, fit.coefficients)], f"{SPECIALTY} string, level double")
    effects = spark.createDataFrame([(c, int(n), float(m), float(e)) for c, n, m, e in zip(cities, sums.rows, fit.mean_residuals, fit.effects)],
                                    f"{CITY} bigint, n_train bigint, mean_residual double, effect double")
    slopes = fit.coefficients[len(specialties):]
    error = F.col(RATE) - F.col("level") - sum(float(b) * x for b, x in zip(slopes, scaled))
    tested = (rows.where(F.col("split") == "test").join(F.broadcast(levels), SPECIALTY).withColumn("error", error)
              .join(F.broadcast(effects.select(CITY, "effect")), CITY, "left")
              .groupBy(CITY).agg(F.count("*").alias("n_test"), F.avg(F.abs("error")).alias("MAE_global"),
                                 F.avg(F.abs(F.col("error") - F.coalesce("effect", F.lit(0.0)))).alias("MAE_city")))
    none = F.lit(0).cast("bigint")
    return effects.join(tested, CITY, "full").select(
        CITY, F.coalesce("n_train", none).alias("n_train"), F.coalesce("n_test", none).alias("n_test"), "mean_residual",
        F.coalesce("effect", F.lit(0.0)).alias("effect"), "MAE_global", "MAE_city")


# Per-series least squares -----------------------------------------------------------------------

SERIES_OLS_SCHEMA = ("CO_MUNICIPIO_SEM_DIGITO bigint, DS_ATIVIDADE_PROFISSIONAL string, n_train bigint, "
                     "n_test bigint, MAE double, RMSE double, R2 double")


def _series_ols(pdf: pd.DataFrame) -> pd.DataFrame:
    dates = np.sort(pdf["date"].unique())
    if len(dates) < 12:
        return pd.DataFrame(columns=SERIES_OLS_SCHEMA_COLUMNS)
    cut = dates[int(len(dates) * 0.8)]
    train, test = pdf[pdf["date"] < cut], pdf[pdf["date"] >= cut]
    x_tr = train[SERIES_OLS_FEATURES].to_numpy(dtype=float)
    b0, beta = models.lstsq_fit(x_tr, train[RATE].to_numpy(dtype=float))
    pred = b0 + test[SERIES_OLS_FEATURES].to_numpy(dtype=float) @ beta
    mae, rmse, r2 = models.regression_errors(test[RATE].to_numpy(dtype=float), pred)
    return pd.DataFrame([{
        "CO_MUNICIPIO_SEM_DIGITO": pdf["CO_MUNICIPIO_SEM_DIGITO"].iloc[0],
        "DS_ATIVIDADE_PROFISSIONAL": pdf["DS_ATIVIDADE_PROFISSIONAL"].iloc[0],
        "n_train": len(train), "n_test": len(test), "MAE": mae, "RMSE": rmse, "R2": r2,
    }])


SERIES_OLS_SCHEMA_COLUMNS = [c.split(" ")[0] for c in SERIES_OLS_SCHEMA.split(", ")]


def fit_series_ols(panel: DataFrame) -> DataFrame:
    """One least-squares model per series (at least 12 distinct dates), on its own date split.

    A series holds at most one row per month, so each group handed to pandas is small.
    """
    rows = modelling_rows(panel).select(*SERIES, "date", RATE, *SERIES_OLS_FEATURES)
    return rows.groupBy(*SERIES).applyInPandas(_series_ols, SERIES_OLS_SCHEMA)


# Per-city comparison ----------------------------------------------------------------------------

CITY_MODELS_SCHEMA = ("CO_MUNICIPIO_SEM_DIGITO bigint, NO_MUNICIPIO string, MAE_RF double, RMSE_RF double, "
                      "R2_RF double, MAE_LR double, RMSE_LR double, R2_LR double, n_train bigint, n_test bigint")
CITY_FEATURES = ["POPULACAO_MENSAL", "GROWTH_PCT", "lag1", "rolling3", "time_index"]


def _compare_city(pdf: pd.DataFrame) -> pd.DataFrame:
    train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
    specialties = sorted(train["DS_ATIVIDADE_PROFISSIONAL"].dropna().unique())

    def design(frame, with_dummies):
        x = frame[CITY_FEATURES].to_numpy(dtype=float)
        if not with_dummies:
            codes = frame["DS_ATIVIDADE_PROFISSIONAL"].map({s: i for i, s in enumerate(specialties)})
            return np.column_stack([x, codes.fillna(-1).to_numpy(dtype=float)])
        dummies = np.column_stack([(frame["DS_ATIVIDADE_PROFISSIONAL"] == s).to_numpy(dtype=float)
                                   for s in specialties]) if specialties else np.zeros((len(frame), 0))
        return np.column_stack([dummies, x])

    y_tr, y_te = train[RATE].to_numpy(dtype=float), test[RATE].to_numpy(dtype=float)
    forest = RandomForestRegressor(n_trees=50, max_depth=10, min_leaf=1, seed=42).fit(design(train, False), y_tr)
    rf = models.regression_errors(y_te, forest.predict(design(test, False)))
    b0, beta = models.lstsq_fit(design(train, True), y_tr)
    lr = models.regression_errors(y_te, b0 + design(test, True) @ beta)
    return pd.DataFrame([{
        "CO_MUNICIPIO_SEM_DIGITO": pdf["CO_MUNICIPIO_SEM_DIGITO"].iloc[0],
        "NO_MUNICIPIO": pdf.sort_values("date")["NO_MUNICIPIO"].iloc[-1],
        "MAE_RF": rf[0], "RMSE_RF": rf[1], "R2_RF": rf[2], "MAE_LR": lr[0], "RMSE_LR": lr[1], "R2_LR": lr[2],
        "n_train": len(train), "n_test": len(test),
    }])


def compare_city_models(panel: DataFrame, min_months: int = 24) -> DataFrame:
    """Per eligible city: random forest against least squares on the city's own row split."""
    feats = feature_table(panel, keep=("NO_MUNICIPIO",))
    eligible = analytics.eligible_cities(panel, min_months).select("CO_MUNICIPIO_SEM_DIGITO").distinct()
    rows = feats.join(eligible, "CO_MUNICIPIO_SEM_DIGITO", "left_semi").dropna(
        subset=["lag1", "rolling3", "GROWTH_PCT", RATE])
    split = split_by_rows(rows)
    cols = ["CO_MUNICIPIO_SEM_DIGITO", "NO_MUNICIPIO", "DS_ATIVIDADE_PROFISSIONAL", "date", "split", RATE,
            *CITY_FEATURES]
    out = split.select(*cols).groupBy("CO_MUNICIPIO_SEM_DIGITO").applyInPandas(_compare_city, CITY_MODELS_SCHEMA)
    return out.where(F.col("n_test") > 0).orderBy(F.col("MAE_LR").desc_nulls_last(), "CO_MUNICIPIO_SEM_DIGITO")
