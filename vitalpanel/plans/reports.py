"""Entry points over one raw delivery folder for the panel analytics, models and alerts.

Each function takes a session and the folder of raw tables, builds the density panel
from them, and returns the report as a DataFrame. The panel is materialised once per
delivery and day as a table in the lake, which cuts the long curation lineage before
the multi-pass analytics and survives executor loss. Reports over unchanged raw tables share it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel import schemas
from vitalpanel.operators import metrics
from vitalpanel.plans import alerts, analytics, features, gold, modelling, monitoring
from vitalpanel.sources import lake
from vitalpanel.sources.raw import RawTables, version
from vitalpanel.sources.staging import stage


def panel_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """The density panel of a delivery folder, read back from the lake.

    It is computed when no panel is held for the raw tables as they are now, or when that one is from another day.
    """
    path = gold.table_path(spark, data_dir, f"gold/report_panels/{dt.date.today()}-{version(spark, data_dir, gold.PANEL_SOURCES)}")
    if not lake.is_complete(spark, path):
        lake.write_snapshot(gold.panel_plan(RawTables(spark, data_dir)), path)
    return lake.read_table(spark, path, schemas.DENSITY_PANEL)


def model_path(spark: SparkSession, data_dir: str, name: str = "train_density_model") -> str:
    return gold.table_path(spark, data_dir, f"models/{name}")


# Cohorts and listings ----------------------------------------------------------------------------

def list_series(spark, data_dir):
    return analytics.list_series(panel_for(spark, data_dir))


def outlier_series(spark, data_dir):
    return analytics.outlier_series(panel_for(spark, data_dir))


def filter_by_name(spark, data_dir, name: str | None = None, specialties=None):
    """One city's rows; by default the city with the most panel rows (ties by name)."""
    panel = panel_for(spark, data_dir)
    if name is None:
        name = busiest_city_name(panel)
    return analytics.filter_by_name(panel, name, specialties)


def busiest_city_name(panel: DataFrame) -> str:
    row = (panel.where(F.col("NO_MUNICIPIO").isNotNull()).groupBy("NO_MUNICIPIO").count()
           .orderBy(F.col("count").desc(), "NO_MUNICIPIO").first())
    return row["NO_MUNICIPIO"] if row else ""


def sql_cohort(spark, data_dir):
    return analytics.sql_cohort(panel_for(spark, data_dir))


def eligible_cities(spark, data_dir):
    return analytics.eligible_cities(panel_for(spark, data_dir)).select(
        "CO_MUNICIPIO_SEM_DIGITO", "NO_MUNICIPIO", "DS_ATIVIDADE_PROFISSIONAL", "YYYY", "MM",
        "PROFISSIONAIS_POR_1000")


def last_per_series(spark, data_dir):
    return analytics.last_per_series(panel_for(spark, data_dir))


def latest_population(spark, data_dir):
    return analytics.latest_population(panel_for(spark, data_dir))


def series_coverage(spark, data_dir):
    return analytics.series_coverage(panel_for(spark, data_dir))


def city_profile(spark, data_dir):
    return analytics.city_profile(panel_for(spark, data_dir))


def population_max(spark, data_dir):
    return analytics.population_max(panel_for(spark, data_dir))


def population_join_coverage(spark, data_dir):
    return analytics.population_join_coverage(panel_for(spark, data_dir))


# Aggregates and distributions --------------------------------------------------------------------

def monthly_mean_rate(spark, data_dir):
    return analytics.monthly_mean_rate(panel_for(spark, data_dir))


def specialty_pivot(spark, data_dir, name: str | None = None):
    panel = panel_for(spark, data_dir)
    return analytics.specialty_pivot(panel, name if name is not None else busiest_city_name(panel))


def specialty_quantile(spark, data_dir, q: float = 0.25):
    return analytics.specialty_quantile(analytics.growing_cohort(panel_for(spark, data_dir)), q)


def approx_specialty_quantile(spark, data_dir, q: float = 0.25):
    return analytics.approx_specialty_quantile(analytics.growing_cohort(panel_for(spark, data_dir)), q)


def share_below(spark, data_dir):
    return analytics.share_below(panel_for(spark, data_dir))


def null_profile(spark, data_dir):
    return analytics.null_profile(panel_for(spark, data_dir))


def describe_panel(spark, data_dir):
    return analytics.describe_panel(panel_for(spark, data_dir))


def rate_histogram(spark, data_dir, bins: int = 30):
    return analytics.rate_histogram(panel_for(spark, data_dir), bins)


def rate_density_curve(spark, data_dir, grid: int = 200):
    return analytics.rate_density_curve(panel_for(spark, data_dir), grid)


def bucket_box_stats(spark, data_dir):
    return analytics.bucket_box_stats(panel_for(spark, data_dir))


def corr_matrix(spark, data_dir):
    return analytics.corr_matrix(panel_for(spark, data_dir))


def corr_with_buckets(spark, data_dir):
    return analytics.corr_with_buckets(panel_for(spark, data_dir))


def bucketize(spark, data_dir):
    return analytics.bucketize(panel_for(spark, data_dir))


def bucket_indicators(spark, data_dir):
    return analytics.bucket_indicators(panel_for(spark, data_dir))


def seasonal_features(spark, data_dir):
    return analytics.seasonal_features(panel_for(spark, data_dir))


def threshold_lookup(spark, data_dir):
    return analytics.threshold_lookup(analytics.growing_cohort(panel_for(spark, data_dir)))


# Rankings ---------------------------------------------------------------------------------------

def top_by_count(spark, data_dir):
    return analytics.top_by_count(gold.assignments_plan(RawTables(spark, data_dir)))


def top_by_mean(spark, data_dir):
    return analytics.top_by_mean(panel_for(spark, data_dir))


def top_series(spark, data_dir):
    return analytics.top_series(panel_for(spark, data_dir))


def lowest_rates(spark, data_dir):
    return analytics.lowest_rates(panel_for(spark, data_dir))


# Features and splits -----------------------------------------------------------------------------

def feature_table(spark, data_dir):
    return features.feature_table(panel_for(spark, data_dir)).select(*features.FEATURE_COLUMNS)


def lead_label(spark, data_dir):
    return features.lead_label(panel_for(spark, data_dir))


def rolling_past_mean(spark, data_dir):
    return features.rolling_past_mean(panel_for(spark, data_dir))


def split_last_months(spark, data_dir):
    feats = features.feature_table(panel_for(spark, data_dir))
    return features.split_last_months(feats).select("CO_MUNICIPIO_SEM_DIGITO", "DS_ATIVIDADE_PROFISSIONAL",
                                                    "date", "split")


def split_by_rows(spark, data_dir):
    rows = analytics.eligible_cities(panel_for(spark, data_dir)).withColumn("date", analytics.panel_date())
    return features.split_by_rows(rows).select("CO_MUNICIPIO_SEM_DIGITO", "DS_ATIVIDADE_PROFISSIONAL", "date",
                                               "split")


# Models -----------------------------------------------------------------------------------------

def train_density_model(spark, data_dir, name: str = "train_density_model"):
    gate, _, _ = modelling.train_density_model(panel_for(spark, data_dir), model_path(spark, data_dir, name))
    return gate


def score_saved_model(spark, data_dir, name: str = "train_density_model"):
    """Trains, gates and saves the pooled model, then scores with the saved one. No saved model is an error."""
    panel = panel_for(spark, data_dir)
    path = model_path(spark, data_dir, name)
    modelling.train_density_model(panel, path)
    return modelling.score_saved_model(panel, path)


def fit_ridge_cv(spark, data_dir):
    return modelling.ridge_terms(modelling.fit_ridge_cv(panel_for(spark, data_dir)), spark)


def fit_shortage_classifier(spark, data_dir):
    return modelling.fit_shortage_classifier(panel_for(spark, data_dir))


def explain_alerts(spark, data_dir):
    return modelling.explain_alerts(panel_for(spark, data_dir))


def fit_city_effects(spark, data_dir):
    return modelling.fit_city_effects(panel_for(spark, data_dir))


def classification_report(spark, data_dir):
    return metrics.classification_report(modelling.ridge_validation(panel_for(spark, data_dir)), "y_true", "y_pred")


def ranking_metrics(spark, data_dir):
    return metrics.ranking_metrics(modelling.ridge_validation(panel_for(spark, data_dir)), "y_true", "score")


def choose_alert_cutoff(spark, data_dir):
    """Which forecast level raises an alert best, against trusting last month's rate."""
    return metrics.alert_cutoffs(stage(modelling.ridge_validation(panel_for(spark, data_dir)), "validation"), "y_true", "forecast", "lag1")


def fit_series_ols(spark, data_dir):
    return modelling.fit_series_ols(panel_for(spark, data_dir))


def compare_city_models(spark, data_dir):
    return modelling.compare_city_models(panel_for(spark, data_dir))


def forecast_recursive(spark, data_dir, steps: int = 3):
    """Recursive forecast with the pooled model fitted on the delivery's own panel."""
    from vitalpanel.operators.models import linear_terms

    panel = panel_for(spark, data_dir)
    _, model, _ = modelling.train_density_model(panel, None)
    terms = linear_terms(model, modelling.POOLED_CATEGORIES, modelling.POOLED_NUMERIC)
    coef = {"intercept": terms["intercept"], **terms["numeric"]}
    rows = modelling.modelling_rows(panel)
    return alerts.forecast_recursive(rows, coef, steps, terms["categories"])


# Monitoring -------------------------------------------------------------------------------------

def drift_report(spark, data_dir):
    return monitoring.drift_report(panel_for(spark, data_dir), gold.table_path(spark, data_dir, "gold/feature_summaries"))


def regime_changes(spark, data_dir):
    return monitoring.regime_changes(panel_for(spark, data_dir), gold.population_plan(RawTables(spark, data_dir)))


# Alerts -----------------------------------------------------------------------------------------

def _timing(spark, data_dir, keep_trajectory: bool = False):
    panel = panel_for(spark, data_dir)
    fit = modelling.fit_ridge_cv(panel)
    cohort = analytics.growing_cohort(panel)
    thresholds = analytics.threshold_lookup(cohort)
    timing = alerts.time_to_threshold(cohort, fit, thresholds, keep_trajectory=keep_trajectory)
    return cohort, stage(timing, "timing")


def time_to_threshold(spark, data_dir):
    _, timing = _timing(spark, data_dir)
    return timing.drop("NO_MUNICIPIO", "POPULACAO_MENSAL")


def forecast_backtest(spark, data_dir):
    """Held-out errors of the forecaster behind the alerts, from its first validation month on."""
    panel = panel_for(spark, data_dir)
    cut = modelling.ridge_rows(panel).where("split = 'validation'").agg(F.min("date")).first()[0]
    if cut is None:
        return spark.createDataFrame([], "months_ahead int, n bigint, MAE double, bias double, MAE_last double")
    return alerts.forecast_backtest(analytics.growing_cohort(panel), modelling.fit_ridge_cv(panel), cut)


def shortfall(spark, data_dir):
    _, timing = _timing(spark, data_dir)
    return alerts.shortfall(timing)


def alerts_table(spark, data_dir) -> DataFrame:
    _, timing = _timing(spark, data_dir)
    return alerts.shortage_alerts(timing)


def shortage_alerts(spark, data_dir):
    """The shortage alerts, written as a gold table and read back."""
    path = gold.table_path(spark, data_dir, "gold/shortage_alerts")
    alerts_table(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("status", F.col("meses_ate_cruzar").asc_nulls_last(),
                                            "CO_MUNICIPIO_SEM_DIGITO", "DS_ATIVIDADE_PROFISSIONAL")


def top_deficits(spark, data_dir):
    return alerts.top_deficits(alerts_table(spark, data_dir))


def crossing_calendar(spark, data_dir):
    return alerts.crossing_calendar(alerts_table(spark, data_dir))


def top_gaps_per_city(spark, data_dir):
    return alerts.top_gaps_per_city(alerts_table(spark, data_dir))


def trajectory_table(spark, data_dir):
    cohort, timing = _timing(spark, data_dir, keep_trajectory=True)
    return alerts.trajectory_table(cohort, timing)
