"""Jobs that start from an empty lake, the sinks' promises, and models against exact solutions."""

import os

import numpy as np
import pytest

from vitalpanel.operators import models
from vitalpanel.plans import gold, modelling, reports
from vitalpanel.sources import lake


@pytest.fixture()
def fresh_lake(spark, tmp_path):
    spark.conf.set("spark.vitalpanel.lake", str(tmp_path))
    yield os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.conf.unset("spark.vitalpanel.lake")


def test_emptied_period_loses_its_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    both = spark.createDataFrame([(1, "202401"), (2, "202402"), (3, "202403")], "x int, YYYYMM string")
    lake.write_periods(both, path)
    lake.write_periods(both.where("x = 1"), path, processed=["202401", "202402"])
    assert sorted(r.x for r in lake.read_table(spark, path, both.schema).collect()) == [1, 3]


def test_month_folders_and_csv_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(2024, "01", " a "), (2024, "02", "b")], "YYYY int, MM string, name string")
    lake.write_year_month(rows, str(tmp_path / "months"))
    assert spark.read.parquet(str(tmp_path / "months" / "2024" / "01")).first().name == " a "
    lake.export_csv(rows, str(tmp_path / "csv"))
    back = spark.read.option("header", True).csv(str(tmp_path / "csv"))
    assert {r.name for r in back.collect()} == {" a ", "b"}


def test_pooled_fit_is_least_squares_and_its_terms_reproduce_it(spark):
    rng = np.random.default_rng(5)
    rows = [(f"c{i % 4}", f"s{i % 3}", float(rng.uniform(5e4, 5e6)), float(rng.uniform(0, 1e-3))) for i in range(200)]
    target = [1e-8 * p + 0.7 * lag + 0.01 * (c == "c1") + float(rng.normal(0, 1e-4)) for c, _, p, lag in rows]
    df = spark.createDataFrame([(*r, y) for r, y in zip(rows, target)], "city string, kind string, p double, lag double, y double")
    model = models.ols_pipeline(["city", "kind"], ["p", "lag"], "y").fit(df)
    got = model.transform(df).toPandas()
    design = np.array([[1, *(c == f"c{i}" for i in range(1, 4)), *(s == f"s{i}" for i in range(1, 3)), p / 1e6, lag * 1e3]
                       for c, s, p, lag in rows], float)
    exact = design @ np.linalg.lstsq(design, np.array(target), rcond=None)[0]
    assert np.abs(got.prediction - exact).max() < 1e-8
    terms = models.linear_terms(model, ["city", "kind"], ["p", "lag"])
    by_terms = (terms["intercept"] + got.city.map(terms["categories"]["city"]) + got.kind.map(terms["categories"]["kind"])
                + terms["numeric"]["p"] * got.p + terms["numeric"]["lag"] * got.lag)
    assert np.abs(by_terms - got.prediction).max() < 1e-9


def test_constant_rates_have_no_r2():
    assert models.regression_errors(np.array([0.1, 0.1, 0.1]), np.array([0.1, 0.2, 0.1]))[2] is None


def test_scoring_without_a_saved_model_fails(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)exist"):
        modelling.score_saved_model(spark.range(1), str(tmp_path / "none"))


def test_panel_covers_unpopulated_months(spark, fresh_lake):
    coverage = reports.population_join_coverage(spark, fresh_lake)
    assert coverage.columns == ["YYYY", "MM", "rows", "missing", "missing_pct"]
    assert gold.raw_periods(spark.read.parquet(f"{fresh_lake}/carga_horaria.parquet"))
