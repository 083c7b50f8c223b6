"""Visiting physicians and panel vintages against their reference SQL, and the laws they obey."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import compare
from vitalpanel.plans import gold, workforce
from vitalpanel.sources.raw import RawTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report, sql", [(workforce.visiting_physicians, workforce.VISITING_PHYSICIANS_SQL),
                                         (workforce.panel_vintages, workforce.PANEL_VINTAGES_SQL)])
def test_matches_reference_sql(spark, data_root, folder, report, sql):
    data_dir = os.path.join(data_root, folder)
    got, wanted = compare(report(spark, data_dir), sql, data_dir)
    assert got and got == wanted


def test_final_counts_are_the_panels(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    group = ["CO_MUNICIPIO_SEM_DIGITO", "NO_MUNICIPIO", "DS_ATIVIDADE_PROFISSIONAL", "YYYYMM"]
    panel = gold.panel_plan(RawTables(spark, data_dir)).withColumn("YYYYMM", F.concat(F.col("YYYY").cast("string"), "MM"))
    final = workforce.panel_vintages(spark, data_dir).select(*group, "final").distinct()
    assert final.count() > 0
    assert final.exceptAll(panel.select(*group, F.col("TOTAL_PROFISSIONAIS").alias("final"))).count() == 0


def test_main_city_has_most_hours_and_ties_take_the_smallest_code(spark):
    """A made-up month: one physician splits hours evenly over two cities, another works mostly in the second."""
    loaded = "timestamp '2024-02-01 00:00:00'"
    work = spark.createDataFrame(
        [("u1", "even", "10", "10"), ("u2", "even", "20", None), ("u1", "second", "5", "x"), ("u2", "second", "30", "1.5"), ("u2", "second", "30", "1.5")],
        "CO_UNIDADE string, CO_PROFISSIONAL_SUS string, QT_CARGA_HORARIA_AMBULATORIAL string, QT_CARGA_HORARIA_HOSPITALAR string",
    ).selectExpr("*", "'1' AS CO_CBO", "'S' AS TP_SUS_NAO_SUS", "'202401' AS COMPETENCIA", f"{loaded} AS DT_CARGA")
    facilities = spark.createDataFrame([("u1", "11"), ("u2", "12")], "CO_UNIDADE string, CO_MUNICIPIO_GESTOR string").selectExpr(
        "*", "'35' AS CO_ESTADO_GESTOR", "'f' AS NO_FANTASIA", "'b' AS NO_BAIRRO", "'c' AS CO_CEP", "'202401' AS COMPETENCIA", f"{loaded} AS DT_CARGA")
    cities = spark.createDataFrame([("11", "A"), ("12", "B")], "CO_MUNICIPIO string, NO_MUNICIPIO string").selectExpr(
        "*", "'SP' AS CO_SIGLA_ESTADO", "'202401' AS COMPETENCIA")
    jobs = spark.createDataFrame([("1", "MEDICO CLINICO")], "CO_CBO string, DS_ATIVIDADE_PROFISSIONAL string")
    people = work.selectExpr("CO_PROFISSIONAL_SUS", "'n' AS NO_PROFISSIONAL", "COMPETENCIA")
    got = {r.CO_MUNICIPIO: tuple(r)[3:] for r in workforce.visiting_physicians_plan(work, facilities, cities, jobs, people).collect()}
    assert got == {"11": (2, 1, 25.0, 5.0), "12": (2, 1, 51.5, 20.0)}
