"""A hand-made registry month through curation and the panel, and the streaming jobs
against the batch jobs with out-of-order batches and a restart."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from vitalpanel.plans import curation, gold, panel
from vitalpanel.schemas import POPULATION_MONTHLY
from vitalpanel.streaming import assignments as streaming

TS = dt.datetime(2024, 2, 10, 8, 0, 0)


def _df(spark, rows, cols):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" if c != "DT_CARGA" else f"{c} timestamp"
                                                for c in cols))


@pytest.fixture(scope="module")
def month(spark):
    # A made-up month: five facilities, three cities, professionals and assignments.
    p = "202401"
    fac = _df(spark, [
        ("001", "35", "350010", "POSTO A", "CENTRO", "01001000", p, TS),
        ("002", "35", "350010", "POSTO B", None, "01002000", p, TS),
        ("003", "33", "330010", "POSTO C", "CENTRO", "20000000", p, TS),
        ("004", "XX", "350010", "POSTO D", "CENTRO", "01003000", p, TS),
        ("005", "35.0", "350020", "POSTO E", "CENTRO", "01004000", p, TS),
    ], ["CO_UNIDADE", "CO_ESTADO_GESTOR", "CO_MUNICIPIO_GESTOR", "NO_FANTASIA", "NO_BAIRRO", "CO_CEP", "COMPETENCIA",
        "DT_CARGA"])
    mun = _df(spark, [("350010", "ALFA", "SP", p), ("350020", "BETA", "SP", p), ("330010", "GAMA", "RJ", p)],
              ["CO_MUNICIPIO", "NO_MUNICIPIO", "CO_SIGLA_ESTADO", "COMPETENCIA"])
    occ = _df(spark, [("225125", "MEDICO CLINICO"), ("223505", "ENFERMEIRO")], ["CO_CBO", "DS_ATIVIDADE_PROFISSIONAL"])
    people = _df(spark, [("P1", "NOME UM", p), ("P2", "NOME DOIS", p), ("P3", "NOME TRES", p)],
                 ["CO_PROFISSIONAL_SUS", "NO_PROFISSIONAL", "COMPETENCIA"])
    later = TS + dt.timedelta(days=1)
    facts = _df(spark, [
        ("001", "P1", "225125", "S", p, TS), ("001", "P1", "225125", "N", p, later),
        ("002", "P1", "225125", "S", p, TS), ("002", "P2", "225125", "S", p, TS),
        ("002", "P3", "223505", "S", p, TS), ("001", "P3", "225125", "N", p, TS),
        ("003", "P2", "225125", "S", p, TS), ("004", "P2", "225125", "S", p, TS),
        ("001", "P9", "225125", "S", p, TS), ("005", "P3", "225125", "S", p, TS),
    ], ["CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS", "COMPETENCIA", "DT_CARGA"])
    return fac, mun, occ, people, facts


def test_curated_month(spark, month):
    fac, mun, occ, people, facts = month
    rows = curation.curate_assignments(facts, fac, mun, occ, people, ingestion_date=dt.date(2024, 3, 1)).collect()
    by_key = {r.SK_REGISTRO: r for r in rows}
    assert sorted(by_key) == ["001_P1_225125", "001_P3_225125", "002_P1_225125", "002_P2_225125", "002_P3_223505",
                              "005_P3_225125"]
    assert by_key["001_P1_225125"].TP_SUS_NAO_SUS == "S"
    assert by_key["001_P1_225125"].ds_localidade == "01001000,ALFA,SP,Brasil"
    assert by_key["002_P1_225125"].NO_BAIRRO is None
    assert by_key["002_P1_225125"].DATA_INGESTAO == dt.date(2024, 3, 1)


def test_panel_of_month(spark, month):
    fac, mun, occ, people, facts = month
    assignments = curation.curate_assignments(facts, fac, mun, occ, people)
    pop = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 50000, 1, 2024, "10", "ALFA", 35, "SP", "SE", "3500101", "ALFA", 350010, False,
          50000, None, None),
         (dt.date(2024, 1, 1), 0, 1, 2024, "20", "BETA", 35, "SP", "SE", "3500202", "BETA", 350020, False, 0, None,
          None)], POPULATION_MONTHLY)
    rows = {r.NO_MUNICIPIO: r for r in panel.density_panel(assignments, pop).collect()}
    assert rows["ALFA"].TOTAL_PROFISSIONAIS == 2 and rows["ALFA"].PROFISSIONAIS_POR_1000 == pytest.approx(0.04)
    assert rows["BETA"].TOTAL_PROFISSIONAIS == 1 and rows["BETA"].PROFISSIONAIS_POR_1000 is None


def test_services_join_on_both_codes(spark, month):
    fac, mun, _, _, _ = month
    p = "202401"
    classes = _df(spark, [("116", "001", "CLASSE UM"), ("116", "002", "CLASSE DOIS")],
                  ["CO_SERVICO_ESPECIALIZADO", "CO_CLASSIFICACAO_SERVICO", "DS_CLASSIFICACAO_SERVICO"])
    services = _df(spark, [("001", "116", "001", p), ("001", "116", "001", p), ("002", "116", "002", p),
                           ("002", "117", "001", p), ("003", "116", "001", p)],
                   ["CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO", "COMPETENCIA"])
    rows = curation.curate_services(services, classes, fac, mun).collect()
    assert sorted(r.SK_REGISTRO for r in rows) == ["001_116_001", "002_116_002"]


def _scratch(spark, name):
    from vitalpanel.session import checkpoint_dir

    return f"{checkpoint_dir(spark)}/tests-{name}-{uuid.uuid4().hex}"


def test_streams_equal_batch_after_restart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = gold.RawTables(spark, data_dir)
    source = _scratch(spark, "source")
    # Deliver the raw assignments as four files in reverse period order, one per trigger.
    quarters = raw.carga_horaria.withColumn("q", F.floor((F.substring("COMPETENCIA", 5, 2).cast("int") - 1) / 3))
    for q in [3, 2, 1, 0]:
        quarters.where(F.col("q") == q).drop("q").coalesce(1).write.parquet(f"{source}/part{3 - q}")
    files = f"{source}/all"
    os.makedirs(files.replace("file:", ""), exist_ok=True)
    import glob
    import shutil
    for i, q in enumerate([3, 2, 1, 0]):
        for f in glob.glob(f"{source.replace('file:', '')}/part{i}/*.parquet"):
            shutil.copy(f, f"{files.replace('file:', '')}/batch{i}.parquet")
    out, ckpt, panel_path = _scratch(spark, "assign"), _scratch(spark, "ckpt"), _scratch(spark, "panel")
    # First run stops after two files; the restart picks up the rest from the checkpoint.
    query = streaming.start_assignment_stream(spark, data_dir, files, out, ckpt, panel_path=panel_path,
                                              max_files_per_trigger=1, available_now=False)
    while query.lastProgress is None or len(query.recentProgress) < 2:
        query.awaitTermination(1)
    query.stop()
    streaming.run_assignment_stream(spark, data_dir, files, out, ckpt, panel_path=panel_path,
                                    max_files_per_trigger=1)
    batch = gold.assignments_plan(raw).drop("DATA_INGESTAO")
    streamed = spark.read.parquet(out).select(*batch.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    batch_panel = gold.panel_plan(raw).drop("DATA_INGESTAO")
    streamed_panel = spark.read.parquet(panel_path).select(*batch_panel.columns)
    assert streamed_panel.exceptAll(batch_panel).count() == 0 and batch_panel.exceptAll(streamed_panel).count() == 0


@pytest.fixture
def folder_tables(spark, month, tmp_path):
    """The made-up month as raw tables that are folders of several files, with a lake of their own."""
    population = _df(spark, [("350010", "ALFA", "35", "SP", "SE", "3500101", "50000"), ("350020", "BETA", "35", "SP", "SE", "3500202", "20000")],
                     ["CO_MUNICIPIO", "NO_MUNICIPIO", "CO_UF", "NO_UF", "NO_REGIAO", "CO_MUNICIPIO_COMPLETO", "POP_2024"])
    names = ["estabelecimento", "municipio", "atividade_profissional", "profissional", "carga_horaria", "populacao_anual"]
    for name, table in zip(names, [*month, population]):
        table.repartition(2).write.parquet(f"{tmp_path}/raw/{name}.parquet")
    spark.conf.set("spark.vitalpanel.lake", f"{tmp_path}/lake")
    yield f"{tmp_path}/raw"
    spark.conf.unset("spark.vitalpanel.lake")


def test_assignment_stream_over_a_folder_of_files(spark, folder_tables):
    batch = gold.assignments_plan(gold.RawTables(spark, folder_tables)).drop("DATA_INGESTAO")
    streamed = streaming.stream_assignments(spark, folder_tables).select(*batch.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect())) != []


def test_panel_stream_over_a_folder_of_files(spark, folder_tables):
    batch = gold.panel_plan(gold.RawTables(spark, folder_tables)).drop("DATA_INGESTAO")
    streamed = streaming.stream_density_panel(spark, folder_tables).select(*batch.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect())) != []
