"""Registry reports on small made-up rows, with answers worked out by hand."""

import datetime as dt

import pytest

from vitalpanel.plans import landed, registry
from vitalpanel.sources.raw import MissingColumnsError

EARLY, LATE = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 9)
FACILITY = ("CO_UNIDADE string, COMPETENCIA string, DT_CARGA timestamp, CO_ESTADO_GESTOR string, CO_MUNICIPIO_GESTOR string, "
            "NO_FANTASIA string, NO_BAIRRO string, CO_CEP string, TP_UNIDADE string")
STAFF = "CO_UNIDADE string, CO_PROFISSIONAL_SUS string, CO_CBO string, TP_SUS_NAO_SUS string, COMPETENCIA string, DT_CARGA timestamp"
CITY = "CO_MUNICIPIO string, NO_MUNICIPIO string, CO_SIGLA_ESTADO string, COMPETENCIA string"
JOBS = "CO_CBO string, DS_ATIVIDADE_PROFISSIONAL string"
PEOPLE = "CO_PROFISSIONAL_SUS string, NO_PROFISSIONAL string, COMPETENCIA string"


def test_conform_skips_optional_and_refuses_missing(spark):
    df = spark.createDataFrame([(1, 2, 3)], "b int, a int, other int")
    assert registry.conform(df, ["a"], ["absent", "b"]).columns == ["a", "b"]
    with pytest.raises(MissingColumnsError, match="x, y"):
        registry.conform(df, ["x", "a", "y"], [])


def test_facility_history_fills_gaps_from_its_own_months(spark):
    rows = spark.createDataFrame([
        ("f", "202311", EARLY, "35", "1", None, None, "c1", "05"), ("f", "202402", EARLY, "35", "1", "old", None, None, "05"),
        ("f", "202402", LATE, "35", "1", "b", None, None, "07"), ("f", "202402", LATE, "35", "1", "a", None, None, None),
    ], FACILITY)
    got = {r.YYYYMM: r for r in registry.facility_history_plan(rows).collect()}
    assert sorted(got) == ["202311", "202312", "202401", "202402"]
    assert [got[m].IMPUTED for m in sorted(got)] == [False, True, True, False]
    assert {(r.NO_FANTASIA, r.NO_BAIRRO, r.CO_CEP) for r in got.values()} == {("a", None, "c1")}
    assert got["202401"].TP_UNIDADE == "05" and got["202402"].TP_UNIDADE == "07"


def test_turnover_counts_moves_between_months(spark):
    seen = [("p1", "202312"), ("p2", "202312"), ("p1", "202401"), ("p1", "202401"), ("p3", "202401")]
    rows = spark.createDataFrame([("350010", "MEDICO CLINICO", "S", p, m) for p, m in seen],
                                 "CO_MUNICIPIO string, DS_ATIVIDADE_PROFISSIONAL string, TP_SUS_NAO_SUS string, CO_PROFISSIONAL_SUS string, YYYYMM string")
    got = registry.staff_turnover_plan(rows, "202312", "202402").orderBy("YYYYMM").collect()
    assert [(r.YYYYMM, r.present, r.stayed, r.arrived, r.departed) for r in got] == [("202401", 2, 1, 1, 1), ("202402", 0, 0, 0, 2)]


def small_registry(spark):
    m = "202401"
    facilities = spark.createDataFrame([("f1", m, EARLY, "35.0", "350010", None, None, None, "05"), ("f2", m, EARLY, "XX", "350010", None, None, None, "05"),
                                        ("f3", m, EARLY, "33", "999999", None, None, None, None), ("f4", m, EARLY, "35", "350010", None, None, None, None)], FACILITY)
    return {"estabelecimento": facilities, "municipio": spark.createDataFrame([("350010", "ALFA", "SP", m)] * 2, CITY),
            "atividade_profissional": spark.createDataFrame([("225", "MEDICO CLINICO")], JOBS),
            "profissional": spark.createDataFrame([("p1", "UM", m), ("p1", "UM", m), ("p2", "DOIS", m)], PEOPLE),
            "carga_horaria": spark.createDataFrame([(unit, person, job, "S", m, EARLY) for unit, person, job in [
                ("f1", "p1", "225"), ("f4", "p1", "225"), ("f4", "p2", "225"), ("f0", "p1", "225"), ("f0", "p1", "225"), ("f2", "p1", "225"),
                ("f3", "p1", "225"), ("f1", "p1", None), ("f1", "p9", "225")]], STAFF)}


def test_rejected_rows_name_the_first_reason(spark):
    got = registry.rejected_plan(**small_registry(spark)).collect()
    assert sorted((r.CO_UNIDADE, r.reason) for r in got) == [
        ("f0", "facility"), ("f0", "facility"), ("f1", "occupation"), ("f1", "professional"), ("f2", "state"), ("f3", "city")]


def test_network_panel_counts_a_physician_once_over_all_types(spark):
    population = spark.createDataFrame([(35, 2024, 1, 1500), (35, 2024, 1, 500)], "CO_UF int, YYYY int, MM int, POPULACAO_MENSAL bigint")
    got = {r.TP_UNIDADE: r for r in registry.network_panel_plan(**small_registry(spark), population=population).collect()}
    assert {k: (r.TOTAL_PROFISSIONAIS, r.TOTAL_UNIDADES) for k, r in got.items()} == {"05": (1, 2), None: (2, 1), "all": (2, 3)}
    assert got["all"].PROFISSIONAIS_POR_1000 == pytest.approx(1.0)


def test_service_coverage_counts_cities_and_residents_without(spark):
    services = spark.createDataFrame([("u1", "1", "10", "001", "202401"), ("u2", "1", "10", "001", "202401"), ("u3", "9", "10", "001", "202401")],
                                     "CO_UNIDADE string, CO_MUNICIPIO string, CO_SERVICO string, CO_CLASSIFICACAO string, YYYYMM string")
    population = spark.createDataFrame([(35, 2024, 1, 1, 300), (35, 2024, 1, 2, 100), (33, 2024, 1, 3, 50)],
                                       "CO_UF int, YYYY int, MM int, CO_MUNICIPIO_SEM_DIGITO bigint, POPULACAO_MENSAL bigint")
    r = registry.service_coverage_plan(services, population).first()
    assert (r.facilities, r.cities_with, r.cities_without, r.population_without, r.share_without) == (3, 2, 1, 100, 0.25)


def test_landed_members_are_read_by_column_name(spark, tmp_path):
    def land(member, lines):
        folder = tmp_path / "YYYYMM=202401" / "table=municipio" / f"member={member}"
        folder.mkdir(parents=True)
        (folder / "part-0.txt").write_text("\n".join(lines), encoding="utf-8")

    land("a.csv", ["CO_MUNICIPIO;NO_MUNICIPIO;CO_SIGLA_ESTADO", '1;"SÃO ""X""; Y";SP', "2;;", "3;a;b;", "4"])
    land("b.csv", ['"CO_SIGLA_ESTADO";"CO_MUNICIPIO";"NO_MUNICIPIO"', ";5;E"])
    got = sorted(tuple(r) for r in landed.landed_table(spark, str(tmp_path), "municipio").collect())
    assert [r[0] for r in got] == ["1", "2", "4", "5"]
    assert got[0] == ("1", 'SÃO "X"; Y', "SP", "202401") and got[1][1:3] == (None, None) and got[3] == ("5", "E", None, "202401")
    land("c.csv", ["CO_MUNICIPIO;NO_MUNICIPIO", "6;F"])
    with pytest.raises(MissingColumnsError, match="CO_SIGLA_ESTADO"):
        landed.landed_table(spark, str(tmp_path), "municipio")
