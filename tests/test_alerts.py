"""Shortage alerts and the reports on them, over hand-made series."""

import datetime as dt

import pytest
from vitalpanel.sources import lake

SCHEMA = ("CO_MUNICIPIO_SEM_DIGITO bigint, DS_ATIVIDADE_PROFISSIONAL string, NO_MUNICIPIO string, last_rate double, limiar_usado double, "
          "status string, meses_ate_cruzar int, YYYY_prev int, MM_prev int, POPULACAO_MENSAL bigint")
SERIES = [
    (1, "MEDICO A", "NORTE", 0.10, 0.25, "already_below", 0, 2024, 12, 100_000),
    (1, "MEDICO B", "NORTE", 0.20, 0.25, "already_below", 0, 2024, 12, 100_000),
    (2, "MEDICO A", None, 0.125, 0.25, "already_below", 0, 2024, 12, 120_000),
    (2, "MEDICO B", None, 0.30, 0.25, "forecast_hit", 2, 2025, 2, 120_000),
    (3, "MEDICO A", "SUL", 0.40, 0.25, "no_hit_in_H", None, None, None, 60_000),
    (3, "MEDICO B", "SUL", None, 0.25, "no_history", None, None, None, None),
]


def test_month_without_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "panel")
    rows = spark.createDataFrame([(1, 2024, "01"), (2, 2024, "02"), (3, 2024, "03")], "x int, YYYY int, MM string")
    lake.write_month_partitions(rows, path)
    lake.write_month_partitions(rows.where("x = 1"), path, processed=[(2024, "01"), (2024, "02")])
    assert sorted(r.x for r in lake.read_table(spark, path, rows.schema).collect()) == [1, 3]
