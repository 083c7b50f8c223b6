"""Jobs over one raw delivery folder: curated silver tables, the population and the gold panel.

Each job function takes a session and the folder holding the raw tables, runs the
whole plan from the raw tables and writes its table under the lake folder of that
delivery. The returned DataFrame reads back what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel import schemas
from vitalpanel.plans import curation, panel, population
from vitalpanel.session import lake_for
from vitalpanel.sources import lake
from vitalpanel.sources.raw import RawTables

ASSIGNMENTS_TABLE = "silver/assignments"
SERVICES_TABLE = "silver/services"
POPULATION_TABLE = "gold/population_monthly"
PANEL_TABLE = "gold/density_panel"
#: The raw tables that the density panel is computed from.
PANEL_SOURCES = ["carga_horaria", "estabelecimento", "municipio", "atividade_profissional", "profissional", "populacao_anual"]


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{lake_for(spark, data_dir)}/{table}"


def assignments_plan(raw: RawTables, state: int = curation.DEFAULT_STATE, periods: Sequence[str] | None = None,
                     ingestion_date: dt.date | None = None) -> DataFrame:
    return curation.curate_assignments(raw.carga_horaria, raw.estabelecimento, raw.municipio,
                                       raw.atividade_profissional, raw.profissional, state, periods, ingestion_date)


def services_plan(raw: RawTables, state: int = curation.DEFAULT_STATE, periods: Sequence[str] | None = None,
                  ingestion_date: dt.date | None = None) -> DataFrame:
    return curation.curate_services(raw.estab_servico, raw.classificacao_servico, raw.estabelecimento,
                                    raw.municipio, state, periods, ingestion_date)


def population_plan(raw: RawTables) -> DataFrame:
    return population.build_population(raw.populacao_anual)


def panel_plan(raw: RawTables, state: int = curation.DEFAULT_STATE, ingestion_date: dt.date | None = None,
               distinct_count=None) -> DataFrame:
    """The density panel computed straight from the raw tables, without writing the silver layer."""
    return panel.density_panel(assignments_plan(raw, state, None, ingestion_date), population_plan(raw),
                               ingestion_date, distinct_count=distinct_count)


def raw_periods(table: DataFrame) -> list[str]:
    """The periods of a raw monthly table."""
    return [row[0] for row in table.select("COMPETENCIA").where("COMPETENCIA IS NOT NULL").distinct().collect()]


def write_assignments(spark: SparkSession, data_dir: str, periods: Sequence[str] | None = None,
                      state: int = curation.DEFAULT_STATE, ingestion_date: dt.date | None = None) -> DataFrame:
    """Curate and write the assignments of the given periods; returns those periods read back."""
    path = table_path(spark, data_dir, ASSIGNMENTS_TABLE)
    raw = RawTables(spark, data_dir)
    lake.write_periods(assignments_plan(raw, state, periods, ingestion_date), path,
                       processed=periods or raw_periods(raw.carga_horaria))
    written = lake.read_table(spark, path, schemas.ASSIGNMENTS)
    return curation.in_periods(written, periods, "YYYYMM")


def write_services(spark: SparkSession, data_dir: str, periods: Sequence[str] | None = None,
                   state: int = curation.DEFAULT_STATE, ingestion_date: dt.date | None = None) -> DataFrame:
    path = table_path(spark, data_dir, SERVICES_TABLE)
    raw = RawTables(spark, data_dir)
    lake.write_periods(services_plan(raw, state, periods, ingestion_date), path,
                       processed=periods or raw_periods(raw.estab_servico))
    written = lake.read_table(spark, path, schemas.SERVICES)
    return curation.in_periods(written, periods, "YYYYMM")


def write_population(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(spark, data_dir, POPULATION_TABLE)
    lake.write_snapshot(population_plan(RawTables(spark, data_dir)), path)
    return lake.read_table(spark, path, schemas.POPULATION_MONTHLY)


def write_panel_from_silver(spark: SparkSession, data_dir: str, ingestion_date: dt.date | None = None) -> DataFrame:
    """Rebuild the whole gold panel from the silver assignments and the population.

    Periods that the silver table lacks are curated first, so the panel covers them all whatever ran before.
    """
    path = table_path(spark, data_dir, ASSIGNMENTS_TABLE)
    held = set()
    if lake.table_exists(spark, path):
        held = {row[0] for row in lake.read_table(spark, path, schemas.ASSIGNMENTS).select("YYYYMM").distinct().collect()}
    lacking = sorted(set(raw_periods(RawTables(spark, data_dir).carga_horaria)) - held)
    if lacking:
        write_assignments(spark, data_dir, lacking, ingestion_date=ingestion_date)
    assignments = lake.read_table(spark, table_path(spark, data_dir, ASSIGNMENTS_TABLE), schemas.ASSIGNMENTS)
    pop = population_plan(RawTables(spark, data_dir))
    path = table_path(spark, data_dir, PANEL_TABLE)
    lake.write_snapshot(panel.density_panel(assignments, pop, ingestion_date), path)
    return lake.read_table(spark, path, schemas.DENSITY_PANEL)


# Query entry points: (spark, data_dir) -> DataFrame.

def curate_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated assignments of state 35 for every period, written one partition per period."""
    return write_assignments(spark, data_dir)


def curate_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated facility services of state 35 for every period, written one partition per period."""
    return write_services(spark, data_dir)


def build_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly population per city, written as a whole gold table."""
    return write_population(spark, data_dir)


def population_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and year, the population text, its parse, the repairs applied and the final value."""
    return population.population_repairs(RawTables(spark, data_dir).populacao_anual)


def monthly_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly population by linear steps between the repaired yearly values."""
    return population.linear_monthly_population(RawTables(spark, data_dir).populacao_anual)


def density_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold density panel over all periods, rewritten in full and read back."""
    path = table_path(spark, data_dir, PANEL_TABLE)
    lake.write_snapshot(panel_plan(RawTables(spark, data_dir)), path)
    return lake.read_table(spark, path, schemas.DENSITY_PANEL)


def approx_density_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The density panel with HyperLogLog distinct counts, for fast refreshes."""
    return panel_plan(RawTables(spark, data_dir), distinct_count=panel.approx_distinct(0.01))


def cast_facility_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient typed view of the raw facility snapshot."""
    from vitalpanel.functions.calendar import period_month, period_year
    from vitalpanel.functions.numbers import to_whole

    fac = RawTables(spark, data_dir).estabelecimento
    return fac.select(
        "CO_UNIDADE", "NU_UNIDADE",
        to_whole("CO_ESTADO_GESTOR", "int").alias("CO_ESTADO_GESTOR"),
        to_whole("CO_MUNICIPIO_GESTOR", "bigint").alias("CO_MUNICIPIO_GESTOR"),
        to_whole("TP_UNIDADE", "int").alias("TP_UNIDADE"),
        period_year(F.col("COMPETENCIA")).alias("YYYY"),
        period_month(F.col("COMPETENCIA")).alias("MM"),
        F.to_date(F.col("DT_CARGA")).alias("DATA_CARGA"),
    )
