"""Reports on the registry itself: staff movement, national density, service gaps, rejected rows, facility history.

The functions named ``*_plan`` take tables; the others take a session and the folder of raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.functions.numbers import rate_per_thousand, to_number, to_whole
from vitalpanel.operators.dedup import first_by_order
from vitalpanel.operators.windows import fill_forward_back, series_window
from vitalpanel.plans import curation, gold
from vitalpanel.plans.panel import physician_assignments
from vitalpanel.sources import lake
from vitalpanel.sources.raw import RawTables, require_columns, table_path

PERIOD = curation.PERIOD
POPULATION_REQUIRED = ["CO_MUNICIPIO_COMPLETO", "CO_MUNICIPIO", "NO_MUNICIPIO", "CO_UF", "NO_UF", "NO_REGIAO"]
POPULATION_YEARS = [f"POP_{year}" for year in range(2016, 2026)]
FILLED = ["NO_FANTASIA", "NO_BAIRRO", "CO_CEP", "CO_MUNICIPIO_GESTOR", "TP_UNIDADE"]
ALL_TYPES = "all"


def month_number(period: str) -> Column:
    """Months since year 0 of a ``YYYYMM`` column; null when it is no number."""
    return F.substring(period, 1, 4).try_cast("int") * 12 + F.substring(period, 5, 2).try_cast("int") - 1


def month_text(number: str) -> Column:
    """The ``YYYYMM`` text of a month number."""
    return F.format_string("%04d%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def _written(df: DataFrame, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = gold.table_path(spark, data_dir, table)
    lake.write_snapshot(df, path)
    return lake.read_table(spark, path, df.schema)


# Columns of a delivery ---------------------------------------------------------------------------

def conform(df: DataFrame, required: Sequence[str], optional: Sequence[str], table: str = "table") -> DataFrame:
    """The declared columns in their order; absent optional ones are left out, an absent required one is an error."""
    require_columns(df, required, table)
    return df.select(*required, *[c for c in optional if c in df.columns])


def conform_columns(spark: SparkSession, data_dir: str, table: str = "populacao_anual",
                    required: Sequence[str] = POPULATION_REQUIRED, optional: Sequence[str] = POPULATION_YEARS) -> DataFrame:
    """A delivered table in its declared layout, by default the yearly population."""
    return conform(spark.read.parquet(table_path(data_dir, table)), required, optional, table)


# Facilities --------------------------------------------------------------------------------------

def facility_history_plan(estabelecimento: DataFrame) -> DataFrame:
    """One row per facility and calendar month from its first to its last, gaps filled from its own months.

    Of rows delivered equally late for a month, each column takes its smallest value.
    """
    deliveries = estabelecimento.groupBy("CO_UNIDADE", PERIOD, "DT_CARGA").agg(*[F.min(c).alias(c) for c in FILLED])
    latest = (deliveries.groupBy("CO_UNIDADE", PERIOD).agg(F.max(F.struct("DT_CARGA", *FILLED)).alias("row"))
              .select("CO_UNIDADE", month_number(PERIOD).alias("month"), *[f"row.{c}" for c in FILLED])
              .where(F.col("month").isNotNull()))
    key, order = ["CO_UNIDADE"], ["month"]
    following = F.lead("month").over(series_window(key, order))
    filled = latest.select("CO_UNIDADE", "month", F.coalesce(following - 1, F.col("month")).alias("until"),
                           *[fill_forward_back(c, key, order).alias(c) for c in FILLED])
    return (filled.withColumn("each", F.explode(F.sequence("month", "until")))
            .select("CO_UNIDADE", month_text("each").alias("YYYYMM"), *FILLED, (F.col("each") != F.col("month")).alias("IMPUTED")))


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous monthly record of every facility."""
    return facility_history_plan(RawTables(spark, data_dir).estabelecimento)


# Staff -------------------------------------------------------------------------------------------

def staff_turnover_plan(assignments: DataFrame, first: str | None, last: str | None) -> DataFrame:
    """Physicians present, stayed, arrived and departed per city, specialty and month after ``first`` up to ``last``.

    Every presence counts for its own month and for the next one, so no month is joined with another.
    """
    group = ["CO_MUNICIPIO_SEM_DIGITO", "DS_ATIVIDADE_PROFISSIONAL", "month"]
    seen = physician_assignments(assignments).select(
        to_whole("CO_MUNICIPIO").alias(group[0]), group[1], month_number("YYYYMM").alias("own"), "CO_PROFISSIONAL_SUS")
    both = (seen.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("month", F.col("own") + F.col("shift"))
            .groupBy(*group, "CO_PROFISSIONAL_SUS")
            .agg(F.max(F.col("shift") == 0).alias("now"), F.max(F.col("shift") == 1).alias("before")))
    counts = both.groupBy(*group).agg(
        F.count_if("now").alias("present"), F.count_if(F.col("now") & F.col("before")).alias("stayed"),
        F.count_if(F.col("now") & ~F.col("before")).alias("arrived"), F.count_if(~F.col("now")).alias("departed"))
    return (counts.select(group[0], group[1], month_text("month").alias("YYYYMM"), "present", "stayed", "arrived", "departed")
            .where((F.col("YYYYMM") > F.lit(first)) & (F.col("YYYYMM") <= F.lit(last))))


def staff_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physicians who arrived, left and stayed, per city, specialty and month."""
    raw = RawTables(spark, data_dir)
    first, last = raw.carga_horaria.agg(F.min(PERIOD), F.max(PERIOD)).first()
    return staff_turnover_plan(gold.assignments_plan(raw), first, last)


def rejected_plan(carga_horaria: DataFrame, estabelecimento: DataFrame, municipio: DataFrame,
                  atividade_profissional: DataFrame, profissional: DataFrame) -> DataFrame:
    """Assignments that no state's curated table can take, unchanged, with the first ``reason`` that applies."""
    cities = municipio.select(F.col("CO_MUNICIPIO").alias("city"), F.col(PERIOD).alias("city_period")).distinct()
    latest = curation.latest_facilities(estabelecimento)
    facilities = latest.join(cities, (F.col("CO_MUNICIPIO_GESTOR") == F.col("city")) & (F.col(PERIOD) == F.col("city_period")), "left").select(
        F.col("CO_UNIDADE").alias("unit"), F.col(PERIOD).alias("unit_period"),
        to_number("CO_ESTADO_GESTOR").isNotNull().alias("has_state"), F.col("city").isNotNull().alias("has_city"))
    occupations = atividade_profissional.select(F.col("CO_CBO").alias("occupation")).distinct()
    people = profissional.select(F.col("CO_PROFISSIONAL_SUS").alias("person"), F.col(PERIOD).alias("person_period")).distinct()
    checked = (
        carga_horaria.join(facilities, (F.col("CO_UNIDADE") == F.col("unit")) & (F.col(PERIOD) == F.col("unit_period")), "left")
        .join(occupations, F.col("CO_CBO") == F.col("occupation"), "left")
        .join(people, (F.col("CO_PROFISSIONAL_SUS") == F.col("person")) & (F.col(PERIOD) == F.col("person_period")), "left"))
    reason = (F.when(F.col("unit").isNull(), "facility").when(~F.col("has_state"), "state").when(~F.col("has_city"), "city")
              .when(F.col("occupation").isNull(), "occupation").when(F.col("person").isNull(), "professional"))
    return checked.select(*carga_horaria.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def rejected_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected assignments, written to a quarantine table and read back."""
    raw = RawTables(spark, data_dir)
    rejected = rejected_plan(raw.carga_horaria, raw.estabelecimento, raw.municipio, raw.atividade_profissional, raw.profissional)
    return _written(rejected, spark, data_dir, "quarantine/assignments")


# Density above city level ------------------------------------------------------------------------

def network_panel_plan(carga_horaria: DataFrame, estabelecimento: DataFrame, municipio: DataFrame,
                       atividade_profissional: DataFrame, profissional: DataFrame, population: DataFrame) -> DataFrame:
    """Public-sector physicians per 1,000 residents by state, facility type (and over all types), specialty and month."""
    physicians = atividade_profissional.where(F.col("DS_ATIVIDADE_PROFISSIONAL").startswith("MEDICO"))
    dims = curation.assignment_dimensions(estabelecimento, municipio, physicians, profissional, state=None, extra=["TP_UNIDADE"])
    winners = first_by_order(curation.assignment_facts(carga_horaria, dims), keys=curation.ASSIGNMENT_KEY,
                             order=curation.winner_order(), keep=["TP_SUS_NAO_SUS"]).where("TP_SUS_NAO_SUS = 'S'")
    facilities = dims["facilities"].select("__unit", "__fperiod", "CO_MUNICIPIO", "TP_UNIDADE")
    rows = (winners.join(dims["people"], ["CO_PROFISSIONAL_SUS", PERIOD], "left_semi").join(dims["occupations"], "CO_CBO")
            .join(facilities, (F.col("CO_UNIDADE") == F.col("__unit")) & (F.col(PERIOD) == F.col("__fperiod"))))
    group = ["CO_UF", "TP_UNIDADE", "DS_ATIVIDADE_PROFISSIONAL", "YYYY", "MM"]
    counts = rows.select(
        F.substring("CO_MUNICIPIO", 1, 2).try_cast("int").alias("CO_UF"),
        F.explode(F.array("TP_UNIDADE", F.lit(ALL_TYPES))).alias("TP_UNIDADE"), "DS_ATIVIDADE_PROFISSIONAL",
        F.substring(PERIOD, 1, 4).try_cast("int").alias("YYYY"), F.substring(PERIOD, 5, 2).alias("MM"),
        "CO_PROFISSIONAL_SUS", "CO_UNIDADE",
    ).groupBy(*group).agg(F.count_distinct("CO_PROFISSIONAL_SUS").alias("TOTAL_PROFISSIONAIS"),
                          F.count_distinct("CO_UNIDADE").alias("TOTAL_UNIDADES"))
    residents = population.groupBy("CO_UF", "YYYY", F.format_string("%02d", F.col("MM").cast("int")).alias("MM")).agg(
        F.sum("POPULACAO_MENSAL").alias("POPULACAO_MENSAL"))
    return counts.join(residents, ["CO_UF", "YYYY", "MM"], "left").select(
        *group, "TOTAL_PROFISSIONAIS", "TOTAL_UNIDADES", "POPULACAO_MENSAL",
        rate_per_thousand("TOTAL_PROFISSIONAIS", "POPULACAO_MENSAL").alias("PROFISSIONAIS_POR_1000"))


def network_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national density table, rewritten in full and read back."""
    raw = RawTables(spark, data_dir)
    panel = network_panel_plan(raw.carga_horaria, raw.estabelecimento, raw.municipio, raw.atividade_profissional,
                               raw.profissional, gold.population_plan(raw))
    return _written(panel, spark, data_dir, "gold/network_panel")


# Services ----------------------------------------------------------------------------------------

def service_coverage_plan(services: DataFrame, population: DataFrame, state: int = curation.DEFAULT_STATE) -> DataFrame:
    """Per service class and month, the facilities and cities that offer it and the cities and residents without it."""
    offer = ["CO_SERVICO", "CO_CLASSIFICACAO", "YYYYMM"]
    residents = population.where(F.col("CO_UF") == state).select(
        F.col("CO_MUNICIPIO_SEM_DIGITO").alias("city"), F.format_string("%04d%02d", F.col("YYYY"), F.col("MM").cast("int")).alias("YYYYMM"),
        F.col("POPULACAO_MENSAL").alias("people"), F.lit(1).alias("known"))
    months = residents.groupBy("YYYYMM").agg(F.count("*").alias("cities"), F.sum("people").alias("all_people"))
    by_city = services.groupBy(*offer, "CO_MUNICIPIO").agg(F.count_distinct("CO_UNIDADE").alias("units")).withColumn(
        "city", to_whole("CO_MUNICIPIO"))
    offered = by_city.join(residents, ["city", "YYYYMM"], "left").groupBy(*offer).agg(
        F.sum("units").alias("facilities"), F.count("*").alias("cities_with"),
        F.count("known").alias("covered"), F.coalesce(F.sum("people"), F.lit(0)).alias("covered_people"))
    without = F.coalesce(F.col("all_people"), F.lit(0)) - F.col("covered_people")
    return offered.join(months, "YYYYMM", "left").select(
        *offer, "facilities", "cities_with", (F.coalesce("cities", F.lit(0)) - F.col("covered")).alias("cities_without"),
        without.alias("population_without"), F.try_divide(without.cast("double"), F.col("all_people").cast("double")).alias("share_without"))


def service_coverage(spark: SparkSession, data_dir: str, state: int = curation.DEFAULT_STATE) -> DataFrame:
    """Gaps in one state's service network."""
    raw = RawTables(spark, data_dir)
    return service_coverage_plan(gold.services_plan(raw, state), gold.population_plan(raw), state)
