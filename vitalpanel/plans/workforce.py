"""Reports on who works where: physicians from other cities, and how counts grew while late rows arrived.

The functions named ``*_plan`` take tables; the others take a session and the folder of raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalpanel.functions.numbers import to_number, to_whole
from vitalpanel.operators.dedup import first_by_order
from vitalpanel.plans import curation
from vitalpanel.plans.panel import physician_assignments
from vitalpanel.sources.raw import RawTables, require_columns

PERIOD = curation.PERIOD
PERSON = "CO_PROFISSIONAL_SUS"
SPECIALTY = "DS_ATIVIDADE_PROFISSIONAL"
HOURS = ["QT_CARGA_HORARIA_AMBULATORIAL", "QT_CARGA_HORARIA_HOSPITALAR"]


def physician_winners(carga_horaria: DataFrame, atividade_profissional: DataFrame, profissional: DataFrame,
                      order: list[Column], keep: list[str]) -> DataFrame:
    """The winning public-sector assignment of every key held by a known physician, with its specialty.

    ``order`` decides after the usual order of deliveries. Other occupations leave before the rows are shuffled.
    """
    specialties = atividade_profissional.where(F.col("CO_CBO").isNotNull()).select("CO_CBO", SPECIALTY).distinct()
    people = profissional.select(PERSON, PERIOD).distinct()
    rows = carga_horaria.where(F.col("CO_UNIDADE").isNotNull()).join(
        specialties.where(F.col(SPECIALTY).startswith("MEDICO")).select("CO_CBO"), "CO_CBO", "left_semi")
    winners = first_by_order(rows, curation.ASSIGNMENT_KEY, [*curation.winner_order(), *order], ["TP_SUS_NAO_SUS", *keep])
    return physician_assignments(winners.join(specialties, "CO_CBO")).join(people, [PERSON, PERIOD], "left_semi")


# Visiting physicians -----------------------------------------------------------------------------

def visiting_physicians_plan(carga_horaria: DataFrame, estabelecimento: DataFrame, municipio: DataFrame,
                             atividade_profissional: DataFrame, profissional: DataFrame) -> DataFrame:
    """Physicians and weekly hours per city, specialty and month, and those of people who mainly work elsewhere.

    The main city is the one with most of a physician's hours that month; of equals, the smallest code. Hours are
    summed per physician, city and specialty first, so even a code shared by very many rows leaves
    few rows to compare.
    """
    require_columns(carga_horaria, HOURS, "carga_horaria")
    hours = sum((F.coalesce(to_number(c), F.lit(0.0)) for c in HOURS), F.lit(0.0))
    winners = physician_winners(carga_horaria.withColumn("hours", hours), atividade_profissional, profissional, [-F.col("hours")], ["hours"])
    places = curation.state_facilities(estabelecimento, municipio, None).select("CO_UNIDADE", PERIOD, "CO_MUNICIPIO")
    worked = winners.join(places, ["CO_UNIDADE", PERIOD]).groupBy(PERSON, PERIOD, "CO_MUNICIPIO", SPECIALTY).agg(F.sum("hours").alias("hours"))
    in_city = F.sum("hours").over(Window.partitionBy(PERSON, PERIOD, "CO_MUNICIPIO"))
    main = F.min(F.struct(-F.col("in_city"), F.col("CO_MUNICIPIO"))).over(Window.partitionBy(PERSON, PERIOD))["CO_MUNICIPIO"]
    visits = worked.withColumn("in_city", in_city).withColumn("visits", main != F.col("CO_MUNICIPIO"))
    return visits.groupBy("CO_MUNICIPIO", SPECIALTY, F.col(PERIOD).alias("YYYYMM")).agg(
        F.count("*").alias("physicians"), F.count_if("visits").alias("visiting"), F.sum("hours").alias("hours"),
        F.sum(F.when(F.col("visits"), F.col("hours")).otherwise(0.0)).alias("visiting_hours"))


def visiting_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each city's supply comes from physicians of other cities, over the whole country."""
    raw = RawTables(spark, data_dir)
    return visiting_physicians_plan(raw.carga_horaria, raw.estabelecimento, raw.municipio, raw.atividade_profissional, raw.profissional)


# Vintages ----------------------------------------------------------------------------------------

def _as_of(age: int) -> Column:
    """First day of the month that lies ``age`` + 1 months after the period; null when the period is no month."""
    return F.add_months(F.try_to_timestamp(F.concat(F.col(PERIOD), F.lit("01")), F.lit("yyyyMMdd")).cast("date"), age + 1)


def panel_vintages_plan(carga_horaria: DataFrame, estabelecimento: DataFrame, municipio: DataFrame, atividade_profissional: DataFrame,
                        profissional: DataFrame, greatest_age: int = 6, state: int = curation.DEFAULT_STATE) -> DataFrame:
    """Each panel count as it stood when its month was 1 to ``greatest_age`` months old, beside the final one.

    All ages come from one pass. The earliest delivery of an assignment wins, so later ones never displace it: it
    is known from its load time on. A facility's latest delivery does change, so its place is kept per age. Bit ``n`` of
    a mask stands for age ``n``, and bit 0 for all rows; a physician counts for the ages set in both masks.
    """
    ages = range(1, greatest_age + 1)
    newest = carga_horaria.agg(F.max("DT_CARGA")).first()[0]

    delivery = F.struct("DT_CARGA", *curation.FACILITY_COLUMNS)
    versions = estabelecimento.where(F.col("CO_UNIDADE").isNotNull() & F.col(PERIOD).isNotNull()).groupBy("CO_UNIDADE", PERIOD).agg(
        F.max(delivery).alias("v0"), *[F.max(F.when(F.col("DT_CARGA") < _as_of(age), delivery)).alias(f"v{age}") for age in ages])
    each = F.array(*[F.struct(F.lit(1 << age).alias("bit"), F.col(f"v{age}").alias("v")) for age in (0, *ages)])
    places = (versions.select("CO_UNIDADE", PERIOD, F.explode(each).alias("at")).where(to_number("at.v.CO_ESTADO_GESTOR") == float(state))
              .groupBy("CO_UNIDADE", PERIOD, F.col("at.v.CO_MUNICIPIO_GESTOR").alias("CO_MUNICIPIO")).agg(F.bit_or("at.bit").alias("there")))
    cities = municipio.select("CO_MUNICIPIO", PERIOD, "NO_MUNICIPIO").distinct()

    winners = physician_winners(carga_horaria.withColumn("loaded", F.col("DT_CARGA")), atividade_profissional, profissional, [], ["loaded"])
    known = sum((F.when(F.col("loaded") < _as_of(age), 1 << age).otherwise(0) for age in ages), F.lit(1))
    group = [to_whole("CO_MUNICIPIO").alias("CO_MUNICIPIO_SEM_DIGITO"), "NO_MUNICIPIO", SPECIALTY, PERIOD]
    people = (winners.withColumn("known", known).join(places.join(cities, ["CO_MUNICIPIO", PERIOD]), ["CO_UNIDADE", PERIOD])
              .groupBy(*group, PERSON).agg(F.bit_or(F.col("known").bitwiseAND(F.col("there"))).alias("mask")))
    counts = people.groupBy("CO_MUNICIPIO_SEM_DIGITO", *group[1:]).agg(
        *[F.count_if(F.col("mask").bitwiseAND(1 << age) != 0).alias(f"n{age}") for age in (0, *ages)])
    vintages = F.array(*[F.struct(F.lit(age).alias("age"), _as_of(age).alias("as_of"), F.col(f"n{age}").alias("known")) for age in ages])
    return (counts.where("n0 > 0").withColumn("vintage", F.explode(vintages)).where(F.col("vintage.as_of") <= F.lit(newest))
            .select("CO_MUNICIPIO_SEM_DIGITO", "NO_MUNICIPIO", SPECIALTY, F.col(PERIOD).alias("YYYYMM"), "vintage.*",
                    F.col("n0").alias("final"), (F.col("vintage.known") / F.col("n0")).alias("share")))


def panel_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each month's physician counts were one to six months later."""
    raw = RawTables(spark, data_dir)
    return panel_vintages_plan(raw.carga_horaria, raw.estabelecimento, raw.municipio, raw.atividade_profissional, raw.profissional)


# Reference SQL (DuckDB) over the raw tables, which curates anew for every age.
_FLAG_ORDER = "CASE WHEN TP_SUS_NAO_SUS IS NULL THEN 3 WHEN TP_SUS_NAO_SUS = 'S' THEN 0 WHEN TP_SUS_NAO_SUS = 'N' THEN 1 ELSE 2 END"
_LATEST_FACILITY = """DT_CARGA DESC, CO_ESTADO_GESTOR DESC NULLS LAST, CO_MUNICIPIO_GESTOR DESC NULLS LAST,
               NO_FANTASIA DESC NULLS LAST, NO_BAIRRO DESC NULLS LAST, CO_CEP DESC NULLS LAST"""


def _number(column: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({column}), '{curation.DECIMAL_TEXT}') THEN TRY_CAST(trim({column}) AS DOUBLE) END"


VISITING_PHYSICIANS_SQL = f"""
WITH {curation.CURATION_CTES},
timed AS (
    SELECT *, row_number() OVER (PARTITION BY CO_UNIDADE, CO_PROFISSIONAL_SUS, CO_CBO, COMPETENCIA
                                 ORDER BY DT_CARGA, {_FLAG_ORDER}, hours DESC) AS rn
    FROM (SELECT *, coalesce({_number(HOURS[0])}, 0) + coalesce({_number(HOURS[1])}, 0) AS hours FROM carga_horaria)
),
worked AS (
    SELECT t.CO_PROFISSIONAL_SUS, t.COMPETENCIA, c.CO_MUNICIPIO, o.DS_ATIVIDADE_PROFISSIONAL, t.hours
    FROM timed t JOIN people p USING (CO_PROFISSIONAL_SUS, COMPETENCIA) JOIN occupations o USING (CO_CBO)
    JOIN fac_latest f ON f.CO_UNIDADE = t.CO_UNIDADE AND f.COMPETENCIA = t.COMPETENCIA
    JOIN (SELECT DISTINCT CO_MUNICIPIO, NO_MUNICIPIO, CO_SIGLA_ESTADO, COMPETENCIA FROM municipio) c
      ON c.CO_MUNICIPIO = f.CO_MUNICIPIO_GESTOR AND c.COMPETENCIA = f.COMPETENCIA
    WHERE t.rn = 1 AND t.TP_SUS_NAO_SUS = 'S' AND starts_with(o.DS_ATIVIDADE_PROFISSIONAL, 'MEDICO')
),
main AS (
    SELECT CO_PROFISSIONAL_SUS, COMPETENCIA, first(CO_MUNICIPIO ORDER BY hours DESC, CO_MUNICIPIO) AS home
    FROM (SELECT CO_PROFISSIONAL_SUS, COMPETENCIA, CO_MUNICIPIO, sum(hours) AS hours FROM worked GROUP BY ALL) GROUP BY ALL
)
SELECT CO_MUNICIPIO, DS_ATIVIDADE_PROFISSIONAL, COMPETENCIA AS YYYYMM, count(DISTINCT CO_PROFISSIONAL_SUS) AS physicians,
       count(DISTINCT CASE WHEN home <> CO_MUNICIPIO THEN CO_PROFISSIONAL_SUS END) AS visiting, sum(hours) AS hours,
       sum(CASE WHEN home <> CO_MUNICIPIO THEN hours ELSE 0 END) AS visiting_hours
FROM worked JOIN main USING (CO_PROFISSIONAL_SUS, COMPETENCIA) GROUP BY ALL"""

PANEL_VINTAGES_SQL = f"""
WITH periods AS (SELECT DISTINCT COMPETENCIA FROM carga_horaria),
cuts AS (
    SELECT COMPETENCIA, CAST(age AS INTEGER) AS age, CAST(strptime(COMPETENCIA || '01', '%Y%m%d') + to_months(CAST(age + 1 AS INTEGER)) AS DATE) AS as_of
    FROM periods, range(1, 7) ages(age)
    UNION ALL SELECT COMPETENCIA, 0, DATE '9999-01-01' FROM periods
),
facilities AS (
    SELECT e.*, age, row_number() OVER (PARTITION BY CO_UNIDADE, COMPETENCIA, age ORDER BY {_LATEST_FACILITY}) AS rn
    FROM estabelecimento e JOIN cuts USING (COMPETENCIA) WHERE DT_CARGA < as_of
),
assignments AS (
    SELECT h.*, age, row_number() OVER (PARTITION BY CO_UNIDADE, CO_PROFISSIONAL_SUS, CO_CBO, COMPETENCIA, age
                                        ORDER BY DT_CARGA, {_FLAG_ORDER}) AS rn
    FROM carga_horaria h JOIN cuts USING (COMPETENCIA) WHERE DT_CARGA < as_of
),
counts AS (
    SELECT CAST({_number('c.CO_MUNICIPIO')} AS BIGINT) AS CO_MUNICIPIO_SEM_DIGITO, c.NO_MUNICIPIO, o.DS_ATIVIDADE_PROFISSIONAL,
           a.COMPETENCIA, a.age, count(DISTINCT a.CO_PROFISSIONAL_SUS) AS n
    FROM assignments a
    JOIN facilities f ON f.CO_UNIDADE = a.CO_UNIDADE AND f.COMPETENCIA = a.COMPETENCIA AND f.age = a.age AND f.rn = 1
    JOIN municipio c ON c.CO_MUNICIPIO = f.CO_MUNICIPIO_GESTOR AND c.COMPETENCIA = a.COMPETENCIA
    JOIN atividade_profissional o ON o.CO_CBO = a.CO_CBO
    WHERE a.rn = 1 AND a.TP_SUS_NAO_SUS = 'S' AND starts_with(o.DS_ATIVIDADE_PROFISSIONAL, 'MEDICO')
      AND {_number('f.CO_ESTADO_GESTOR')} = 35
      AND EXISTS (SELECT 1 FROM profissional p WHERE p.CO_PROFISSIONAL_SUS = a.CO_PROFISSIONAL_SUS AND p.COMPETENCIA = a.COMPETENCIA)
    GROUP BY ALL
)
SELECT f.CO_MUNICIPIO_SEM_DIGITO, f.NO_MUNICIPIO, f.DS_ATIVIDADE_PROFISSIONAL, f.COMPETENCIA AS YYYYMM, t.age, t.as_of,
       coalesce(k.n, 0) AS known, f.n AS final, coalesce(k.n, 0) / f.n AS share
FROM counts f JOIN cuts t ON t.COMPETENCIA = f.COMPETENCIA AND t.age > 0
LEFT JOIN counts k ON k.age = t.age AND k.COMPETENCIA = f.COMPETENCIA AND k.DS_ATIVIDADE_PROFISSIONAL = f.DS_ATIVIDADE_PROFISSIONAL
     AND k.CO_MUNICIPIO_SEM_DIGITO IS NOT DISTINCT FROM f.CO_MUNICIPIO_SEM_DIGITO AND k.NO_MUNICIPIO IS NOT DISTINCT FROM f.NO_MUNICIPIO
WHERE f.age = 0 AND t.as_of <= (SELECT max(DT_CARGA) FROM carga_horaria)"""
