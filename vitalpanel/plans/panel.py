"""Gold density panel: public-sector physicians per 1,000 residents by city, specialty and month.

Input is the curated assignments of every period and the monthly population. The
count of distinct professionals is aggregated before the population join, so the
join only sees one row per (city, specialty, flag, month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.functions.numbers import rate_per_thousand, to_whole
from vitalpanel.sources.raw import require_columns

GROUP = ["CO_MUNICIPIO_SEM_DIGITO", "NO_MUNICIPIO", "DS_ATIVIDADE_PROFISSIONAL", "TP_SUS_NAO_SUS", "YYYY", "MM"]
POPULATION_COLUMNS = ["CO_UF", "NO_UF", "NO_REGIAO", "NO_MUNICIPIO_IBGE", "POPULACAO_MENSAL", "POPULACAO",
                      "GROWTH_ABS", "GROWTH_PCT"]
REQUIRED_OUTPUT = ["TOTAL_PROFISSIONAIS", "YYYY", "MM"]


def physician_assignments(assignments: DataFrame, flag: str = "S", prefix: str = "MEDICO") -> DataFrame:
    """Assignments with the public-sector flag and an occupation title starting with ``prefix``.

    The match is exact: case, accents and leading spaces count.
    """
    return assignments.where(
        (F.col("TP_SUS_NAO_SUS") == F.lit(flag)) & F.col("DS_ATIVIDADE_PROFISSIONAL").startswith(prefix)
    )


def count_professionals(assignments: DataFrame, distinct_count=None) -> DataFrame:
    """Distinct professionals per (city, name, specialty, flag, year, month); null keys form groups."""
    counter = distinct_count or (lambda c: F.count_distinct(c))
    keyed = assignments.select(
        to_whole("CO_MUNICIPIO").alias("CO_MUNICIPIO_SEM_DIGITO"), "NO_MUNICIPIO", "DS_ATIVIDADE_PROFISSIONAL",
        "TP_SUS_NAO_SUS", F.substring("YYYYMM", 1, 4).try_cast("int").alias("YYYY"),
        F.substring("YYYYMM", 5, 2).alias("MM"), "CO_PROFISSIONAL_SUS",
    )
    return keyed.groupBy(*GROUP).agg(counter(F.col("CO_PROFISSIONAL_SUS")).cast("bigint").alias("TOTAL_PROFISSIONAIS"))


def density_panel(assignments: DataFrame, population: DataFrame, ingestion_date: dt.date | None = None,
                  flag: str = "S", prefix: str = "MEDICO", distinct_count=None) -> DataFrame:
    """Physicians per 1,000 residents by city, specialty and month, over all periods."""
    counts = count_professionals(physician_assignments(assignments, flag, prefix), distinct_count)
    require_columns(counts, REQUIRED_OUTPUT, "density panel")
    pop = population.select(
        F.col("CO_MUNICIPIO_SEM_DIGITO").alias("__code"), F.col("YYYY").alias("__y"),
        F.col("MM").cast("int").alias("__m"), *POPULATION_COLUMNS,
    )
    joined = counts.join(
        pop,
        (counts.CO_MUNICIPIO_SEM_DIGITO == pop["__code"]) & (counts.YYYY == pop["__y"])
        & (counts.MM.try_cast("int") == pop["__m"]),
        "left",
    )
    return joined.select(
        *GROUP[:6], "TOTAL_PROFISSIONAIS", *POPULATION_COLUMNS,
        rate_per_thousand("TOTAL_PROFISSIONAIS", "POPULACAO_MENSAL").alias("PROFISSIONAIS_POR_1000"),
        F.lit(ingestion_date or dt.date.today()).cast("date").alias("DATA_INGESTAO"),
    )


def approx_distinct(relative_error: float = 0.02):
    """A HyperLogLog++ distinct counter with the given relative standard deviation."""
    return lambda c: F.approx_count_distinct(c, rsd=relative_error)


# Reference SQL (DuckDB): the panel from the curated and population CTEs.
def _panel_ctes() -> str:
    from vitalpanel.plans.curation import CURATION_CTES, DECIMAL_TEXT
    from vitalpanel.plans.population import POPULATION_CTES

    return f"""{CURATION_CTES},
{POPULATION_CTES},
panel_counts AS (
    SELECT CASE WHEN regexp_full_match(trim(CO_MUNICIPIO), '{DECIMAL_TEXT}')
                 AND TRY_CAST(trim(CO_MUNICIPIO) AS DOUBLE) = floor(TRY_CAST(trim(CO_MUNICIPIO) AS DOUBLE))
                THEN CAST(TRY_CAST(trim(CO_MUNICIPIO) AS DOUBLE) AS BIGINT) END AS CO_MUNICIPIO_SEM_DIGITO,
           NO_MUNICIPIO, DS_ATIVIDADE_PROFISSIONAL, TP_SUS_NAO_SUS,
           TRY_CAST(substr(YYYYMM, 1, 4) AS INTEGER) AS YYYY, substr(YYYYMM, 5, 2) AS MM,
           count(DISTINCT CO_PROFISSIONAL_SUS) AS TOTAL_PROFISSIONAIS
    FROM curated WHERE TP_SUS_NAO_SUS = 'S' AND starts_with(DS_ATIVIDADE_PROFISSIONAL, 'MEDICO')
    GROUP BY ALL
),
panel AS (
    SELECT c.*, p.CO_UF, p.NO_UF, p.NO_REGIAO, p.NO_MUNICIPIO_IBGE, p.POPULACAO_MENSAL, p.POPULACAO,
           p.GROWTH_ABS, p.GROWTH_PCT,
           CAST(c.TOTAL_PROFISSIONAIS AS DOUBLE) / NULLIF(CAST(p.POPULACAO_MENSAL AS DOUBLE), 0) * 1000
               AS PROFISSIONAIS_POR_1000,
           current_date AS DATA_INGESTAO
    FROM panel_counts c LEFT JOIN pop_monthly p
      ON c.CO_MUNICIPIO_SEM_DIGITO = p.CO_MUNICIPIO_SEM_DIGITO AND c.YYYY = p.YYYY
     AND TRY_CAST(c.MM AS INTEGER) = p.MM
)"""


PANEL_CTES = _panel_ctes()

DENSITY_PANEL_SQL = f"WITH {PANEL_CTES}\nSELECT * FROM panel"
