"""Silver curation of the raw monthly registry: staff assignments and facility services.

Both jobs pick one state's facilities (latest delivery per facility and month), attach
their city, and join the fact table within the same period. Every join is inner and a
null key never matches.

Join strategies are left to Spark's size checks: dimension tables under
``spark.sql.autoBroadcastJoinThreshold`` are broadcast, and adaptive execution turns a
sort-merge join into a broadcast one when the measured shuffle output is small. Past
that, the join stays sort-merge and adaptive skew handling splits the partitions of
the facility that holds a large share of all assignments. Each job writes one partition per period and replaces only
the periods it processed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel import schemas
from vitalpanel.functions.numbers import to_number
from vitalpanel.functions.text import join_with_token
from vitalpanel.operators.dedup import first_by_order, flag_rank
from vitalpanel.sources.raw import require_columns

PERIOD = "COMPETENCIA"
DEFAULT_STATE = 35
PUBLIC_FLAG_ORDER = ["S", "N"]

FACILITY_COLUMNS = ["CO_ESTADO_GESTOR", "CO_MUNICIPIO_GESTOR", "NO_FANTASIA", "NO_BAIRRO", "CO_CEP"]


def in_periods(df: DataFrame, periods: Sequence[str] | None, col: str = PERIOD) -> DataFrame:
    """Rows of the given periods (all when None); a plain predicate the scan can push down."""
    if periods is None:
        return df
    return df.where(F.col(col).isin(list(periods)))


def ingestion_literal(ingestion_date: dt.date | None):
    return F.lit(ingestion_date or dt.date.today()).cast("date")


def latest_facilities(estabelecimento: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (facility, period): the delivery with the latest load time."""
    return first_by_order(
        estabelecimento.where(F.col("CO_UNIDADE").isNotNull() & F.col(PERIOD).isNotNull()),
        keys=["CO_UNIDADE", PERIOD],
        order=[F.col("DT_CARGA")] + [F.col(c) for c in FACILITY_COLUMNS],
        keep=[*FACILITY_COLUMNS, *extra],
        last=True,
    )


def state_facilities(estabelecimento: DataFrame, municipio: DataFrame, state: int | None = DEFAULT_STATE,
                     periods: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """The state's facilities per period with their city's name and state letters.

    The managing-state code is read as a number, so '35.0' counts and junk never does. Without a
    state, facilities of any count. ``extra`` names further facility columns to keep.
    """
    require_columns(estabelecimento, ["CO_UNIDADE", PERIOD, "DT_CARGA", *FACILITY_COLUMNS, *extra], "estabelecimento")
    require_columns(municipio, ["CO_MUNICIPIO", "NO_MUNICIPIO", "CO_SIGLA_ESTADO", PERIOD], "municipio")
    facilities = latest_facilities(in_periods(estabelecimento, periods), extra)
    if state is not None:
        facilities = facilities.where(to_number("CO_ESTADO_GESTOR") == F.lit(float(state)))
    cities = (
        in_periods(municipio, periods)
        .select("CO_MUNICIPIO", "NO_MUNICIPIO", "CO_SIGLA_ESTADO", F.col(PERIOD).alias("__period"))
        .distinct()
    )
    return facilities.join(
        cities,
        (facilities.CO_MUNICIPIO_GESTOR == cities.CO_MUNICIPIO) & (facilities[PERIOD] == cities["__period"]),
        "inner",
    ).drop("__period")


def assignment_dimensions(estabelecimento: DataFrame, municipio: DataFrame, atividade_profissional: DataFrame,
                          profissional: DataFrame, state: int | None = DEFAULT_STATE,
                          periods: Sequence[str] | None = None, extra: Sequence[str] = ()) -> dict:
    """The state's facilities, the occupations and the professionals (smallest non-null name)."""
    require_columns(atividade_profissional, ["CO_CBO", "DS_ATIVIDADE_PROFISSIONAL"], "atividade_profissional")
    require_columns(profissional, ["CO_PROFISSIONAL_SUS", "NO_PROFISSIONAL", PERIOD], "profissional")
    facilities = state_facilities(estabelecimento, municipio, state, periods, extra)
    facilities = facilities.withColumnRenamed("CO_UNIDADE", "__unit").withColumnRenamed(PERIOD, "__fperiod")
    occupations = (
        atividade_profissional.where(F.col("CO_CBO").isNotNull())
        .select("CO_CBO", "DS_ATIVIDADE_PROFISSIONAL").distinct()
    )
    people = (
        in_periods(profissional, periods)
        .where(F.col("CO_PROFISSIONAL_SUS").isNotNull() & F.col(PERIOD).isNotNull())
        .groupBy("CO_PROFISSIONAL_SUS", PERIOD)
        .agg(F.min("NO_PROFISSIONAL").alias("NO_PROFISSIONAL"))
    )
    return {"facilities": facilities, "occupations": occupations, "people": people}


def assignment_facts(carga_horaria: DataFrame, dims: dict, periods: Sequence[str] | None = None) -> DataFrame:
    """Raw assignments with complete keys, of the state's facilities and known occupations."""
    require_columns(carga_horaria, ["CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS",
                                    PERIOD, "DT_CARGA"], "carga_horaria")
    facts = in_periods(carga_horaria, periods).where(
        F.col("CO_UNIDADE").isNotNull() & F.col("CO_PROFISSIONAL_SUS").isNotNull()
        & F.col("CO_CBO").isNotNull() & F.col(PERIOD).isNotNull()
    ).select("CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS", PERIOD, "DT_CARGA")
    # The selective state join goes first, so only the state's rows reach the dedup.
    facilities = dims["facilities"].select("__unit", "__fperiod")
    in_state = facts.join(
        facilities, (facts.CO_UNIDADE == facilities["__unit"]) & (facts[PERIOD] == facilities["__fperiod"]),
        "left_semi")
    return in_state.join(dims["occupations"].select("CO_CBO"), "CO_CBO", "left_semi")


ASSIGNMENT_KEY = ["CO_PROFISSIONAL_SUS", PERIOD, "CO_UNIDADE", "CO_CBO"]


def winner_order():
    """Earliest load time first, then flag S, N, null."""
    return [F.col("DT_CARGA"), flag_rank("TP_SUS_NAO_SUS", PUBLIC_FLAG_ORDER)]


def attach_dimensions(winners: DataFrame, dims: dict, ingestion_date: dt.date | None = None) -> DataFrame:
    """Curated rows from one winning assignment per key: names, occupation and address."""
    facilities = dims["facilities"]
    rows = (
        winners.join(dims["people"], ["CO_PROFISSIONAL_SUS", PERIOD], "inner")
        .join(dims["occupations"], "CO_CBO", "inner")
        .join(facilities, (F.col("CO_UNIDADE") == F.col("__unit")) & (F.col(PERIOD) == F.col("__fperiod")), "inner")
    )
    return curated_columns(rows, ingestion_date)


FACILITY_ATTRIBUTES = ["NO_FANTASIA", "NO_BAIRRO", "CO_CEP", "CO_MUNICIPIO", "NO_MUNICIPIO", "CO_SIGLA_ESTADO"]


def curate_assignments(carga_horaria: DataFrame, estabelecimento: DataFrame, municipio: DataFrame,
                       atividade_profissional: DataFrame, profissional: DataFrame,
                       state: int = DEFAULT_STATE, periods: Sequence[str] | None = None,
                       ingestion_date: dt.date | None = None) -> DataFrame:
    """One row per (facility, professional, occupation, period) of one state's assignments.

    The assignment with the earliest load time wins its key, then flag S, N, null.
    A repeated professional takes the smallest non-null name.

    Plan: the selective state join comes first and brings the facility's attributes
    along; they depend on the facility and period only, and those that the caller drops,
    such as the panel with its names and addresses, are not shuffled. Repeated deliveries are
    combined before the dedup's exchange on its full key, so a professional or facility
    with very many rows doesn't fill one task. The professional join follows, with one row per key.
    """
    require_columns(carga_horaria, ["CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS",
                                    PERIOD, "DT_CARGA"], "carga_horaria")
    dims = assignment_dimensions(estabelecimento, municipio, atividade_profissional, profissional, state, periods)
    facts = in_periods(carga_horaria, periods).where(
        F.col("CO_UNIDADE").isNotNull() & F.col("CO_PROFISSIONAL_SUS").isNotNull()
        & F.col("CO_CBO").isNotNull() & F.col(PERIOD).isNotNull()
    ).select("CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS", PERIOD, "DT_CARGA")
    facilities = dims["facilities"].select("__unit", "__fperiod", *FACILITY_ATTRIBUTES)
    located = facts.join(
        facilities, (facts.CO_UNIDADE == facilities["__unit"]) & (facts[PERIOD] == facilities["__fperiod"]), "inner"
    ).join(dims["occupations"].select("CO_CBO"), "CO_CBO", "left_semi")
    winners = first_by_order(located, keys=ASSIGNMENT_KEY, order=winner_order(), keep=["TP_SUS_NAO_SUS"],
                             carried=FACILITY_ATTRIBUTES)
    rows = winners.join(dims["people"], ["CO_PROFISSIONAL_SUS", PERIOD], "inner").join(
        dims["occupations"], "CO_CBO", "inner")
    return curated_columns(rows, ingestion_date)


def curated_columns(rows: DataFrame, ingestion_date: dt.date | None) -> DataFrame:
    return rows.select(
        "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "NO_PROFISSIONAL", "CO_CBO", "TP_SUS_NAO_SUS",
        "DS_ATIVIDADE_PROFISSIONAL", "NO_FANTASIA", "NO_BAIRRO", "NO_MUNICIPIO", "CO_MUNICIPIO",
        "CO_SIGLA_ESTADO", "CO_CEP",
        join_with_token(["CO_CEP", "NO_MUNICIPIO", "CO_SIGLA_ESTADO", F.lit("Brasil")], sep=",").alias("ds_localidade"),
        join_with_token(["CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO"]).alias("SK_REGISTRO"),
        ingestion_literal(ingestion_date).alias("DATA_INGESTAO"),
        F.col(PERIOD).alias("YYYYMM"),
    )


def curate_services(estab_servico: DataFrame, classificacao_servico: DataFrame, estabelecimento: DataFrame,
                    municipio: DataFrame, state: int = DEFAULT_STATE, periods: Sequence[str] | None = None,
                    ingestion_date: dt.date | None = None) -> DataFrame:
    """One row per (facility, service, class, period) of one state, with the class description.

    A service joins its class on both codes; a pair matching one code only drops out.
    Repeated rows count once.
    """
    require_columns(estab_servico, ["CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO", PERIOD], "estab_servico")
    require_columns(classificacao_servico, ["CO_SERVICO_ESPECIALIZADO", "CO_CLASSIFICACAO_SERVICO",
                                            "DS_CLASSIFICACAO_SERVICO"], "classificacao_servico")
    classes = classificacao_servico.select("CO_SERVICO_ESPECIALIZADO", "CO_CLASSIFICACAO_SERVICO",
                                           "DS_CLASSIFICACAO_SERVICO").distinct()
    facilities = state_facilities(estabelecimento, municipio, state, periods).select(
        F.col("CO_UNIDADE").alias("__unit"), F.col(PERIOD).alias("__fperiod"), "NO_MUNICIPIO", "CO_MUNICIPIO")
    services = in_periods(estab_servico, periods).select("CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO", PERIOD)
    rows = services.join(
        classes,
        (services.CO_SERVICO == classes.CO_SERVICO_ESPECIALIZADO)
        & (services.CO_CLASSIFICACAO == classes.CO_CLASSIFICACAO_SERVICO),
        "inner",
    ).join(facilities, (F.col("CO_UNIDADE") == F.col("__unit")) & (F.col(PERIOD) == F.col("__fperiod")), "inner")
    return rows.select(
        "CO_UNIDADE", "NO_MUNICIPIO", "CO_MUNICIPIO", "CO_SERVICO", "CO_CLASSIFICACAO",
        "DS_CLASSIFICACAO_SERVICO",
        join_with_token(["CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO"]).alias("SK_REGISTRO"),
        ingestion_literal(ingestion_date).alias("DATA_INGESTAO"),
        F.col(PERIOD).alias("YYYYMM"),
    ).distinct()


ASSIGNMENTS_SCHEMA = schemas.ASSIGNMENTS
SERVICES_SCHEMA = schemas.SERVICES


# Reference SQL (DuckDB) over the raw tables for state 35, written independently of the
# Spark plan and used to test it.
DECIMAL_TEXT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CURATION_CTES = rf"""
fac_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY CO_UNIDADE, COMPETENCIA ORDER BY DT_CARGA DESC,
               CO_ESTADO_GESTOR DESC NULLS LAST, CO_MUNICIPIO_GESTOR DESC NULLS LAST, NO_FANTASIA DESC NULLS LAST,
               NO_BAIRRO DESC NULLS LAST, CO_CEP DESC NULLS LAST) AS rn
        FROM estabelecimento WHERE CO_UNIDADE IS NOT NULL AND COMPETENCIA IS NOT NULL) WHERE rn = 1
),
fac_state AS (
    SELECT f.CO_UNIDADE, f.COMPETENCIA, f.NO_FANTASIA, f.NO_BAIRRO, f.CO_CEP,
           c.CO_MUNICIPIO, c.NO_MUNICIPIO, c.CO_SIGLA_ESTADO
    FROM fac_latest f
    JOIN (SELECT DISTINCT CO_MUNICIPIO, NO_MUNICIPIO, CO_SIGLA_ESTADO, COMPETENCIA FROM municipio) c
      ON f.CO_MUNICIPIO_GESTOR = c.CO_MUNICIPIO AND f.COMPETENCIA = c.COMPETENCIA
    WHERE regexp_full_match(trim(f.CO_ESTADO_GESTOR), '{DECIMAL_TEXT}')
      AND TRY_CAST(trim(f.CO_ESTADO_GESTOR) AS DOUBLE) = 35
),
occupations AS (
    SELECT DISTINCT CO_CBO, DS_ATIVIDADE_PROFISSIONAL FROM atividade_profissional WHERE CO_CBO IS NOT NULL
),
people AS (
    SELECT CO_PROFISSIONAL_SUS, COMPETENCIA, min(NO_PROFISSIONAL) AS NO_PROFISSIONAL FROM profissional
    WHERE CO_PROFISSIONAL_SUS IS NOT NULL AND COMPETENCIA IS NOT NULL GROUP BY ALL
),
winners AS (
    SELECT * FROM (
        SELECT CO_UNIDADE, CO_PROFISSIONAL_SUS, CO_CBO, TP_SUS_NAO_SUS, COMPETENCIA,
               row_number() OVER (PARTITION BY CO_UNIDADE, CO_PROFISSIONAL_SUS, CO_CBO, COMPETENCIA
                                  ORDER BY DT_CARGA, CASE WHEN TP_SUS_NAO_SUS IS NULL THEN 3
                                                          WHEN TP_SUS_NAO_SUS = 'S' THEN 0
                                                          WHEN TP_SUS_NAO_SUS = 'N' THEN 1 ELSE 2 END) AS rn
        FROM carga_horaria
        WHERE CO_UNIDADE IS NOT NULL AND CO_PROFISSIONAL_SUS IS NOT NULL AND CO_CBO IS NOT NULL
          AND COMPETENCIA IS NOT NULL) WHERE rn = 1
),
curated AS (
    SELECT w.CO_UNIDADE, w.CO_PROFISSIONAL_SUS, p.NO_PROFISSIONAL, w.CO_CBO, w.TP_SUS_NAO_SUS,
           o.DS_ATIVIDADE_PROFISSIONAL, f.NO_FANTASIA, f.NO_BAIRRO, f.NO_MUNICIPIO, f.CO_MUNICIPIO,
           f.CO_SIGLA_ESTADO, f.CO_CEP,
           concat_ws(',', coalesce(f.CO_CEP, 'nan'), coalesce(f.NO_MUNICIPIO, 'nan'),
                     coalesce(f.CO_SIGLA_ESTADO, 'nan'), 'Brasil') AS ds_localidade,
           concat_ws('_', w.CO_UNIDADE, w.CO_PROFISSIONAL_SUS, w.CO_CBO) AS SK_REGISTRO,
           current_date AS DATA_INGESTAO, w.COMPETENCIA AS YYYYMM
    FROM winners w
    JOIN people p ON p.CO_PROFISSIONAL_SUS = w.CO_PROFISSIONAL_SUS AND p.COMPETENCIA = w.COMPETENCIA
    JOIN occupations o ON o.CO_CBO = w.CO_CBO
    JOIN fac_state f ON f.CO_UNIDADE = w.CO_UNIDADE AND f.COMPETENCIA = w.COMPETENCIA
)"""

CURATED_ASSIGNMENTS_SQL = f"WITH {CURATION_CTES}\nSELECT * FROM curated"

CURATED_SERVICES_SQL = f"""WITH {CURATION_CTES}
SELECT DISTINCT s.CO_UNIDADE, f.NO_MUNICIPIO, f.CO_MUNICIPIO, s.CO_SERVICO, s.CO_CLASSIFICACAO,
       c.DS_CLASSIFICACAO_SERVICO, concat_ws('_', s.CO_UNIDADE, s.CO_SERVICO, s.CO_CLASSIFICACAO) AS SK_REGISTRO,
       current_date AS DATA_INGESTAO, s.COMPETENCIA AS YYYYMM
FROM estab_servico s
JOIN (SELECT DISTINCT * FROM classificacao_servico) c
  ON s.CO_SERVICO = c.CO_SERVICO_ESPECIALIZADO AND s.CO_CLASSIFICACAO = c.CO_CLASSIFICACAO_SERVICO
JOIN fac_state f ON f.CO_UNIDADE = s.CO_UNIDADE AND f.COMPETENCIA = s.COMPETENCIA"""
