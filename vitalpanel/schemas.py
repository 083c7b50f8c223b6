"""Schemas of the curated and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "date": T.DateType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "array<double>": T.ArrayType(T.DoubleType()),
}


def struct(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with the simple types used here."""
    fields = []
    for part in spec.split(","):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip()], True))
    return T.StructType(fields)


_schema = struct


ASSIGNMENTS = _schema(
    "CO_UNIDADE string, CO_PROFISSIONAL_SUS string, NO_PROFISSIONAL string, CO_CBO string, "
    "TP_SUS_NAO_SUS string, DS_ATIVIDADE_PROFISSIONAL string, NO_FANTASIA string, NO_BAIRRO string, "
    "NO_MUNICIPIO string, CO_MUNICIPIO string, CO_SIGLA_ESTADO string, CO_CEP string, "
    "ds_localidade string, SK_REGISTRO string, DATA_INGESTAO date, YYYYMM string"
)

SERVICES = _schema(
    "CO_UNIDADE string, NO_MUNICIPIO string, CO_MUNICIPIO string, CO_SERVICO string, "
    "CO_CLASSIFICACAO string, DS_CLASSIFICACAO_SERVICO string, SK_REGISTRO string, "
    "DATA_INGESTAO date, YYYYMM string"
)

POPULATION_MONTHLY = _schema(
    "DATE date, POPULACAO_MENSAL bigint, MM int, YYYY int, CO_MUNICIPIO string, NO_MUNICIPIO string, "
    "CO_UF int, NO_UF string, NO_REGIAO string, CO_MUNICIPIO_COMPLETO string, NO_MUNICIPIO_IBGE string, "
    "CO_MUNICIPIO_SEM_DIGITO bigint, IMPUTED boolean, POPULACAO bigint, GROWTH_ABS bigint, GROWTH_PCT double"
)

DENSITY_PANEL = _schema(
    "CO_MUNICIPIO_SEM_DIGITO bigint, NO_MUNICIPIO string, DS_ATIVIDADE_PROFISSIONAL string, "
    "TP_SUS_NAO_SUS string, YYYY int, MM string, TOTAL_PROFISSIONAIS bigint, CO_UF int, NO_UF string, "
    "NO_REGIAO string, NO_MUNICIPIO_IBGE string, POPULACAO_MENSAL bigint, POPULACAO bigint, "
    "GROWTH_ABS bigint, GROWTH_PCT double, PROFISSIONAIS_POR_1000 double, DATA_INGESTAO date"
)

# Series of the density panel and their month order.
SERIES = ["CO_MUNICIPIO_SEM_DIGITO", "DS_ATIVIDADE_PROFISSIONAL"]
MONTH_ORDER = ["YYYY", "MM"]
RATE = "PROFISSIONAIS_POR_1000"
