"""Raw monthly registry tables, read with every delivered column as text.

Codes keep their leading zeros and numbers stay text until an operator parses them
leniently. Load times (``DT_CARGA``) keep their timestamp type, since they decide
which delivery of a key wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns each raw table must deliver for the jobs to run.
REQUIRED = {
    "carga_horaria": ["CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO", "TP_SUS_NAO_SUS", "COMPETENCIA", "DT_CARGA"],
    "profissional": ["CO_PROFISSIONAL_SUS", "NO_PROFISSIONAL", "COMPETENCIA"],
    "estabelecimento": ["CO_UNIDADE", "CO_ESTADO_GESTOR", "CO_MUNICIPIO_GESTOR", "NO_FANTASIA",
                        "NO_BAIRRO", "CO_CEP", "COMPETENCIA", "DT_CARGA"],
    "estab_servico": ["CO_UNIDADE", "CO_SERVICO", "CO_CLASSIFICACAO", "COMPETENCIA"],
    "classificacao_servico": ["CO_SERVICO_ESPECIALIZADO", "CO_CLASSIFICACAO_SERVICO", "DS_CLASSIFICACAO_SERVICO"],
    "atividade_profissional": ["CO_CBO", "DS_ATIVIDADE_PROFISSIONAL"],
    "municipio": ["CO_MUNICIPIO", "NO_MUNICIPIO", "CO_SIGLA_ESTADO", "COMPETENCIA"],
    "populacao_anual": ["CO_MUNICIPIO", "NO_MUNICIPIO", "CO_UF", "NO_UF", "NO_REGIAO", "CO_MUNICIPIO_COMPLETO"],
}

# The monthly snapshot tables, each carrying its period in COMPETENCIA.
MONTHLY_TABLES = ["carga_horaria", "profissional", "estabelecimento", "estab_servico", "municipio"]

LOAD_TIME_COLUMNS = {"DT_CARGA"}


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires."""


def require_columns(df: DataFrame, columns, table: str = "table") -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    return df


def as_text(df: DataFrame) -> DataFrame:
    """Every column as string, except load times."""
    cols = []
    for field in df.schema.fields:
        if field.name in LOAD_TIME_COLUMNS or isinstance(field.dataType, T.StringType):
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(data_dir: str, name: str) -> str:
    """Where a stream finds a table's files, whether the table is one file or a folder of them.

    It is a pattern that matches the table alone, since a stream takes a plain path for a folder.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table from a folder of ``{name}.parquet`` deliveries, columns as text."""
    df = as_text(spark.read.parquet(table_path(data_dir, name)))
    if name in REQUIRED:
        require_columns(df, REQUIRED[name], name)
    return df


def version(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """A short text that changes when a file of these tables is added, replaced or removed. No file is opened."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, name) for name in names]).select(F.xxhash64("path", "modificationTime", "length").alias("file")))
    count, mixed, total = files.agg(F.count("*"), F.bit_xor("file"), F.sum(F.pmod("file", F.lit(1_000_000_007)))).first()
    return f"{count}-{(mixed or 0) % (1 << 64):016x}-{total or 0:x}"


class RawTables:
    """Lazy access to the raw tables of one delivery folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in REQUIRED:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.data_dir, name)
        return self._cache[name]
