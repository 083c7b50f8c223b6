"""Curation straight from the CSV files that the archive ingest lands, before they reach the raw tables.

The landed files are plain lines of text by period, table and member. Each member names its columns in its
own header line, in any order, so fields are found by name member by member.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel import schemas
from vitalpanel.plans import curation, gold
from vitalpanel.sources import archives, lake
from vitalpanel.sources.raw import LOAD_TIME_COLUMNS, MONTHLY_TABLES, REQUIRED, MissingColumnsError, RawTables

LANDED_TABLE = "silver/landed_assignments"
_FIELD = r';("(?:[^"]++|"")*+"(?=;|$)|[^;]*)'


def split_fields(line: Column) -> Column:
    """Fields of a line: semicolons separate them unless quoted, and a doubled quote in quotes means one."""
    fields = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, lambda f: F.when(f.rlike('(?s)^".*"$'), F.regexp_replace(
        F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


def landed_table(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    """A monthly table from its landed members, with the columns that its jobs need and the period.

    Empty fields and those that a short line lacks are null; a line with more fields than its header is skipped.
    """
    wanted = [c for c in REQUIRED[table] if c != curation.PERIOD]
    lines = (spark.read.schema("value string, YYYYMM string, table string, member string").format("text").load(bronze_dir)
             .where(F.col("table") == table).select("YYYYMM", "member", split_fields(F.col("value")).alias("fields")))
    is_header = F.arrays_overlap("fields", F.array(*[F.lit(c) for c in wanted]))
    headers = lines.groupBy("YYYYMM", "member").agg(F.max(F.when(is_header, F.col("fields"))).alias("header"))
    absent = F.array_except(F.array(*[F.lit(c) for c in wanted]), F.coalesce("header", F.array().cast("array<string>")))
    missing = sorted(row[0] for row in headers.select(F.explode(absent)).distinct().collect())
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")

    def value(name: str) -> Column:
        text = F.nullif(F.get("fields", (F.array_position("header", name) - 1).cast("int")), F.lit(""))
        return (text.try_cast("timestamp") if name in LOAD_TIME_COLUMNS else text).alias(name)

    rows = lines.where(~is_header).join(headers, ["YYYYMM", "member"]).where(F.size("fields") <= F.size("header"))
    return rows.select(*[value(c) for c in wanted], F.col("YYYYMM").alias(curation.PERIOD))


def landed_tables(spark: SparkSession, data_dir: str) -> SimpleNamespace:
    """The monthly tables as landed in the lake, and the given occupations and service classes, which no archive delivers."""
    raw, bronze = RawTables(spark, data_dir), gold.table_path(spark, data_dir, "bronze")
    return SimpleNamespace(atividade_profissional=raw.atividade_profissional, classificacao_servico=raw.classificacao_servico,
                           **{name: landed_table(spark, bronze, name) for name in MONTHLY_TABLES})


def curate_landed_files(spark: SparkSession, data_dir: str, state: int = curation.DEFAULT_STATE) -> DataFrame:
    """Curated assignments of every delivered period, written one partition per period and read back."""
    archives.ingest_deliveries(spark, data_dir)
    landed = landed_tables(spark, data_dir)
    path = gold.table_path(spark, data_dir, LANDED_TABLE)
    lake.write_periods(gold.assignments_plan(landed, state), path, processed=gold.raw_periods(landed.carga_horaria))
    return lake.read_table(spark, path, schemas.ASSIGNMENTS)
