"""Which population row belongs to each registry city: by code, or else by a similar name in the same state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.functions.text import normalize_name
from vitalpanel.operators.similarity import similar_pairs
from vitalpanel.sources.raw import RawTables

MAX_EDITS = 2


def comparable(name: str) -> Column:
    """A name without accents, in upper case, with single spaces."""
    return F.trim(F.regexp_replace(normalize_name(F.col(name)), " +", " "))


def match_cities(municipio: DataFrame, populacao_anual: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """One row per registry city with its population city, the ``method`` ('code', 'name' or 'none') and the names' ``distance``.

    A population code without its check digit is the registry's code. Cities left over on both sides match by the name that is
    fewest edits away, at most ``max_edits``. Ties take the smallest population code.
    """
    cities = municipio.groupBy("CO_MUNICIPIO").agg(
        F.max(F.when(F.col("NO_MUNICIPIO").isNotNull(), F.struct("COMPETENCIA", "NO_MUNICIPIO")))["NO_MUNICIPIO"].alias("NO_MUNICIPIO")
    ).select("*", comparable("NO_MUNICIPIO").alias("name"), F.substring("CO_MUNICIPIO", 1, 2).alias("state"))
    counted = populacao_anual.groupBy("CO_MUNICIPIO_COMPLETO").agg(
        F.min("NO_MUNICIPIO").alias("NO_MUNICIPIO_POPULACAO"), F.min("CO_UF").alias("state")
    ).select("*", comparable("NO_MUNICIPIO_POPULACAO").alias("name"),
             F.expr("left(CO_MUNICIPIO_COMPLETO, length(CO_MUNICIPIO_COMPLETO) - 1)").alias("CO_MUNICIPIO"))
    by_code = (cities.select("CO_MUNICIPIO").join(counted, "CO_MUNICIPIO")
               .groupBy("CO_MUNICIPIO").agg(F.min("CO_MUNICIPIO_COMPLETO").alias("CO_MUNICIPIO_COMPLETO"))
               .withColumn("method", F.lit("code")))
    pairs = similar_pairs(cities.join(by_code, "CO_MUNICIPIO", "left_anti"), counted.join(cities, "CO_MUNICIPIO", "left_anti"),
                          "state", "CO_MUNICIPIO", "CO_MUNICIPIO_COMPLETO", "name", max_edits)
    by_name = pairs.groupBy("CO_MUNICIPIO").agg(
        F.min(F.struct("distance", "CO_MUNICIPIO_COMPLETO"))["CO_MUNICIPIO_COMPLETO"].alias("CO_MUNICIPIO_COMPLETO")
    ).withColumn("method", F.lit("name"))
    found = by_code.unionByName(by_name)
    names = counted.select("CO_MUNICIPIO_COMPLETO", "NO_MUNICIPIO_POPULACAO", F.col("name").alias("counted_name"))
    return cities.join(found, "CO_MUNICIPIO", "left").join(names, "CO_MUNICIPIO_COMPLETO", "left").select(
        "CO_MUNICIPIO", "NO_MUNICIPIO", "CO_MUNICIPIO_COMPLETO", "NO_MUNICIPIO_POPULACAO",
        F.coalesce("method", F.lit("none")).alias("method"), F.levenshtein("name", "counted_name").alias("distance"))


def city_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry city's population row, so that no city lacks a rate over spelling or codes."""
    raw = RawTables(spark, data_dir)
    return match_cities(raw.municipio, raw.populacao_anual)


#: The same result by comparing all pairs of names.
CITY_CROSSWALK_SQL = """
WITH cities AS (
    SELECT CO_MUNICIPIO, max_by(NO_MUNICIPIO, (COMPETENCIA, NO_MUNICIPIO)) FILTER (NO_MUNICIPIO IS NOT NULL) AS NO_MUNICIPIO
    FROM municipio GROUP BY CO_MUNICIPIO),
counted AS (
    SELECT CO_MUNICIPIO_COMPLETO, min(NO_MUNICIPIO) AS NO_MUNICIPIO_POPULACAO, min(CO_UF) AS CO_UF
    FROM populacao_anual GROUP BY CO_MUNICIPIO_COMPLETO),
pairs AS (
    SELECT c.*, p.*, left(CO_MUNICIPIO_COMPLETO, -1) = CO_MUNICIPIO AS same_code,
           levenshtein(regexp_replace(trim(upper(strip_accents(NO_MUNICIPIO))), ' +', ' ', 'g'),
                       regexp_replace(trim(upper(strip_accents(NO_MUNICIPIO_POPULACAO))), ' +', ' ', 'g')) AS distance
    FROM cities c CROSS JOIN counted p),
matches AS (
    SELECT *, 'code' AS method FROM pairs WHERE same_code
    UNION ALL
    SELECT *, 'name' FROM pairs
    WHERE CO_UF = left(CO_MUNICIPIO, 2) AND distance <= 2
      AND CO_MUNICIPIO NOT IN (SELECT CO_MUNICIPIO FROM pairs WHERE same_code)
      AND CO_MUNICIPIO_COMPLETO NOT IN (SELECT CO_MUNICIPIO_COMPLETO FROM pairs WHERE same_code)),
best AS (
    SELECT * FROM matches QUALIFY row_number() OVER (
        PARTITION BY CO_MUNICIPIO ORDER BY CASE WHEN method = 'name' THEN distance END, CO_MUNICIPIO_COMPLETO) = 1)
SELECT c.CO_MUNICIPIO, c.NO_MUNICIPIO, b.CO_MUNICIPIO_COMPLETO, b.NO_MUNICIPIO_POPULACAO,
       coalesce(b.method, 'none') AS method, CAST(b.distance AS INTEGER) AS distance
FROM cities c LEFT JOIN best b USING (CO_MUNICIPIO)"""
