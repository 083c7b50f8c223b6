"""Removing lines that many sites share.

A line is boilerplate when it stands on ``min_sites`` distinct sites or more. Sites are counted with one
HyperLogLog sketch per line hash; lines whose estimate lies near the threshold are counted exactly.
A document that would keep less than a fifth of its characters is a copy of other pages, in whole or nearly so, and
stays whole for document-level deduplication, which keeps one of its group. All others lose every shared line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalpanel.sources.staging import stage

MIN_SITES = 10
SKETCH_LOG_SIZE = 10
#: Five standard errors of a sketch with 2**10 registers.
NEAR = 0.17
#: Tasks over which the rows of a very common line are dealt.
PARTS = 16
#: A document that keeps less than this share of its characters is a copy.
COPY_REST = 0.2


def line_hash(line: Column) -> Column:
    """A line's hash without outer white space; null for lines without a word."""
    bare = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def _rows_of(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` lines, matched by line and ``part`` so that no line's rows meet in one task."""
    parts = wanted.select("line", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    return lines.join(parts, ["line", "part"])


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """From ``line`` (a hash), ``site`` and ``part`` (0 to ``PARTS`` - 1, whatever spreads a line's rows): the lines on
    ``min_sites`` sites or more. A null site is one site."""
    named = lines.select("line", F.coalesce(F.col("site").cast("string"), F.lit("")).alias("site"), "part")
    often = named.groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    sketched = (_rows_of(named, often).groupBy("line", "part").agg(F.hll_sketch_agg("site", SKETCH_LOG_SIZE).alias("sketch"))
                .groupBy("line").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites")))
    spread = stage(sketched.where(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    sure = F.col("sites") > min_sites * (1 + NEAR)
    counted = (_rows_of(named, spread.where(~sure).select("line")).distinct().select("line", "site").distinct()
               .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return spread.where(sure).select("line").unionByName(counted)


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """All columns of ``docs`` with the text cleaned, and the counts ``lines_before`` and ``lines_removed``.

    Null and empty texts come back as they are; equal rows are treated alike.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"))
    hashes = F.array_compact(F.transform(F.split(text_col, "\n", -1), line_hash))
    lines = stage(docs.select(key.alias("key"), F.col(site_col).alias("site"),
                              F.explode(F.array_distinct(hashes)).alias("line")), "lines")
    part = F.pmod(F.xxhash64("key"), F.lit(PARTS)).cast("int").alias("part")
    shared = stage(shared_lines(lines.select("line", "site", part), min_sites), "shared-lines")
    marked = stage(lines.join(shared, "line").groupBy("key").agg(F.collect_set("line").alias("shared")), "marked-documents")
    names = docs.columns
    row = docs.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"), key.alias("key"))
    text = F.col("row").getField(text_col)
    every = F.split(text, "\n", -1)
    left = F.filter(every, lambda line: F.coalesce(~F.array_contains(F.col("shared"), line_hash(line)), F.lit(True)))
    # The marks grow with the documents, so they are never broadcast.
    cleaned = row.join(marked.hint("merge"), "key", "left").select(
        "row", F.coalesce(F.size(F.when(text.isNotNull(), every)), F.lit(0)).alias("before"),
        F.when(F.col("shared").isNotNull(), left).alias("left"))
    whole = F.col("left").isNull() | (F.length(F.array_join("left", "\n")) < F.length(text) * F.lit(COPY_REST))
    return cleaned.select(
        *[(F.when(whole, text).otherwise(F.array_join("left", "\n")) if name == text_col
           else F.col("row").getField(name)).alias(name) for name in names],
        F.greatest("before", F.lit(0)).cast("long").alias("lines_before"),
        F.when(whole, F.lit(0)).otherwise(F.col("before") - F.size("left")).cast("long").alias("lines_removed"))
