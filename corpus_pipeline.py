"""From raw documents to token ids: quality rules, line dedup, near-duplicate removal, decontamination, encoding.

Each stage takes the documents that the one before it kept and returns those it keeps, with the same
columns; the last returns token ids. ``run`` writes every stage's result to a staging table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.llm import boilerplate, decontamination, near_duplicates, quality_rules, queries, tokenization
from vitalpanel.sources.staging import stage, stage_result


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose id is in ``verdicts``; a null id matches itself."""
    kept = verdicts.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = quality_rules.judge_quality(docs.withColumn("body", F.col("text")), queries.trusted_ids(queries.read(spark, sf_dir, "labels")))
    return judged.where("kept").withColumnRenamed("body", "text").select(docs.columns)


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many sources share; ``n_chars`` follows the text."""
    cleaned = boilerplate.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long"))
                              .otherwise(F.col("n_chars"))).select(docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return _keep(docs, stage_result(spark, lambda: near_duplicates.near_duplicates(docs).where("kept").select("doc_id"), "unique-documents"))


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    benchmark = queries.read(spark, sf_dir, "benchmark")
    return _keep(docs, stage_result(spark, lambda: decontamination.find_contamination(docs, benchmark).where("NOT contaminated").select("doc_id"),
                                    "uncontaminated"))


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = tokenization.encode_texts(docs.select("doc_id", "lang", "source", "text"), queries.bpe_ranks())
    return encoded.withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
