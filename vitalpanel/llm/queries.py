"""Entry points: each corpus operator over the tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.llm import (boilerplate, decontamination, language_id, language_model, near_duplicates, quality_classifier,
                            quality_rules, resampling, secret_scan, sharding, tokenization, vector_search)

RANK_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def bpe_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The content of the rank file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of every document's token ids and of the text decoded from them."""
    return encoding_digests(read(spark, data_dir, "documents"), bpe_ranks(tokenizer_dir))


def encoding_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    encoded = tokenization.encode_texts(docs.select("doc_id", "text"), ranks)
    return tokenization.decode_tokens(encoded, ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("tokens").cast("array<string>"), " ")).alias("ids_sha256"), sha256(F.col("text")).alias("decoded_sha256"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; one fold of five is held out of training."""
    return language_model.score_texts(read(spark, data_dir, "documents"), fold(5) == 1)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts of the certain kinds and all spans."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    counts = [F.size(F.array_remove(F.transform("base", lambda s: s["rank"] == secret_scan.KIND_ORDER[kind]), False))
              .cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, sha256(secret_scan.span_list(F.col("base"))).alias("base_sha256"),
                        secret_scan.span_list(F.array_sort(F.concat("base", "linked"))).alias("spans"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and its place there, and the shard it would have with one more."""
    placed = sharding.assign_shards(read(spark, data_dir, "documents"), sharding.even_tree(shards), sharding.even_tree(shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), words=2)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document; the labelled good ones serve as trusted wording."""
    judged = quality_rules.judge_quality(read(spark, data_dir, "documents"), trusted_ids(read(spark, data_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "wording")


def trusted_ids(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1").select("doc_id")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return boilerplate.remove_boilerplate(read(spark, data_dir, "documents")).select("doc_id", "lines_before", "lines_removed", "text")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior that a document is good, meaning well written and not toxic, from its words and its source."""
    return quality_classifier.score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"),
                                            good=(F.col("quality") == 1) & (F.col("toxic") == 0))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one fold of five is held out of training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold(5) == 0).alias("held_out"))
    model = language_id.train_language_model(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs.drop("lang"), model)


def draw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much their wording resembles the benchmark's; rank is null for the others."""
    drawn = resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector, by whole-numbered inner product."""
    return vector_search.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
