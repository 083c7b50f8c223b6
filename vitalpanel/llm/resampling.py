"""Importance resampling: draw the documents whose wording is most like that of a target collection.

Runs of one to three words are hashed into buckets by their CRC-32. A bucket's gain is the logarithm of how much
more often the target uses it than the corpus does, and a document's weight is the sum over its features. Adding
Gumbel noise, which depends on the document's id alone, makes taking the highest scores a weighted draw without
replacement, so the same documents are drawn however the data are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalpanel.llm.crc import span_checksums
from vitalpanel.llm.text import utf8_texts
from vitalpanel.sources.staging import stage

BUCKETS = 10_000
LONGEST_RUN = 3
#: Bytes of text whose features are worked out together.
TEXT_BLOCK = 1 << 18
_LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_INDEX_BITS = 33


def _blocks(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in order, as lists of about ``TEXT_BLOCK`` bytes or of one longer text."""
    block, size = [], 0
    for text in texts:
        block.append(text or b"")
        size += len(block[-1])
        if size >= TEXT_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def feature_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every feature of the texts its bucket and its text's place in the list; and every text's number of words."""
    data = np.frombuffer(b" ".join([*texts, b""]).translate(_LOWERED) + b" ", np.uint8)
    inside = data != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    inside[ends] = True
    joined, sizes = data[inside], ends - starts + 1
    owners = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, "right")
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    buckets, features = [], []
    for more in range(min(LONGEST_RUN, len(starts))):
        whole = owners[:len(owners) - more] == owners[more:]
        buckets.append(span_checksums(joined, starts[:len(starts) - more][whole], ends[more:][whole]) % np.uint32(BUCKETS))
        features.append(owners[:len(owners) - more][whole])
    none = [np.empty(0, np.int64)]
    return np.concatenate(buckets or none), np.concatenate(features or none), np.bincount(owners, minlength=len(texts))


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in _blocks(utf8_texts(batch.column("text"))):
                total += np.bincount(feature_buckets(block)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed frequencies in target and corpus, rounded down."""
    corpus_size, target_size = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1.0) * corpus_size / ((s + 1.0) * target_size))) for s, t in zip(corpus.tolist(), target.tolist())])


def weigh_texts(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.empty(0, np.int64)] for _ in range(3)]
            for block in _blocks(utf8_texts(batch.column("text"))):
                buckets, owners, words = feature_buckets(block)
                found = (words, np.bincount(owners, minlength=len(block)), np.bincount(owners, gains[buckets], len(block)).astype(np.int64))
                for column, values in zip(columns, found):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.concatenate(column)) for column in columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel value, rounded down, from a digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank`` from 1.

    ``percent`` of the documents with ``min_words`` words or more are drawn, by falling score, then rising id.
    Null, empty and wordless texts have no features and weight 0. A null id draws noise of its own and comes before
    other ids in a tie; rows that repeat an id are documents of their own. No documents give no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    scored = stage(weigh_texts(docs, gains, id_col, text_col).withColumns({
        "score": F.col("weight") + gumbel_noise(F.col("doc_id"), seed), "eligible": F.col("n_words") >= min_words}), "resampling-scores")
    # The id counts a sorted partition's rows in its lower bits and names the partition in those above.
    ordered = stage(scored.orderBy(F.desc("eligible"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()),
                    "resampling-order")
    part = F.shiftrightunsigned("place", _INDEX_BITS)
    sizes = sorted(ordered.groupBy(part.alias("part")).agg(F.count("*"), F.count_if("eligible")).collect())
    before = np.cumsum([0] + [size for _, size, _ in sizes]).tolist()
    drawn = percent * sum(eligible for *_, eligible in sizes) // 100
    offsets = docs.sparkSession.createDataFrame([(p, start) for (p, *_), start in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << _INDEX_BITS) - 1) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(offsets), "part")
            .select("doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))
