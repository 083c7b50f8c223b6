"""Quality rules for documents: fixed rules on words and repetition, and a learned comparison of wording.

The comparison hashes a text's words and word pairs into buckets and sums the log-likelihood ratio of two
multinomials: one counted over trusted documents, one over the whole corpus. Divided by the number of
hashed n-grams, it is independent of length, and one threshold decides every document. How far a good text
may fall depends on how much trusted text there is, so the threshold is read from the trusted documents: each
is scored by the words of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.llm.text import gram_hashes, utf8_texts, word_hashes, words
from vitalpanel.sources.staging import stage, staging_scope

BUCKETS = 1 << 16
#: Share of the trusted documents whose wording may fall below the threshold.
TRUSTED_LOSS = 0.001
#: The trusted frequencies start from the corpus's own, worth so many n-grams.
PRIOR = 30_000
SYMBOLS = b"#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (np.concatenate([hashes, gram_hashes(hashes, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside runs of three words that the text has twice or more."""
    runs = gram_hashes(hashes, 3)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs)
    equal = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(runs), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    inside = np.zeros(len(hashes), bool)
    for shift in range(3):
        inside[shift:shift + len(runs)] |= twice
    return int(inside.sum())


def rule_counts(text: bytes | None, tokens: list[bytes], hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    text = text or b""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(tokens), len(b"".join(tokens).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(hashes))


def _log_ratio(trusted: np.ndarray, total: float, corpus: np.ndarray) -> np.ndarray:
    """Log ratio of trusted to corpus frequency, from trusted counts with their total and the corpus's frequencies."""
    return np.log((trusted + PRIOR * corpus) / (total + PRIOR) / corpus)


def fit_wording(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, loss: float) -> tuple[np.ndarray, float] | None:
    """Each bucket's log ratio of trusted to corpus frequency, and the threshold; None without two trusted texts to compare.

    All texts are counted, and every one whose id is trusted (first column) is counted and scored.
    """
    chosen = trusted.select(F.col(trusted.columns[0]).alias("chosen"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The ids grow with the documents, so they are never broadcast.
    good = stage(texts.join(chosen.hint("merge"), F.col("id") == F.col("chosen"), "left_semi").select("text"), "trusted-texts")
    flagged = texts.select("text", F.lit(False).alias("trusted")).unionByName(good.select("text", F.lit(True).alias("trusted")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(utf8_texts(batch.column("text")), batch.column("trusted").to_pylist()):
                if text:
                    totals[0 if good else 1] += np.bincount(_buckets(word_hashes(words(text))), minlength=BUCKETS)
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])],
                                         names=["bucket", "trusted", "corpus"])

    sums = (flagged.mapInArrow(count, "bucket long, trusted long, corpus long")
            .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("corpus").alias("corpus")).toPandas())
    counts = np.zeros((2, BUCKETS))
    counts[:, sums["bucket"].to_numpy(np.int64)] = sums[["trusted", "corpus"]].to_numpy().T
    trusted_counts, total = counts[0], counts[0].sum()
    if not total:
        return None
    corpus = (counts[1] + 1) / (counts[1].sum() + BUCKETS)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in utf8_texts(batch.column("text")):
                used, own = np.unique(_buckets(word_hashes(words(text))), return_counts=True)
                if len(used) and own.sum() < total:
                    scores.append(float(own @ _log_ratio(trusted_counts[used] - own, total - own.sum(), corpus[used]) / own.sum()))
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64())], names=["score"])

    threshold = good.mapInArrow(score, "score double").agg(F.percentile_approx("score", loss, 100_000)).first()[0]
    return None if threshold is None else (_log_ratio(trusted_counts, total, corpus), threshold)


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  loss: float = TRUSTED_LOSS) -> DataFrame:
    """All columns of ``docs`` but the text's, and the rule counts, ``base_failed``, ``wording`` and ``kept``.

    ``trusted`` holds ids of documents of known good quality in its first column. A document is kept when it passes the
    fixed rules and its wording scores no lower than all but a share ``loss`` of the trusted documents do by the words of the
    others; with fewer than two trusted documents the fixed rules decide.
    Null, empty and blank texts have no words and fail. Equal rows get equal results.
    """
    with staging_scope(docs.sparkSession):
        weights, threshold = fit_wording(docs, trusted, id_col, text_col, loss) or (None, 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8_texts(batch.column("text")):
                tokens = words(text)
                hashes = word_hashes(tokens)
                wording = float(shared.value[_buckets(hashes)].mean()) if tokens and shared.value is not None else 0.0
                rows.append((*rule_counts(text, tokens, hashes), wording))
            counts = [pa.array(column) for column in zip(*rows)] or [pa.array([], pa.int64())] * 5 + [pa.array([], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *counts], schema=pa.schema(
                [pa.field("row", batch.column("row").type), *[pa.field(n, pa.int64()) for n in names], pa.field("wording", pa.float64())]))

    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col and c not in {*names, "base_failed", "wording", "kept"}]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, {', '.join(f'{n} long' for n in names)}, wording double"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (rows.mapInArrow(measure, schema).select("row.*", *names, "wording", failed.alias("base_failed"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("wording") >= threshold)))
