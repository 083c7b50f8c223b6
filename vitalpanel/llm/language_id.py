"""Language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.sources.staging import stage

BUCKETS = 1 << 15
MAX_LANGUAGES = 1_000
UNDETERMINED = "und"
#: Texts are scored together up to about this many characters, and in blocks of this many products.
BATCH_CHARACTERS = 1 << 18
BLOCK_CELLS = 1 << 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def character_buckets(text: str) -> np.ndarray:
    """Buckets of a text's pairs and triples of lower-cased characters, with a space at either end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    pairs = codes[:-1] * _FACTORS[0] + codes[1:] * _FACTORS[1]
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) + codes[2:] * _FACTORS[2]
    mixed = np.concatenate([pairs, triples])
    mixed = (mixed ^ (mixed >> np.uint32(16))) * np.uint32(0x7FEB352D)
    return mixed >> np.uint32(32 - 15)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of every text with a known language. At most ``MAX_LANGUAGES`` languages are accepted."""
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                total[:BUCKETS] += np.bincount(character_buckets(text), minlength=BUCKETS)
                total[BUCKETS] += 1
            if len(counts) > MAX_LANGUAGES:
                raise ValueError(f"more than {MAX_LANGUAGES} languages")
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                             names=["lang", "bucket", "n"])

    sums = stage(known.mapInArrow(count, "lang string, bucket long, n long")
                 .groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "language-counts")
    languages = sorted(row.lang for row in sums.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((BUCKETS + 1, len(languages)))
    collected = sums.toPandas()
    counts[collected["bucket"].to_numpy(np.int64), collected["lang"].map(place).to_numpy(np.int64)] = collected["n"]
    grams, texts = counts[:BUCKETS] + 0.5, counts[BUCKETS]
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), np.log(texts / max(texts.sum(), 1)))


def score_texts(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Log-probability of every text (rows) under every language (columns).

    The texts' n-gram counts form one sparse matrix, whose cells are multiplied with the model in blocks of bounded size.
    """
    grams = [character_buckets(text) for text in texts]
    rows = np.repeat(np.arange(len(texts), dtype=np.int64), [len(g) for g in grams])
    cells, counts = np.unique(rows * BUCKETS + np.concatenate(grams), return_counts=True)
    rows, buckets = np.divmod(cells, BUCKETS)
    scores = np.tile(model.log_priors, (len(texts), 1))
    step = max(1, BLOCK_CELLS // len(model.languages))
    for at in range(0, len(cells), step):
        block = slice(at, at + step)
        first = np.flatnonzero(np.diff(rows[block], prepend=-1))
        scores[rows[block][first]] += np.add.reduceat(counts[block, None] * model.log_probabilities[buckets[block]], first)
    return scores


def predict_languages(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text and its posterior probability; of equals, the first by name."""
    languages, chances = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    wanted = [i for i, text in enumerate(texts) if model.languages and text and _LETTER.search(text)]
    lengths = np.cumsum([len(texts[i]) for i in wanted])
    for part in np.split(np.array(wanted, np.int64), np.flatnonzero(np.diff(lengths // BATCH_CHARACTERS)) + 1):
        if len(part):
            scores = score_texts(model, [texts[i] for i in part])
            languages[part] = np.array(model.languages, object)[scores.argmax(1)]
            chances[part] = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
    return languages, chances


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text's, and ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every text under a model without languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in {text_col, "lang_pred", "score"}]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, chances = predict_languages(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(languages, pa.string()), pa.array(chances, pa.float64())],
                                             names=["row", "lang_pred", "score"])

    return rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double").select(
        "row.*", "lang_pred", "score")
