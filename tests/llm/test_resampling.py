"""Importance resampling against a plain recount. All texts are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np

from vitalpanel.llm.crc import BLOCK, span_checksums
from vitalpanel.llm.resampling import resample


def test_span_checksums_equal_the_standard_ones():
    draw = np.random.default_rng(1)
    data = draw.integers(0, 256, 40_000).astype(np.uint8)
    lengths = np.array([1, BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK, 1023, 1024, 9_999, 30_000, *draw.integers(1, 300, 200)])
    starts = draw.integers(0, 10_000, len(lengths))
    expected = [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert span_checksums(data, starts, starts + lengths).tolist() == expected
    assert len(span_checksums(data, starts[:0], starts[:0])) == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def drawn_by_hand(docs, target, percent, min_words):
    found = [(doc_id, *features(text)) for doc_id, text in docs]
    corpus = Counter(b for *_, buckets in found for b in buckets)
    wanted = Counter(b for text in target for b in features(text)[1])
    sizes = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = {b: floor(1000 * log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in corpus}
    rows = []
    for doc_id, words, buckets in found:
        draw = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows.append((doc_id, words, len(buckets), weight, weight + floor(-1000 * log(-log((draw + 0.5) / 2**32)))))
    order = sorted((row for row in rows if row[1] >= min_words), key=lambda row: (-row[4], -1 if row[0] is None else row[0]))
    rank = {id(row): place for place, row in enumerate(order[:percent * len(order) // 100], 1)}
    return Counter((*row, rank.get(id(row))) for row in rows)


def test_draw_equals_a_plain_recount(spark):
    draw = random.Random(4)
    words = ["Alpha", "beta", "Gämma", "δέλτα", "x1", "and", "of", "日本", "w" * 200]
    docs = [(i, draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randrange(60)))) for i in range(300)]
    docs += [(None, "alpha beta " * 20), (900, None), (901, ""), (902, "?! --"), (903, "beta " * 30_000), (904, "é" * 5_000)]
    target = ["alpha beta gämma", None, "", "of of of of"]
    rows = resample(spark.createDataFrame([(*doc, "clash") for doc in docs], "doc_id long, text string, weight string"),
                    spark.createDataFrame([(text,) for text in target], "text string"), percent=10).collect()
    assert Counter(map(tuple, rows)) == drawn_by_hand(docs, target, 10, 20)
