"""The wording rule on made-up documents: words of a common vocabulary are good, words of another are not."""

import numpy as np
import pytest

from vitalpanel.llm.quality_rules import BUCKETS, fit_wording, judge_quality
from vitalpanel.llm.text import word_hashes


@pytest.mark.parametrize("size", [60, 1200])
def test_verdict_on_wording_does_not_depend_on_the_number_of_documents(spark, size):
    rng = np.random.default_rng(6)
    bad = np.arange(size) % 10 == 0
    texts = [" ".join(f"{'junk' if b else 'word'}{w}" for w in rng.zipf(1.3, 120) % 5000) for b in bad]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(size) if i % 10 in (1, 2, 3)], "doc_id long")
    rows = {r.doc_id: r for r in judge_quality(docs, trusted).collect()}
    passed = [i for i in rows if not rows[i].base_failed]
    assert not any(rows[i].kept for i in passed if bad[i])
    assert np.mean([rows[i].kept for i in passed if not bad[i]]) > 0.97


def test_fixed_rules_decide_with_one_trusted_document(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(60))) for i in range(3)], "doc_id long, text string")
    assert all(r.kept for r in judge_quality(docs, docs.where("doc_id = 1").select("doc_id")).collect())


def test_every_trusted_document_is_counted(spark):
    """Each of many documents has a word of its own; as all are trusted, no word may look foreign."""
    docs = spark.range(21_000).selectExpr("id AS doc_id", "concat('word', id) AS text")
    weights, _ = fit_wording(docs, docs.select("doc_id"), "doc_id", "text", 0.001)
    assert weights[word_hashes([b"word%d" % i for i in range(21_000)]) % np.uint64(BUCKETS)].min() > 0
