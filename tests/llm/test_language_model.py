"""The language model on made-up documents in which one word stands between all others."""

import numpy as np
from pyspark.sql import functions as F

from vitalpanel.llm import language_model


def test_a_very_frequent_word_is_asked_for_in_pieces(spark, monkeypatch):
    """No task answers for all of it, counts stay exact and scores are no worse than without pieces."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"the w{w}" for w in rng.zipf(1.4, 60) % 3000) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 4000)
    asked, largest = language_model.ask, []

    def ask(*args):
        requests = asked(*args)
        pairs = requests.groupBy("part").agg(F.sum(F.length("contexts") / 2).alias("pairs"))
        largest.append(pairs.agg(F.max("pairs")).first()[0] / pairs.agg(F.avg("pairs")).first()[0])
        return requests

    monkeypatch.setattr(language_model, "ask", ask)
    found = []
    for pairs in (1 << 40, 1000):
        monkeypatch.setattr(language_model, "WORD_PAIRS", pairs)
        found.append(language_model.score_texts(docs, F.col("doc_id") % 5 == 1).toPandas().sort_values("doc_id", ignore_index=True))
    whole, cut = found
    assert largest[0] > 5 and largest[1] < 4
    exact = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"]
    assert whole[exact].round(6).equals(cut[exact].round(6))
    assert 0 > cut["score"].sum() > 1.02 * whole["score"].sum()
