"""Exact vector search against scoring every pair. The vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalpanel.llm import vector_search
from vitalpanel.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def nearest_by_hand(rows, asks, k):
    whole = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in vector] for i, vector in rows}
    expected = []
    for query in filter(asks, whole):
        scores = [(-sum(a * b for a, b in zip(whole[query], whole[i])), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(expected)


@pytest.mark.parametrize("scale", [1.0, 0.001, 300.0, 60_000.0])
def test_results_equal_all_pairs(spark, monkeypatch, scale):
    """Also over several batches of queries, with many equal vectors and with products beyond exact floating point."""
    monkeypatch.setattr(vector_search, "BATCH", 8)
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=6).clip(-1, 1) * scale).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 400)] + [(i, [1.0, 2.0]) for i in range(400, 405)] + [(410, [3.0])]
    table = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(5)
    got = nearest_vectors(table, F.col("vec_id") % 10 == 0, k=4).collect()
    assert sorted(map(tuple, got)) == nearest_by_hand(rows, lambda i: i % 10 == 0, 4)


def test_rows_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (None, [9.0, 9.0]), (6, []), (7, [1e30, 0.0]), (10, None), (1, [1.0, 1.0])]
    table = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    got = nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 1024 * 1024), (0, 2, 1, 1024 * 1024)]
    assert nearest_vectors(table.limit(0), F.lit(True)).collect() == []
    assert nearest_vectors(table.where("vec_id = 0"), F.lit(True)).collect() == []
