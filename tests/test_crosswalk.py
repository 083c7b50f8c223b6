"""Similar names against all-pairs comparison, and the city crosswalk against its reference SQL."""

import os
import random

import duckdb
import pytest

from oracle import compare
from vitalpanel.operators.similarity import similar_pairs
from vitalpanel.plans.crosswalk import CITY_CROSSWALK_SQL, city_crosswalk, match_cities


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_similar_pairs_equal_all_pairs(spark, edits):
    rng = random.Random(edits)
    text = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(0, 9)))
    left = [(i, rng.choice("xy"), text()) for i in range(150)] + [(900, None, "ab"), (901, "x", None)]
    right = [(i, rng.choice("xy"), text()) for i in range(150)] + [(900, None, "ab"), (901, "x", None)]
    found = similar_pairs(spark.createDataFrame(left, "a long, state string, name string"),
                          spark.createDataFrame(right, "b long, state string, name string"), "state", "a", "b", "name", edits)
    con = duckdb.connect()
    distance = lambda x, y: con.execute("SELECT levenshtein(?, ?)", [x, y]).fetchone()[0]
    expected = sorted((a, b, d) for a, s, x in left for b, t, y in right
                      if s and s == t and x is not None and y is not None and abs(len(x) - len(y)) <= edits
                      for d in [distance(x, y)] if d <= edits)
    assert sorted(map(tuple, found.collect())) == expected


def test_cities_match_by_code_then_by_name(spark):
    cities = spark.createDataFrame([
        ("350001", "SAO  JOAO ", "202401"), ("350001", None, "202402"), ("350002", "ITAPEVA", "202401"),
        ("350003", "BARRA", "202401"), ("330004", "ITAPEVI", "202401"), ("350005", None, "202401")],
        "CO_MUNICIPIO string, NO_MUNICIPIO string, COMPETENCIA string")
    population = spark.createDataFrame([
        ("3500017", "Outro Nome", "35"), ("3599991", "Itapéva", "35"), ("3599983", "Itapeva", "35"), ("3599975", None, "35")],
        "CO_MUNICIPIO_COMPLETO string, NO_MUNICIPIO string, CO_UF string")
    found = {r.CO_MUNICIPIO: (r.NO_MUNICIPIO, r.CO_MUNICIPIO_COMPLETO, r.method, r.distance)
             for r in match_cities(cities, population).collect()}
    assert found["350001"][:3] == ("SAO  JOAO ", "3500017", "code") and found["350001"][3] > 2
    assert found["350002"] == ("ITAPEVA", "3599983", "name", 0)
    assert {found[c][1:] for c in ("350003", "330004", "350005")} == {(None, "none", None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crosswalk_equals_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    found, expected = compare(city_crosswalk(spark, data_dir), CITY_CROSSWALK_SQL, data_dir)
    assert found == expected
