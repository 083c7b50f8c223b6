"""The monthly release from delivered archives, and what a corrected delivery changes."""

import os

import pytest
from pyspark.sql import functions as F

from vitalpanel import schemas
from vitalpanel.plans import gold, refresh
from vitalpanel.sources import lake


@pytest.fixture()
def data_dir(spark, tmp_path):
    spark.conf.set("spark.vitalpanel.lake", str(tmp_path))
    yield os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.conf.unset("spark.vitalpanel.lake")


def released(spark, data_dir):
    return lake.read_table(spark, refresh.release_path(spark, data_dir, gold.ASSIGNMENTS_TABLE), schemas.ASSIGNMENTS)


def test_release_holds_delivered_months_and_their_corrections(spark, data_dir):
    steps = [tuple(r) for r in refresh.refresh_months(spark, data_dir).collect()]
    assert [s[1] for s in steps] == ["ingest_archives", "rebuild silver/assignments", "rebuild silver/services",
                                     "rebuild gold/density_panel", "train_density_model"]
    assert steps[3][3] == "up to 202503"
    rows = released(spark, data_dir).drop("DATA_INGESTAO")
    fresh = refresh.curate_landed_files(spark, data_dir).drop("DATA_INGESTAO")
    delivered = [r[0] for r in fresh.select("YYYYMM").distinct().collect()]
    assert "202412" in delivered and "202503" in delivered
    is_delivered = F.col("YYYYMM").isin(delivered)
    assert sorted(map(str, rows.where(is_delivered).collect())) == sorted(map(str, fresh.collect()))
    older = gold.curate_assignments(spark, data_dir).drop("DATA_INGESTAO")
    assert sorted(map(str, rows.where(~is_delivered).collect())) == sorted(map(str, older.where(~is_delivered).collect()))

    before = rows.count()
    again = [tuple(r) for r in refresh.refresh_months(spark, data_dir).collect()]
    assert again[1][3].endswith("from the raw tables: none")
    assert released(spark, data_dir).count() == before

    old, new = (t.where("YYYYMM = '202412'").count() for t in (older, fresh))
    changes = refresh.redelivery_changes(spark, data_dir).groupBy("YYYYMM", "change").count().collect()
    count = {(r["YYYYMM"], r["change"]): r["count"] for r in changes}
    assert {period for period, _ in count} <= {"202412"}
    assert old - count.get(("202412", "removed"), 0) + count.get(("202412", "added"), 0) == new


def test_changes_name_the_columns_that_differ(spark):
    names = schemas.ASSIGNMENTS.fieldNames()

    def table(*rows):
        return spark.createDataFrame([tuple({"YYYYMM": "202412", **row}.get(n) for n in names) for row in rows], schemas.ASSIGNMENTS)

    old = table({"SK_REGISTRO": "same", "CO_CEP": "1"}, {"SK_REGISTRO": "gone", "TP_SUS_NAO_SUS": "S", "CO_MUNICIPIO": "35"},
                {"SK_REGISTRO": "moved", "TP_SUS_NAO_SUS": "N", "NO_BAIRRO": "A"})
    new = table({"SK_REGISTRO": "same", "CO_CEP": "1"}, {"SK_REGISTRO": "came", "TP_SUS_NAO_SUS": "N"},
                {"SK_REGISTRO": "moved", "NO_BAIRRO": "a"})
    found = {r.SK_REGISTRO: tuple(r)[2:] for r in refresh.changed_assignments(old, new).collect()}
    assert found == {"gone": ("removed", None, "35", None, "S", None), "came": ("added", None, None, None, None, "N"),
                     "moved": ("changed", "TP_SUS_NAO_SUS,NO_BAIRRO", None, None, "N", None)}
    assert refresh.changed_assignments(old, old).count() == 0
