"""Reports share one panel while the raw tables stay as they are."""

import os
import shutil

from vitalpanel.plans import gold, reports


def test_panel_is_rebuilt_only_when_a_raw_table_changes(spark, data_root, tmp_path, monkeypatch):
    data_dir = tmp_path / "raw"
    data_dir.mkdir()
    for name in gold.PANEL_SOURCES:
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), data_dir)
    built = []
    plan = gold.panel_plan
    monkeypatch.setattr(gold, "panel_plan", lambda raw: built.append(1) or plan(raw))

    whole = reports.panel_for(spark, str(data_dir)).count()
    assert reports.panel_for(spark, str(data_dir)).count() == whole > 0 and len(built) == 1

    spark.read.parquet(f"{data_root}/sf0.001/carga_horaria.parquet").where("COMPETENCIA < '202401'").write.parquet(str(tmp_path / "fewer"))
    os.replace(data_dir / "carga_horaria.parquet", tmp_path / "older")
    os.replace(tmp_path / "fewer", data_dir / "carga_horaria.parquet")
    assert 0 < reports.panel_for(spark, str(data_dir)).count() < whole and len(built) == 2
