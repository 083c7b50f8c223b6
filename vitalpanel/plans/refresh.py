"""The monthly release: newly delivered archives carried through to the curated tables, the panel and the model.

A release is a set of tables of its own in the lake's ``release`` folder. Delivered periods come from the archives, also where
they correct a period that the raw tables hold; all other periods come from the raw tables, once. Jobs that work on the raw
tables alone keep their own tables, so both can be compared: ``redelivery_changes`` tells what a release would change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel import schemas
from vitalpanel.plans import gold, modelling, panel
from vitalpanel.plans.landed import curate_landed_files, landed_tables
from vitalpanel.sources import archives, lake
from vitalpanel.sources.raw import RawTables

RELEASE = "release"
MODEL = "train_density_model"
#: Each curated table with its plan, its schema and the monthly table that its periods come from.
CURATED = {
    gold.ASSIGNMENTS_TABLE: (gold.assignments_plan, schemas.ASSIGNMENTS, "carga_horaria"),
    gold.SERVICES_TABLE: (gold.services_plan, schemas.SERVICES, "estab_servico"),
}
NOT_COMPARED = {"SK_REGISTRO", "YYYYMM", "DATA_INGESTAO"}


def release_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return gold.table_path(spark, data_dir, f"{RELEASE}/{table}")


def _release_table(spark: SparkSession, data_dir: str, table: str, delivered: set[str],
                   ingestion_date: dt.date | None) -> tuple[str, str]:
    """Bring one curated table up to date; the periods taken from the archives and from the raw tables, as text."""
    plan, schema, source = CURATED[table]
    path = release_path(spark, data_dir, table)
    held = set()
    if lake.table_exists(spark, path):
        held = {row[0] for row in lake.read_table(spark, path, schema).select("YYYYMM").distinct().collect()}
    raw = RawTables(spark, data_dir)
    older = sorted(set(gold.raw_periods(getattr(raw, source))) - held - delivered)
    for tables, periods in ((raw, older), (landed_tables(spark, data_dir), sorted(delivered))):
        if periods:
            lake.write_periods(plan(tables, periods=periods, ingestion_date=ingestion_date), path, processed=periods)
    return ",".join(sorted(delivered)), ",".join(older)


def refresh_months(spark: SparkSession, data_dir: str, archive_dir: str | None = None, model_name: str | None = None,
                   ingestion_date: dt.date | None = None) -> DataFrame:
    """Unpack the delivered archives, bring the release's curated tables and panel up to date, then retrain and gate the model.

    Archives come from the folder ``archive_dir``, or else from the delivery table. One row per step with its status and
    a detail. A stopped run can be started again: every step replaces whole periods or whole tables.
    """
    if archive_dir:
        manifest = archives.ingest_archives(archives.archive_files(spark, archive_dir), gold.table_path(spark, data_dir, "bronze"))
    else:
        manifest = archives.ingest_deliveries(spark, data_dir)
    members = manifest.groupBy("table", "YYYYMM").count().collect()
    steps = [("ingest_archives", "ok", f"{sum(row['count'] for row in members)} files")]
    for table, (_, _, source) in CURATED.items():
        delivered = {row["YYYYMM"] for row in members if row["table"] == source}
        fresh, older = _release_table(spark, data_dir, table, delivered, ingestion_date)
        steps.append((f"rebuild {table}", "ok", f"delivered: {fresh or 'none'}; from the raw tables: {older or 'none'}"))
    path = release_path(spark, data_dir, gold.PANEL_TABLE)
    assignments = lake.read_table(spark, release_path(spark, data_dir, gold.ASSIGNMENTS_TABLE), schemas.ASSIGNMENTS)
    lake.write_snapshot(panel.density_panel(assignments, gold.population_plan(RawTables(spark, data_dir)), ingestion_date), path)
    density = lake.read_table(spark, path, schemas.DENSITY_PANEL)
    last = density.agg(F.max(F.concat(F.col("YYYY").cast("string"), "MM"))).first()[0]
    steps.append((f"rebuild {gold.PANEL_TABLE}", "ok", f"up to {last}"))
    _, _, passed = modelling.train_density_model(density, release_path(spark, data_dir, f"models/{model_name or MODEL}"))
    steps.append((MODEL, "ok" if passed else "gate_failed", model_name or MODEL))
    return spark.createDataFrame([(i, *step) for i, step in enumerate(steps, start=1)],
                                 "position int, step string, status string, detail string")


def changed_assignments(old: DataFrame, new: DataFrame) -> DataFrame:
    """Curated assignments that are new, gone or different, matched by key and period; null equals null.

    ``columns_changed`` lists the columns that differ; the load date doesn't count.
    """
    key = ["SK_REGISTRO", "YYYYMM"]
    compared = [name for name in schemas.ASSIGNMENTS.fieldNames() if name not in NOT_COMPARED]
    side = lambda rows, name: rows.select(*key, F.struct(*compared).alias(name))
    both = side(old, "old").join(side(new, "new"), key, "full")
    differs = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs != "", "changed")
    newest = F.coalesce("new", "old")
    return both.select(
        *key, change.alias("change"), F.when(change == "changed", differs).alias("columns_changed"),
        newest["CO_MUNICIPIO"].alias("CO_MUNICIPIO"), newest["DS_ATIVIDADE_PROFISSIONAL"].alias("DS_ATIVIDADE_PROFISSIONAL"),
        F.col("old.TP_SUS_NAO_SUS").alias("flag_old"), F.col("new.TP_SUS_NAO_SUS").alias("flag_new"),
    ).where(F.col("change").isNotNull())


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What corrected deliveries change in the curated assignments of periods that the raw tables hold already."""
    new = curate_landed_files(spark, data_dir)
    raw = RawTables(spark, data_dir)
    periods = sorted(set(gold.raw_periods(raw.carga_horaria)) & set(gold.raw_periods(landed_tables(spark, data_dir).carga_horaria)))
    return changed_assignments(gold.assignments_plan(raw, periods=periods), new.where(F.col("YYYYMM").isin(periods)))
