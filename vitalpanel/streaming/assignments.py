"""Structured Streaming upkeep of the curated assignments and the density panel.

Raw assignment rows arrive in any order and any batches, corrections months late.
A streaming aggregation keeps, per (facility, professional, occupation, period), the
winning delivery (earliest load time, then flag S, N, null) in the checkpointed state
store, so a late correction can never displace an earlier winner. Each micro-batch
emits the keys it touched; ``foreachBatch`` upserts exactly those keys into the
curated table (only their periods are rewritten) and, for the panel, recomputes only
the (city, specialty, month) groups they belong to.

Every write is a deterministic function of the state and the batch, and the sink
rewrites whole partitions, so a batch replayed after a failure or a restart writes
the same content: no row is lost or written twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel import schemas
from vitalpanel.plans import curation, panel
from vitalpanel.plans.population import build_population
from vitalpanel.sources import lake
from vitalpanel.sources.raw import RawTables, as_text, stream_source
from vitalpanel.sources.staging import stage

PERIOD = curation.PERIOD
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PANEL_GROUP = ["CO_MUNICIPIO_SEM_DIGITO", "DS_ATIVIDADE_PROFISSIONAL", "YYYY", "MM"]


def raw_assignment_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw assignment files under ``source_dir`` as a stream (schema from the files present)."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    schema = reader.parquet(source_dir).schema
    stream = spark.readStream.schema(schema)
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_text(stream.parquet(source_dir))


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    return lake.read_table(spark, path, schema) if lake.table_exists(spark, path) else None


def upsert_assignments(batch: DataFrame, dims: dict, table_path: str, ingestion_date: dt.date | None) -> DataFrame:
    """Replace the touched keys of the batch's periods in the curated table; returns the new rows."""
    spark = batch.sparkSession
    fresh = stage(curation.attach_dimensions(batch, dims, ingestion_date), "assignments-batch")
    periods = [r[0] for r in batch.select(PERIOD).distinct().collect()]
    current = _existing(spark, table_path, schemas.ASSIGNMENTS)
    if current is not None:
        touched = batch.select(F.concat_ws("_", "CO_UNIDADE", "CO_PROFISSIONAL_SUS", "CO_CBO").alias("SK_REGISTRO"),
                               F.col(PERIOD).alias("YYYYMM"))
        kept = current.where(F.col("YYYYMM").isin(periods)).join(touched, ["SK_REGISTRO", "YYYYMM"], "left_anti")
        merged = stage(kept.unionByName(fresh), "assignments-merged")
    else:
        merged = fresh
    lake.write_periods(merged, table_path)
    return fresh


def _null_safe(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the panel group, a null key matching a null key."""
    g = groups.select(*[F.col(c).alias(f"__g_{c}") for c in PANEL_GROUP])
    cond = None
    for c in PANEL_GROUP:
        term = rows[c].eqNullSafe(g[f"__g_{c}"])
        cond = term if cond is None else cond & term
    return rows.join(g, cond, how)


def upsert_panel(fresh: DataFrame, assignments_path: str, population: DataFrame, panel_path: str,
                 ingestion_date: dt.date | None) -> None:
    """Recompute the panel groups that the fresh curated rows belong to and replace them."""
    spark = fresh.sparkSession
    touched = fresh.select(
        F.col("CO_MUNICIPIO").try_cast("bigint").alias("CO_MUNICIPIO_SEM_DIGITO"), "DS_ATIVIDADE_PROFISSIONAL",
        F.substring("YYYYMM", 1, 4).try_cast("int").alias("YYYY"), F.substring("YYYYMM", 5, 2).alias("MM"),
    ).distinct()
    touched = stage(touched, "panel-touched")
    periods = [r[0] for r in fresh.select("YYYYMM").distinct().collect()]
    assignments = lake.read_table(spark, assignments_path, schemas.ASSIGNMENTS).where(F.col("YYYYMM").isin(periods))
    recomputed = _null_safe(panel.density_panel(assignments, population, ingestion_date), touched, "left_semi")
    months = [(int(p[:4]), p[4:6]) for p in periods]
    current = _existing(spark, panel_path, schemas.DENSITY_PANEL)
    if current is not None:
        in_months = F.lit(False)
        for y, m in months:
            in_months = in_months | ((F.col("YYYY") == y) & (F.col("MM") == m))
        kept = _null_safe(current.where(in_months), touched, "left_anti")
        merged = stage(kept.unionByName(recomputed.select(*current.columns)), "panel-merged")
    else:
        merged = stage(recomputed, "panel-merged")
    lake.write_month_partitions(merged.select(*[f.name for f in schemas.DENSITY_PANEL.fields]), panel_path, processed=months)


def start_assignment_stream(spark: SparkSession, raw_dir: str, source_dir: str, assignments_path: str,
                            checkpoint: str, glob: str | None = None, panel_path: str | None = None,
                            state: int = curation.DEFAULT_STATE, ingestion_date: dt.date | None = None,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; ``raw_dir`` holds the dimension tables, read whole.

    With ``panel_path`` the density panel is kept current as well.
    """
    raw = RawTables(spark, raw_dir)
    dims = curation.assignment_dimensions(raw.estabelecimento, raw.municipio, raw.atividade_profissional,
                                          raw.profissional, state)
    dims = {name: stage(df, f"dims-{name}") for name, df in dims.items()}
    population = stage(build_population(raw.populacao_anual), "population") if panel_path else None

    facts = curation.assignment_facts(raw_assignment_stream(spark, source_dir, glob, max_files_per_trigger), dims)
    order = curation.winner_order()
    winners = facts.groupBy(*curation.ASSIGNMENT_KEY).agg(
        F.min(F.struct(order[0].alias("o0"), order[1].alias("o1"), F.col("TP_SUS_NAO_SUS").alias("tp"))).alias("w")
    ).select(*curation.ASSIGNMENT_KEY, F.col("w.tp").alias("TP_SUS_NAO_SUS"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = stage(batch, f"winners-{batch_id}")
        fresh = upsert_assignments(batch, dims, assignments_path, ingestion_date)
        if panel_path:
            upsert_panel(fresh, assignments_path, population, panel_path, ingestion_date)

    writer = winners.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # The state holds every assignment key seen, so it is kept on disk. A query takes its settings when it starts.
    configured = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, configured)


def run_assignment_stream(spark: SparkSession, raw_dir: str, source_dir: str, assignments_path: str,
                          checkpoint: str, glob: str | None = None, panel_path: str | None = None,
                          **kwargs) -> None:
    """Process everything available now, then stop."""
    query = start_assignment_stream(spark, raw_dir, source_dir, assignments_path, checkpoint, glob, panel_path,
                                    **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _paths(spark: SparkSession, data_dir: str) -> dict:
    from vitalpanel.plans.gold import table_path

    return {
        "assignments": table_path(spark, data_dir, "stream/assignments"),
        "panel": table_path(spark, data_dir, "stream/density_panel"),
        "assignments_ckpt": table_path(spark, data_dir, "stream/_checkpoints/assignments"),
        "panel_ckpt": table_path(spark, data_dir, "stream/_checkpoints/density_panel"),
    }


def stream_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated assignments kept by the stream over the folder's raw assignment table."""
    p = _paths(spark, data_dir)
    run_assignment_stream(spark, data_dir, stream_source(data_dir, "carga_horaria"), p["assignments"], p["assignments_ckpt"])
    return lake.read_table(spark, p["assignments"], schemas.ASSIGNMENTS)


def stream_density_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density panel kept by the stream over the folder's raw assignment table."""
    p = _paths(spark, data_dir)
    run_assignment_stream(spark, data_dir, stream_source(data_dir, "carga_horaria"), p["assignments"] + "_for_panel", p["panel_ckpt"],
                          panel_path=p["panel"])
    return spark.read.schema(schemas.DENSITY_PANEL).parquet(p["panel"])
