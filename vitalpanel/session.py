"""Session helpers: a tuned local session for tests and tools, and the lake root.

The lake root is where jobs write their curated and gold tables and where lineage
is cut. It is read from the session (``spark.vitalpanel.lake`` or else
``spark.checkpoint.dir``), so on a cluster it is the shared folder the cluster
names. Only a local master (a laptop or a test) gets a fresh private folder when
neither is set; a cluster without a shared folder is an error.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

LAKE_CONF = "spark.vitalpanel.lake"
CHECKPOINT_CONF = "spark.checkpoint.dir"

_fallback_roots: dict[int, str] = {}


def local_session(cores: int = 8, app: str = "vitalpanel", extra: dict | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; a private one only when unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    key = id(spark.sparkContext)
    if key not in _fallback_roots:
        _fallback_roots[key] = tempfile.mkdtemp(prefix="vitalpanel-")
        spark.sparkContext.setCheckpointDir(_fallback_roots[key])
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root URI of the lake that jobs write to."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/vitalpanel-lake"


def lake_for(spark: SparkSession, data_dir: str) -> str:
    """A lake folder dedicated to one raw-data folder, so runs over different inputs never mix."""
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"{lake_root(spark)}/{name}-{digest}"
