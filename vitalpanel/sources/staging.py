"""Staging tables: intermediate results written once to the shared checkpoint folder and read back.

A staged table cuts lineage before multi-pass work and survives the loss of executors.
``release_staged`` deletes the folders that this process staged; call it once the results
that read them have been written. ``stage_result`` does so for the tables behind one result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.session import checkpoint_dir

#: Staged tables are read a few times at most, so small files matter more than fast ones.
COMPRESSION = "zstd"

_staged: list[str] = []


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder, deleted by ``release_staged``."""
    path = f"{checkpoint_dir(spark)}/vitalpanel-stage/{name}-{uuid.uuid4().hex}"
    _staged.append(path)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint folder and read it back."""
    path = staging_path(df.sparkSession, name)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage what ``compute`` returns, then delete the tables that it staged on the way."""
    path = staging_path(spark, name)
    before = len(_staged)
    result = compute()
    result.write.option("compression", COMPRESSION).parquet(path)
    release_staged(spark, before)
    return spark.read.schema(result.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the ``with`` block when it ends."""
    before = len(_staged)
    try:
        yield
    finally:
        release_staged(spark, before)


def release_staged(spark: SparkSession, keep: int = 0) -> int:
    """Delete the staging folders made by this process but for the first ``keep``; returns how many it deleted."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    released = 0
    while len(_staged) > keep:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_staged.pop())
        path.getFileSystem(hadoop).delete(path, True)
        released += 1
    return released
