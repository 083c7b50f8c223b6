"""Landing the files of monthly archives as the archives arrive.

Archives (``NO_ARQUIVO``, ``COMPETENCIA``, ``DT_ENTREGA``, ``CONTEUDO``) come as a stream. Executors unpack them, and each CSV
member lands with its bytes unchanged in a table of files, one partition per period and file name, so that a
corrected delivery replaces that file alone. The latest delivery of a file stays, whenever it arrives. The stream's
checkpoint remembers the archives already read; a batch repeated after a failure writes the same files.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.plans.gold import table_path
from vitalpanel.sources import lake
from vitalpanel.sources.raw import stream_source
from vitalpanel.sources.staging import stage, staging_scope

KEY = ["YYYYMM", "file_name"]
DELIVERY = ["DT_ENTREGA", "NO_ARQUIVO"]
FILES_SCHEMA = "NO_ARQUIVO string, DT_ENTREGA timestamp, n_bytes bigint, sha256 string, content binary, YYYYMM string, file_name string"
UNPACKED_SCHEMA = "delivery struct<NO_ARQUIVO:string,COMPETENCIA:string,DT_ENTREGA:timestamp>, file_name string, content binary, sha256 string, problem string"
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError, ValueError)


def csv_members(content: bytes | None) -> Iterator[tuple[str, bytes]]:
    """File name and bytes of each CSV member, after every member has been read through once to see that all are whole.

    Of members with one name in several folders, the last listed counts.
    """
    with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
        broken = archive.testzip()
        if broken is not None:
            raise zipfile.BadZipFile(f"{broken} is damaged")
        members = {os.path.basename(info.filename): info for info in archive.infolist()
                   if not info.is_dir() and info.filename.lower().endswith(".csv")}
        for name, info in members.items():
            yield name, archive.read(info)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["delivery", "file_name", "content", "sha256", "problem"]
    types = [pa.string(), pa.binary(), pa.string(), pa.string()]

    def batch_of(delivery: pa.Array, *values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([delivery, *[pa.array([v], t) for v, t in zip(values, types)]], names=names)

    for batch in batches:
        for i in range(batch.num_rows):
            delivery = batch.column("delivery").slice(i, 1)
            try:
                for name, content in csv_members(batch.column("CONTEUDO")[i].as_py()):
                    yield batch_of(delivery, name, content, hashlib.sha256(content).hexdigest(), None)
            except UNREADABLE as error:
                yield batch_of(delivery, None, None, None, str(error) or type(error).__name__)


def land_batch(archives: DataFrame, batch_id: int, files_path: str, quarantine_path: str) -> None:
    """Land the files of one batch that are newer than those in place, and list its unreadable archives."""
    spark = archives.sparkSession
    with staging_scope(spark):
        delivery = F.struct("NO_ARQUIVO", "COMPETENCIA", F.col("DT_ENTREGA").cast("timestamp").alias("DT_ENTREGA"))
        unpacked = stage(archives.repartition("NO_ARQUIVO").select(delivery.alias("delivery"), "CONTEUDO")
                         .mapInArrow(_unpack, UNPACKED_SCHEMA), "unpacked-archives")
        problems = unpacked.where("problem IS NOT NULL").select("delivery.*", "problem").distinct()
        if not problems.isEmpty():
            problems.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

        newest = unpacked.where("problem IS NULL").groupBy(F.col("delivery.COMPETENCIA").alias("YYYYMM"), "file_name").agg(
            F.max(F.struct("delivery.DT_ENTREGA", "delivery.NO_ARQUIVO", F.length("content").cast("bigint").alias("n_bytes"),
                           "sha256", "content")).alias("file"))
        files = newest.select("file.NO_ARQUIVO", "file.DT_ENTREGA", "file.n_bytes", "file.sha256", "file.content", *KEY)
        if lake.table_exists(spark, files_path):
            held = stage(landed_files(spark, files_path).select(*KEY, F.struct(*DELIVERY).alias("held")), "landed-files")
            files = files.join(held, KEY, "left").where(F.col("held").isNull() | (F.struct(*DELIVERY) >= F.col("held"))).drop("held")
        (files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*KEY).parquet(files_path))


def landed_files(spark: SparkSession, files_path: str) -> DataFrame:
    """The table of files in place, with their ``content``."""
    if not lake.table_exists(spark, files_path):
        return spark.createDataFrame([], FILES_SCHEMA)
    return spark.read.schema(FILES_SCHEMA).parquet(files_path)


def land_archives(archives: DataFrame, files_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Land every archive of the stream that has arrived and was not read before, then stop."""
    query = (archives.writeStream.foreachBatch(lambda batch, batch_id: land_batch(batch, batch_id, files_path, quarantine_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def archive_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", files_per_batch: int = 100) -> DataFrame:
    """Delivered archives under a folder as a stream; the columns are those of the files present."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", glob).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def stream_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivery table's archives; returns the files in place and the archive that each came from."""
    files = table_path(spark, data_dir, "stream/files")
    land_archives(archive_stream(spark, stream_source(data_dir, "entrega_mensal"), "*"), files, table_path(spark, data_dir, "stream/unreadable_archives"),
                  table_path(spark, data_dir, "stream/_checkpoints/archives"))
    return landed_files(spark, files).select(*KEY, "NO_ARQUIVO", "DT_ENTREGA", "n_bytes", "sha256")
