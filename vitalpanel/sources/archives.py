"""Landed monthly archives unpacked on the executors.

Each ZIP archive (one per month, named with its ``YYYYMM``) is read as one binary file
by one task: archives cannot be split. CSV members, at any depth and in any letter
case, are decoded and emitted as text lines, so Spark writes the bronze layer as a
text data set partitioned by period and table, and a manifest lists the members kept.
"""

from __future__ import annotations

import io
import itertools
import os
import re
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalpanel.session import lake_for
from vitalpanel.sources.staging import stage

PERIOD_IN_NAME = re.compile(r"(\d{6})")
PERIOD_SUFFIX = re.compile(r"_?\d{6}(_V\d+)?$", re.IGNORECASE)
LINES_PER_BATCH = 50_000
LINE_SCHEMA = ("archive string, delivered timestamp, YYYYMM string, table string, member string, line_no bigint, "
               "line string")


def _unpack(batches, encoding: str):
    """Lines of the CSV members of each archive; an archive that broke off in transfer has none."""
    for pdf in batches:
        for name, delivered, content in zip(pdf["archive"], pdf["delivered"], pdf["content"]):
            if not zipfile.is_zipfile(io.BytesIO(content)):
                continue
            found = PERIOD_IN_NAME.search(name)
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    if info.is_dir() or not info.filename.lower().endswith(".csv"):
                        continue
                    member = os.path.basename(info.filename)
                    own = {"archive": name, "delivered": delivered, "YYYYMM": found.group(1) if found else None,
                           "table": PERIOD_SUFFIX.sub("", os.path.splitext(member)[0]).lower(), "member": member}
                    with archive.open(info) as file:
                        lines = enumerate(line.rstrip("\r\n") for line in io.TextIOWrapper(file, encoding=encoding, newline=""))
                        while chunk := list(itertools.islice(lines, LINES_PER_BATCH)):
                            numbers, texts = zip(*chunk)
                            yield pd.DataFrame({**own, "line_no": numbers, "line": texts})


def archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The ZIP archives under a folder: ``archive`` (file name), ``delivered`` and ``content``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").option("recursiveFileLookup", "true")
            .load(archive_dir).select(F.element_at(F.split("path", "/"), -1).alias("archive"),
                                      F.col("modificationTime").alias("delivered"), "content"))


def ingest_archives(archives: DataFrame, bronze_dir: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Unpack archives (``archive``, ``delivered``, ``content``) into text files by period, table and member.

    A member that is delivered again replaces its earlier self. Files are written in UTF-8, one folder per member,
    and only members present are replaced. The manifest returned has one row per member kept: period, table, member, the
    archive it came from and its number of lines, header included.
    """
    lines = stage(archives.repartition("archive").mapInPandas(lambda batches: _unpack(batches, encoding), LINE_SCHEMA),
                  "archive-lines")
    member = ["YYYYMM", "table", "member"]
    counts = lines.groupBy(*member, "archive").agg(F.max("delivered").alias("delivered"), F.count("*").alias("lines"))
    latest = counts.groupBy(*member).agg(F.max(F.struct("delivered", "archive", "lines")).alias("last"))
    manifest = stage(latest.select(*member, "last.archive", "last.lines"), "manifest")
    (
        # A member came out of one archive read by one task, so one task can also write it, as one file.
        lines.join(manifest.select(*member, "archive"), [*member, "archive"]).repartition(*member)
        .sortWithinPartitions(*member, "line_no").select(*member, "line")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("encoding", "UTF-8")
        .partitionBy(*member).text(bronze_dir)
    )
    return manifest


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every archive of the delivery table into the lake's bronze folder; returns the manifest."""
    delivered = spark.read.parquet(f"{data_dir}/entrega_mensal.parquet").select(
        F.col("NO_ARQUIVO").alias("archive"), F.col("DT_ENTREGA").alias("delivered"), F.col("CONTEUDO").alias("content"))
    return ingest_archives(delivered, f"{lake_for(spark, data_dir)}/bronze")
