"""Lake tables: period-partitioned silver tables, whole gold snapshots, month folders, CSV export.

Silver tables are Parquet partitioned by ``YYYYMM``. Writing a set of periods uses
dynamic partition overwrite, so only the periods present in the frame are replaced
and re-running a period gives the same files' content. Gold tables are rewritten in
full. Readers always pass the schema, so partition values such as ``202401`` stay text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD = "YYYYMM"


class PeriodNotFoundError(LookupError):
    """A period table does not hold the requested period."""


def write_periods(df: DataFrame, path: str, period_col: str = PERIOD, compression: str = "snappy",
                  processed: Iterable[str] = ()) -> None:
    """Replace the periods present in ``df`` under ``path``, and empty those of ``processed`` that ``df`` lacks.

    Other periods stay as they were.
    """
    written = Observation()
    (
        df.observe(written, F.collect_set(period_col).alias("periods"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(period_col)
        .parquet(path)
    )
    spark = df.sparkSession
    held = {row[0] for row in read_table(spark, path, df.schema).select(period_col).distinct().collect()}
    for period in (held & set(processed)) - set(written.get["periods"]):
        nothing = spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name != period_col]))
        nothing.write.mode("overwrite").parquet(f"{path}/{period_col}={period}")


def write_snapshot(df: DataFrame, path: str, overwrite: bool = True, compression: str = "snappy") -> None:
    """Write a whole table, replacing it (or failing if it exists when ``overwrite`` is false)."""
    df.write.mode("overwrite" if overwrite else "errorifexists").option("compression", compression).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table's folder is there; a store that can't tell raises, so that no reader takes a failure for an absent table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write of the table at ``path`` ran to its end."""
    return table_exists(spark, f"{path}/_SUCCESS")


def read_period(spark: SparkSession, path: str, schema: T.StructType, period: str | None = None,
                period_col: str = PERIOD) -> DataFrame:
    """One period of a period table (the latest when ``period`` is None).

    The period filter is on the partition column, so only that folder is read. A
    period the table does not hold raises ``PeriodNotFoundError``.
    """
    table = read_table(spark, path, schema)
    if period is None:
        period = table.agg(F.max(period_col)).first()[0]
        if period is None:
            raise PeriodNotFoundError(f"{path} holds no period")
    part = table.where(F.col(period_col) == F.lit(period))
    if part.limit(1).count() == 0:
        raise PeriodNotFoundError(f"{path} does not hold period {period}")
    return part


def periods_of(df: DataFrame, table_name: str, period_col: str = "COMPETENCIA") -> DataFrame:
    """Distinct periods of one table, with a flag on the greatest (text order)."""
    distinct = df.select(F.col(period_col).alias(PERIOD)).where(F.col(PERIOD).isNotNull()).distinct()
    latest = distinct.agg(F.max(PERIOD)).first()[0]
    return distinct.select(
        F.lit(table_name).alias("table_name"), PERIOD,
        (F.col(PERIOD) == F.lit(latest)).alias("is_latest"),
    )


def write_year_month(df: DataFrame, base: str, year_col: str = "YYYY", month_col: str = "MM") -> None:
    """One folder per year and month, ``base/y/mm/``, replacing only the months present.

    Each month is a write of its own, so pass a table that has been computed. The rows keep both columns.
    """
    for year, month in df.select(year_col, month_col).distinct().collect():
        df.where((F.col(year_col) == year) & (F.col(month_col) == month)).write.mode("overwrite").parquet(f"{base}/{year}/{month}")


def write_month_partitions(df: DataFrame, path: str, year_col: str = "YYYY", month_col: str = "MM",
                           processed: Iterable[tuple[int, str]] = ()) -> None:
    """One table partitioned by year and month: replace the months present in ``df``, empty those of ``processed`` that it lacks."""
    written = Observation()
    (df.observe(written, F.collect_set(F.struct(year_col, month_col)).alias("months"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(year_col, month_col).parquet(path))
    spark = df.sparkSession
    held = {tuple(row) for row in read_table(spark, path, df.schema).select(year_col, month_col).distinct().collect()}
    nothing = spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name not in (year_col, month_col)]))
    for year, month in (held & set(processed)) - {tuple(month) for month in written.get["months"]}:
        nothing.write.mode("overwrite").parquet(f"{path}/{year_col}={year}/{month_col}={month}")


def export_csv(df: DataFrame, path: str) -> None:
    """One CSV data set with a header line, texts with their outer spaces."""
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
