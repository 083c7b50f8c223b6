"""Worked cases for the column functions and the repair, resampling and window operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalpanel.functions import buckets
from vitalpanel.functions.numbers import parse_locale_number, to_whole
from vitalpanel.functions.text import normalize_name
from vitalpanel.operators import resample
from vitalpanel.operators.windows import rolling_mean


def col_values(df, c):
    return [r[c] for r in df.collect()]


def test_parse_locale_number(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(
        ["1.234", "1.234,5", "12.345(1)", "abc", "-", None, " 61,376 ", ""])], "i int, s string")
    got = col_values(df.orderBy("i").select(parse_locale_number("s").alias("v")), "v")
    assert got == [1234.0, 1234.5, 123451.0, None, None, None, 61.376, None]


def test_to_whole_is_lenient(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(["35", "35.0", " 35 ", "XX", "", "35.5", None])],
                               "i int, s string")
    got = col_values(df.orderBy("i").select(to_whole("s", "int").alias("v")), "v")
    assert got == [35, 35, 35, None, None, None, None]


def test_normalize_name(spark):
    # Made-up city names with accents and padding.
    df = spark.createDataFrame([(1, " São José "), (2, "Açaí"), (3, None)], "i int, s string")
    got = col_values(df.orderBy("i").select(normalize_name(F.col("s")).alias("v")), "v")
    assert got == ["SAO JOSE", "ACAI", None]


def test_population_buckets_are_right_closed(spark):
    df = spark.createDataFrame([(1, 0), (2, 10000), (3, 10001), (4, 1500001), (5, None), (6, 1500000)],
                               "i int, p bigint")
    idx = buckets.population_bucket_index(F.col("p"))
    rows = df.orderBy("i").select(buckets.label_of(idx, buckets.POPULATION_LABELS).alias("b"), idx.alias("k")).collect()
    assert [(r.b, r.k) for r in rows] == [("0-10k", 1), ("0-10k", 1), ("10-20k", 2), (None, None), (None, None),
                                          ("1M-1.5M", 14)]


def test_rate_buckets(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.01), (3, 0.0100001), (4, 0.5), (5, 0.51), (6, -0.1)], "i int, r double")
    idx = buckets.rate_bucket_index(F.col("r"))
    rows = df.orderBy("i").select(buckets.label_of(idx, buckets.rate_labels()).alias("b")).collect()
    assert [r.b for r in rows] == ["0.000-0.010", "0.000-0.010", "0.010-0.020", "0.490-0.500", "0.5+", None]


def test_repair_scale(spark):
    df = spark.createDataFrame([(1, 12.346), (2, 50.0), (3, 20000.0), (4, 30000.0), (5, 40000.0)], "i int, v double")
    median = df.agg(F.median("v")).first()[0]
    got = resample.repair_scale(df, "v", median, out="o").orderBy("i")
    assert col_values(got, "o") == [12350, 50, 20000, 30000, 40000]
    assert col_values(got, "scale_fixed") == [True, False, False, False, False]


def test_repair_digit_drop(spark):
    df = spark.createDataFrame([("a", 1, 12000), ("a", 2, 1210), ("a", 3, 12200), ("a", 4, 123), ("a", 5, 12400),
                                ("b", 1, 999), ("b", 2, 1000),
                                ("c", 1, 9800), ("c", 2, 10100), ("c", 3, 10200)], "k string, y int, v bigint")
    got = resample.repair_digit_drop(df, ["k"], "v", out="o").orderBy("k", "y")
    assert col_values(got, "o") == [12000, 12100, 12200, 12300, 12400, 999, 1000, 98000, 10100, 10200]


def test_impute_geometric(spark):
    df = spark.createDataFrame([("a", 2019, None), ("a", 2020, 100), ("a", 2022, 400), ("a", 2023, None)],
                               "k string, YYYY int, v bigint")
    full = resample.complete_years(df, ["k"])
    got = resample.impute_geometric(full, ["k"], "v", out="o").orderBy("YYYY")
    assert col_values(got, "o") == [100, 100, 200, 400, 400]
    assert col_values(got, "IMPUTED") == [True, False, True, False, True]


def test_monthly_geometric(spark):
    df = spark.createDataFrame([("a", 2020, 1000), ("a", 2021, 2000)], "k string, YYYY int, v bigint")
    got = resample.monthly_geometric(df, ["k"], "v").orderBy("DATE").collect()
    assert len(got) == 24
    values = [r.POPULACAO_MENSAL for r in got]
    assert values[0] == 1000 and values[1] == 1060 and values[6] == 1412 and values[11] == 1886
    assert values[12:] == [2000] * 12
    assert got[1].GROWTH_ABS == 60 and got[1].GROWTH_PCT == pytest.approx(0.06)
    assert got[0].GROWTH_ABS is None


def test_monthly_linear(spark):
    df = spark.createDataFrame([("a", 2020, 1200), ("a", 2021, 2400)], "k string, YYYY int, v bigint")
    flat = resample.monthly_linear(df, ["k"], "v").orderBy("YYYY", "MM")
    assert col_values(flat, "population") == [1300.0 + 100 * i for i in range(12)] + [2400.0] * 12
    ext = resample.monthly_linear(df, ["k"], "v", last_year="extrapolate").orderBy("YYYY", "MM")
    assert col_values(ext, "population")[12:] == [2500.0 + 100 * i for i in range(12)]


def test_rolling_means_count_rows(spark):
    df = spark.createDataFrame([("s", 2024, f"{m:02d}", float(m)) for m in range(1, 9)],
                               "k string, YYYY int, MM string, y double")
    out = df.select("MM", rolling_mean("y", 3, ["k"], ["YYYY", "MM"]).alias("r3"),
                    rolling_mean("y", 6, ["k"], ["YYYY", "MM"], include_current=False).alias("p6")).orderBy("MM")
    assert col_values(out, "r3") == [None, None, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    assert col_values(out, "p6") == [None] * 6 + [3.5, 4.5]


def test_first_month_date_guard(spark):
    from vitalpanel.functions.calendar import month_start

    df = spark.createDataFrame([(2024, "02"), (2024, "13"), (None, "01")], "y int, m string")
    assert col_values(df.select(month_start(F.col("y"), F.col("m")).alias("d")), "d") == [dt.date(2024, 2, 1), None, None]
