"""Repair and resampling of yearly series, written as grouped aggregates and windows.

Each series is identified by ``key`` columns and indexed by an integer year. All
rounding is half-to-even.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.functions.numbers import parse_locale_number

_EPS = 1e-9


def year_columns(df: DataFrame, pattern: str = r"^(?:POP_)?(\d{4})$") -> dict[str, int]:
    """Columns named by a four-digit year (optionally prefixed), mapped to that year."""
    found = {}
    for c in df.columns:
        m = re.match(pattern, c)
        if m:
            found[c] = int(m.group(1))
    return found


def unpivot_years(df: DataFrame, ids: Sequence[str], value_name: str = "raw_text",
                  year_name: str = "YYYY", pattern: str = r"^(?:POP_)?(\d{4})$") -> DataFrame:
    """Wide year columns melted to (ids..., year, value); null values are kept."""
    years = year_columns(df, pattern)
    if not years:
        raise ValueError("no year columns found")
    renamed = df.select(*ids, *[F.col(c).cast("string").alias(f"y{y}") for c, y in years.items()])
    long = renamed.unpivot(list(ids), [f"y{y}" for y in years.values()], year_name, value_name)
    return long.withColumn(year_name, F.substring(F.col(year_name), 2, 4).cast("int"))


def is_fractional(v: Column) -> Column:
    return F.abs(v - F.signum(v) * F.floor(F.abs(v))) > F.lit(_EPS)


def repair_scale(df: DataFrame, value: str, median, out: str = "value_scaled",
                 flag: str = "scale_fixed", round_to_ten: bool = True) -> DataFrame:
    """Values published in thousands brought back to units.

    When the whole column's median is at least 1000, a non-integer value below 100 is
    multiplied by 1000 and rounded half-even to tens (or units); every other value is
    rounded half-even to an integer. ``median`` is a number or a scalar Column (such as a
    scalar subquery over the whole column).
    """
    v = F.col(value).cast("double")
    typical = median if isinstance(median, Column) else F.lit(float(median or 0.0))
    applies = (F.coalesce(typical, F.lit(0.0)) >= 1000) & v.isNotNull() & (v < 100) & is_fractional(v)
    scaled = F.bround(v * 1000.0, -1 if round_to_ten else 0)
    return df.withColumns({
        out: F.when(applies, scaled).otherwise(F.bround(v, 0)).cast("bigint"),
        flag: F.coalesce(applies, F.lit(False)),
    })


def digit_count(c: Column) -> Column:
    """Decimal digits of an integer's absolute value (zero has one)."""
    return F.when(c.isNotNull(), F.length(F.abs(c.cast("bigint")).cast("string")))


def repair_digit_drop(df: DataFrame, key: Sequence[str], value: str, out: str = "value_digits",
                      flag: str = "digit_fixed") -> DataFrame:
    """Per series, values one or two digits short of the modal digit count are scaled by 10 or 100.

    The modal count is taken over the series' non-null values, the smallest count
    winning a tie.
    """
    digits = digit_count(F.col(value))
    counted = df.withColumn("__digits", digits)
    per_count = (
        counted.where(F.col("__digits").isNotNull())
        .groupBy(*key, "__digits").agg(F.count(F.lit(1)).alias("__n"))
    )
    target = per_count.groupBy(*key).agg(
        F.min_by("__digits", F.struct(-F.col("__n"), F.col("__digits"))).alias("__target")
    )
    joined = counted.join(target, list(key), "left")
    delta = F.col("__target") - F.col("__digits")
    bump = delta.isin(1, 2)
    factor = F.pow(F.lit(10.0), delta.cast("double"))
    return joined.withColumns({
        out: F.when(bump, F.rint(F.col(value).cast("double") * factor)).otherwise(F.col(value)).cast("bigint"),
        flag: F.coalesce(bump, F.lit(False)),
    }).drop("__digits", "__target")


def complete_years(df: DataFrame, key: Sequence[str], year: str = "YYYY") -> DataFrame:
    """Every year from each series' first to last, absent years added with null columns."""
    span = df.groupBy(*key).agg(F.min(year).alias("__lo"), F.max(year).alias("__hi"))
    grid = span.select(*key, F.explode(F.sequence("__lo", "__hi")).alias(year))
    return grid.join(df, [*key, year], "left")


def impute_geometric(df: DataFrame, key: Sequence[str], value: str, year: str = "YYYY",
                     out: str = "value_imputed", flag: str = "IMPUTED") -> DataFrame:
    """Null values filled by linear interpolation of ln(value) between the nearest valid years.

    Ends are held flat at the nearest valid value. Values <= 0 are kept but never used
    as anchors. The frame should already hold every year (see ``complete_years``).
    """
    order = Window.partitionBy(*key).orderBy(year)
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    v = F.col(value).cast("double")
    anchor = F.when(v > 0, F.struct(F.col(year).cast("double").alias("x"), F.ln(v).alias("y")))
    prev = F.last(anchor, ignorenulls=True).over(before)
    nxt = F.first(anchor, ignorenulls=True).over(after)
    with_anchors = df.withColumns({"__p": prev, "__n": nxt})
    p, n = F.col("__p"), F.col("__n")
    x = F.col(year).cast("double")
    log_value = (
        F.when(p.isNotNull() & n.isNotNull() & (n.x != p.x), p.y + (n.y - p.y) * (x - p.x) / (n.x - p.x))
        .when(p.isNotNull(), p.y)
        .when(n.isNotNull(), n.y)
    )
    missing = F.col(value).isNull()
    return with_anchors.withColumns({
        out: F.when(missing, F.bround(F.exp(log_value), 0)).otherwise(F.bround(v, 0)).cast("bigint"),
        flag: missing,
    }).drop("__p", "__n")


def monthly_geometric(df: DataFrame, key: Sequence[str], value: str, year: str = "YYYY",
                      carry: Sequence[str] = (), out: str = "POPULACAO_MENSAL", month: str = "MM",
                      date: str = "DATE", add_growth: bool = True) -> DataFrame:
    """Yearly values resampled to months by log-linear interpolation weighted by days.

    Each yearly value anchors 1 January; the months in between follow ln(value) in
    proportion to the days elapsed; months after the last anchor stay flat. Years with
    a null value are dropped first; values <= 0 never anchor. ``carry`` columns come
    from the month's own year. With ``add_growth``, ``GROWTH_ABS`` and fractional
    ``GROWTH_PCT`` give the change from the previous month.
    """
    years = df.where(F.col(value).isNotNull() & F.col(year).isNotNull())
    months = years.select(
        *key, year, *carry, F.col(value).alias("__yearly"),
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias(month),
    ).withColumn(date, F.make_date(F.col(year), F.col(month), F.lit(1)))

    order = Window.partitionBy(*key).orderBy(date)
    v = F.col("__yearly").cast("double")
    anchor = F.when((F.col(month) == 1) & (v > 0), F.struct(F.col(date).alias("d"), F.ln(v).alias("y")))
    prev = F.last(anchor, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.first(anchor, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    months = months.withColumns({"__p": prev, "__n": nxt})
    p, n = F.col("__p"), F.col("__n")
    elapsed = F.datediff(F.col(date), p.d).cast("double")
    span = F.datediff(n.d, p.d).cast("double")
    log_value = (
        F.when(p.isNotNull() & n.isNotNull(), p.y + (n.y - p.y) / span * elapsed)
        .when(p.isNotNull(), p.y)
        .when(n.isNotNull(), n.y)
    )
    months = months.withColumn(out, F.bround(F.exp(log_value), 0).cast("bigint")).drop("__p", "__n", "__yearly")
    if add_growth:
        previous = F.lag(out).over(order)
        months = months.withColumns({
            "GROWTH_ABS": (F.col(out) - previous).cast("bigint"),
            "GROWTH_PCT": F.try_divide(F.col(out).cast("double"), previous.cast("double")) - F.lit(1.0),
        })
    return months


def monthly_linear(df: DataFrame, key: Sequence[str], value: str, year: str = "YYYY",
                   out: str = "population", month: str = "MM", last_year: str = "constant") -> DataFrame:
    """Yearly values spread to months by linear steps that reach the next year's value in December.

    Month k (0-based) of a year with value p0 followed by p1 is p0 + (p1 - p0) * (k + 1) / 12.
    The last year holds its value, or with ``last_year="extrapolate"`` (and an earlier
    year) continues the previous year's monthly step.
    """
    if last_year not in ("constant", "extrapolate"):
        raise ValueError("last_year must be 'constant' or 'extrapolate'")
    years = df.where(F.col(value).isNotNull() & F.col(year).isNotNull())
    order = Window.partitionBy(*key).orderBy(year)
    staged = years.select(
        *key, year,
        F.col(value).cast("double").alias("__p0"),
        F.lead(value).over(order).cast("double").alias("__p1"),
        F.lag(value).over(order).cast("double").alias("__pm1"),
    )
    rows = staged.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("__k"))
    steps = (F.col("__k") + F.lit(1)).cast("double")
    towards_next = F.col("__p0") + (F.col("__p1") - F.col("__p0")) * steps / F.lit(12.0)
    continued = F.col("__p0") + (F.col("__p0") - F.col("__pm1")) * steps / F.lit(12.0)
    value_expr = F.when(F.col("__p1").isNotNull(), towards_next)
    if last_year == "extrapolate":
        value_expr = value_expr.when(F.col("__pm1").isNotNull(), continued)
    value_expr = value_expr.otherwise(F.col("__p0"))
    return rows.select(*key, year, (F.col("__k") + 1).alias(month), value_expr.alias(out))
