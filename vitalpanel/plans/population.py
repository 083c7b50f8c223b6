"""Gold monthly population: repair the dirty wide yearly file and resample it to months.

Steps, per city (``CO_MUNICIPIO_COMPLETO``) and year:

1. melt the ``POP_YYYY`` columns; parse the local-format text in two passes;
   take the largest parsed value when a code is delivered twice;
2. bring values published in thousands back to units (when the column's median is
   at least 1000);
3. scale values that lost one or two trailing digits against the city's modal digit count;
4. add absent years and fill nulls by log-linear interpolation, ends held flat;
5. resample to months by log-linear interpolation weighted by days, with growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.functions.numbers import parse_locale_number, to_whole
from vitalpanel.functions.text import normalize_name
from vitalpanel.operators.resample import (
    complete_years,
    impute_geometric,
    monthly_geometric,
    monthly_linear,
    repair_digit_drop,
    repair_scale,
    unpivot_years,
)
from vitalpanel.sources.raw import require_columns

CITY = "CO_MUNICIPIO_COMPLETO"
ATTRIBUTES = ["CO_MUNICIPIO", "NO_MUNICIPIO", "CO_UF", "NO_UF", "NO_REGIAO"]


def yearly_population(populacao_anual: DataFrame) -> DataFrame:
    """One row per (city, year) from first to last year, with every repair step recorded.

    Columns: the city's attributes, ``YYYY``, ``raw_text``, ``parsed``, ``scale_fixed``,
    ``digit_fixed``, ``IMPUTED`` and the final ``POPULACAO``.
    """
    require_columns(populacao_anual, [CITY] + ATTRIBUTES, "populacao_anual")
    long = unpivot_years(populacao_anual.where(F.col(CITY).isNotNull()), [CITY] + ATTRIBUTES)
    # One hash partitioning by city serves every per-city aggregate, join and window below.
    long = long.repartition(CITY).withColumn("parsed", parse_locale_number("raw_text"))

    # A code delivered twice keeps its largest parsed value (and that value's text).
    per_year = long.groupBy(CITY, "YYYY").agg(
        F.max(F.struct(F.col("parsed"), F.col("raw_text"))).alias("__w")
    ).select(CITY, "YYYY", F.col("__w.parsed").alias("parsed"), F.col("__w.raw_text").alias("raw_text"))
    attributes = long.groupBy(CITY).agg(F.min(F.struct(*ATTRIBUTES)).alias("__a")).select(CITY, "__a.*")
    # Accents are folded once per city, before the months multiply the rows.
    attributes = attributes.withColumn("NO_MUNICIPIO_IBGE", normalize_name(F.col("NO_MUNICIPIO")))

    # The whole column's median, as a scalar subquery evaluated with the plan.
    median = per_year.agg(F.median("parsed")).scalar()
    scaled = repair_scale(per_year, "parsed", median, out="__scaled")
    fixed = repair_digit_drop(scaled, [CITY], "__scaled", out="__fixed")
    full = complete_years(fixed, [CITY])
    imputed = impute_geometric(full, [CITY], "__fixed", out="POPULACAO")
    return imputed.join(attributes, CITY, "left").select(
        CITY, *ATTRIBUTES, "NO_MUNICIPIO_IBGE", "YYYY", "raw_text", "parsed",
        F.coalesce("scale_fixed", F.lit(False)).alias("scale_fixed"),
        F.coalesce("digit_fixed", F.lit(False)).alias("digit_fixed"),
        "IMPUTED", "POPULACAO",
    )


def population_repairs(populacao_anual: DataFrame) -> DataFrame:
    """Audit of the yearly repairs: raw text, parsed value, repairs applied and final value."""
    return yearly_population(populacao_anual).select(
        CITY, "YYYY", "raw_text", "parsed", "scale_fixed", "digit_fixed", "IMPUTED", "POPULACAO"
    )


def monthly_population(yearly: DataFrame) -> DataFrame:
    """Monthly population per city from repaired yearly values, with growth."""
    monthly = monthly_geometric(
        yearly.withColumn("__pop", F.col("POPULACAO")),
        key=[CITY], value="__pop", carry=ATTRIBUTES + ["NO_MUNICIPIO_IBGE", "IMPUTED", "POPULACAO"],
    )
    return monthly.select(
        "DATE", "POPULACAO_MENSAL", F.col("MM").cast("int").alias("MM"), F.col("YYYY").cast("int").alias("YYYY"),
        "CO_MUNICIPIO", "NO_MUNICIPIO", to_whole("CO_UF", "int").alias("CO_UF"), "NO_UF", "NO_REGIAO", CITY,
        "NO_MUNICIPIO_IBGE",
        to_whole(F.expr(f"left({CITY}, length({CITY}) - 1)")).alias("CO_MUNICIPIO_SEM_DIGITO"),
        F.col("IMPUTED").cast("boolean").alias("IMPUTED"), F.col("POPULACAO").cast("bigint").alias("POPULACAO"),
        "GROWTH_ABS", "GROWTH_PCT",
    )


def build_population(populacao_anual: DataFrame) -> DataFrame:
    """Clean monthly population per city: repaired, imputed and resampled, with growth."""
    return monthly_population(yearly_population(populacao_anual))


def linear_monthly_population(populacao_anual: DataFrame, last_year: str = "constant") -> DataFrame:
    """Alternative monthly population by linear steps between repaired yearly values."""
    yearly = yearly_population(populacao_anual)
    return monthly_linear(yearly, [CITY], "POPULACAO", last_year=last_year).select(
        CITY, F.col("YYYY").cast("int"), F.col("MM").cast("int"), F.col("population").cast("double")
    )


# Reference SQL (DuckDB) over the raw ``populacao_anual`` table: the same repairs and
# resampling written independently as one statement, used to test the Spark plan.
DECIMAL_TEXT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

POPULATION_CTES = rf"""
pop_src AS (SELECT * FROM populacao_anual WHERE CO_MUNICIPIO_COMPLETO IS NOT NULL),
pop_long AS (
    SELECT CO_MUNICIPIO_COMPLETO, CO_MUNICIPIO, NO_MUNICIPIO, CO_UF, NO_UF, NO_REGIAO,
           CAST(substr(year_name, 5, 4) AS INTEGER) AS YYYY, CAST(raw_text AS VARCHAR) AS raw_text
    FROM pop_src UNPIVOT INCLUDE NULLS (raw_text FOR year_name IN (COLUMNS('^POP_[0-9]{{4}}$')))
),
pop_text AS (
    SELECT *, replace(replace(trim(raw_text), '.', ''), ',', '.') AS p1,
           replace(replace(regexp_replace(trim(raw_text), '[^0-9.,\-]+', '', 'g'), '.', ''), ',', '.') AS p2
    FROM pop_long
),
pop_parsed AS (
    SELECT *, coalesce(CASE WHEN regexp_full_match(p1, '{DECIMAL_TEXT}') THEN TRY_CAST(p1 AS DOUBLE) END,
                       CASE WHEN regexp_full_match(p2, '{DECIMAL_TEXT}') THEN TRY_CAST(p2 AS DOUBLE) END) AS parsed
    FROM pop_text
),
pop_year AS (
    SELECT CO_MUNICIPIO_COMPLETO, YYYY,
           max(parsed) AS parsed,
           first(raw_text ORDER BY parsed DESC NULLS LAST, raw_text DESC NULLS LAST) AS raw_text
    FROM pop_parsed GROUP BY CO_MUNICIPIO_COMPLETO, YYYY
),
pop_attr AS (
    SELECT CO_MUNICIPIO_COMPLETO, CO_MUNICIPIO, NO_MUNICIPIO, CO_UF, NO_UF, NO_REGIAO FROM (
        SELECT *, row_number() OVER (PARTITION BY CO_MUNICIPIO_COMPLETO ORDER BY CO_MUNICIPIO NULLS FIRST,
               NO_MUNICIPIO NULLS FIRST, CO_UF NULLS FIRST, NO_UF NULLS FIRST, NO_REGIAO NULLS FIRST) AS rn
        FROM pop_long) WHERE rn = 1
),
pop_median AS (SELECT coalesce(median(parsed), 0) AS med FROM pop_year),
pop_scaled AS (
    SELECT y.*,
           (m.med >= 1000 AND parsed < 100 AND abs(parsed - trunc(parsed)) > 1e-9) AS scale_fixed,
           CAST(CASE WHEN m.med >= 1000 AND parsed < 100 AND abs(parsed - trunc(parsed)) > 1e-9
                     THEN round_even(parsed * 1000, -1) ELSE round_even(parsed, 0) END AS BIGINT) AS v1
    FROM pop_year y, pop_median m
),
pop_digits AS (SELECT *, length(CAST(abs(v1) AS VARCHAR)) AS d FROM pop_scaled),
pop_mode AS (
    SELECT CO_MUNICIPIO_COMPLETO, first(d ORDER BY n DESC, d ASC) AS target FROM (
        SELECT CO_MUNICIPIO_COMPLETO, d, count(*) AS n FROM pop_digits WHERE d IS NOT NULL GROUP BY ALL)
    GROUP BY CO_MUNICIPIO_COMPLETO
),
pop_fixed AS (
    SELECT p.CO_MUNICIPIO_COMPLETO, p.YYYY, p.raw_text, p.parsed, coalesce(p.scale_fixed, false) AS scale_fixed,
           coalesce(m.target - p.d IN (1, 2), false) AS digit_fixed,
           CASE WHEN m.target - p.d IN (1, 2) THEN CAST(p.v1 * power(10, m.target - p.d) AS BIGINT) ELSE p.v1 END AS v2
    FROM pop_digits p LEFT JOIN pop_mode m USING (CO_MUNICIPIO_COMPLETO)
),
pop_span AS (
    SELECT CO_MUNICIPIO_COMPLETO, unnest(range(min(YYYY), max(YYYY) + 1)) AS YYYY
    FROM pop_fixed GROUP BY CO_MUNICIPIO_COMPLETO
),
pop_full AS (
    SELECT s.CO_MUNICIPIO_COMPLETO, CAST(s.YYYY AS INTEGER) AS YYYY, f.raw_text, f.parsed,
           coalesce(f.scale_fixed, false) AS scale_fixed, coalesce(f.digit_fixed, false) AS digit_fixed, f.v2
    FROM pop_span s LEFT JOIN pop_fixed f ON f.CO_MUNICIPIO_COMPLETO = s.CO_MUNICIPIO_COMPLETO AND f.YYYY = s.YYYY
),
pop_anchor AS (
    SELECT *,
        last_value(CASE WHEN v2 > 0 THEN YYYY END IGNORE NULLS) OVER w_before AS px,
        last_value(CASE WHEN v2 > 0 THEN ln(v2) END IGNORE NULLS) OVER w_before AS py,
        first_value(CASE WHEN v2 > 0 THEN YYYY END IGNORE NULLS) OVER w_after AS nx,
        first_value(CASE WHEN v2 > 0 THEN ln(v2) END IGNORE NULLS) OVER w_after AS ny
    FROM pop_full
    WINDOW w_before AS (PARTITION BY CO_MUNICIPIO_COMPLETO ORDER BY YYYY ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w_after AS (PARTITION BY CO_MUNICIPIO_COMPLETO ORDER BY YYYY ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
pop_yearly AS (
    SELECT a.CO_MUNICIPIO_COMPLETO, t.CO_MUNICIPIO, t.NO_MUNICIPIO, t.CO_UF, t.NO_UF, t.NO_REGIAO, a.YYYY,
           a.raw_text, a.parsed, a.scale_fixed, a.digit_fixed, a.v2 IS NULL AS IMPUTED,
           CAST(CASE WHEN a.v2 IS NOT NULL THEN a.v2
                     ELSE round_even(exp(CASE WHEN px IS NOT NULL AND nx IS NOT NULL AND nx <> px
                                              THEN py + (ny - py) * (a.YYYY - px) / (nx - px)
                                              WHEN px IS NOT NULL THEN py ELSE ny END), 0) END AS BIGINT) AS POPULACAO
    FROM pop_anchor a LEFT JOIN pop_attr t USING (CO_MUNICIPIO_COMPLETO)
),
pop_months AS (
    SELECT y.*, m.MM, make_date(y.YYYY, m.MM, 1) AS DATE
    FROM pop_yearly y, (SELECT unnest(range(1, 13)) AS MM) m
    WHERE y.POPULACAO IS NOT NULL
),
pop_month_anchor AS (
    SELECT *,
        last_value(CASE WHEN MM = 1 AND POPULACAO > 0 THEN DATE END IGNORE NULLS) OVER w_before AS pd,
        last_value(CASE WHEN MM = 1 AND POPULACAO > 0 THEN ln(POPULACAO) END IGNORE NULLS) OVER w_before AS py,
        first_value(CASE WHEN MM = 1 AND POPULACAO > 0 THEN DATE END IGNORE NULLS) OVER w_after AS nd,
        first_value(CASE WHEN MM = 1 AND POPULACAO > 0 THEN ln(POPULACAO) END IGNORE NULLS) OVER w_after AS ny
    FROM pop_months
    WINDOW w_before AS (PARTITION BY CO_MUNICIPIO_COMPLETO ORDER BY DATE ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w_after AS (PARTITION BY CO_MUNICIPIO_COMPLETO ORDER BY DATE ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
pop_monthly_values AS (
    SELECT *, CAST(round_even(exp(CASE WHEN pd IS NOT NULL AND nd IS NOT NULL
                                       THEN py + (ny - py) / datediff('day', pd, nd) * datediff('day', pd, DATE)
                                       WHEN pd IS NOT NULL THEN py ELSE ny END), 0) AS BIGINT) AS POPULACAO_MENSAL
    FROM pop_month_anchor
),
pop_monthly AS (
    SELECT DATE, POPULACAO_MENSAL, CAST(MM AS INTEGER) AS MM, YYYY, CO_MUNICIPIO, NO_MUNICIPIO,
           CASE WHEN TRY_CAST(trim(CO_UF) AS DOUBLE) = floor(TRY_CAST(trim(CO_UF) AS DOUBLE))
                THEN CAST(TRY_CAST(trim(CO_UF) AS DOUBLE) AS INTEGER) END AS CO_UF,
           NO_UF, NO_REGIAO, CO_MUNICIPIO_COMPLETO,
           upper(trim(strip_accents(NO_MUNICIPIO))) AS NO_MUNICIPIO_IBGE,
           TRY_CAST(left(CO_MUNICIPIO_COMPLETO, length(CO_MUNICIPIO_COMPLETO) - 1) AS BIGINT) AS CO_MUNICIPIO_SEM_DIGITO,
           IMPUTED, POPULACAO,
           CAST(POPULACAO_MENSAL - lag(POPULACAO_MENSAL) OVER w AS BIGINT) AS GROWTH_ABS,
           CAST(POPULACAO_MENSAL AS DOUBLE) / NULLIF(CAST(lag(POPULACAO_MENSAL) OVER w AS DOUBLE), 0) - 1 AS GROWTH_PCT
    FROM pop_monthly_values
    WINDOW w AS (PARTITION BY CO_MUNICIPIO_COMPLETO ORDER BY DATE)
)"""

MONTHLY_POPULATION_SQL = f"WITH {POPULATION_CTES}\nSELECT * FROM pop_monthly"

POPULATION_REPAIRS_SQL = f"""WITH {POPULATION_CTES}
SELECT CO_MUNICIPIO_COMPLETO, YYYY, raw_text, parsed, scale_fixed, digit_fixed, IMPUTED, POPULACAO
FROM pop_yearly"""
