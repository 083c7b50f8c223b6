"""Analytics over the gold density panel: cohorts, profiles, rankings, distributions.

Every function takes the panel (or another curated table) as a DataFrame and returns
a DataFrame. The panel holds one row per (city, specialty, flag, month), so its size
is bounded by the number of cities, specialties and months rather than by the raw
volume; exact quantiles over it are affordable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalpanel.functions import buckets
from vitalpanel.functions.calendar import month_cos, month_sin, month_start
from vitalpanel.functions.text import loose_key
from vitalpanel.operators import profile
from vitalpanel.operators.topk import top_k, top_k_per_group
from vitalpanel.operators.windows import last_per_series as _last_per_series
from vitalpanel.schemas import RATE, SERIES

CITY = "CO_MUNICIPIO_SEM_DIGITO"
SPECIALTY = "DS_ATIVIDADE_PROFISSIONAL"
def month_key():
    """(year, month) as one orderable value."""
    return F.struct(F.col("YYYY"), F.col("MM"))

COHORT_COLUMNS = [CITY, "NO_MUNICIPIO", SPECIALTY, "YYYY", "MM", "POPULACAO_MENSAL", "GROWTH_PCT", RATE]
NUMERIC_COLUMNS = [CITY, "YYYY", "TOTAL_PROFISSIONAIS", "CO_UF", "POPULACAO_MENSAL", "POPULACAO",
                   "GROWTH_ABS", "GROWTH_PCT", RATE]
MEASURES = ["TOTAL_PROFISSIONAIS", "POPULACAO_MENSAL", "POPULACAO", "GROWTH_ABS", "GROWTH_PCT", RATE]


def panel_date():
    return month_start(F.col("YYYY"), F.col("MM"))


# Cohorts ------------------------------------------------------------------------------------

def large_city_cohort(panel: DataFrame, min_population: int = 50000) -> DataFrame:
    """Rows whose monthly population is at least ``min_population`` (null population is out)."""
    return panel.where(F.col("POPULACAO_MENSAL") >= min_population).select(*COHORT_COLUMNS)


def growing_cohort(panel: DataFrame, min_population: int = 100000) -> DataFrame:
    """Rows of cities with a yearly population of at least ``min_population`` that grew that month."""
    return panel.where((F.col("POPULACAO") >= min_population) & (F.col("GROWTH_PCT") > 0))


def model_cohort(panel: DataFrame, min_population: int = 50000, max_rate: float = 10.0,
                 excluded: Sequence[str] = ()) -> DataFrame:
    """Rows of the pooled model: large cities, plausible rates, minus excluded names."""
    keep = (F.col("POPULACAO_MENSAL") >= min_population) & (F.col(RATE) <= max_rate)
    if excluded:
        keep = keep & (F.col("NO_MUNICIPIO").isNull() | ~F.col("NO_MUNICIPIO").isin(list(excluded)))
    return panel.where(keep)


POPULATION_BANDS_SQL = """
SELECT CO_MUNICIPIO_SEM_DIGITO, NO_MUNICIPIO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM,
       POPULACAO_MENSAL, GROWTH_PCT, PROFISSIONAIS_POR_1000,
       CASE WHEN POPULACAO_MENSAL > 100000 THEN 'acima_100k' ELSE 'abaixo_100k' END AS band
FROM {panel}
WHERE PROFISSIONAIS_POR_1000 IS NOT NULL
  AND POPULACAO_MENSAL IS NOT NULL
  AND POPULACAO_MENSAL <> 100000
  AND (NO_MUNICIPIO IS NULL OR NOT array_contains({excluded}, NO_MUNICIPIO))
"""


def sql_cohort(panel: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """Strict population bands (above / below 100,000) as one SQL statement over the panel."""
    spark = panel.sparkSession
    excluded_sql = "array(" + ", ".join("'" + x.replace("'", "''") + "'" for x in excluded) + ")" \
        if excluded else "CAST(array() AS array<string>)"
    return spark.sql(POPULATION_BANDS_SQL.format(panel="{panel}", excluded=excluded_sql), panel=panel)


def filter_by_name(panel: DataFrame, name: str, specialties: Sequence[str] | None = None) -> DataFrame:
    """One city's rows by name, ignoring case and outer spaces; optionally some specialties."""
    rows = panel.where(loose_key("NO_MUNICIPIO") == F.lit(name.strip().upper()))
    if specialties is not None:
        rows = rows.where(F.col(SPECIALTY).isin(list(specialties)))
    return rows.select(*COHORT_COLUMNS)


def outlier_series(panel: DataFrame, limit: float = 10.0) -> DataFrame:
    """Rows with an implausibly high rate (at or above ``limit``)."""
    return panel.where(F.col(RATE) >= limit).select(*COHORT_COLUMNS, "TOTAL_PROFISSIONAIS")


def eligible_cities(panel: DataFrame, min_months: int = 24) -> DataFrame:
    """Rows of cities observed in at least ``min_months`` distinct months (all specialties)."""
    cities = (
        panel.where(F.col(CITY).isNotNull()).groupBy(CITY)
        .agg(F.count_distinct("YYYY", "MM").alias("__months")).where(F.col("__months") >= min_months)
        .select(CITY)
    )
    return panel.join(cities, CITY, "left_semi")


# Series listings -------------------------------------------------------------------------------

def list_series(panel: DataFrame) -> DataFrame:
    """Distinct (city, specialty) series with their month count and latest name."""
    return (
        panel.where(F.col(CITY).isNotNull() & F.col(SPECIALTY).isNotNull())
        .groupBy(CITY, SPECIALTY)
        .agg(F.count_distinct("YYYY", "MM").alias("n_months"),
             F.max_by("NO_MUNICIPIO", F.struct(month_key(), F.col("NO_MUNICIPIO"))).alias("NO_MUNICIPIO"))
    )


def last_per_series(panel: DataFrame, n: int = 6) -> DataFrame:
    """Each series' latest row, latest non-null rate and last ``n`` rates."""
    return _last_per_series(panel, SERIES, ["YYYY", "MM"], RATE, n=n)


def latest_population(panel: DataFrame) -> DataFrame:
    """Each series' latest month and that row's monthly population (no earlier value used)."""
    return panel.groupBy(*SERIES).agg(
        F.max(month_key()).alias("__last"),
        F.max_by("POPULACAO_MENSAL", month_key()).alias("POPULACAO_MENSAL"),
    ).select(*SERIES, F.col("__last.YYYY").alias("last_YYYY"), F.col("__last.MM").alias("last_MM"),
             "POPULACAO_MENSAL")


def series_coverage(panel: DataFrame, min_months: int | None = None) -> DataFrame:
    """Per city: distinct months covered and the first and last month."""
    cov = panel.where(F.col(CITY).isNotNull()).groupBy(CITY).agg(
        F.count_distinct("YYYY", "MM").alias("n_months"),
        F.min(panel_date()).alias("first_month"),
        F.max(panel_date()).alias("last_month"),
    )
    if min_months is not None:
        cov = cov.where(F.col("n_months") >= min_months)
    return cov


def city_profile(panel: DataFrame) -> DataFrame:
    """One row per city: latest name, coverage, specialties, mean rate and latest population."""
    latest = Window.partitionBy(CITY)
    rows = panel.where(F.col(CITY).isNotNull()).withColumn("__latest", F.max(month_key()).over(latest))
    is_latest = month_key() == F.col("__latest")
    return rows.groupBy(CITY).agg(
        F.max_by("NO_MUNICIPIO", F.struct(month_key(), F.col("NO_MUNICIPIO"))).alias("NO_MUNICIPIO"),
        F.count_distinct("YYYY", "MM").alias("n_months"),
        F.count_distinct(SPECIALTY).alias("n_specialties"),
        F.avg(RATE).alias("mean_rate"),
        F.max(F.when(is_latest, F.col("POPULACAO_MENSAL"))).alias("last_population"),
    )


def population_max(panel: DataFrame) -> DataFrame:
    """One population per city and month: the largest monthly value, else the largest yearly one."""
    return panel.where(F.col(CITY).isNotNull()).groupBy(CITY, "YYYY", "MM").agg(
        F.coalesce(F.max("POPULACAO_MENSAL"), F.max("POPULACAO")).alias("population"))


def population_join_coverage(panel: DataFrame) -> DataFrame:
    """Per month, the panel rows and how many found no population."""
    return panel.groupBy("YYYY", "MM").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("POPULACAO_MENSAL").isNull()).alias("missing"),
    ).withColumn("missing_pct", F.col("missing") * 100.0 / F.col("rows"))


# Aggregates ------------------------------------------------------------------------------------

def monthly_mean_rate(panel: DataFrame) -> DataFrame:
    """Unweighted mean of the non-null rates per month."""
    return panel.groupBy(panel_date().alias("DATE")).agg(
        F.avg(RATE).alias("mean_rate"), F.count(RATE).alias("n_rows"))


def specialty_pivot(panel: DataFrame, name: str) -> DataFrame:
    """One city's month-by-specialty mean rates in long form, every cell present."""
    rows = panel.where(loose_key("NO_MUNICIPIO") == F.lit(name.strip().upper())).withColumn("DATE", panel_date())
    # Pivoting on the specialty gives one column per specialty present in this city and
    # one row per month present, so every (month, specialty) cell exists; unpivoting
    # returns to long form and keeps the empty (null) cells.
    wide = rows.groupBy("DATE").pivot(SPECIALTY).agg(F.avg(RATE))
    cells = [c for c in wide.columns if c != "DATE"]
    if not cells:
        return rows.select("DATE", F.col(SPECIALTY), F.lit(None).cast("double").alias("mean_rate")).limit(0)
    return wide.unpivot(["DATE"], [F.col(f"`{c}`") for c in cells], SPECIALTY, "mean_rate")


def specialty_quantile(cohort: DataFrame, q: float = 0.25) -> DataFrame:
    """Exact q-quantile (linear interpolation) of each specialty's non-null rates."""
    return cohort.where(F.col(RATE).isNotNull()).groupBy(SPECIALTY).agg(
        F.percentile(F.col(RATE), F.lit(q)).alias("quantile"))


def approx_specialty_quantile(cohort: DataFrame, q: float = 0.25, accuracy: int = 10000) -> DataFrame:
    """Approximate q-quantile per specialty: a sketch whose rank error is about 1/accuracy."""
    return cohort.where(F.col(RATE).isNotNull()).groupBy(SPECIALTY).agg(
        F.percentile_approx(F.col(RATE), F.lit(q), F.lit(accuracy)).alias("quantile"))


def share_below(panel: DataFrame, limit: float = 0.5) -> DataFrame:
    """Count and percentage of rates strictly below ``limit``, over rows and over cities."""
    rows = panel.agg(*profile.share_below(F.col(RATE), limit)).select(F.lit("rows").alias("unit"), "*")
    per_city = panel.where(F.col(CITY).isNotNull()).groupBy(CITY).agg(F.avg(RATE).alias("__mean"))
    cities = per_city.agg(*profile.share_below(F.col("__mean"), limit)).select(F.lit("cities").alias("unit"), "*")
    return rows.unionByName(cities)


def null_profile(panel: DataFrame) -> DataFrame:
    return profile.null_profile(panel)


def describe_panel(panel: DataFrame) -> DataFrame:
    return profile.describe(panel, NUMERIC_COLUMNS)


def rate_histogram(panel: DataFrame, bins: int = 30) -> DataFrame:
    return profile.histogram(panel, RATE, bins)


def rate_density_curve(panel: DataFrame, grid: int = 200) -> DataFrame:
    return profile.kernel_density(panel, RATE, grid)


def corr_matrix(panel: DataFrame) -> DataFrame:
    return profile.corr_matrix(panel, MEASURES)


# Buckets ---------------------------------------------------------------------------------------

def bucketize(panel: DataFrame) -> DataFrame:
    """Population and rate bucket labels with their 1-based indexes."""
    pop_idx = buckets.population_bucket_index(F.col("POPULACAO"))
    rate_idx = buckets.rate_bucket_index(F.col(RATE))
    return panel.select(
        CITY, SPECIALTY, "YYYY", "MM", RATE, "POPULACAO",
        buckets.label_of(pop_idx, buckets.POPULATION_LABELS).alias("pop_bucket"), pop_idx.alias("pop_bucket_index"),
        buckets.label_of(rate_idx, buckets.rate_labels()).alias("rate_bucket"), rate_idx.alias("rate_bucket_index"),
    )


def bucket_indicator_columns():
    idx = buckets.population_bucket_index(F.col("POPULACAO"))
    return {
        buckets.indicator_name(label): F.coalesce((idx == i + 1).cast("int"), F.lit(0))
        for i, label in enumerate(buckets.POPULATION_LABELS)
    }


def bucket_indicators(panel: DataFrame) -> DataFrame:
    """One 0/1 column per declared population bucket, all present even when empty."""
    cols = bucket_indicator_columns()
    return panel.select(CITY, SPECIALTY, "YYYY", "MM", RATE, *[c.alias(n) for n, c in cols.items()])


def corr_with_buckets(panel: DataFrame) -> DataFrame:
    """Correlations of the measures together with the population bucket indicators."""
    cols = bucket_indicator_columns()
    named = {f"bucket_{label}": cols[buckets.indicator_name(label)] for label in buckets.POPULATION_LABELS}
    wide = panel.select(*MEASURES, *[c.alias(n) for n, c in named.items()])
    return profile.corr_matrix(wide, MEASURES + list(named))


def bucket_box_stats(panel: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Box statistics of rates below ``max_rate`` per population bucket."""
    idx = buckets.population_bucket_index(F.col("POPULACAO"))
    rows = panel.where(F.col(RATE) < max_rate).select(
        buckets.label_of(idx, buckets.POPULATION_LABELS).alias("bucket"), F.col(RATE))
    return profile.box_stats(rows, "bucket", RATE)


def seasonal_features(panel: DataFrame) -> DataFrame:
    """Month-of-year sine and cosine and the population-growth interaction."""
    return panel.select(
        CITY, SPECIALTY, "YYYY", "MM", RATE,
        month_sin(F.col("MM")).alias("mes_sin"), month_cos(F.col("MM")).alias("mes_cos"),
        (F.col("POPULACAO_MENSAL").cast("double") * F.col("GROWTH_PCT")).alias("pop_growth_interaction"),
    )


# Rankings --------------------------------------------------------------------------------------

def top_by_count(assignments: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent occupations among curated assignments."""
    counts = assignments.where(F.col(SPECIALTY).isNotNull()).groupBy(SPECIALTY).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col(SPECIALTY).asc()], k).select("rank", SPECIALTY, "n")


def top_by_mean(panel: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` city names with the highest mean rate."""
    means = panel.where(F.col("NO_MUNICIPIO").isNotNull()).groupBy("NO_MUNICIPIO").agg(
        F.avg(RATE).alias("mean_rate")).where(F.col("mean_rate").isNotNull())
    return top_k(means, [F.col("mean_rate").desc(), F.col("NO_MUNICIPIO").asc()], k).select(
        "rank", "NO_MUNICIPIO", "mean_rate")


def top_series(panel: DataFrame, n: int = 3) -> DataFrame:
    """Per city, every row of its ``n`` specialties with the highest mean of monthly mean rates."""
    monthly = panel.where(F.col(CITY).isNotNull()).groupBy(CITY, SPECIALTY, "YYYY", "MM").agg(
        F.avg(RATE).alias("__m"))
    scores = monthly.groupBy(CITY, SPECIALTY).agg(F.avg("__m").alias("__score")).where(F.col("__score").isNotNull())
    best = top_k_per_group(scores, [CITY], [F.col("__score").desc(), F.col(SPECIALTY).asc()], n)
    return panel.join(best.select(CITY, SPECIALTY, "rank"), [CITY, SPECIALTY], "inner").select(
        CITY, SPECIALTY, "YYYY", "MM", RATE, "rank")


def lowest_rates(panel: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the lowest rates, nulls last, in a fixed full order."""
    order = [F.col(RATE).asc_nulls_last(), F.col(CITY).asc_nulls_last(), F.col(SPECIALTY).asc_nulls_last(),
             F.col("YYYY").asc_nulls_last(), F.col("MM").asc_nulls_last(), F.col("NO_MUNICIPIO").asc_nulls_last()]
    return top_k(panel, order, n, "position").select(
        "position", CITY, "NO_MUNICIPIO", SPECIALTY, "YYYY", "MM", RATE)


def threshold_lookup(cohort: DataFrame, q: float = 0.25, default: float = 0.5) -> DataFrame:
    """Each series of the cohort with its specialty's q-quantile threshold, else ``default``."""
    thresholds = specialty_quantile(cohort, q)
    series = cohort.select(*SERIES).distinct()
    return series.join(thresholds, SPECIALTY, "left").select(
        *SERIES, F.coalesce(F.col("quantile"), F.lit(default)).alias("limiar_usado"))
