"""DuckDB reference SQL for the panel reports, composed on the panel's own reference CTEs
(raw tables -> curated assignments + monthly population -> panel).

Each statement states what its report returns, independently of the Spark plan, and
the tests compare the two on the same raw tables.
"""

from __future__ import annotations

from vitalpanel.functions.buckets import POPULATION_EDGES, POPULATION_LABELS, indicator_name, rate_edges, rate_labels
from vitalpanel.plans.curation import CURATED_ASSIGNMENTS_SQL, CURATED_SERVICES_SQL, CURATION_CTES
from vitalpanel.plans.panel import DENSITY_PANEL_SQL, PANEL_CTES
from vitalpanel.plans.population import MONTHLY_POPULATION_SQL, POPULATION_REPAIRS_SQL


def _with(body: str) -> str:
    return f"WITH {PANEL_CTES}\n{body}"


MONTH_COUNT = "count(DISTINCT CASE WHEN YYYY IS NOT NULL AND MM IS NOT NULL THEN CAST(YYYY AS VARCHAR) || MM END)"
MONTH_DATE = "make_date(YYYY, CAST(MM AS INTEGER), 1)"
LATEST_NAME = "first(NO_MUNICIPIO ORDER BY YYYY DESC, MM DESC, NO_MUNICIPIO DESC NULLS LAST)"
COHORT_COLUMNS = ("CO_MUNICIPIO_SEM_DIGITO, NO_MUNICIPIO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM, POPULACAO_MENSAL, "
                  "GROWTH_PCT, PROFISSIONAIS_POR_1000")
MEASURES = ["TOTAL_PROFISSIONAIS", "POPULACAO_MENSAL", "POPULACAO", "GROWTH_ABS", "GROWTH_PCT",
            "PROFISSIONAIS_POR_1000"]
NUMERIC = ["CO_MUNICIPIO_SEM_DIGITO", "YYYY", "TOTAL_PROFISSIONAIS", "CO_UF", "POPULACAO_MENSAL", "POPULACAO",
           "GROWTH_ABS", "GROWTH_PCT", "PROFISSIONAIS_POR_1000"]
PANEL_COLUMNS = ["CO_MUNICIPIO_SEM_DIGITO", "NO_MUNICIPIO", "DS_ATIVIDADE_PROFISSIONAL", "TP_SUS_NAO_SUS", "YYYY",
                 "MM", "TOTAL_PROFISSIONAIS", "CO_UF", "NO_UF", "NO_REGIAO", "NO_MUNICIPIO_IBGE", "POPULACAO_MENSAL",
                 "POPULACAO", "GROWTH_ABS", "GROWTH_PCT", "PROFISSIONAIS_POR_1000", "DATA_INGESTAO"]
SERIES_WINDOW = "PARTITION BY CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL ORDER BY YYYY, MM"
GROWING = "POPULACAO >= 100000 AND GROWTH_PCT > 0"


def _pop_bucket(col: str) -> str:
    whens = []
    for i, label in enumerate(POPULATION_LABELS):
        lo, hi = POPULATION_EDGES[i], POPULATION_EDGES[i + 1]
        cond = f"{col} >= {lo} AND {col} <= {hi}" if i == 0 else f"{col} > {lo} AND {col} <= {hi}"
        whens.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(whens) + " END"


def _pop_bucket_index(col: str) -> str:
    whens = []
    for i in range(len(POPULATION_LABELS)):
        lo, hi = POPULATION_EDGES[i], POPULATION_EDGES[i + 1]
        cond = f"{col} >= {lo} AND {col} <= {hi}" if i == 0 else f"{col} > {lo} AND {col} <= {hi}"
        whens.append(f"WHEN {cond} THEN {i + 1}")
    return "CASE " + " ".join(whens) + " END"


def _rate_bucket_index(col: str) -> str:
    edges = rate_edges()
    whens = [f"WHEN {col} >= 0 AND {col} <= {edges[1]!r} THEN 1"]
    for i in range(1, len(edges) - 2):
        whens.append(f"WHEN {col} > {edges[i]!r} AND {col} <= {edges[i + 1]!r} THEN {i + 1}")
    whens.append(f"WHEN {col} > {edges[-2]!r} THEN {len(edges) - 1}")
    return "CASE " + " ".join(whens) + " END"


LIST_SERIES_SQL = _with(f"""
SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, {MONTH_COUNT} AS n_months, {LATEST_NAME} AS NO_MUNICIPIO
FROM panel WHERE CO_MUNICIPIO_SEM_DIGITO IS NOT NULL AND DS_ATIVIDADE_PROFISSIONAL IS NOT NULL
GROUP BY CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL""")

OUTLIER_SERIES_SQL = _with(f"SELECT {COHORT_COLUMNS}, TOTAL_PROFISSIONAIS FROM panel WHERE PROFISSIONAIS_POR_1000 >= 10")

SQL_COHORT_SQL = _with(f"""
SELECT {COHORT_COLUMNS}, CASE WHEN POPULACAO_MENSAL > 100000 THEN 'acima_100k' ELSE 'abaixo_100k' END AS band
FROM panel WHERE PROFISSIONAIS_POR_1000 IS NOT NULL AND POPULACAO_MENSAL IS NOT NULL AND POPULACAO_MENSAL <> 100000""")

ELIGIBLE_CITIES_SQL = _with(f"""
SELECT CO_MUNICIPIO_SEM_DIGITO, NO_MUNICIPIO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM, PROFISSIONAIS_POR_1000
FROM panel WHERE CO_MUNICIPIO_SEM_DIGITO IN (
    SELECT CO_MUNICIPIO_SEM_DIGITO FROM panel WHERE CO_MUNICIPIO_SEM_DIGITO IS NOT NULL
    GROUP BY CO_MUNICIPIO_SEM_DIGITO HAVING {MONTH_COUNT} >= 24)""")

LATEST_POPULATION_SQL = _with("""
SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, YYYY AS last_YYYY, MM AS last_MM, POPULACAO_MENSAL FROM (
    SELECT *, row_number() OVER (PARTITION BY CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL
                                 ORDER BY YYYY DESC, MM DESC) AS rn FROM panel) WHERE rn = 1""")

SERIES_COVERAGE_SQL = _with(f"""
SELECT CO_MUNICIPIO_SEM_DIGITO, {MONTH_COUNT} AS n_months, min({MONTH_DATE}) AS first_month,
       max({MONTH_DATE}) AS last_month
FROM panel WHERE CO_MUNICIPIO_SEM_DIGITO IS NOT NULL GROUP BY CO_MUNICIPIO_SEM_DIGITO""")

CITY_PROFILE_SQL = _with(f"""
SELECT p.CO_MUNICIPIO_SEM_DIGITO, {LATEST_NAME} AS NO_MUNICIPIO, {MONTH_COUNT} AS n_months,
       count(DISTINCT DS_ATIVIDADE_PROFISSIONAL) AS n_specialties, avg(PROFISSIONAIS_POR_1000) AS mean_rate,
       max(CASE WHEN YYYY = l.ly AND MM = l.lm THEN POPULACAO_MENSAL END) AS last_population
FROM panel p JOIN (
    SELECT CO_MUNICIPIO_SEM_DIGITO, first(YYYY ORDER BY YYYY DESC, MM DESC) AS ly,
           first(MM ORDER BY YYYY DESC, MM DESC) AS lm
    FROM panel WHERE CO_MUNICIPIO_SEM_DIGITO IS NOT NULL GROUP BY ALL) l USING (CO_MUNICIPIO_SEM_DIGITO)
GROUP BY p.CO_MUNICIPIO_SEM_DIGITO""")

POPULATION_MAX_SQL = _with("""
SELECT CO_MUNICIPIO_SEM_DIGITO, YYYY, MM, coalesce(max(POPULACAO_MENSAL), max(POPULACAO)) AS population
FROM panel WHERE CO_MUNICIPIO_SEM_DIGITO IS NOT NULL GROUP BY ALL""")

POPULATION_JOIN_COVERAGE_SQL = _with(f"""
SELECT YYYY, MM, count(*) AS rows, count(*) FILTER (WHERE POPULACAO_MENSAL IS NULL) AS missing,
       100.0 * count(*) FILTER (WHERE POPULACAO_MENSAL IS NULL) / count(*) AS missing_pct
FROM panel GROUP BY 1, 2""")

MONTHLY_MEAN_RATE_SQL = _with(f"""
SELECT {MONTH_DATE} AS DATE, avg(PROFISSIONAIS_POR_1000) AS mean_rate, count(PROFISSIONAIS_POR_1000) AS n_rows
FROM panel GROUP BY 1""")

SPECIALTY_QUANTILE_SQL = _with(f"""
SELECT DS_ATIVIDADE_PROFISSIONAL, quantile_cont(PROFISSIONAIS_POR_1000, 0.25) AS quantile
FROM panel WHERE {GROWING} AND PROFISSIONAIS_POR_1000 IS NOT NULL GROUP BY 1""")

THRESHOLD_LOOKUP_SQL = _with(f"""
SELECT s.CO_MUNICIPIO_SEM_DIGITO, s.DS_ATIVIDADE_PROFISSIONAL, coalesce(q.quantile, 0.5) AS limiar_usado
FROM (SELECT DISTINCT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL FROM panel WHERE {GROWING}) s
LEFT JOIN (SELECT DS_ATIVIDADE_PROFISSIONAL, quantile_cont(PROFISSIONAIS_POR_1000, 0.25) AS quantile
           FROM panel WHERE {GROWING} AND PROFISSIONAIS_POR_1000 IS NOT NULL GROUP BY 1) q
USING (DS_ATIVIDADE_PROFISSIONAL)""")

SHARE_BELOW_SQL = _with("""
SELECT 'rows' AS unit, count(PROFISSIONAIS_POR_1000) AS n,
       count(*) FILTER (WHERE PROFISSIONAIS_POR_1000 < 0.5) AS n_below,
       100.0 * count(*) FILTER (WHERE PROFISSIONAIS_POR_1000 < 0.5) / NULLIF(count(PROFISSIONAIS_POR_1000), 0) AS pct_below
FROM panel
UNION ALL
SELECT 'cities', count(m), count(*) FILTER (WHERE m < 0.5), 100.0 * count(*) FILTER (WHERE m < 0.5) / NULLIF(count(m), 0)
FROM (SELECT avg(PROFISSIONAIS_POR_1000) AS m FROM panel WHERE CO_MUNICIPIO_SEM_DIGITO IS NOT NULL
      GROUP BY CO_MUNICIPIO_SEM_DIGITO)""")

NULL_PROFILE_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"coalesce(100.0 * count(*) FILTER (WHERE {c} IS NULL) / NULLIF(count(*), 0), 0) AS null_pct FROM panel"
    for c in PANEL_COLUMNS))

DESCRIBE_PANEL_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS std, min(CAST({c} AS DOUBLE)) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, max(CAST({c} AS DOUBLE)) AS max FROM panel"
    for c in NUMERIC))


def _corr_sql(columns: list[str], source: str) -> str:
    parts = []
    for a in columns:
        for b in columns:
            qa, qb = f'"{a}"', f'"{b}"'
            both = f"{qa} IS NOT NULL AND {qb} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({qa}) FILTER (WHERE {both}) > 0 "
                f"AND var_pop({qb}) FILTER (WHERE {both}) > 0 THEN corr({qa}, {qb}) END AS corr, "
                f"count(*) FILTER (WHERE {both}) AS n FROM {source}")
    return "\nUNION ALL\n".join(parts)


CORR_MATRIX_SQL = _with(_corr_sql(MEASURES, "panel"))

_BUCKET_COLS = ", ".join(
    f"CASE WHEN {_pop_bucket('POPULACAO')} = '{label}' THEN 1 ELSE 0 END AS \"bucket_{label}\""
    for label in POPULATION_LABELS)
_BUCKET_NAMES = [f"bucket_{label}" for label in POPULATION_LABELS]
CORR_WITH_BUCKETS_SQL = (
    f"WITH {PANEL_CTES},\nwide AS (SELECT {', '.join(MEASURES)}, {_BUCKET_COLS} FROM panel)\n"
    + _corr_sql(MEASURES + _BUCKET_NAMES, "wide")
)

RATE_HISTOGRAM_SQL = _with("""
, stats AS (SELECT min(PROFISSIONAIS_POR_1000) AS lo, max(PROFISSIONAIS_POR_1000) AS hi, count(PROFISSIONAIS_POR_1000) AS n
           FROM panel),
bins AS (SELECT unnest(range(1, 31)) AS bin),
binned AS (
    SELECT CASE WHEN s.hi = s.lo THEN 1
                ELSE least(CAST(floor((PROFISSIONAIS_POR_1000 - s.lo) / ((s.hi - s.lo) / 30)) AS INTEGER) + 1, 30) END AS bin
    FROM panel, stats s WHERE PROFISSIONAIS_POR_1000 IS NOT NULL)
SELECT CAST(b.bin AS INTEGER) AS bin, s.lo + (b.bin - 1) * ((s.hi - s.lo) / 30) AS lo,
       CASE WHEN b.bin = 30 THEN s.hi ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS hi,
       count(x.bin) AS count, 100.0 * count(x.bin) / s.n AS pct
FROM bins b CROSS JOIN stats s LEFT JOIN binned x ON x.bin = b.bin
WHERE s.n > 0 GROUP BY b.bin, s.lo, s.hi, s.n""")

SEASONAL_FEATURES_SQL = _with("""
SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM, PROFISSIONAIS_POR_1000,
       sin(2 * pi() * CAST(MM AS DOUBLE) / 12) AS mes_sin, cos(2 * pi() * CAST(MM AS DOUBLE) / 12) AS mes_cos,
       CAST(POPULACAO_MENSAL AS DOUBLE) * GROWTH_PCT AS pop_growth_interaction
FROM panel""")

BUCKETIZE_SQL = _with(f"""
SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM, PROFISSIONAIS_POR_1000, POPULACAO,
       {_pop_bucket('POPULACAO')} AS pop_bucket, {_pop_bucket_index('POPULACAO')} AS pop_bucket_index,
       list_extract({[str(x) for x in rate_labels()]}, {_rate_bucket_index('PROFISSIONAIS_POR_1000')}) AS rate_bucket,
       {_rate_bucket_index('PROFISSIONAIS_POR_1000')} AS rate_bucket_index
FROM panel""")

BUCKET_INDICATORS_SQL = _with(
    "SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM, PROFISSIONAIS_POR_1000, "
    + ", ".join(f"CASE WHEN {_pop_bucket('POPULACAO')} = '{label}' THEN 1 ELSE 0 END AS {indicator_name(label)}"
                for label in POPULATION_LABELS)
    + " FROM panel")

TOP_BY_MEAN_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY mean_rate DESC, NO_MUNICIPIO) AS INTEGER) AS rank, NO_MUNICIPIO, mean_rate
FROM (SELECT NO_MUNICIPIO, avg(PROFISSIONAIS_POR_1000) AS mean_rate FROM panel WHERE NO_MUNICIPIO IS NOT NULL
      GROUP BY 1 HAVING avg(PROFISSIONAIS_POR_1000) IS NOT NULL)
ORDER BY rank LIMIT 15""")

LOWEST_RATES_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY PROFISSIONAIS_POR_1000 NULLS LAST, CO_MUNICIPIO_SEM_DIGITO NULLS LAST,
           DS_ATIVIDADE_PROFISSIONAL NULLS LAST, YYYY NULLS LAST, MM NULLS LAST, NO_MUNICIPIO NULLS LAST) AS INTEGER)
           AS position,
       CO_MUNICIPIO_SEM_DIGITO, NO_MUNICIPIO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM, PROFISSIONAIS_POR_1000
FROM panel ORDER BY position LIMIT 20""")

TOP_SERIES_SQL = _with("""
, monthly AS (SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM, avg(PROFISSIONAIS_POR_1000) AS m
             FROM panel WHERE CO_MUNICIPIO_SEM_DIGITO IS NOT NULL GROUP BY ALL),
scores AS (SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, avg(m) AS score FROM monthly GROUP BY ALL
           HAVING avg(m) IS NOT NULL),
best AS (SELECT *, CAST(row_number() OVER (PARTITION BY CO_MUNICIPIO_SEM_DIGITO ORDER BY score DESC,
                 DS_ATIVIDADE_PROFISSIONAL) AS INTEGER) AS rank FROM scores)
SELECT p.CO_MUNICIPIO_SEM_DIGITO, p.DS_ATIVIDADE_PROFISSIONAL, p.YYYY, p.MM, p.PROFISSIONAIS_POR_1000, b.rank
FROM panel p JOIN best b USING (CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL) WHERE b.rank <= 3""")

LEAD_LABEL_SQL = _with(f"""
SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM, PROFISSIONAIS_POR_1000,
       lead(PROFISSIONAIS_POR_1000) OVER ({SERIES_WINDOW}) AS y_next,
       CAST(lead(PROFISSIONAIS_POR_1000) OVER ({SERIES_WINDOW}) < 0.5 AS INTEGER) AS label
FROM panel""")

ROLLING_PAST_MEAN_SQL = _with(f"""
SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM, PROFISSIONAIS_POR_1000,
       CASE WHEN count(PROFISSIONAIS_POR_1000) OVER w = 6 THEN avg(PROFISSIONAIS_POR_1000) OVER w END AS rolling_past
FROM panel WINDOW w AS ({SERIES_WINDOW} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)""")


def _rolling(n: int, past: bool = False) -> str:
    frame = f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING" if past else f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
    w = f"({SERIES_WINDOW} {frame})"
    return f"CASE WHEN count(PROFISSIONAIS_POR_1000) OVER {w} = {n} THEN avg(PROFISSIONAIS_POR_1000) OVER {w} END"


FEATURE_TABLE_SQL = _with(f"""
SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, YYYY, MM, PROFISSIONAIS_POR_1000, POPULACAO_MENSAL,
       POPULACAO, GROWTH_PCT, {MONTH_DATE} AS date,
       CAST(row_number() OVER ({SERIES_WINDOW}) AS INTEGER) AS time_index,
       lag(PROFISSIONAIS_POR_1000, 1) OVER ({SERIES_WINDOW}) AS lag1,
       lag(PROFISSIONAIS_POR_1000, 2) OVER ({SERIES_WINDOW}) AS lag2,
       lag(PROFISSIONAIS_POR_1000, 3) OVER ({SERIES_WINDOW}) AS lag3,
       PROFISSIONAIS_POR_1000 - lag(PROFISSIONAIS_POR_1000, 1) OVER ({SERIES_WINDOW}) AS diff1,
       {_rolling(3)} AS rolling3, {_rolling(6, past=True)} AS rolling6, {_rolling(12)} AS rolling12,
       {_rolling(24)} AS rolling24,
       sin(2 * pi() * CAST(MM AS DOUBLE) / 12) AS mes_sin, cos(2 * pi() * CAST(MM AS DOUBLE) / 12) AS mes_cos,
       CAST(POPULACAO_MENSAL AS DOUBLE) * GROWTH_PCT AS pop_growth_interaction,
       lead(PROFISSIONAIS_POR_1000) OVER ({SERIES_WINDOW}) AS y_next
FROM panel""")

SPLIT_LAST_MONTHS_SQL = _with(f"""
SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, {MONTH_DATE} AS date,
       CASE WHEN {MONTH_DATE} >= (SELECT max({MONTH_DATE}) FROM panel) - INTERVAL 6 MONTH
            THEN 'validation' ELSE 'train' END AS split
FROM panel""")

SPLIT_BY_ROWS_SQL = _with(f"""
, eligible AS (SELECT * FROM panel WHERE CO_MUNICIPIO_SEM_DIGITO IN (
    SELECT CO_MUNICIPIO_SEM_DIGITO FROM panel WHERE CO_MUNICIPIO_SEM_DIGITO IS NOT NULL
    GROUP BY CO_MUNICIPIO_SEM_DIGITO HAVING {MONTH_COUNT} >= 24)),
ranked AS (SELECT *, {MONTH_DATE} AS date,
                  row_number() OVER (PARTITION BY CO_MUNICIPIO_SEM_DIGITO ORDER BY {MONTH_DATE},
                                     DS_ATIVIDADE_PROFISSIONAL) AS pos,
                  count(*) OVER (PARTITION BY CO_MUNICIPIO_SEM_DIGITO) AS n FROM eligible)
SELECT CO_MUNICIPIO_SEM_DIGITO, DS_ATIVIDADE_PROFISSIONAL, date,
       CASE WHEN pos <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM ranked WHERE n >= 12""")

TOP_BY_COUNT_SQL = f"""WITH {CURATION_CTES}
SELECT CAST(row_number() OVER (ORDER BY n DESC, DS_ATIVIDADE_PROFISSIONAL) AS INTEGER) AS rank,
       DS_ATIVIDADE_PROFISSIONAL, n
FROM (SELECT DS_ATIVIDADE_PROFISSIONAL, count(*) AS n FROM curated WHERE DS_ATIVIDADE_PROFISSIONAL IS NOT NULL
      GROUP BY 1)
ORDER BY rank LIMIT 15"""

LIST_PERIODS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, p AS YYYYMM, p = max(p) OVER () AS is_latest FROM "
    f"(SELECT DISTINCT COMPETENCIA AS p FROM {t} WHERE COMPETENCIA IS NOT NULL)"
    for t in ["carga_horaria", "profissional", "estabelecimento", "estab_servico", "municipio"])

CAST_FACILITY_TYPES_SQL = r"""
SELECT CO_UNIDADE, NU_UNIDADE,
       CASE WHEN regexp_full_match(trim(CO_ESTADO_GESTOR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND TRY_CAST(trim(CO_ESTADO_GESTOR) AS DOUBLE) = floor(TRY_CAST(trim(CO_ESTADO_GESTOR) AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(trim(CO_ESTADO_GESTOR) AS DOUBLE) AS INTEGER) END AS CO_ESTADO_GESTOR,
       CASE WHEN regexp_full_match(trim(CO_MUNICIPIO_GESTOR), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND TRY_CAST(trim(CO_MUNICIPIO_GESTOR) AS DOUBLE) = floor(TRY_CAST(trim(CO_MUNICIPIO_GESTOR) AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(trim(CO_MUNICIPIO_GESTOR) AS DOUBLE) AS BIGINT) END AS CO_MUNICIPIO_GESTOR,
       CASE WHEN regexp_full_match(trim(TP_UNIDADE), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND TRY_CAST(trim(TP_UNIDADE) AS DOUBLE) = floor(TRY_CAST(trim(TP_UNIDADE) AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(trim(TP_UNIDADE) AS DOUBLE) AS INTEGER) END AS TP_UNIDADE,
       TRY_CAST(substr(COMPETENCIA, 1, 4) AS INTEGER) AS YYYY,
       CASE WHEN substr(COMPETENCIA, 5, 2) IN ('01','02','03','04','05','06','07','08','09','10','11','12')
            THEN substr(COMPETENCIA, 5, 2) END AS MM,
       CAST(DT_CARGA AS DATE) AS DATA_CARGA
FROM estabelecimento"""


def _population_with(body: str) -> str:
    from vitalpanel.plans.population import POPULATION_CTES

    return f"WITH {POPULATION_CTES}\n{body}"


MONTHLY_LINEAR_SQL = _population_with("""
, steps AS (SELECT CO_MUNICIPIO_COMPLETO, YYYY, CAST(POPULACAO AS DOUBLE) AS p0,
                   CAST(lead(POPULACAO) OVER (PARTITION BY CO_MUNICIPIO_COMPLETO ORDER BY YYYY) AS DOUBLE) AS p1
            FROM pop_yearly WHERE POPULACAO IS NOT NULL)
SELECT CO_MUNICIPIO_COMPLETO, YYYY, CAST(k + 1 AS INTEGER) AS MM,
       CASE WHEN p1 IS NOT NULL THEN p0 + (p1 - p0) * CAST(k + 1 AS DOUBLE) / 12 ELSE p0 END AS population
FROM steps, (SELECT unnest(range(0, 12)) AS k) ks""")


def reference_queries() -> dict[str, str]:
    """Reference SQL by report name."""
    return {
        "curate_assignments": CURATED_ASSIGNMENTS_SQL,
        "curate_services": CURATED_SERVICES_SQL,
        "build_population": MONTHLY_POPULATION_SQL,
        "population_repairs": POPULATION_REPAIRS_SQL,
        "density_panel": DENSITY_PANEL_SQL,
        "list_series": LIST_SERIES_SQL,
        "outlier_series": OUTLIER_SERIES_SQL,
        "sql_cohort": SQL_COHORT_SQL,
        "eligible_cities": ELIGIBLE_CITIES_SQL,
        "latest_population": LATEST_POPULATION_SQL,
        "series_coverage": SERIES_COVERAGE_SQL,
        "city_profile": CITY_PROFILE_SQL,
        "population_max": POPULATION_MAX_SQL,
        "population_join_coverage": POPULATION_JOIN_COVERAGE_SQL,
        "monthly_mean_rate": MONTHLY_MEAN_RATE_SQL,
        "specialty_quantile": SPECIALTY_QUANTILE_SQL,
        "threshold_lookup": THRESHOLD_LOOKUP_SQL,
        "share_below": SHARE_BELOW_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "describe_panel": DESCRIBE_PANEL_SQL,
        "corr_matrix": CORR_MATRIX_SQL,
        "corr_with_buckets": CORR_WITH_BUCKETS_SQL,
        "rate_histogram": RATE_HISTOGRAM_SQL,
        "seasonal_features": SEASONAL_FEATURES_SQL,
        "bucketize": BUCKETIZE_SQL,
        "bucket_indicators": BUCKET_INDICATORS_SQL,
        "top_by_mean": TOP_BY_MEAN_SQL,
        "lowest_rates": LOWEST_RATES_SQL,
        "top_series": TOP_SERIES_SQL,
        "lead_label": LEAD_LABEL_SQL,
        "rolling_past_mean": ROLLING_PAST_MEAN_SQL,
        "feature_table": FEATURE_TABLE_SQL,
        "split_last_months": SPLIT_LAST_MONTHS_SQL,
        "split_by_rows": SPLIT_BY_ROWS_SQL,
        "top_by_count": TOP_BY_COUNT_SQL,
        "cast_facility_types": CAST_FACILITY_TYPES_SQL,
        "monthly_linear": MONTHLY_LINEAR_SQL,
    }
