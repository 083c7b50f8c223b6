"""Explained scores, city effects, drift, regimes and the forecast's backtest, each against its definition."""

import datetime as dt
from itertools import combinations
from math import factorial, log

import numpy as np
import pytest

from vitalpanel.operators import mixed, models, shapley
from vitalpanel.operators.segmentation import regime_starts
from vitalpanel.plans import monitoring
from vitalpanel.sources import lake


def test_contributions_equal_shapley_values_by_definition(spark):
    rng = np.random.default_rng(5)
    names = ["a", "b", "c"]
    x = np.round(rng.normal(size=(240, 3)), 2)
    x[::9, 1] = np.nan
    label = (x[:, 0] + np.nan_to_num(x[:, 1]) * x[:, 2] > 0).astype(float)
    rows = spark.createDataFrame([(i, *(None if np.isnan(v) else float(v) for v in r), float(y), 1.0) for i, (r, y) in enumerate(zip(x, label))],
                                 "id int, a double, b double, c double, label double, w double")
    model = models.fit_boosted_classifier(rows, names, "label", "w", max_iter=3)
    leaves = shapley.boosted_leaves(model)
    tables = shapley.leaf_tables(leaves, shapley.count_rows(rows, names, leaves, models.MISSING))
    told = {}
    for r in shapley.explain_rows(models.positive_probability(model, rows.limit(12), names).select("id", "p", *names), names, tables, models.MISSING).collect():
        told.setdefault(r.id, {})[r.feature] = r
    values = np.where(np.isnan(x), models.MISSING, x)

    def worth(node, row, known, reached):
        if node.subtreeDepth() == 0:
            return node.prediction()
        feature, threshold = node.split().featureIndex(), node.split().threshold()
        smaller = reached[values[reached, feature] <= threshold]
        greater = reached[values[reached, feature] > threshold]
        if feature in known:
            left = row[feature] <= threshold
            return worth(node.leftChild() if left else node.rightChild(), row, known, smaller if left else greater)
        return (len(smaller) * worth(node.leftChild(), row, known, smaller) + len(greater) * worth(node.rightChild(), row, known, greater)) / len(reached)

    trees = [(tree._call_java("rootNode"), 2 * weight) for tree, weight in zip(model.stages[-1].trees, model.stages[-1].treeWeights)]
    assert len(told) == 12
    for place, parts in told.items():
        game = {known: sum(weight * worth(root, values[place], known, np.arange(len(x))) for root, weight in trees)
                for n in range(4) for known in combinations(range(3), n)}
        for own, name in enumerate(names):
            expected = sum(factorial(len(s)) * factorial(2 - len(s)) / 6 * (game[tuple(sorted((*s, own)))] - game[s]) for s in game if own not in s)
            assert parts[name].contribution == pytest.approx(expected, abs=1e-9)
        p = parts["a"].p
        assert parts["a"].base == pytest.approx(game[()])
        assert parts["a"].base + sum(r.contribution for r in parts.values()) == pytest.approx(log(p / (1 - p)), abs=1e-6)


def test_group_effects_equal_dense_solution():
    rng = np.random.default_rng(2)
    group = np.repeat(np.arange(8), [1, 2, 3, 5, 8, 13, 21, 34])
    x = np.column_stack([np.ones(len(group)), rng.normal(size=len(group))])
    y = x @ [1.0, 0.5] + rng.normal(scale=0.7, size=8)[group] + rng.normal(scale=0.4, size=len(group))
    members = np.eye(8)[group]
    fit = mixed.fit_group_effects(mixed.GroupSums(x.T @ x, x.T @ y, float(y @ y), members.sum(0), members.T @ x, members.T @ y))

    def height(group_variance, row_variance):
        spread = group_variance * members @ members.T + row_variance * np.eye(len(y))
        inverse = np.linalg.inv(spread)
        beta = np.linalg.solve(x.T @ inverse @ x, x.T @ inverse @ y)
        rest = y - x @ beta
        return -0.5 * (np.linalg.slogdet(spread)[1] + rest @ inverse @ rest), beta, group_variance * members.T @ inverse @ rest

    best, beta, effects = height(fit.group_variance, fit.row_variance)
    assert np.allclose(fit.coefficients, beta) and np.allclose(fit.effects, effects)
    for a, b in ((1.02, 1), (0.98, 1), (1, 1.02), (1, 0.98)):
        assert height(fit.group_variance * a, fit.row_variance * b)[0] < best
    assert abs(fit.effects[0]) < abs(fit.mean_residuals[0])


def test_regimes_equal_exhaustive_search():
    rng = np.random.default_rng(4)

    def cost(counts, people):
        rate = counts.sum() / people.sum()
        return 2 * sum(c * log(c / (rate * p)) for c, p in zip(counts, people) if c)

    for trial in range(60):
        size = int(rng.integers(1, 10))
        people = rng.integers(900, 1100, size).astype(float)
        counts = rng.poisson(np.where(np.arange(size) < rng.integers(0, size + 1), 3, rng.choice([0, 12, 30]))).astype(float)
        ways = [(0, *inner) for n in range(size) for inner in combinations(range(1, size), n)]
        totals = [sum(cost(counts[a:b], people[a:b]) for a, b in zip(way, (*way[1:], size))) + 2 * log(size) * (len(way) - 1) for way in ways]
        tied = [way for way, total in zip(ways, totals) if total <= min(totals) + 1e-9]
        assert tuple(regime_starts(counts, people)) == min(tied, key=lambda way: (len(way), way)), trial


def test_regime_report_fills_months_without_physicians(spark):
    panel = spark.createDataFrame([(1, "X", 2024, f"{m:02}", 50) for m in range(1, 7)] + [(2, "X", 2024, "12", 4), (3, "X", 2024, "11", 4)],
                                  "CO_MUNICIPIO_SEM_DIGITO bigint, DS_ATIVIDADE_PROFISSIONAL string, YYYY int, MM string, TOTAL_PROFISSIONAIS bigint")
    population = spark.createDataFrame([(c, 2024, f"{m:02}", 1000) for c in (1, 2) for m in range(1, 13)],
                                       "CO_MUNICIPIO_SEM_DIGITO bigint, YYYY int, MM string, POPULACAO_MENSAL bigint")
    rows = sorted(tuple(r) for r in monitoring.regime_changes(panel, population).collect())
    assert rows == [(1, "X", 1, dt.date(2024, 1, 1), dt.date(2024, 6, 1), 6, 50.0, None), (1, "X", 2, dt.date(2024, 7, 1), dt.date(2024, 12, 1), 6, 0.0, -50.0),
                    (2, "X", 1, dt.date(2024, 12, 1), dt.date(2024, 12, 1), 1, 4.0, None)]


def test_drift_is_the_largest_gap_between_distributions(spark):
    rng = np.random.default_rng(8)
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    values = {month: rng.normal(loc=1.0 if month == months[3] else 0.0, size=2000) for month in months}
    empty = {m: None for m in monitoring.MEASURES if m not in ("lag1", "label")}
    rows = spark.createDataFrame([(month, "train" if month < months[2] else "validation", float(v), float(v > 0)) for month in months for v in values[month]],
                                 "date date, split string, lag1 double, y_next double").selectExpr("*", *(f"CAST(NULL AS double) AS {m}" for m in empty))
    got = {(r.date, r.measure): r for r in monitoring.compare_months(monitoring.monthly_summaries(rows)).collect()}
    train = np.concatenate([values[months[0]], values[months[1]]])
    for month in months[2:]:
        at = np.concatenate([train, values[month]])
        gap = np.abs(np.searchsorted(np.sort(train), at, "right") / len(train) - np.searchsorted(np.sort(values[month]), at, "right") / 2000).max()
        assert got[month, "lag1"].distance == pytest.approx(gap, abs=0.01)
        assert got[month, "lag1"].mean_month == pytest.approx(values[month].mean())
        assert got[month, "label"].distance == pytest.approx(abs((train <= 0).mean() - (values[month] <= 0).mean()))
        assert tuple(got[month, "diff1"])[2:] == (0, 0, None, None, None)
    assert got[months[3], "lag1"].distance > 0.3 > 0.1 > got[months[2], "lag1"].distance


def test_unreadable_table_is_not_taken_for_absent(spark, tmp_path):
    assert not lake.table_exists(spark, str(tmp_path / "none"))
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"made up for the test: no Parquet file")
    assert lake.table_exists(spark, str(tmp_path / "broken"))
