"""Trees grown together: equal to plain trees, however their nodes are spread over tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.operators import bagged_trees as B

COLUMNS = ["a", "b", "c"]


def _rows(count: int) -> list[tuple]:
    """Made-up rows: two useful features, one with few values, and labels with noise."""
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(size=count), rng.integers(0, 4, count), rng.normal(size=count).round(1)])
    y = ((x[:, 0] + (x[:, 1] == 2) > 0.9) ^ (rng.random(count) < 0.05)).astype(int)
    return [(i, *map(float, row), int(label)) for i, (row, label) in enumerate(zip(x, y))]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_rows(3000), "txn_id long, a double, b double, c double, label int")


def _settings():
    bags = [F.lit(True), F.col("txn_id") % 3 > 0, F.col("txn_id") % 2 == 0, F.lit(False)]
    return [B.TreeSettings(bag, features, impurity, depth, 5, weights) for bag, features, impurity, depth, weights in zip(
        bags, [(0, 1, 2), (0, 1), (0, 2), (0, 1)], ["gini", "entropy", "gini", "gini"], [20, 6, 20, 5],
        [(0.6, 3.0), (1.0, 1.0), (1.0, 7.0), (1.0, 1.0)])]


def _plain_tree(rows, labels, cuts, setting, depth):
    """Nested (feature, cut, left, right) or the predicted class, found by trying every cut."""
    w = setting.weights
    sums = [w[c] * np.sum(labels == c) for c in (0, 1)]
    majority = int(sums[1] > sums[0])
    if depth == 0 or min(sums) == 0 or len(labels) < setting.min_split:
        return majority

    def impurity(part):
        parts = np.array([w[c] * np.sum(part == c) for c in (0, 1)])
        p = parts / parts.sum()
        return parts.sum() * ((1 - (p ** 2).sum()) if setting.impurity == "gini" else -sum(q * np.log2(q) for q in p if q))

    best = (1e-9 * max(w), None)
    for f in setting.features:
        for cut in cuts[f][np.isfinite(cuts[f])]:
            left = rows[:, f] <= cut
            if left.any() and not left.all():
                gain = impurity(labels) - impurity(labels[left]) - impurity(labels[~left])
                if gain > best[0] + 1e-9:
                    best = (gain, (f, cut, left))
    if best[1] is None:
        return majority
    f, cut, left = best[1]
    return f, cut, _plain_tree(rows[left], labels[left], cuts, setting, depth - 1), _plain_tree(
        rows[~left], labels[~left], cuts, setting, depth - 1)


def _predict(tree, row):
    while isinstance(tree, tuple):
        f, cut, left, right = tree
        tree = left if row[f] <= cut else right
    return tree


def _votes(fitted, table):
    return {r.txn_id: list(r.votes) for r in table.select("txn_id", fitted.votes(COLUMNS).alias("votes")).collect()}


def test_trees_equal_plain_trees(spark, table, monkeypatch):
    """The same votes from plain recursion, from whole trees in one task and from nodes counted over all tasks."""
    settings = _settings()
    whole = B.fit_bagged_trees(table, COLUMNS, settings, 3000, "txn_id")
    votes = _votes(whole, table)
    rows = _rows(3000)
    x, y = np.array([r[1:4] for r in rows]), np.array([r[4] for r in rows])
    inside = [np.ones(3000, bool), np.arange(3000) % 3 > 0, np.arange(3000) % 2 == 0]
    for t, bag in enumerate(inside):
        plain = _plain_tree(x[bag], y[bag], whole.cuts, settings[t], settings[t].max_depth)
        wrong = [i for i in range(3000) if votes[i][t] != _predict(plain, x[i])]
        assert len(wrong) <= 15, (t, len(wrong))  # equal gains may be rounded to either side
    assert {v[3] for v in votes.values()} == {0} and whole.sizes == [3000, 2000, 1500, 0]
    for most in (700, 30):
        monkeypatch.setattr(B, "TASK_ROWS", most)
        monkeypatch.setattr(B, "SLICE_ROWS", 250)
        assert _votes(B.fit_bagged_trees(table.repartition(5), COLUMNS, settings, 3000, "txn_id"), table) == votes


def test_trees_on_few_features_are_grown_from_counts(spark, table, monkeypatch):
    """The same votes, and no pass per level, however large the nodes are."""
    settings = [B.TreeSettings(F.col("txn_id") % 3 > 0, (0, 1), max_depth=12), B.TreeSettings(F.lit(True), (1,), "entropy", 6, 5, (1.0, 4.0))]
    monkeypatch.setattr(B, "COMBINATIONS", 0)
    votes = _votes(B.fit_bagged_trees(table, COLUMNS, settings, 3000, "txn_id"), table)
    monkeypatch.setattr(B, "COMBINATIONS", 1 << 19)
    monkeypatch.setattr(B, "TASK_ROWS", 10)
    monkeypatch.setattr(B, "_open_rows", None)  # what the passes over open nodes call
    fitted = B.fit_bagged_trees(table.repartition(5), COLUMNS, settings, 3000, "txn_id")
    assert _votes(fitted, table) == votes and fitted.sizes == [2000, 3000]


def test_passes_do_not_grow_with_the_trees(spark, table, monkeypatch):
    monkeypatch.setattr(B, "TASK_ROWS", 1000)
    passes = []
    for copies in (1, 20):
        settings = [B.TreeSettings(F.col("txn_id") % 7 != i % 7, (0, 1, 2), max_depth=4) for i in range(copies)]
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup(f"trees-{copies}", "")
        B.fit_bagged_trees(table, COLUMNS, settings, 3000, "txn_id")
        passes.append(len(tracker.getJobIdsForGroup(f"trees-{copies}")))
    assert passes[1] <= passes[0] + 8  # a few more levels with large nodes, not one pass per tree


def test_cut_points():
    values = np.array([0.0] * 900 + list(range(1, 101)), float)
    cuts = B.cut_points(values, 8)
    assert cuts[0] == 0.0 and 5 <= len(cuts) <= 7 and cuts[-1] < 100
    assert B.cut_points(np.array([3.0, 1.0, 3.0]), 8).tolist() == [1.0]
    assert len(B.cut_points(np.zeros(0), 8)) == 0
