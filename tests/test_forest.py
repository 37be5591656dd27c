"""Forests and weighted trees grown on distinct rows: their cost in passes, layout, categories and saved form, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import functions as F

from fraudlens.operators import bagged_trees as B
from fraudlens.operators import evaluation as V
from fraudlens.operators import models as M
from fraudlens.operators.forest import ForestModel


@pytest.fixture(scope="module")
def rows(spark):
    """Class 1 depends on a set of categories that no cut in their order finds, and on one number."""
    rng = np.random.default_rng(4)
    made = [(i, "abcdef"[rng.integers(6)], float(rng.normal()), float(rng.normal())) for i in range(2000)]
    table = spark.createDataFrame([(*r, int(r[1] in "ace" and r[2] > -1)) for r in made], "txn_id long, kind string, x double, y double, label int")
    coded = StringIndexerModel.from_labels(list("abcdef"), inputCol="kind", outputCol="code").transform(table)
    return VectorAssembler(inputCols=["x", "y", "code"], outputCol="features").transform(coded)


def _predictions(model, rows):
    return {r.txn_id: r.prediction for r in M.score(model, rows).collect()}


def test_passes_of_a_forest_do_not_grow_with_its_depth(spark, rows):
    noise = rows.withColumn("label", F.pmod(F.xxhash64("txn_id"), F.lit(2)).cast("int"))  # only deep trees fit it
    spark.sparkContext.setJobGroup("deep forest", "")
    M.random_forest(noise, num_trees=30, max_depth=20)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("deep forest")) <= 14


def test_forest_in_any_layout_and_read_back(spark, rows, tmp_path, monkeypatch):
    forest = M.random_forest(rows, num_trees=9, seed=3)
    found = _predictions(forest, rows)
    assert sum(found[r.txn_id] == r.label for r in rows.collect()) > 1950
    monkeypatch.setattr(B, "TASK_ROWS", 200)  # large nodes are counted over all tasks
    assert _predictions(M.random_forest(rows.repartition(5), num_trees=9, seed=3), rows) == found
    forest.save(str(tmp_path / "forest"))
    assert _predictions(ForestModel.load(str(tmp_path / "forest")), rows) == found
    shares = {float(r.probability[1]) for r in forest.transform(rows).select("probability").distinct().collect()}
    assert len(shares) > 2 and min(shares) >= 0 and max(shares) <= 1


def test_one_split_separates_a_set_of_categories(rows):
    some = rows.where("x > -1").withColumn("weight", F.when(F.col("label") == 1, 2.0).otherwise(1.0))
    tree = M.decision_tree(some, max_depth=1, weight_col="weight")
    assert all(r.prediction == r.label for r in M.score(tree, some).collect())


def test_weighted_trees_grown_together_equal_single_ones(rows):
    some = rows.withColumn("weight", F.when(F.col("label") == 1, 2.0).otherwise(1.0))
    options = [M.TreeOptions("gini", 3, 5), M.TreeOptions("entropy", 2, 400)]
    for option, model in zip(options, M.decision_trees(some, options)):
        alone = M.decision_tree(some, impurity=option.impurity, max_depth=option.max_depth, min_samples_split=option.min_samples_split, weight_col="weight")
        assert _predictions(model, some) == _predictions(alone, some)


def test_rows_with_equal_bins_are_predicted_once(spark, rows):
    forest = M.random_forest(rows, num_trees=9, seed=3)
    many = rows.crossJoin(spark.range(5))
    counted = forest.predicted_counts(many, ["kind", "label"])
    got = {tuple(r[:3]): r[3] for r in counted.groupBy("kind", "label", "prediction").agg(F.sum("n")).collect()}
    plain = M.score(forest, many, keep=("kind", "label")).groupBy("kind", "label", "prediction").count().collect()
    assert got == {tuple(r[:3]): r[3] for r in plain}
    assert counted.count() <= rows.count()
    assert V.metrics(counted, rows="n").first() == V.metrics(M.score(forest, many)).first()


@pytest.mark.parametrize("bins", [32, 64, 200])
def test_walk_equals_following_each_row(bins):
    """Also with more bins than fit into one whole number."""
    rng = np.random.default_rng(bins)
    values = rng.integers(0, bins, (3000, 3)).astype(np.uint8)
    label = ((values[:, 0] % 7 < 3) ^ (values[:, 1] > bins // 2)).astype(int)
    tree = B.grown(values, label, np.ones(3000, int), B.TreeSettings(None, (0, 1, 2)), bins, 12, nominal=[0])

    def leaf(row):
        node = 0
        while tree.feature[node] >= 0:
            x = int(row[tree.feature[node]])
            node = tree.left[node] + 1 - (tree.bins[node, x >> 3] >> (x & 7) & 1)
        return node

    chosen = np.arange(0, 3000, 7)
    assert B.Walk(tree).leaves(B.by_feature(values), chosen).tolist() == [leaf(values[i]) for i in chosen]
    assert B.Walk(B.Tree()).leaves(B.by_feature(values), chosen).tolist() == [0] * len(chosen)
