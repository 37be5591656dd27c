"""The tree job: an unweighted MLlib decision tree and random forests.

Input: distinct transactions, type coded by frequency (a nominal feature),
rows with a missing money value left out, seeded hash split (seed 22,
80/20). Each model is fitted on the training rows, scored on the test rows
and evaluated in one aggregate. Settings come from the ``model_specs`` table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import evaluation as V
from fraudlens.operators import models as M
from fraudlens.operators import profile as P
from fraudlens.operators.ensemble import ModelSpec, fit_spec, load_model_specs
from fraudlens.operators.sampling import TEST
from fraudlens.plans.prepare import PreparedData, tree_job_data
from fraudlens.sources import tables

METRICS_SCHEMA = ("model string, n bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, "
                  "precision double, recall double, specificity double, f1 double, fpr double, tpr double")


def _predict_test(model, data: PreparedData) -> DataFrame:
    return M.score(model, data.test, keep=(S.KEY, "label"))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of an unweighted gini tree (depth 20, 32 bins)."""
    data = tree_job_data(spark, data_dir)
    model = M.decision_tree(data.train, max_depth=20, max_bins=32)
    return _predict_test(model, data)


def random_forest(spark: SparkSession, data_dir: str, num_trees: int = 100) -> DataFrame:
    """Test predictions of an unweighted gini forest (100 trees, depth 20)."""
    data = tree_job_data(spark, data_dir)
    model = M.random_forest(data.train_rows, num_trees=num_trees, max_depth=20, max_bins=32)
    return _predict_test(model, data)


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible row, train and test, scored by the tree fitted on train."""
    data = tree_job_data(spark, data_dir)
    model = M.decision_tree(data.train, max_depth=20, max_bins=32)
    return M.score(model, data.assembled(), keep=(S.KEY, "split", "label"))


CLASS_DISTRIBUTION_SQL = """
SELECT isFraud, count(*) AS n FROM (SELECT DISTINCT txn_id, isFraud FROM txn_log)
WHERE CAST('0x' || substr(md5('22:' || CAST(txn_id AS VARCHAR)), 1, 8) AS BIGINT) >= 3435973836
GROUP BY isFraud
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label in the test split (seed 22) of all distinct transactions."""
    from fraudlens.operators.sampling import random_split_expr

    txns = tables.distinct_transactions(tables.txn_log(spark, data_dir).select(S.KEY, S.LABEL))
    test = txns.where(random_split_expr(S.KEY, S.TRAIN_SHARE, S.RANDOM_SPLIT_SEED) == TEST)
    return P.class_distribution(test, S.LABEL)


def _fitted(spec: ModelSpec, data: PreparedData):
    return fit_spec(spec, data.train_rows if spec.family == "forest" else data.train, weight_col=None)


def _evaluate(name: str, model, data: PreparedData) -> dict:
    row = V.metrics(_predict_test(model, data)).first().asDict()
    return {"model": name, **row}


def tree_and_forest_study(spark: SparkSession, data_dir: str,
                          models: tuple[str, ...] = ("plain_tree", "forest_100"),
                          encoder_path: str | None = None) -> DataFrame:
    """Test confusion counts and rates of the plain tree and the 100-tree forest.

    Prints the test rows per label and where the fitted type encoder is saved
    (``encoder_path``, by default in the run's own folder), to code new data with.
    """
    specs = load_model_specs(tables.model_specs(spark, data_dir))
    data = tree_job_data(spark, data_dir)
    encoder_path = encoder_path or f"{data.folder}/type_encoder"
    data.encoder.save(encoder_path)
    counts = {row["label"]: row["n"] for row in test_label_counts(data).orderBy("label").collect()}
    print(f"test rows per label: {counts}; type encoder: {encoder_path}")
    rows = [_evaluate(name, _fitted(specs[name], data), data) for name in models]
    return spark.createDataFrame([tuple(r[c] for c in _COLS) for r in rows], METRICS_SCHEMA)


def test_label_counts(data: PreparedData) -> DataFrame:
    """Test rows per label (the job reports these before fitting)."""
    return P.class_distribution(data.table.where(F.col("split") == TEST), "label")


_COLS = ["model", *S.METRIC_COLUMNS]


def compare_models(spark: SparkSession, data_dir: str,
                   models: tuple[str, ...] = ("plain_tree", "forest_20", "forest_50", "forest_100")) -> DataFrame:
    """Fit, score and evaluate each model with its wall time in seconds."""
    specs = load_model_specs(tables.model_specs(spark, data_dir))
    data = tree_job_data(spark, data_dir)
    rows = []
    for name in models:
        start = time.perf_counter()
        result = _evaluate(name, _fitted(specs[name], data), data)
        result["seconds"] = time.perf_counter() - start
        rows.append(tuple(result[c] for c in _COLS + ["seconds"]))
    return spark.createDataFrame(rows, METRICS_SCHEMA + ", seconds double")
