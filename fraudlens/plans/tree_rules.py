"""The tree job's fraud tree as rules, each with the transactions and frauds it covers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators.ensemble import fit_spec, load_model_specs
from fraudlens.operators.sampling import TEST, TRAIN
from fraudlens.operators.tree_rules import leaf_rules
from fraudlens.plans.prepare import PreparedData, tree_job_data
from fraudlens.sources import tables

RULES_SCHEMA = ("leaf int, types array<string>, bounds array<struct<feature:string,above:double,up_to:double>>, prediction int, "
                "train_rows bigint, train_fraud bigint, test_rows bigint, test_fraud bigint")


def covered_rules(model, data: PreparedData) -> DataFrame:
    """One row per leaf: admitted types, limits of the numbers, prediction, and rows and frauds of each split.

    Types are listed as stored, null among them, as far as rows of ``data``
    have them. All rows are counted in one pass; only the tree, the types and
    the counts per leaf are gathered.
    """
    spark = data.table.sparkSession
    scorer = model.copy()
    scorer.setLeafCol("leaf")
    part = lambda name, fraud: F.count_if((F.col("split") == name) & (F.col("label") >= int(fraud)))
    counts = {int(r.leaf): tuple(r)[1:] for r in scorer.transform(data.assembled()).groupBy("leaf").agg(
        part(TRAIN, False), part(TRAIN, True), part(TEST, False), part(TEST, True)).collect()}
    types = [(r[0], int(r[1])) for r in data.table.select(S.TYPE, S.TYPE_INDEX).distinct().collect()]
    finite = lambda value: value if math.isfinite(value) else None
    rows = []
    for rule in leaf_rules(model, data.feature_names):
        admitted = rule.categories.get(S.TYPE)
        rows.append((rule.leaf, [name for name, index in types if admitted is None or index in admitted],
                     [(name, *map(finite, rule.bounds[name])) for name in data.feature_names if name in rule.bounds],
                     rule.prediction, *counts.get(rule.leaf, (0, 0, 0, 0))))
    return spark.createDataFrame(rows, RULES_SCHEMA)


def fraud_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable rules of the plain fraud tree, for analysts to check and reuse."""
    spec = load_model_specs(tables.model_specs(spark, data_dir))["plain_tree"]
    data = tree_job_data(spark, data_dir)
    return covered_rules(fit_spec(spec, data.train, weight_col=None), data)
