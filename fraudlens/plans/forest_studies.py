"""What would make the 100-tree fraud forest better: other treatments of the rare class, or knowledge of the accounts' past.

Every variant is fitted with the tree job's settings and evaluated on that job's untouched test rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import models as M
from fraudlens.operators.account_history import HISTORY_FEATURES
from fraudlens.operators.ensemble import ModelSpec, fit_spec, load_model_specs
from fraudlens.operators.sampling import TRAIN, oversampled, undersampled
from fraudlens.operators.weights import class_weights, with_class_weights
from fraudlens.plans.accounts import account_history_features
from fraudlens.plans.forest_reports import FOREST
from fraudlens.plans.prepare import PreparedData, tree_job_data
from fraudlens.sources import tables
from fraudlens.storage import stage


def _forest(spark: SparkSession, data_dir: str) -> ModelSpec:
    return load_model_specs(tables.model_specs(spark, data_dir))[FOREST]


def imbalance_study(data: PreparedData, spec: ModelSpec) -> DataFrame:
    """Fit the model on the training rows as they are, weighted, undersampled and oversampled; one row of test metrics each."""
    spark = data.table.sparkSession
    rows = data.table.where(F.col("split") == TRAIN)
    techniques = {
        "none": rows,
        "weights": with_class_weights(rows, class_weights(rows, "label"), "label"),
        "undersample": undersampled(rows),
        "oversample": oversampled(rows),
    }
    models, sizes = {}, []
    for name, chosen in techniques.items():
        train = data.assembled(chosen)
        sizes.append((name, *train.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()))
        models[name] = fit_spec(replace(spec, class_weighted=name == "weights"), train)
    fitted_on = spark.createDataFrame(sizes, "technique string, train_rows bigint, train_fraud bigint")
    found = M.evaluate(models, data.test).withColumnRenamed("model", "technique")
    return fitted_on.join(found, "technique").select(*fitted_on.columns, *S.METRIC_COLUMNS)


def class_imbalance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the forest catch more fraud if the rare class is weighted, or the training rows are balanced?"""
    return imbalance_study(tree_job_data(spark, data_dir), _forest(spark, data_dir))


def account_history_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the forest catch more fraud if it knows what both accounts did in the past week?"""
    spec, base = _forest(spark, data_dir), tree_job_data(spark, data_dir)
    history = base.table.join(account_history_features(spark, data_dir), S.KEY)
    more = replace(base, table=stage(history, "with_history"), feature_cols=base.feature_cols + HISTORY_FEATURES,
                   feature_names=base.feature_names + HISTORY_FEATURES)
    results = []
    for name, data in ("base", base), ("history", more):
        results.append(M.evaluate({name: fit_spec(spec, data.train_rows, weight_col=None)}, data.test))
    return results[0].unionByName(results[1])
