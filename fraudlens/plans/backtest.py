"""Backtest of the scoring tree: each week is predicted from what had arrived before it began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import encoding as E
from fraudlens.operators import evaluation as V
from fraudlens.operators import models as M
from fraudlens.operators.ensemble import ModelSpec, fit_spec, load_model_specs
from fraudlens.operators.projection import complete_features
from fraudlens.plans.prepare import MODEL_INPUT_COLUMNS, staged_transactions
from fraudlens.sources import tables
from fraudlens.storage import placed

WEEK_HOURS = 168
_SCHEMA = ("week int, train_rows bigint, train_fraud bigint, n bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
           "accuracy double, precision double, recall double, specificity double, f1 double, fpr double, tpr double")


def _predicted(spec: ModelSpec, train: DataFrame, test: DataFrame, rows: int, fraud: int) -> DataFrame:
    """label and prediction of the test rows; type codes come from the training rows alone."""
    if fraud in (0, rows):  # nothing to tell apart
        return test.select("label", F.lit(int(fraud > 0)).alias("prediction"))
    encoder = E.fit_category_encoder(train, S.TYPE, S.TYPE_INDEX, E.FREQUENCY)
    features = lambda df: E.assemble_features(E.encode_by_frequency(df, encoder), S.TREE_FEATURES)
    return M.score(fit_spec(spec, features(placed(train, S.KEY)), weight_col=None), features(test), keep=("label",))


def backtest(txns: DataFrame, spec: ModelSpec) -> DataFrame:
    """One row per week with earlier rows to learn from. ``txns``: eligible transactions with label, step and ingest_ts.

    Later rows never matter to a week: it learns from earlier weeks' rows that
    had arrived before it began, and is tested on all of its own rows.
    """
    txns = txns.withColumn("week", F.floor((F.col(S.STEP) - 1) / WEEK_HOURS).cast("int"))
    out = []
    for week in [r.week for r in txns.select("week").distinct().orderBy("week").collect()]:
        begins = F.expr(f"timestamp_ntz'{S.STEP_ORIGIN}' + make_interval(0, 0, 0, 0, {week * WEEK_HOURS})")
        train = txns.where((F.col("week") < week) & (F.col(S.INGEST_TS) < begins))
        rows, fraud = train.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
        if rows:
            found = V.metrics(_predicted(spec, train, txns.where(F.col("week") == week), rows, fraud)).first()
            out.append((week, rows, fraud, *[found[c] for c in S.METRIC_COLUMNS]))
    return txns.sparkSession.createDataFrame(out, _SCHEMA)


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the plain tree would have caught each week's fraud."""
    spec = load_model_specs(tables.model_specs(spark, data_dir))["plain_tree"]
    txns = staged_transactions(spark, data_dir, [*MODEL_INPUT_COLUMNS, S.STEP, S.INGEST_TS])
    return backtest(txns.where(complete_features(txns)).withColumnRenamed(S.LABEL, "label"), spec)
