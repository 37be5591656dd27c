"""Random forest, bagged forest and voting ensemble on the same test rows: what they share and what only one of them finds."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import encoding as E
from fraudlens.operators import models as M
from fraudlens.operators.ensemble import fit_spec, load_model_specs
from fraudlens.operators.sampling import TEST
from fraudlens.plans.ensemble_job import fit_ensemble
from fraudlens.plans.prepare import PreparedData, ensemble_job_data
from fraudlens.sources import tables
from fraudlens.storage import stage

APPROACHES = ["forest", "bagged", "voting"]


def agreement(scored: DataFrame, predictions: list[str], label: str = "label") -> DataFrame:
    """Rows per combination of label and predictions, each 0 or 1; combinations that never occur have 0."""
    columns = [label, *predictions]
    cells = scored.sparkSession.range(1 << len(columns)).select(
        *[F.shiftright("id", i).bitwiseAND(F.lit(1)).cast("int").alias(c) for i, c in enumerate(columns)])
    counts = scored.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return cells.join(counts, columns, "left").select(*columns, F.coalesce("n", F.lit(0)).alias("n"))


def _forest(spark: SparkSession, data_dir: str, data: PreparedData):
    """The 50-tree forest on the data's training rows, and the data; both with the type coded by frequency."""
    txns = tables.distinct_transactions(tables.txn_log(spark, data_dir).select(S.KEY, S.TYPE))
    encoder = E.fit_category_encoder(txns, S.TYPE, S.TYPE_INDEX, E.FREQUENCY)
    coded = replace(data, table=E.encode_by_frequency(data.table, encoder), encoder=encoder, feature_cols=list(S.TREE_FEATURES),
                    feature_names=S.MONEY_COLUMNS + [S.FLAG, S.TYPE])
    return fit_spec(load_model_specs(tables.model_specs(spark, data_dir))["forest_50"], coded.train_rows, weight_col=None), coded


def approach_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per label and predictions of the three approaches. Prints how long each took to fit and to score."""
    data = ensemble_job_data(spark, data_dir)
    scored = data.table.where(F.col("split") == TEST)
    for name in APPROACHES:
        start = time.perf_counter()
        if name == "forest":
            model, coded = _forest(spark, data_dir, data)
            model, rows = M.quiet(model, "prediction"), coded.test
        else:
            model, _ = fit_ensemble(spark, data_dir, {"bagged": "bagged_forest", "voting": "voting_preset"}[name], data=data)
            rows = data.assembled(scored)
        fitted = time.perf_counter()
        # each approach adds its column to the written rows of the one before, so nothing is joined or scored twice
        scored = stage(model.transform(rows).select(*scored.columns, F.col("prediction").cast("int").alias(name)), name)
        print(f"{name}: fitted in {fitted - start:.1f} s, scored in {time.perf_counter() - fitted:.1f} s")
    return agreement(scored, APPROACHES)
