"""Scoring new transactions with an encoder and tree fitted on the whole history.

The fitted frequency encoder and the plain tree are saved with the standard
``pyspark.ml`` writers, so batch and streaming scoring load the same models.
A transaction is 'unseen_type' when its type is NULL or unknown to the
encoder, 'missing_feature' when a money value is NULL or NaN, else
'scored'. Scoring is a per-row projection: a row's prediction never depends
on the other rows scored with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import encoding as E
from fraudlens.operators import models as M
from fraudlens.operators.ensemble import fit_spec, load_model_specs
from fraudlens.operators.projection import complete_features
from fraudlens.plans.prepare import staged_transactions
from fraudlens.sources import tables
from fraudlens.storage import placed, run_dir

SCORED, UNSEEN, MISSING = "scored", "unseen_type", "missing_feature"


@dataclass
class SavedScorer:
    """Paths of a saved encoder and tree."""

    encoder_path: str
    model_path: str

    def load(self) -> tuple[StringIndexerModel, DecisionTreeClassificationModel]:
        return StringIndexerModel.load(self.encoder_path), DecisionTreeClassificationModel.load(self.model_path)


def fit_scorer(spark: SparkSession, data_dir: str, model_dir: str, model_name: str = "plain_tree") -> SavedScorer:
    """Fit the frequency encoder and ``model_name`` on all eligible history; save both in ``model_dir``, which must hold neither yet."""
    spec = load_model_specs(tables.model_specs(spark, data_dir))[model_name]
    txns = staged_transactions(spark, data_dir, folder=f"{model_dir}/stage")
    encoder = E.fit_category_encoder(txns, S.TYPE, S.TYPE_INDEX, E.FREQUENCY)
    coded = E.encode_by_frequency(txns, encoder)
    eligible = coded.where(complete_features(coded)).withColumnRenamed(S.LABEL, "label")
    model = fit_spec(spec, E.assemble_features(placed(eligible, S.KEY), S.TREE_FEATURES), weight_col=None)
    saved = SavedScorer(f"{model_dir}/encoder", f"{model_dir}/tree")
    encoder.save(saved.encoder_path)
    model.save(saved.model_path)
    return saved


def score_transactions(df: DataFrame, encoder: StringIndexerModel, model) -> DataFrame:
    """``txn_id, step, type, status, prediction`` for each row of ``df``.

    Rows that cannot be scored get placeholder features so one projection
    scores every row; their prediction is then set to NULL.
    """
    known = F.col(S.TYPE).isin(list(encoder.labels)) if encoder.labels else F.lit(False)
    complete = complete_features(df)
    status = (F.when(F.col(S.TYPE).isNull() | ~known, F.lit(UNSEEN))
              .when(~complete, F.lit(MISSING)).otherwise(F.lit(SCORED)))
    staged = df.withColumn("status", status)
    filled = staged.select(
        S.KEY, S.STEP, S.TYPE, "status",
        *[F.when(F.col("status") == SCORED, F.col(c)).otherwise(F.lit(0.0)).alias(c) for c in S.MONEY_COLUMNS],
        F.coalesce(F.col(S.FLAG), F.lit(0)).alias(S.FLAG))
    coded = E.encode_by_frequency(filled, encoder)
    scored = M.score(model, E.assemble_features(coded, S.TREE_FEATURES), keep=(S.KEY, S.STEP, S.TYPE, "status"))
    return scored.withColumn("prediction", F.when(F.col("status") == SCORED, F.col("prediction")))


def score_incoming_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score each distinct incoming transaction and write the predictions table."""
    folder = output_dir or run_dir(spark, "score_incoming")
    saved = fit_scorer(spark, data_dir, f"{folder}/model")
    encoder, model = saved.load()
    incoming = tables.distinct_transactions(tables.txn_incoming(spark, data_dir))
    path = f"{folder}/predictions"
    score_transactions(incoming, encoder, model).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
