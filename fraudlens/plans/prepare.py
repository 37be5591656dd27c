"""Model-ready data for the two jobs, computed once per run.

Both jobs start from the distinct transactions of the history (re-deliveries
are identical copies). That deduplicated projection is written once to the
shared folder and read back, so the encoder fit, the split's threshold
passes and every model fit scan a compact columnar table instead of
re-running the deduplication shuffle.

* tree job: type coded by frequency (nominal), rows with a missing money
  value left out, seeded hash split (seed 22, 80/20), features with the type
  index last, no weights.
* ensemble job: type coded alphabetically (plain number, first), rows with a
  missing money value left out, exact split (seed 42, 80/20) over those rows,
  balanced class weights from the training rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import encoding as E
from fraudlens.operators.projection import complete_features
from fraudlens.operators.sampling import TEST, TRAIN, exact_cut, random_split_expr
from fraudlens.operators.weights import ClassWeights, class_weights, with_class_weights
from fraudlens.sources import tables
from fraudlens.storage import placed, run_dir, stage

MODEL_INPUT_COLUMNS = [S.KEY, S.TYPE, *S.MONEY_COLUMNS, S.FLAG, S.LABEL]


def staged_transactions(spark: SparkSession, data_dir: str, columns=None, folder: str | None = None) -> DataFrame:
    """Distinct transactions of the history, written once and read back."""
    cols = list(columns or MODEL_INPUT_COLUMNS)
    txns = tables.distinct_transactions(tables.txn_log(spark, data_dir).select(*cols))
    return stage(txns, "transactions", folder or run_dir(spark, "prepare"))


@dataclass
class PreparedData:
    """A staged model table with its split and the fitted type encoder.

    ``table`` has the key, ``label``, the raw type, the feature columns,
    ``split`` and (for the ensemble job) ``weight``.
    """

    table: DataFrame
    encoder: StringIndexerModel
    feature_cols: list[str]
    feature_names: list[str]
    weights: ClassWeights | None = None
    folder: str | None = None

    def assembled(self, df: DataFrame | None = None) -> DataFrame:
        return E.assemble_features(self.table if df is None else df, self.feature_cols)

    @property
    def train(self) -> DataFrame:
        """Training rows in a layout that does not depend on the cluster."""
        return self.assembled(placed(self.table.where(F.col("split") == TRAIN), S.KEY))

    @property
    def train_rows(self) -> DataFrame:
        """Training rows as they lie, for fits that give the same model in any layout."""
        return self.assembled(self.table.where(F.col("split") == TRAIN))

    @property
    def test(self) -> DataFrame:
        return self.assembled(self.table.where(F.col("split") == TEST))

    def persisted_train(self) -> DataFrame:
        """Training rows kept for repeated fits; unpersist after."""
        return self.train.persist(StorageLevel.MEMORY_AND_DISK)


def tree_job_data(spark: SparkSession, data_dir: str, seed=S.RANDOM_SPLIT_SEED,
                  train: float = S.TRAIN_SHARE) -> PreparedData:
    """Frequency-coded type, eligible rows, seeded hash split."""
    folder = run_dir(spark, "tree_job")
    txns = staged_transactions(spark, data_dir, folder=folder)
    encoder = E.fit_category_encoder(txns, S.TYPE, S.TYPE_INDEX, E.FREQUENCY)
    coded = E.encode_by_frequency(txns, encoder)
    table = (coded.where(complete_features(coded))
             .withColumn("split", random_split_expr(S.KEY, train, seed))
             .withColumnRenamed(S.LABEL, "label"))
    names = S.MONEY_COLUMNS + [S.FLAG, S.TYPE]
    return PreparedData(table, encoder, list(S.TREE_FEATURES), names, folder=folder)


def ensemble_job_data(spark: SparkSession, data_dir: str, seed=S.EXACT_SPLIT_SEED,
                      train: float = S.TRAIN_SHARE, eligible_only: bool = True) -> PreparedData:
    """Alphabetical type code first, eligible rows, exact split, class weights."""
    folder = run_dir(spark, "ensemble_job")
    txns = staged_transactions(spark, data_dir, folder=folder)
    encoder = E.fit_category_encoder(txns, S.TYPE, S.TYPE_CODE, E.ALPHABETICAL)
    coded = E.encode_alphabetical(txns, encoder)
    if eligible_only:
        coded = coded.where(complete_features(coded))
    cut = exact_cut(coded, S.KEY, train, seed)
    split = coded.withColumn("split", cut.expr(S.KEY, seed)).withColumnRenamed(S.LABEL, "label")
    weights = class_weights(split.where(F.col("split") == TRAIN), "label")
    table = stage(with_class_weights(split, weights, "label"), "model_table", folder)  # fits read it dozens of times
    return PreparedData(table, encoder, list(S.ENSEMBLE_FEATURES), list(S.FEATURE_SOURCES), weights, folder)
