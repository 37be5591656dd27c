"""Model fitting and scoring.

Every learner is distributed: trees aggregate per-node histograms on the
executors, and logistic models sum gradients there, so no fit ever gathers
rows on one machine. Single unweighted trees are MLlib's. Weighted trees and
forests grow together on the distinct rows of binned features, as its passes would
otherwise multiply with the trees and their depth.

Settings named after the single-machine originals are translated as follows:

* ``min_samples_split = s`` (no node under ``s`` rows splits) becomes
  ``minInstancesPerNode = ceil(s / 2)``: a split needs both children to hold
  at least ``ceil(s / 2)`` rows, so every split parent has at least ``s``.
  Weighted trees and forests take ``s`` as it is.
* depths above 30 are clamped to 30, MLlib's limit.
* logistic models keep the objective ``C * sum(w * logloss) + penalty`` on
  unscaled features and are fitted by the distributed Newton solver
  of ``fraudlens.operators.logistic``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.hashing import seeded_hash_value
from fraudlens.operators import evaluation as V
from fraudlens.operators.bagged_trees import BaggedTrees, TreeSettings, fit_bagged_trees
from fraudlens.operators.forest import ForestModel
from fraudlens.operators.logistic import PenalisedLogisticModel, fit_penalised_logistic

MAX_TREE_DEPTH = 30
DEFAULT_SEED = 42


def tree_depth(max_depth: int | None) -> int:
    """Depth as used: at most MLlib's 30; 5 when unset."""
    return min(int(max_depth), MAX_TREE_DEPTH) if max_depth is not None else 5


def min_instances(min_samples_split: int | None) -> int:
    """``minInstancesPerNode`` that keeps nodes under ``min_samples_split`` rows unsplit."""
    if min_samples_split is None or min_samples_split <= 2:
        return 1
    return int(math.ceil(min_samples_split / 2))


def _categorical_arity(df: DataFrame, features_col: str) -> int:
    """Largest category count among the vector's nominal attributes (0 if none)."""
    meta = df.schema[features_col].metadata.get("ml_attr", {})
    nominal = meta.get("attrs", {}).get("nominal", [])
    return max((len(a.get("vals", [])) or int(a.get("num_vals", 0)) for a in nominal), default=0)


def _bins(df: DataFrame, features_col: str, max_bins: int | None) -> int:
    """``max_bins`` (default 32), raised to the widest category count if needed."""
    return max(int(max_bins or 32), _categorical_arity(df, features_col))


def decision_tree(train: DataFrame, features_col: str = "features", label_col: str = "label",
                  impurity: str = "gini", max_depth: int | None = 20, max_bins: int | None = 32,
                  min_samples_split: int | None = None, weight_col: str | None = None,
                  seed: int = DEFAULT_SEED, prediction_col: str = "prediction", cache_node_ids: bool = False):
    """Fit one binary classification tree (optionally class-weighted).

    An unweighted tree is MLlib's; a weighted one is grown as in ``decision_trees``.
    ``cache_node_ids`` keeps each row's node between levels instead of walking
    the tree again; it pays for deep trees on large tables.
    """
    if weight_col:
        return decision_trees(train, [TreeOptions(impurity, max_depth, min_samples_split, weight_col)], features_col, label_col,
                              max_bins, prediction_col)[0]
    dt = DecisionTreeClassifier(
        featuresCol=features_col, labelCol=label_col, predictionCol=prediction_col,
        impurity=impurity, maxDepth=tree_depth(max_depth), maxBins=_bins(train, features_col, max_bins),
        minInstancesPerNode=min_instances(min_samples_split), seed=seed,
        cacheNodeIds=cache_node_ids, checkpointInterval=10,
    )
    return dt.fit(train)


def weighted_tree(train: DataFrame, impurity: str = "gini", max_depth: int | None = 20,
                  min_samples_split: int | None = 5, weight_col: str = "weight", **kw):
    """A class-weighted tree with a minimum split size."""
    return decision_tree(train, impurity=impurity, max_depth=max_depth,
                         min_samples_split=min_samples_split, weight_col=weight_col, **kw)


def _categories(df: DataFrame, features_col: str) -> dict[int, int]:
    """Number of categories of each nominal entry of the vector."""
    nominal = df.schema[features_col].metadata.get("ml_attr", {}).get("attrs", {}).get("nominal", [])
    return {int(a["idx"]): len(a.get("vals", [])) or int(a.get("num_vals", 0)) for a in nominal}


@dataclass(frozen=True)
class TreeOptions:
    """Settings of one tree among several that are fitted together; ``bag`` chooses its rows."""

    impurity: str = "gini"
    max_depth: int | None = 20
    min_samples_split: int | None = None
    weight_col: str | None = "weight"
    bag: Column | None = None


def _grown_trees(train: DataFrame, trees: Sequence[TreeOptions], features_col: str, label_col: str, max_bins: int | None,
                 key: str, forest_seed: int | None = None) -> BaggedTrees:
    bags = [F.lit(True) if t.bag is None else t.bag for t in trees]
    kinds = list(dict.fromkeys((t.weight_col, i if t.bag is not None else -1) for i, t in enumerate(trees)))
    of_class = [F.when((F.col(label_col) == c) & (bags[i] if i >= 0 else F.lit(True)), F.col(w) if w else F.lit(1.0)) for w, i in kinds for c in (0, 1)]
    total, width, *found = train.agg(F.count(F.lit(1)), F.max(F.size(vector_to_array(features_col))),
                                     *map(F.min, of_class), *map(F.max, of_class)).first()
    if not total:
        raise ValueError("trees need training rows")
    least, most = found[:len(of_class)], found[len(of_class):]
    if any(low != high for low, high in zip(least, most)):
        raise ValueError("these trees take one weight per class")
    weights = {kind: tuple(1.0 if w is None else float(w) for w in least[2 * i:2 * i + 2]) for i, kind in enumerate(kinds)}
    at_once = math.ceil(math.sqrt(width)) if forest_seed is not None and len(trees) > 1 else None
    settings = [TreeSettings(bags[i], tuple(range(width)), t.impurity, tree_depth(t.max_depth), t.min_samples_split or 2,
                             weights[t.weight_col, i if t.bag is not None else -1], at_once, seeded_hash_value(forest_seed, i))
                for i, t in enumerate(trees)]
    values = vector_to_array(features_col)
    rows = train.withColumns({"__values": values, "__key": F.col(key) if key in train.columns else F.xxhash64(values)})
    return fit_bagged_trees(rows, [F.col("__values")[i] for i in range(width)], settings, total, "__key", label_col,
                            int(max_bins or 32), forest_seed, _categories(train, features_col))


def decision_trees(train: DataFrame, trees: Sequence[TreeOptions], features_col: str = "features", label_col: str = "label",
                   max_bins: int | None = 32, prediction_col: str = "prediction", key: str = "txn_id") -> list[ForestModel]:
    """One class-weighted tree per setting, grown together in shared passes. No node under ``min_samples_split`` rows splits."""
    grown = _grown_trees(train, trees, features_col, label_col, max_bins, key)
    return [ForestModel(BaggedTrees([tree], grown.cuts, [n]), features_col, prediction_col) for tree, n in zip(grown.trees, grown.sizes)]


def random_forest(train: DataFrame, num_trees: int = 100, features_col: str = "features",
                  label_col: str = "label", impurity: str = "gini", max_depth: int | None = 20,
                  max_bins: int | None = 32, weight_col: str | None = None,
                  min_samples_split: int | None = None, seed: int = DEFAULT_SEED,
                  prediction_col: str = "prediction", key: str = "txn_id") -> ForestModel:
    """Breiman forest: bootstrap rows, a feature subset per node, averaged probabilities.

    Weights are those of the classes, so rows of one class must have the same
    one. ``key`` draws the rows that the cut points are taken from; without
    such a column the features themselves do.
    """
    tree = TreeOptions(impurity, max_depth, min_samples_split, weight_col)
    return ForestModel(_grown_trees(train, [tree] * int(num_trees), features_col, label_col, max_bins, key, seed), features_col, prediction_col)


PENALTY_L1_SHARE = {"l1": 1.0, "l2": 0.0}


def l1_share(penalty: str, l1_ratio: float | None = None) -> float:
    """Share of the L1 term in the penalty for 'l1', 'l2' or 'elasticnet'."""
    if penalty == "elasticnet":
        return 0.5 if l1_ratio is None else float(l1_ratio)
    if penalty in PENALTY_L1_SHARE:
        return PENALTY_L1_SHARE[penalty]
    raise ValueError(f"unknown penalty {penalty!r}")


def logistics(train: DataFrame, features: Sequence[str], settings: Sequence[tuple[str, float, float | None]],
              label_col: str = "label", weight_col: str | None | Sequence[str | None] = "weight",
              prediction_col: str = "prediction", **solver) -> list[PenalisedLogisticModel]:
    """One logistic regression per setting (penalty, C, l1_ratio), fitted together in shared passes.

    Each minimises ``C * sum(w * logloss) + penalty``. ``penalty``: 'l1' (sum
    of |b|), 'l2' (half the sum of b^2) or 'elasticnet' (``l1_ratio`` * l1 +
    (1 - ``l1_ratio``) * l2), on the unscaled feature columns; the intercept is
    not penalised. ``weight_col`` may list a column for each setting.
    """
    fits = fit_penalised_logistic(train, features, [(float(c), l1_share(penalty, ratio)) for penalty, c, ratio in settings],
                                  label=label_col, weight=weight_col, **solver)
    return [PenalisedLogisticModel(fit, prediction_col) for fit in fits]


def logistic(train: DataFrame, features: Sequence[str], penalty: str = "l2", c: float = 1.0,
             l1_ratio: float | None = None, **kw) -> PenalisedLogisticModel:
    """One logistic regression, as in ``logistics``."""
    return logistics(train, features, [(penalty, c, l1_ratio)], **kw)[0]


def logistic_l1(train: DataFrame, features: Sequence[str], c: float = 1.0, **kw):
    return logistic(train, features, penalty="l1", c=c, **kw)


def logistic_l2(train: DataFrame, features: Sequence[str], c: float = 1.0, **kw):
    return logistic(train, features, penalty="l2", c=c, **kw)


def logistic_elastic_net(train: DataFrame, features: Sequence[str], c: float = 1.0, l1_ratio: float = 0.5, **kw):
    return logistic(train, features, penalty="elasticnet", c=c, l1_ratio=l1_ratio, **kw)


def coefficients(spark: SparkSession, model: PenalisedLogisticModel,
                 feature_names: Sequence[str]) -> DataFrame:
    """``term, coefficient``: the intercept, then each feature in order."""
    rows = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(feature_names, model.coefficients)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def quiet(model, prediction_col: str = "prediction"):
    """A copy that emits only the prediction (no probability or raw vectors)."""
    m = model.copy()
    m.setPredictionCol(prediction_col)
    if isinstance(m, PenalisedLogisticModel):
        return m
    if hasattr(m, "setRawPredictionCol"):
        m.setRawPredictionCol("")
    if hasattr(m, "setProbabilityCol"):
        m.setProbabilityCol("")
    return m


def score(model, df: DataFrame, keep: Sequence[str] = ("txn_id", "label"),
          features_col: str = "features", prediction_col: str = "prediction") -> DataFrame:
    """Predict each row and keep ``keep`` beside an integer prediction.

    Scoring is a per-row projection (no shuffle); a row's prediction does not
    depend on the other rows scored with it.
    """
    m = quiet(model, prediction_col)
    m.setFeaturesCol(features_col)
    return m.transform(df).select(*keep, F.col(prediction_col).cast("int").alias(prediction_col))


def evaluate(models: Mapping[str, object], df: DataFrame, features_col: str = "features", label: str = "label") -> DataFrame:
    """Confusion counts and rates of every named model on the rows of ``df``, all from one pass over them."""
    predictions = {name: f"__prediction_{i}" for i, name in enumerate(models)}
    for name, column in predictions.items():
        scorer = quiet(models[name], column)
        scorer.setFeaturesCol(features_col)
        df = scorer.transform(df)
    return V.metrics_by(df.select(label, *predictions.values()), predictions, label)
