"""The ensemble job: class-weighted trees and logistic models, voting and bagging.

Input: distinct transactions, type coded alphabetically (a plain number,
first feature), rows with a missing money value left out, exact split
(seed 42, 80/20) over those rows, balanced class weights from the training
rows (computed once, never per bag). Model settings come from the
``model_specs`` table and ensemble membership from ``ensemble_slots``.

Every fit is a distributed job over the staged training rows; weighted trees
grow together, and logistic models share their passes; scoring and voting are per-row
projections of the test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.functions.vote import majority_vote
from fraudlens.operators import evaluation as V
from fraudlens.operators import models as M
from fraudlens.operators.ensemble import (
    INDEPENDENT, ORIGINAL, VotingEnsemble, VotingEnsembleModel, fit_logistic_specs, fit_spec, fit_weighted_trees,
    load_model_specs, load_slots,
)
from fraudlens.operators.sampling import TRAIN
from fraudlens.plans.prepare import PreparedData, ensemble_job_data
from fraudlens.sources import tables
from fraudlens.storage import stage

COUNTS_RATES_SCHEMA = ("n bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, "
                  "precision double, recall double, specificity double, f1 double, fpr double, tpr double")
METRICS_SCHEMA = "model string, " + COUNTS_RATES_SCHEMA
_COUNTS = ["n", "tn", "fp", "fn", "tp"]
_RATES = ["accuracy", "precision", "recall", "specificity", "f1", "fpr", "tpr"]

# Coefficient names: the alphabetical type code, then the numeric features.
COEFFICIENT_TERMS = [S.TYPE_CODE] + S.MONEY_COLUMNS + [S.FLAG]


def _specs(spark, data_dir):
    return load_model_specs(tables.model_specs(spark, data_dir))


def _predict(model, data: PreparedData) -> DataFrame:
    return M.score(model, data.test, keep=(S.KEY, "label"))


def weighted_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the class-weighted bag_tree (gini, depth 20, min split 5)."""
    spec = _specs(spark, data_dir)["bag_tree"]
    data = ensemble_job_data(spark, data_dir)
    model = fit_spec(spec, data.train)
    return _predict(model, data)


def _logistic_coefficients(spark, data_dir, penalty: str, c: float = 1.0, l1_ratio=None) -> DataFrame:
    data = ensemble_job_data(spark, data_dir)
    model = M.logistic(data.train, data.feature_cols, penalty=penalty, c=c, l1_ratio=l1_ratio)
    return M.coefficients(spark, model, COEFFICIENT_TERMS)


def logistic_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-weighted L1 logistic model at C = 1."""
    return _logistic_coefficients(spark, data_dir, "l1")


def logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-weighted L2 logistic model at C = 1."""
    return _logistic_coefficients(spark, data_dir, "l2")


def logistic_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-weighted elastic-net logistic model (l1_ratio 0.5) at C = 1."""
    return _logistic_coefficients(spark, data_dir, "elasticnet", l1_ratio=0.5)


def _fit_and_evaluate(spark, data: PreparedData, specs, names, parallelism: int = 8) -> dict[str, dict]:
    """Fit each named spec alone on all training rows and evaluate it on the test rows."""
    from concurrent.futures import ThreadPoolExecutor

    chosen, train = [specs[n] for n in names], data.train_rows
    models = fit_weighted_trees(chosen, train) | fit_logistic_specs(chosen, data.train, data.feature_cols)
    alone = [n for n in names if n not in models]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models |= zip(alone, pool.map(lambda n: fit_spec(specs[n], train if specs[n].family == "forest" else data.train), alone))
    return {row["model"]: {**row.asDict(), "model": models[row["model"]]} for row in M.evaluate(models, data.test).collect()}


def weighted_tree_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight class-weighted tree settings, each with its test metrics."""
    specs = _specs(spark, data_dir)
    names = sorted((n for n, s in specs.items() if n.startswith("dtc")), key=lambda n: int(n[3:]))
    data = ensemble_job_data(spark, data_dir)
    results = _fit_and_evaluate(spark, data, specs, names)
    rows = [(n, specs[n].impurity, M.tree_depth(specs[n].max_depth), *[results[n][c] for c in _COUNTS + _RATES])
            for n in names]
    return spark.createDataFrame(rows, "model string, impurity string, max_depth int, " + COUNTS_RATES_SCHEMA)


def logistic_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 class-weighted logistic settings with sparsity and test metrics."""
    specs = _specs(spark, data_dir)
    names = sorted((n for n, s in specs.items() if s.family == "logistic"), key=lambda n: int(n[2:]))
    data = ensemble_job_data(spark, data_dir)
    results = _fit_and_evaluate(spark, data, specs, names)
    rows = []
    for n in names:
        coefs = results[n]["model"].coefficients
        nonzero = int(sum(abs(v) > 1e-12 for v in coefs))
        rows.append((n, specs[n].penalty, float(specs[n].c), nonzero, *[results[n][c] for c in _COUNTS + _RATES]))
    return spark.createDataFrame(
        rows, "model string, penalty string, c double, nonzero int, " + COUNTS_RATES_SCHEMA)


def model_comparison_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model setting fitted alone on one split, with its test metrics."""
    specs = _specs(spark, data_dir)
    data = ensemble_job_data(spark, data_dir)
    names = list(specs)
    results = _fit_and_evaluate(spark, data, specs, names)
    rows = [(n, specs[n].family, *[results[n][c] for c in _COUNTS + _RATES]) for n in names]
    return spark.createDataFrame(rows, "model string, family string, " + COUNTS_RATES_SCHEMA)


# ------------------------------------------------------------------ ensembles


def fit_ensemble(spark: SparkSession, data_dir: str, ensemble: str, sampling: str = INDEPENDENT,
                 parallelism: int = 8, data: PreparedData | None = None) -> tuple[VotingEnsembleModel, PreparedData]:
    """Fit the named ensemble of ``ensemble_slots`` on the ensemble job's data (prepared here unless given)."""
    specs = _specs(spark, data_dir)
    slots = load_slots(tables.ensemble_slots(spark, data_dir), ensemble)
    data = data or ensemble_job_data(spark, data_dir)
    estimator = VotingEnsemble(slots, specs, data.feature_names, data.feature_cols, key=S.KEY, seed=S.EXACT_SPLIT_SEED,
                               parallelism=parallelism, sampling=sampling)
    return estimator.fit(data.train_rows), data


def fit_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each voting-preset member trained on: rows and feature count."""
    model, _ = fit_ensemble(spark, data_dir, "voting_preset")
    return model.summary(spark).select("slot", "model_name", "family", "train_rows", "n_features")


def member_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voting-preset member's prediction per test row, in slot order."""
    model, data = fit_ensemble(spark, data_dir, "voting_preset")
    return model.with_votes(data.test).select(S.KEY, "label", "votes")


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of the voting preset per test row."""
    model, data = fit_ensemble(spark, data_dir, "voting_preset")
    return model.transform(data.test).select(S.KEY, "label", F.col("prediction").cast("int"))


def _member_metrics(spark: SparkSession, data_dir: str, ensemble: str) -> DataFrame:
    """Test metrics of each member and, as slot -1, of the vote.

    Test rows are counted per label and array of votes first, which needs one
    pass through the members. These arrays are few, as members mostly agree;
    only they are voted on and unpivoted.
    """
    model, data = fit_ensemble(spark, data_dir, ensemble)
    counted = stage(model.with_votes(data.test).groupBy("label", "votes").agg(F.count(F.lit(1)).alias("rows")), "counted_votes")
    names = spark.createDataFrame([(m.slot, m.spec.model_name) for m in model.members] + [(-1, "vote")],
                                  "slot int, model string")
    per_slot = counted.select("label", "rows", F.posexplode("votes").alias("slot", "p"))
    slot_metrics = V.metrics(per_slot, "label", "p", by=["slot"], rows="rows")
    voted = counted.withColumn("prediction", majority_vote("votes"))
    vote_metrics = V.metrics(voted, "label", "prediction", rows="rows").select(F.lit(-1).alias("slot"), "*")
    both = slot_metrics.unionByName(vote_metrics)
    return (both.join(F.broadcast(names), "slot")
            .select("slot", "model", *_COUNTS, *_RATES))


def member_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of each voting-preset member and of the vote."""
    return _member_metrics(spark, data_dir, "voting_preset")


def bagged_forest_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of each tree of the bagged forest and of the vote."""
    return _member_metrics(spark, data_dir, "bagged_forest")


def _study_row(spark, name: str, model: VotingEnsembleModel, data: PreparedData) -> DataFrame:
    scored = model.transform(data.test)
    return V.metrics(scored).select(F.lit(name).alias("model"), *_COUNTS, *_RATES)


def voting_ensemble_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the 25-slot voting preset's majority vote on the test rows."""
    model, data = fit_ensemble(spark, data_dir, "voting_preset")
    return _study_row(spark, "voting_preset", model, data)


def bagged_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of 50 class-weighted trees on random row and feature bags."""
    model, data = fit_ensemble(spark, data_dir, "bagged_forest")
    return model.transform(data.test).select(S.KEY, "label", F.col("prediction").cast("int"))


def bagged_forest_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ensemble job end to end: reports class weights and members, returns test metrics."""
    model, data = fit_ensemble(spark, data_dir, "bagged_forest")
    w = data.weights.weights
    print(f"class weights: {{0: {w[0]!r}, 1: {w[1]!r}}}; members: {len(model.members)}")
    return _study_row(spark, "bagged_forest", model, data)


def bagged_forest_original_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bagged forest with nested row bags and with-replacement column draws.

    Row bags share one seeded draw per transaction (a smaller bag lies inside
    a larger one) and each slot draws 3 to 8 names with replacement from the
    seven features plus the label, discarding label draws; a slot left with
    no feature predicts the weighted majority class of its bag.
    """
    model, data = fit_ensemble(spark, data_dir, "bagged_forest", sampling=ORIGINAL)
    return _study_row(spark, "bagged_forest_original", model, data)
