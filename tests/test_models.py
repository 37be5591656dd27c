"""Model fits: optimality of the logistic solver, quality floors and ensemble laws."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import evaluation as V
from fraudlens.operators import models as M
from fraudlens.operators.encoding import encode_by_frequency
from fraudlens.operators.ensemble import ModelSpec, Slot, VotingEnsemble
from fraudlens.plans import ensemble_job, tree_job
from fraudlens.plans.prepare import ensemble_job_data, tree_job_data
from logistic_reference import objective, solve


@pytest.fixture(scope="module")
def ens(spark, sf001):
    return ensemble_job_data(spark, sf001)


@pytest.fixture(scope="module")
def train_arrays(ens):
    pdf = ens.train.select(*S.ENSEMBLE_FEATURES, "label", "weight").toPandas()
    return pdf[S.ENSEMBLE_FEATURES].to_numpy(float), pdf["label"].to_numpy(float), pdf["weight"].to_numpy(float)


@pytest.mark.parametrize("penalty,share,c", [("l1", 1.0, 1.0), ("l2", 0.0, 1.0), ("elasticnet", 0.5, 1.0),
                                             ("l1", 1.0, 0.01), ("elasticnet", 0.5, 1000.0)])
def test_logistic_reaches_minimum(ens, train_arrays, penalty, share, c):
    X, y, w = train_arrays
    model = M.logistic(ens.train, ens.feature_cols, penalty=penalty, c=c, l1_ratio=0.5)
    b0, b = solve(X, y, w, c, share)
    best = objective(X, y, w, c, share, b0, b)
    got = objective(X, y, w, c, share, model.intercept, model.coefficients)
    assert (got - best) / abs(best) <= 1e-6


def test_logistic_fits_meet_the_optimality_conditions(ens, train_arrays):
    """At the minimum no gradient exceeds its penalty, in units of each feature's spread."""
    X, y, w = train_arrays
    settings = [(p, c, 0.5) for p in ("l1", "l2", "elasticnet") for c in (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)]
    spread = np.where(X.std(axis=0) > 0, X.std(axis=0), 1.0)
    for (penalty, c, ratio), model in zip(settings, M.logistics(ens.train, ens.feature_cols, settings)):
        b, share = model.coefficients, M.l1_share(penalty, ratio)
        wrong = w * (0.5 + 0.5 * np.tanh((model.intercept + X @ b) / 2) - y)
        gradient = wrong @ (X - X.mean(axis=0)) / spread + (1 - share) * b / spread / c
        limit = share / spread / c
        excess = np.where(b != 0, np.abs(gradient + limit * np.sign(b)), np.maximum(np.abs(gradient) - limit, 0))
        assert max(excess.max(), abs(wrong.sum())) <= 1e-6 * w.sum(), (penalty, c)


def test_logistic_fit_without_a_minimum_raises(ens):
    with pytest.raises(RuntimeError):
        M.logistic(ens.train, ens.feature_cols, penalty="l1", c=1000.0, max_iter=2)


def test_trees_do_not_depend_on_the_layout(spark, sf001):
    def predictions(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        data = tree_job_data(spark, sf001)
        return {r.txn_id: r.prediction for r in M.score(M.decision_tree(data.train), data.test).collect()}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert predictions(3) == predictions(13)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_balanced_weights_sum_to_half_per_class(ens):
    sums = {r.label: r.s for r in ens.train.groupBy("label").agg(F.sum("weight").alias("s")).collect()}
    n = ens.weights.total
    assert sums[0] == pytest.approx(n / 2) and sums[1] == pytest.approx(n / 2)


def test_tree_job_quality_floor(spark, sf001, tmp_path, capsys):
    path = str(tmp_path / "encoder")
    study = {r.model: r for r in tree_job.tree_and_forest_study(spark, sf001, encoder_path=path).collect()}
    tree = study["plain_tree"]
    assert f"{{0: {tree.tn + tree.fp}, 1: {tree.fn + tree.tp}}}" in capsys.readouterr().out
    encoder = StringIndexerModel.load(path)
    new = spark.createDataFrame([(encoder.labels[1],)], "type string")
    assert encode_by_frequency(new, encoder).first()[S.TYPE_INDEX] == 1.0
    for r in study.values():
        assert r.n == r.tn + r.fp + r.fn + r.tp
        assert r.tpr > r.fpr
        assert r.f1 > 0.4


def test_decision_tree_is_deterministic_and_row_independent(spark, sf001):
    data = tree_job_data(spark, sf001)
    model = M.decision_tree(data.train)
    all_rows = {r.txn_id: r.prediction for r in M.score(model, data.test).collect()}
    again = {r.txn_id: r.prediction for r in M.score(M.decision_tree(data.train), data.test).collect()}
    assert all_rows == again
    some = data.test.limit(7)
    alone = {r.txn_id: r.prediction for r in M.score(model, some).collect()}
    assert all(all_rows[k] == v for k, v in alone.items())


def test_weighted_tree_recall_above_fpr(spark, sf001):
    m = V.metrics(ensemble_job.weighted_tree(spark, sf001)).first()
    assert m.tpr > m.fpr


def test_one_member_ensemble_equals_member(spark, ens):
    spec = ModelSpec("t", "tree", impurity="gini", max_depth=6, min_samples_split=10, class_weighted=True)
    ensemble = VotingEnsemble([Slot(0, "t", False)], {"t": spec}, ens.feature_names, ens.feature_cols, seed=7)
    model = ensemble.fit(ens.train)
    voted = {r.txn_id: r.prediction for r in model.transform(ens.test).collect()}
    member = M.decision_tree(ens.train, max_depth=6, min_samples_split=10, weight_col="weight", seed=7)
    alone = {r.txn_id: float(r.prediction) for r in M.score(member, ens.test).collect()}
    assert voted == {k: int(v) for k, v in alone.items()}


def test_bagged_members_never_use_label_or_key(spark, ens):
    spec = ModelSpec("bag_tree", "tree", impurity="gini", max_depth=5, min_samples_split=5, class_weighted=True)
    slots = [Slot(i, "bag_tree", True) for i in range(4)]
    model = VotingEnsemble(slots, {"bag_tree": spec}, ens.feature_names, ens.feature_cols).fit(ens.train)
    for m in model.members:
        assert set(m.features) <= set(S.FEATURE_SOURCES)
        assert m.train_rows <= ens.weights.total
    votes = model.with_votes(ens.test).select("votes").collect()
    assert all(len(r.votes) == 4 for r in votes)


def test_vote_matches_counter_on_member_votes(spark, sf001):
    model, data = ensemble_job.fit_ensemble(spark, sf001, "voting_preset")
    scored = model.transform(data.test).select(S.KEY, "votes", "prediction").collect()
    votes = scored
    assert all(len(r.votes) == 25 and r.votes[15] == r.votes[16] for r in votes)
    predicted = {r.txn_id: int(r.prediction) for r in scored}
    for r in votes:
        assert predicted[r.txn_id] == collections.Counter(r.votes).most_common(1)[0][0]


def test_bagged_forest_study_laws(spark, sf001):
    r = ensemble_job.bagged_forest_study(spark, sf001).first()
    assert r.n == r.tn + r.fp + r.fn + r.tp
    assert r.tpr > r.fpr
    assert np.isfinite(r.accuracy)
