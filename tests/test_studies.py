"""Balanced training rows and agreement counts on small made-up tables, and laws that hold between the model studies."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.hashing import drawn_below, drawn_below_in_batches
from fraudlens.operators import sampling
from fraudlens.operators.ensemble import Member, ModelSpec, VotingEnsembleModel
from fraudlens.plans import approach_comparison, ensemble_job, forest_studies, tree_job


@pytest.mark.parametrize("few, many", [(7, 40), (5, 5), (1, 9)])
@pytest.mark.parametrize("rare", [0, 1])
def test_balanced_rows(spark, few, many, rare):
    table = spark.createDataFrame([(i, rare if i < few else 1 - rare) for i in range(few + many)], "txn_id long, label int")
    less = [r.txn_id for r in sampling.undersampled(table.repartition(3)).collect()]
    assert len(less) == len(set(less)) == 2 * few and set(range(few)) <= set(less)
    assert sorted(less) == sorted(r.txn_id for r in sampling.undersampled(table).collect())
    more = Counter(r.txn_id for r in sampling.oversampled(table).collect())
    assert len(more) == few + many and all(more[i] == 1 for i in range(few, few + many) if few != many)
    copies = [more[i] for i in range(few)]
    assert sum(copies) == many and max(copies) - min(copies) <= 1


def test_agreement_lists_every_combination(spark):
    rows = [(1, 0, 1), (1, 0, 1), (0, 0, 0)]
    got = {tuple(r)[:3]: r.n for r in approach_comparison.agreement(spark.createDataFrame(rows, "label int, a int, b int"), ["a", "b"]).collect()}
    assert len(got) == 8 and {k: n for k, n in got.items() if n} == Counter(rows)


def _counts(row) -> tuple:
    return row.n, row.tn, row.fp, row.fn, row.tp


def test_forest_studies_start_from_the_tree_jobs_forest(spark, sf0001):
    forest, = tree_job.tree_and_forest_study(spark, sf0001, models=("forest_100",)).collect()
    balance = {r.technique: r for r in forest_studies.class_imbalance_study(spark, sf0001).collect()}
    history = {r.model: r for r in forest_studies.account_history_study(spark, sf0001).collect()}
    assert set(balance) == {"none", "weights", "undersample", "oversample"} and set(history) == {"base", "history"}
    assert _counts(balance["none"]) == _counts(history["base"]) == _counts(forest)
    assert all((r.n, r.tn + r.fp) == (forest.n, forest.tn + forest.fp) for r in [*balance.values(), *history.values()])
    for name in "undersample", "oversample":
        assert balance[name].train_rows == 2 * balance[name].train_fraud
    assert balance["undersample"].train_fraud == balance["none"].train_fraud


def test_approaches_agree_with_their_own_studies(spark, sf0001):
    rows = approach_comparison.approach_comparison(spark, sf0001).collect()
    members = {r.slot: r for r in ensemble_job.bagged_forest_member_report(spark, sf0001).collect()}
    vote, = ensemble_job.bagged_forest_study(spark, sf0001).collect()
    cell = lambda label, prediction: sum(r.n for r in rows if (r.label, r.bagged) == (label, prediction))
    assert len(rows) == 16 and set(members) == set(range(-1, 50))
    assert _counts(members[-1]) == _counts(vote) == (sum(r.n for r in rows), cell(0, 0), cell(0, 1), cell(1, 0), cell(1, 1))
    for wrong in "fp", "fn":
        assert 25 * vote[wrong] <= sum(r[wrong] for slot, r in members.items() if slot >= 0)


def test_member_report_scores_each_test_row_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def label(n):
        seen.add(1)
        return int(n % 4 == 0)

    rows = spark.range(200).select(label("id").alias("label"))
    members = [Member(slot, ModelSpec(f"m{slot}", "tree"), [], None, 0, slot, constant=c) for slot, c in enumerate([1, 0, 1])]
    fitted = VotingEnsembleModel(members, []), SimpleNamespace(test=rows)
    monkeypatch.setattr(ensemble_job, "fit_ensemble", lambda *_: fitted)
    got = {r.slot: (r.model, r.n, r.tn, r.fp, r.fn, r.tp) for r in ensemble_job.member_metrics(spark, "").collect()}
    always, never = (200, 0, 150, 0, 50), (200, 150, 0, 50, 0)
    assert got == {0: ("m0", *always), 1: ("m1", *never), 2: ("m2", *always), -1: ("vote", *always)}
    assert seen.value == 200


def test_draws_in_batches_are_the_same(spark):
    keys = spark.createDataFrame([(k,) for k in [None, "", "é", *map(str, range(-50, 2000, 7)), *("7" * n for n in range(1, 130))]], "k string")
    for seed, share in (("42:bag:7", 0.6), ("x", 0.0), (3, 1.0), ("long" * 20, 0.5)):
        rows = keys.select(drawn_below(seed, "k", share).alias("one"), drawn_below_in_batches(seed, "k", share).alias("many")).collect()
        assert [r.one for r in rows] == [r.many for r in rows]
