"""The fraud tree's rules, applied to the rows by hand, cover each row once and predict what the tree predicts."""

from __future__ import annotations

from collections import Counter

from fraudlens import schema as S
from fraudlens.operators import models as M
from fraudlens.operators.ensemble import fit_spec, load_model_specs
from fraudlens.plans.prepare import tree_job_data
from fraudlens.plans.tree_rules import covered_rules
from fraudlens.sources import tables


def _meets(rule, row) -> bool:
    return row[S.TYPE] in rule.types and all(
        (b.above is None or row[b.feature] > b.above) and (b.up_to is None or row[b.feature] <= b.up_to) for b in rule.bounds)


def test_rules_cover_every_row_once(spark, odd):
    spec = load_model_specs(tables.model_specs(spark, odd))["plain_tree"]
    data = tree_job_data(spark, odd)
    model = fit_spec(spec, data.train, weight_col=None)
    rules = covered_rules(model, data).collect()
    predicted = {r[S.KEY]: r.prediction for r in M.score(model, data.assembled()).collect()}
    found = Counter()
    for row in data.table.collect():
        leaf, = [rule for rule in rules if _meets(rule, row)]
        assert leaf.prediction == predicted[row[S.KEY]]
        found[leaf.leaf, row["split"], row["label"]] += 1
    for r in rules:
        for split, rows, fraud in ("train", r.train_rows, r.train_fraud), ("test", r.test_rows, r.test_fraud):
            assert (found[r.leaf, split, 0], found[r.leaf, split, 1]) == (rows - fraud, fraud)
        assert r.train_rows > 0 and r.prediction in ({0, 1} if 2 * r.train_fraud == r.train_rows else {int(2 * r.train_fraud > r.train_rows)})
    assert len(rules) > 3 and None in {t for r in rules for t in r.types}
