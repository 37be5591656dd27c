"""Running totals and the reports built on them, against plain Python on small made-up tables; backtest and importance laws."""

from __future__ import annotations

import bisect
import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.operators import running
from fraudlens.operators.ensemble import load_model_specs
from fraudlens.operators.projection import complete_features
from fraudlens.plans import backtest, forest_reports, monitoring
from fraudlens.sources import tables

NAN = float("nan")


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_of_a_large_group(spark, descending):
    """One group has most rows; its ranges lie in several partitions."""
    rng = random.Random(1)
    rows = [("big" if i % 10 else f"g{i % 7}", i, rng.randint(0, 9)) for i in rng.sample(range(5000), 2000)]
    table = spark.createDataFrame(rows, "g string, at int, n int").repartition(6)
    got = {(r.g, r["at"]): r.n_so_far for r in running.running_totals(table, ["n"], ["at"], ["g"], descending).collect()}
    want, sums = {}, {}
    for g, at, n in sorted(rows, key=lambda r: -r[1] if descending else r[1]):
        sums[g] = want[g, at] = sums.get(g, 0) + n
    assert got == want
    numbers = sorted((r["at"], r.number) for r in running.numbered(table, ["at"]).collect())
    assert [n for _, n in numbers] == list(range(1, 2001))


def test_score_curve_counts_every_threshold(spark):
    rng = random.Random(2)
    rows = [(rng.choice([0.0, 0.25, 0.5, 1.0, rng.random()]), int(rng.random() < 0.3)) for _ in range(400)]
    table = spark.createDataFrame(rows + [(None, 1), (0.5, None)], "score double, label int")
    got = {r.threshold: r for r in forest_reports.score_curve(table).collect()}
    assert set(got) == {s for s, _ in rows}
    for threshold, r in got.items():
        tp, fp = (sum(s >= threshold and y == c for s, y in rows) for c in (1, 0))
        positives = sum(y for _, y in rows)
        assert (r.alerts, r.tp, r.fp) == (tp + fp, tp, fp)
        assert r.recall == tp / positives and r.fpr == fp / (len(rows) - positives) and r.precision == tp / (tp + fp)


def _distance(a: list, b: list, ordered: bool) -> float | None:
    if not a or not b:
        return None
    share = lambda values, v: sum(x <= v if ordered else x == v for x in values) / len(values)
    gaps = [abs(share(a, v) - share(b, v)) for v in set(a + b)]
    return max(gaps) if ordered else sum(gaps) / 2


def test_drift_equals_brute_force(spark):
    rng = random.Random(3)
    def side(count, shift):
        return [(i, rng.choice(["PAYMENT", "payment", "DEBIT", None][shift:]), rng.choice([None, NAN, -0.0, 0.0, rng.gauss(shift, 1)]),
                 1.0, None, float(shift), rng.choice([1.0, 2.0]), i % 2) for i in range(count)]
    columns = f"{S.KEY} long, type string, " + ", ".join(f"{c} double" for c in S.MONEY_COLUMNS) + f", {S.FLAG} int"
    sides = side(150, 0), side(90, 1)
    frames = [spark.createDataFrame(rows, columns) for rows in sides]
    got = {r.feature: r for r in monitoring.drift(*frames).collect()}
    assert len(got) == 7
    for i, feature in enumerate(["type", *S.MONEY_COLUMNS, S.FLAG], 1):
        there = [[r[i] for r in rows if r[i] is not None and r[i] == r[i]] for rows in sides]
        assert got[feature].history_missing == pytest.approx(1 - len(there[0]) / 150)
        assert got[feature].incoming_missing == pytest.approx(1 - len(there[1]) / 90)
        assert got[feature].distance == (pytest.approx(_distance(*there, feature != "type")) if all(there) else None)
    swapped = {r.feature: r.distance for r in monitoring.drift(*frames[::-1]).collect()}
    assert swapped == {f: r.distance and pytest.approx(r.distance) for f, r in got.items()}


def _amounts(spark, amounts: list) -> DataFrame:
    """Transactions with these amounts; their other values are all alike."""
    columns = f"{S.KEY} long, type string, " + ", ".join(f"{c} double" for c in S.MONEY_COLUMNS) + f", {S.FLAG} int"
    return spark.createDataFrame([(i, "DEBIT", a, 1.0, 1.0, 1.0, 1.0, 0) for i, a in enumerate(amounts)], columns)


@pytest.mark.parametrize("shift", [0, 0.1, 2])
def test_drift_sorts_few_values(spark, monkeypatch, shift):
    """Only ranges that can hold the largest difference are counted by single values."""
    rng = random.Random(4)
    draw = lambda count, mean: [rng.choice([0.0, -0.0, 5.0, math.inf, -math.inf, *[rng.gauss(mean, 1) for _ in range(20)]]) for _ in range(count)]
    sides, sorted_rows = (draw(3000, 0), draw(2000, shift)), []
    totals = lambda df, *args: sorted_rows.append(df.where("feature = 'amount'").count()) or running.running_totals(df, *args)
    monkeypatch.setattr(monitoring, "running_totals", totals)
    monkeypatch.setattr(monitoring, "RANGE_WIDTH", 1 / 50)
    got = {r.feature: r.distance for r in monitoring.drift(*[_amounts(spark, s) for s in sides]).collect()}
    below = [sorted(s) for s in sides]
    assert got["amount"] == max(abs(bisect.bisect(below[0], v) / 3000 - bisect.bisect(below[1], v) / 2000) for s in sides for v in s)
    assert sorted_rows[0] < len(set(sides[0] + sides[1])) / 2


def test_drift_without_rows(spark):
    some, none = _amounts(spark, [1.0, None, NAN, 2.0]), _amounts(spark, [1.0]).where("false")
    got = {r.feature: tuple(r)[1:] for r in monitoring.drift(some, none).collect()}
    assert got == {f: (0.5 if f == "amount" else 0.0, None, None) for f in ["type", *S.MONEY_COLUMNS, S.FLAG]}
    assert monitoring.drift(none, none).count() == 0


def test_shuffled_features_use_every_value_once(spark):
    rows = [(i, i % 2, float(i), float(i % 3), 7.0) for i in range(120)]
    table = spark.createDataFrame(rows, "txn_id long, label int, a double, b double, c double")
    shuffled = lambda df: {(r.feature, r.txn_id): (r.a, r.b, r.c) for r in forest_reports.shuffled_features(
        df, ["a", "b", "c"], ["A", "B", "C"]).collect()}
    got = shuffled(table)
    assert got == shuffled(table.repartition(7)) and len(got) == 4 * 120
    for f, feature in enumerate("ABC"):
        assert sorted(v[f] for k, v in got.items() if k[0] == feature) == sorted(r[f + 2] for r in rows)
        for i in range(120):
            assert [v for j, v in enumerate(got[feature, i]) if j != f] == [v for j, v in enumerate(rows[i][2:]) if j != f]
    assert all(got["none", i] == rows[i][2:] for i in range(120))
    assert sum(got["A", i][0] != i for i in range(120)) > 100


def test_later_weeks_do_not_change_a_backtest(spark, sf0001):
    spec = load_model_specs(tables.model_specs(spark, sf0001))["plain_tree"]
    txns = tables.distinct_transactions(tables.txn_log(spark, sf0001)).withColumnRenamed(S.LABEL, "label")
    txns = txns.where(complete_features(txns))
    whole = {r.week: r for r in backtest.backtest(txns, spec).collect()}
    early = {r.week: r for r in backtest.backtest(txns.where(F.col(S.STEP) <= 3 * backtest.WEEK_HOURS), spec).collect()}
    assert set(early) == {1, 2} and all(whole[w] == r for w, r in early.items())
    assert max(whole) > 2 and all(r.n == r.tn + r.fp + r.fn + r.tp for r in whole.values())
