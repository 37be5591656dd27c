"""Operators on small hand-built inputs, golden values and laws."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.hashing import drawn_below, seeded_hash, seeded_hash_value, unit_draw, unit_draw_value
from fraudlens.functions.vote import majority_vote
from fraudlens.operators import encoding as E
from fraudlens.operators import evaluation as V
from fraudlens.operators import profile as P
from fraudlens.operators import sampling as R
from fraudlens.operators.weights import class_weights, with_class_weights

TYPES = ["TRANSFER", "PAYMENT", "PAYMENT", "CASH_OUT", "CASH_OUT", "DEBIT", None]


def _types(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "txn_id bigint, type string")


def test_alphabetical_codes(spark):
    df = _types(spark, TYPES)
    enc = E.fit_category_encoder(df, "type", "type_code", E.ALPHABETICAL)
    out = E.encode_alphabetical(df, enc).orderBy("txn_id")
    assert [r.type_code for r in out.collect()] == [3, 2, 2, 0, 0, 1, -1]
    assert out.schema["type_code"].metadata == {}


def test_alphabetical_uses_code_point_order(spark):
    df = _types(spark, ["Cash_Out", "CASH_OUT", " CASH_IN", "Débit", "DEBIT"])
    enc = E.fit_category_encoder(df, "type", "type_code", E.ALPHABETICAL)
    assert enc.labels == sorted(["Cash_Out", "CASH_OUT", " CASH_IN", "Débit", "DEBIT"])


def test_frequency_codes(spark):
    df = _types(spark, TYPES[:-1])
    enc = E.fit_category_encoder(df, "type", "type_index", E.FREQUENCY)
    out = E.encode_by_frequency(df, enc).orderBy("txn_id")
    assert [r.type_index for r in out.collect()] == [3.0, 1.0, 1.0, 0.0, 0.0, 2.0]
    assert out.schema["type_index"].metadata["ml_attr"]["type"] == "nominal"


def test_frequency_null_gets_label_count(spark):
    df = _types(spark, TYPES)
    enc = E.fit_category_encoder(df, "type", "type_index", E.FREQUENCY)
    out = E.encode_by_frequency(df, enc).where(F.col("type").isNull()).collect()
    assert out[0].type_index == 4.0


def test_class_weights_small(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "isFraud int")
    w = class_weights(df)
    assert w.weights == {0: 0.625, 1: 2.5}
    weighted = with_class_weights(df, w).agg(F.sum("weight")).first()[0]
    assert weighted == pytest.approx(10.0)


def test_class_weights_missing_class_fails(spark):
    df = spark.createDataFrame([(0,)] * 5, "isFraud int")
    with pytest.raises(ValueError, match="no training rows"):
        class_weights(df)


def test_class_weights_golden(spark):
    df = spark.range(5083503 + 6593).select((F.col("id") < 6593).cast("int").alias("isFraud"))
    w = class_weights(df)
    assert w.weights[0] == pytest.approx(0.5006484701592583, rel=1e-15)
    assert w.weights[1] == pytest.approx(386.0227514030032, rel=1e-15)


def test_missing_counts_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert P.has_missing(df).first().any_missing is True
    assert P.non_null_counts(df).first().non_missing == 1
    empty = spark.createDataFrame([], "x double")
    assert P.has_missing(empty).first().any_missing is False
    assert P.row_count(empty).first().n == 0


def test_exact_split_seven_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "txn_id bigint")
    out = R.exact_split(df, "txn_id", 0.8, 42)
    counts = collections.Counter(r.split for r in out.collect())
    assert counts == {"train": 5, "test": 2}


def test_exact_split_equals_sort_and_cut(spark):
    keys = list(range(1000, 4000, 3))
    df = spark.createDataFrame([(k,) for k in keys], "txn_id bigint").repartition(5)
    got = {r.txn_id: r.split for r in R.exact_split(df, "txn_id", 0.8, 42).collect()}
    order = sorted(keys, key=lambda k: (seeded_hash_value(42, k), k))
    cut = int(0.8 * len(keys))
    want = {k: ("train" if i < cut else "test") for i, k in enumerate(order)}
    assert got == want


def test_hash_matches_python(spark):
    df = spark.createDataFrame([(7000013,), (0,), (-5,)], "txn_id bigint")
    got = [r.h for r in df.select(seeded_hash("22", "txn_id").alias("h")).collect()]
    assert got == [seeded_hash_value("22", k) for k in (7000013, 0, -5)]


def test_random_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "txn_id")
    a = {r.txn_id: r.split for r in R.random_split(df.repartition(7), "txn_id").collect()}
    b = {r.txn_id: r.split for r in R.random_split(df.coalesce(1), "txn_id").collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < share < 0.85


def test_bag_columns_laws():
    feats = ["type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFlaggedFraud"]
    for slot in range(50):
        chosen = R.bag_columns(feats, slot)
        assert 3 <= len(chosen) <= 7
        assert len(set(chosen)) == len(chosen)
        assert chosen == [f for f in feats if f in chosen]
        assert chosen == R.bag_columns(feats, slot)


def test_bag_rows_laws(spark):
    train = spark.range(20000).withColumnRenamed("id", "txn_id")
    bags = R.bag_rows(train, [0, 1, 2], "txn_id").cache()
    assert bags.groupBy("slot", "txn_id").count().where("count > 1").count() == 0
    for r in bags.groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.first("fraction").alias("f")).collect():
        assert 0.5 <= r.f <= 0.8
        sd = (20000 * r.f * (1 - r.f)) ** 0.5
        assert abs(r.n - 20000 * r.f) <= 4 * sd


@pytest.mark.parametrize("votes,expected", [([0, 1, 1], 1), ([1, 0, 0, 1], 1), ([0, 1, 1, 0], 0), ([], None),
                                            ([2, 1, 2, 1, 0], 2)])
def test_majority_vote_cases(spark, votes, expected):
    df = spark.createDataFrame([(votes,)], "votes array<int>")
    assert df.select(majority_vote("votes").alias("v")).first().v == expected


def _counter_vote(votes):
    counts = collections.Counter(votes)
    return counts.most_common(1)[0][0] if votes else None


def test_majority_vote_matches_counter_on_all_patterns(spark):
    import itertools

    patterns = [list(p) for p in itertools.product([0, 1, 2], repeat=4)]
    df = spark.createDataFrame([(p,) for p in patterns], "votes array<int>")
    got = [r.v for r in df.select(majority_vote("votes").alias("v")).collect()]
    assert got == [_counter_vote(p) for p in patterns]


def _scored(spark, tn, fp, fn, tp):
    cells = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame(cells, "label int, prediction int")


def test_degenerate_rates(spark):
    m = V.metrics(_scored(spark, 2, 0, 1, 0)).first()
    assert m.precision is None
    assert m.recall == 0 and m.f1 == 0 and m.fpr == 0 and m.tpr == 0 and m.specificity == 1


@pytest.mark.parametrize("cells,expected", [
    ((1271215, 9, 478, 1135), dict(accuracy=0.9996173901292938, f1=0.8233587232499092, fpr=7.0797908157806965e-06,
                                   precision=0.9921328671328671, recall=0.703657780533168,
                                   specificity=0.9999929202091842)),
    ((1270107, 797, 315, 1305), dict(accuracy=0.9991261461473419, f1=0.7012358946802796, fpr=0.0006271126694069733,
                                     precision=0.620837297811608, recall=0.8055555555555556,
                                     specificity=0.999372887330593)),
    ((759516, 511388, 5, 1615), dict(accuracy=0.598127029431272, f1=0.006276439257475862, fpr=0.40238129709246334,
                                     precision=0.0031481297380327213, recall=0.9969135802469136,
                                     specificity=0.5976187029075367)),
])
def test_golden_metrics(spark, cells, expected):
    tn, fp, fn, tp = cells
    counts = spark.range(1).select(*[F.lit(v).cast("bigint").alias(c) for c, v in zip(("tn", "fp", "fn", "tp"), cells)],
                                   F.lit(sum(cells)).cast("bigint").alias("n"))
    from fraudlens.functions.rates import rate_columns

    row = counts.select(*rate_columns()).first().asDict()
    for k, v in expected.items():
        assert row[k] == pytest.approx(v, rel=1e-12)


def test_confusion_matrix_all_cells(spark):
    cells = {(r.actual, r.predicted): r.n for r in V.confusion_matrix(_scored(spark, 3, 0, 0, 2)).collect()}
    assert cells == {(0, 0): 3, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_draws_compared_by_digits_equal_draws_compared_as_numbers(spark):
    keys = spark.range(2000)
    exact = unit_draw_value("s", 17)  # a share that one key meets exactly
    for share in (0.0, 0.25, exact, 0.6180339, 1.0):
        assert keys.where(drawn_below("s", "id", share) != (unit_draw("s", "id") < share)).count() == 0
    assert spark.range(1).select(drawn_below("s", F.lit(None), 1.0)).first()[0] is None
