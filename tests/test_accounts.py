"""Account histories and money trails against plain Python on small made-up tables with a dominant account, and laws on real tables."""

from __future__ import annotations

import math
import random

import pytest

from fraudlens.operators.account_history import received_before, sent_before, with_account_history
from fraudlens.operators.money_trail import money_trail
from fraudlens.plans import accounts, monitoring

SCHEMA = "txn_id long, step int, nameOrig string, nameDest string, amount double, isFraud int"


def _transactions(seed: int, count: int, steps: int, names: int, fraud: float) -> list[tuple]:
    rng = random.Random(seed)
    name = lambda: "hot" if rng.random() < 0.3 else f"a{rng.randrange(names)}"
    amount = lambda: rng.choice([None, math.nan, 0.0, float(rng.randint(1, 99))])
    return [(i, rng.randint(1, steps), name(), None if rng.random() < 0.05 else name(), amount(), int(rng.random() < fraud))
            for i in range(count)]


@pytest.mark.parametrize("hours", [1, 5, 40])
def test_account_history_equals_brute_force(spark, hours):
    rows = _transactions(hours, 300, 30, 12, 0)
    got = {r.txn_id: r for r in with_account_history(spark.createDataFrame(rows, SCHEMA).repartition(5), hours).collect()}
    assert len(got) == len(rows)
    for key, step, sender, receiver, *_ in rows:
        past = [r for r in rows if step - hours <= r[1] < step]
        sent = [r[4] for r in past if r[2] == sender]
        senders = [r[2] for r in past if r[3] == receiver and receiver is not None]
        r = got[key]
        assert (r.sent, r.received, r.senders) == (len(sent), len(senders), len(set(senders)))
        assert r.sent_amount == sum(a for a in sent if a is not None and a == a)


def test_account_history_without_sender_or_step(spark):
    """A sender without a step is one of the receiver's senders up to the sender's next transaction."""
    rows = [(1, 1, None, "x", 1.0, 0), (2, 3, None, "x", 1.0, 0), (3, 9, "a", "x", 1.0, 0), (4, None, "a", "x", 1.0, 0),
            (5, None, "b", "x", 1.0, 0), (6, 10, "a", None, 1.0, 0), (7, 20, "a", "x", 1.0, 0), (8, 2, "c", "x", None, 0)]
    got = {r.txn_id: (r.sent, r.sent_amount, r.received, r.senders)
           for r in with_account_history(spark.createDataFrame(rows, SCHEMA), 5).collect()}
    assert got == {1: (None, None, 0, 1), 2: (None, None, 2, 3), 3: (0, 0.0, 0, 1), 4: (None, None, 0, 0),
                   5: (None, None, 0, 0), 6: (1, 1.0, 0, 0), 7: (0, 0.0, 0, 0), 8: (0, 0.0, 1, 2)}


def test_histories_hold_only_steps_with_earlier_transactions(spark):
    """Steps without a history would only be carried to the transactions to say so."""
    rows = [(1, 1, "a", "x", 1.0, 0), (2, 2, "a", "x", 1.0, 0), (3, 9, "a", "x", 1.0, 0), (4, 3, "b", "x", 1.0, 0), (5, 5, "c", "y", 1.0, 0)]
    txns = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, sent_before(txns, 5).collect())) == [("a", 2, 1, 1.0)]
    assert sorted(map(tuple, received_before(txns, 5).collect())) == [("x", 2, 1, 1), ("x", 3, 2, 1)]


def _trail(rows: list[tuple]) -> dict:
    """Follow transactions in order of their steps, keeping the fewest hops with which each ends a trail."""
    ends, best = {}, {}
    for row in sorted(rows, key=lambda r: r[1]):
        _, step, sender, receiver, _, fraud = row
        if receiver is None:
            continue
        before = [hops for at, hops in best.get(sender, []) if at < step]
        hops = 1 if fraud else min(before) + 1 if before else None
        if hops:
            best.setdefault(receiver, []).append((step, hops))
            ends.setdefault(receiver, []).append(row)
    result = {}
    for account, found in ends.items():
        amounts = [r[4] for r in found if r[4] is not None and r[4] == r[4]]
        result[account] = (min(h for _, h in best[account]), min(r[1] for r in found), len(found), sum(amounts) if amounts else None)
    return result


@pytest.mark.parametrize("seed, count, steps, names, fraud", [(1, 150, 40, 60, 0.03), (2, 200, 12, 90, 0.02), (3, 60, 60, 9, 0.05), (4, 40, 9, 9, 0)])
def test_money_trail_equals_brute_force(spark, seed, count, steps, names, fraud):
    rows = _transactions(seed, count, steps, names, fraud)
    got = {r.account: tuple(r)[1:] for r in money_trail(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _trail(rows)


def test_long_trail_reached_later_by_fewer_transactions(spark):
    """b is reached early through three transactions and later directly; only the early arrival opens the way to c."""
    rows = [(1, 1, "x", "p", 1.0, 1), (2, 2, "p", "q", 1.0, 0), (3, 3, "q", "b", 1.0, 0), (4, 4, "b", "c", 1.0, 0), (5, 9, "x", "b", 1.0, 1)]
    got = {r.account: (r.hops, r.first_step, r.transactions) for r in money_trail(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"p": (1, 1, 1), "q": (2, 2, 1), "b": (1, 3, 2), "c": (4, 4, 1)}


def test_first_hops_are_the_fraud_receivers(spark, sf001):
    trail = accounts.fraud_money_trail(spark, sf001).collect()
    first = {r.account for r in trail if r.hops == 1}
    assert first == {r.account for r in monitoring.fraud_receiving_accounts(spark, sf001).collect()}
    assert len({r.account for r in trail}) == len(trail) and all(r.transactions > 0 for r in trail)
