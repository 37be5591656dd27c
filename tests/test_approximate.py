"""Approximate profiles against brute-force exact answers on the test tables."""

from __future__ import annotations

import bisect
import math

from compare import duck
from fraudlens.plans import profiling
from fraudlens.plans.profiling import DISTINCT_TXNS_SQL


def test_amount_quantiles_within_rank_error(spark, odd):
    got = {r.isFraud: r for r in profiling.amount_quantiles_by_label(spark, odd).collect()}
    con = duck(odd)
    for label, r in got.items():
        values = sorted(v for (v,) in con.execute(
            f"SELECT amount FROM {DISTINCT_TXNS_SQL} WHERE isFraud = {label} "
            f"AND amount IS NOT NULL AND NOT isnan(amount)").fetchall())
        n = len(values)
        assert r.n == n
        assert r.q50 <= r.q90 <= r.q99
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            lo, hi = bisect.bisect_left(values, q) + 1, bisect.bisect_right(values, q)
            target = math.ceil(p * n)
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n


def test_distinct_accounts_within_error(spark, odd):
    got = {r.type: r for r in profiling.distinct_accounts_by_type(spark, odd).collect()}
    exact = duck(odd).execute(
        "SELECT type, count(*), count(DISTINCT nameOrig), count(DISTINCT nameDest) FROM txn_log GROUP BY type"
    ).fetchall()
    assert len(exact) == len(got)
    for t, rows, senders, receivers in exact:
        r = got[t]
        assert r.rows == rows
        for est, true in ((r.senders, senders), (r.receivers, receivers)):
            allowed = 2 if true < 40 else 0.05 * true
            assert abs(est - true) <= allowed
