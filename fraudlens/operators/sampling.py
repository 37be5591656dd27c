"""Reproducible splits and bags, driven by seeded key hashes.

Every draw is a function of (seed, key) alone, so the same rows land in the
same split or bag on any cluster layout and after any repartitioning.

* ``random_split``: independent draw per row, about ``train`` of the rows.
* ``exact_split``: shuffle-and-cut, exactly ``floor(train * n)`` rows train.
  The cut point in (hash, key) order is found from two fixed-size hash
  histograms and one small top-k, then applied as a per-row predicate: no
  global sort, no window over all rows, nothing row-sized on the driver.
* ``bag_rows`` / ``bag_columns``: per-slot random row and feature subsets
  for bagged ensembles (Random Patches), independent between slots.
* ``original_*``: the nested row bags and with-replacement column draws of
  the original study, kept to reproduce its behaviour.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens import schema as S
from fraudlens.functions.hashing import (
    HASH_RANGE, drawn_below, drawn_below_in_batches, seeded_hash, seeded_hash_value, train_threshold, unit_draw, unit_draw_value,
)
from fraudlens.operators.weights import class_weights

TRAIN, TEST = "train", "test"

# Bits of the coarse histogram; the fine histogram covers the remaining bits.
_COARSE_BITS = 16


def random_split_expr(key: str = S.KEY, train: float = S.TRAIN_SHARE,
                      seed=S.RANDOM_SPLIT_SEED) -> Column:
    """'train' when ``h(seed, key) < floor(train * 2**32)``, else 'test'."""
    return F.when(seeded_hash(seed, key) < F.lit(train_threshold(train)), F.lit(TRAIN)).otherwise(F.lit(TEST))


def random_split(df: DataFrame, key: str = S.KEY, train: float = S.TRAIN_SHARE,
                 seed=S.RANDOM_SPLIT_SEED, out: str = "split") -> DataFrame:
    """Add ``out`` = 'train' or 'test' by an independent seeded draw per key."""
    return df.withColumn(out, random_split_expr(key, train, seed))


@dataclass(frozen=True)
class ExactCut:
    """Rows with ``(h, key) <= (hash_cut, key_cut)`` train.

    ``hash_cut = -1`` means nothing trains; ``key_cut = None`` with
    ``hash_cut = 2**32`` means everything trains.
    """

    hash_cut: int
    key_cut: int | None
    n: int
    n_train: int

    def expr(self, key: str, seed) -> Column:
        h = seeded_hash(seed, key)
        if self.key_cut is None:
            is_train = h < F.lit(self.hash_cut)
        else:
            is_train = (h < F.lit(self.hash_cut)) | ((h == F.lit(self.hash_cut)) & (F.col(key) <= F.lit(self.key_cut)))
        return F.when(is_train, F.lit(TRAIN)).otherwise(F.lit(TEST))


def _cumulative_pick(counts: list[tuple[int, int]], k: int) -> tuple[int, int]:
    """The bucket where the running total first reaches ``k`` and the rank inside it."""
    running = 0
    for bucket, c in sorted(counts):
        if running + c >= k:
            return bucket, k - running
        running += c
    raise ValueError("rank beyond the histogram total")


def exact_cut(df: DataFrame, key: str = S.KEY, train: float = S.TRAIN_SHARE,
              seed=S.EXACT_SPLIT_SEED, rows: int | None = None) -> ExactCut:
    """Find the ``floor(train * n)``-th row, or row number ``rows``, in ``(h(seed, key), key)`` order.

    ``df`` must hold each key once. Three small jobs: a 2**16-bucket histogram
    of the hash's top bits, a histogram of the full hash inside the one bucket
    holding the cut, and the smallest keys among rows sharing the cut hash.
    Each returns at most 65,536 rows whatever the table size. Stage ``df``
    first when it is expensive to recompute.
    """
    h = seeded_hash(seed, key)
    shift = 32 - _COARSE_BITS
    hashed = df.select(F.col(key).alias("k"), h.alias("h"))
    coarse = [(r["b"], r["c"]) for r in
              hashed.groupBy(F.shiftright("h", shift).alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()]
    n = sum(c for _, c in coarse)
    k = int(math.floor(train * n)) if rows is None else rows
    if k <= 0:
        return ExactCut(-1, None, n, 0)
    if k >= n:
        return ExactCut(HASH_RANGE, None, n, n)
    bucket, rank = _cumulative_pick(coarse, k)
    fine = [(r["h"], r["c"]) for r in
            hashed.where(F.shiftright("h", shift) == bucket).groupBy("h")
            .agg(F.count(F.lit(1)).alias("c")).collect()]
    hash_cut, rank = _cumulative_pick(fine, rank)
    key_cut = (hashed.where(F.col("h") == hash_cut).select("k").orderBy("k").limit(rank)
               .agg(F.max("k").alias("k")).first()["k"])
    return ExactCut(hash_cut, key_cut, n, k)


def exact_split(df: DataFrame, key: str = S.KEY, train: float = S.TRAIN_SHARE,
                seed=S.EXACT_SPLIT_SEED, out: str = "split") -> DataFrame:
    """Add ``out``: the first ``floor(train * n)`` keys in ``(h, key)`` order train."""
    cut = exact_cut(df, key, train, seed)
    return df.withColumn(out, cut.expr(key, seed))


# ---------------------------------------------------------------- balancing


def _balancing_counts(df: DataFrame, label: str) -> tuple[int, int, int]:
    """The rarer label, its number of rows and that of the other label."""
    counts = class_weights(df, label).counts
    rare = min(counts, key=lambda c: (counts[c], -c))
    return rare, counts[rare], counts[1 - rare]


def undersampled(df: DataFrame, label: str = "label", key: str = S.KEY, seed=S.EXACT_SPLIT_SEED) -> DataFrame:
    """All rows of the rarer label (0 or 1) and exactly as many of the other, drawn by seeded hashes of the key."""
    rare, few, _ = _balancing_counts(df, label)
    cut = exact_cut(df.where(F.col(label) != rare), key, seed=seed, rows=few)
    return df.where((F.col(label) == rare) | (cut.expr(key, seed) == TRAIN))


def oversampled(df: DataFrame, label: str = "label", key: str = S.KEY, seed=S.EXACT_SPLIT_SEED) -> DataFrame:
    """All rows, those of the rarer label (0 or 1) repeated until both have equally many.

    Repeat counts differ by at most one; seeded hashes of the key decide which rows get the extra copy.
    """
    rare, few, many = _balancing_counts(df, label)
    times, rest = divmod(many, few)
    cut = exact_cut(df.where(F.col(label) == rare), key, seed=seed, rows=rest)
    copies = F.when(F.col(label) != rare, 1).when(cut.expr(key, seed) == TRAIN, times + 1).otherwise(times)
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy")


# ---------------------------------------------------------------- bags


def bag_fraction(slot: int, seed=S.EXACT_SPLIT_SEED, low: float = 0.5, high: float = 0.8) -> float:
    """The slot's row fraction, uniform in ``[low, high]`` and fixed by the seed."""
    return low + (high - low) * unit_draw_value(f"{seed}:fraction", slot)


def bag_member_expr(slot: int, fraction: float, key: str = S.KEY, seed=S.EXACT_SPLIT_SEED, in_batches: bool = False) -> Column:
    """True when the key falls in the slot's bag (independent draw per slot); ``in_batches`` suits many slots at a time."""
    return (drawn_below_in_batches if in_batches else drawn_below)(f"{seed}:bag:{slot}", key, fraction)


def bag_rows(train: DataFrame, slots: Sequence[int], key: str = S.KEY,
             seed=S.EXACT_SPLIT_SEED, keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(slot, key, fraction, *keep)``: one row per key in each slot's bag.

    Each row is tested against every slot in one projection and exploded into
    the bags it joins; no join and no shuffle.
    """
    members = [
        F.when(bag_member_expr(s, bag_fraction(s, seed), key, seed),
               F.struct(F.lit(s).alias("slot"), F.lit(bag_fraction(s, seed)).alias("fraction")))
        for s in slots
    ]
    picked = train.select(F.col(key), *keep,
                          F.explode(F.filter(F.array(*members), lambda m: m.isNotNull())).alias("m"))
    return picked.select(F.col("m.slot").alias("slot"), F.col(key), F.col("m.fraction").alias("fraction"), *keep)


def bag_columns(features: Sequence[str], slot: int, seed=S.EXACT_SPLIT_SEED,
                min_features: int = 3) -> list[str]:
    """The slot's feature subset: ``k`` in ``[min(3, d), d]``, ``k`` distinct names.

    Names are ranked by a seeded hash and returned in ``features`` order, so
    the same subset serves the slot's train and test rows.
    """
    d = len(features)
    low = min(min_features, d)
    k = low + int(unit_draw_value(f"{seed}:k", slot) * (d - low + 1))
    ranked = sorted(features, key=lambda f: (seeded_hash_value(f"{seed}:col:{slot}", f), f))
    chosen = set(ranked[:k])
    return [f for f in features if f in chosen]


def original_bag_draw(key: str = S.KEY, seed=S.EXACT_SPLIT_SEED) -> Column:
    """The draw that all nested bags share: a key is in the bags whose fraction exceeds it."""
    return F.coalesce(unit_draw(f"{seed}:shared-bag", key), F.lit(1.0))


def original_bag_member_expr(fraction: float, key: str = S.KEY, seed=S.EXACT_SPLIT_SEED) -> Column:
    """Nested bags: one shared draw per key, so a smaller bag is inside a larger one."""
    return drawn_below(f"{seed}:shared-bag", key, fraction)


def original_bag_columns(features: Sequence[str], label: str, slot: int,
                         seed=S.EXACT_SPLIT_SEED) -> list[str]:
    """With-replacement draw of 3 to d+1 names from the features plus the label.

    Label draws are discarded, so a slot may get repeated names, fewer than
    three features, or none at all.
    """
    pool = list(features) + [label]
    k = 3 + int(unit_draw_value(f"{seed}:orig-k", slot) * (len(pool) - 3 + 1))
    draws = [pool[int(unit_draw_value(f"{seed}:orig-col:{slot}", j) * len(pool))] for j in range(k)]
    return [c for c in draws if c != label]
