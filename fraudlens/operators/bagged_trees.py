"""Grow many class-weighted trees together, each on its own rows and features of one table.

Features are cut into bins first, and rows that are equal in all bins and the label become one
row with a count per tree. That loses nothing, as trees only see bins, and the more rows a table
has, the more of them are equal. All trees share every pass over these distinct rows.

A pass counts, for each open node of every tree, the rows per feature, bin and class; Spark adds
the counts up and the best split of each node follows from them. A node whose distinct rows fit
into one task is sent there and grown to its end, so the number of passes follows from the depth
at which nodes get that small, not from the number of trees. A tree on few features is grown from
a count of each combination of their bins instead, which takes one pass however many rows there are.

Counts are whole numbers, and bags, bootstraps, feature draws and cut points come from hashes and
seeds, so the same rows give the same trees on any cluster and in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.hashing import unit_draw
from fraudlens.storage import stage

#: A node with at most so many distinct rows is grown by one task.
TASK_ROWS = 500_000
#: Most combinations of bins and label that are counted for a tree on few features.
COMBINATIONS = 1 << 19
#: Rows, drawn by a hash of their key, that the cut points are taken from.
CUT_ROWS = 100_000
#: Distinct rows counted at a time, and open nodes split at a time.
SLICE_ROWS, NODES_TOGETHER = 1 << 15, 1024
#: Rows per task while they are put together, and per seed of the bootstrap.
_PLACED_ROWS, _SEED_ROWS = 500_000, 50_000
#: Trees whose bags fit into one integer column.
_BITS = 62


@dataclass(frozen=True)
class TreeSettings:
    """One tree: the condition that puts a row into its bag, its features by number, and when nodes split.

    With ``at_once``, each node chooses among so many of the features, drawn anew by ``seed``.
    """

    bag: Column
    features: tuple[int, ...]
    impurity: str = "gini"
    max_depth: int = 20
    min_split: int = 2
    weights: tuple[float, float] = (1.0, 1.0)
    at_once: int | None = None
    seed: int = 0


@dataclass
class Tree:
    """Nodes in arrays. A leaf has feature -1; other nodes send the bins in ``bins`` (one bit each) to ``left``, the rest to ``left + 1``.

    ``share`` is the weighted share of class 1 among a node's rows.
    """

    feature: np.ndarray = field(default_factory=lambda: np.array([-1], np.int16))
    left: np.ndarray = field(default_factory=lambda: np.array([0], np.int32))
    bins: np.ndarray = field(default_factory=lambda: np.zeros((1, 1), np.uint8))
    share: np.ndarray = field(default_factory=lambda: np.zeros(1))
    path: np.ndarray = field(default_factory=lambda: np.array([1], np.int64))  # 1, then 2p and 2p + 1 below p

    def grow(self, node: int, other: Tree) -> None:
        """Put ``other`` in the place of a leaf."""
        shift = len(self.feature) - 1
        for name in TREE_PARTS:
            mine, new = getattr(self, name), getattr(other, name)
            new = new + np.int32(shift) if name == "left" else new
            mine[node] = new[0]
            setattr(self, name, np.concatenate([mine, new[1:]]))


class Walk:
    """A tree laid out to lead many rows to their leaves at a time; a leaf leads to itself."""

    def __init__(self, tree: Tree):
        leaf = tree.feature < 0
        words = np.ascontiguousarray(np.pad(tree.bins, ((0, 0), (0, -tree.bins.shape[1] % 8)))).view(np.int64)
        self.inner, self.words, self.left_bins = ~leaf, words.shape[1], np.where(leaf[:, None], 0, words).ravel()
        self.feature = np.maximum(tree.feature, 0)
        self.right = np.where(leaf, np.arange(len(leaf)), tree.left + 1).astype(np.int32)

    def leaves(self, columns: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The node that each ``row`` ends in; ``columns`` is as from ``by_feature``."""
        bins, first = columns.ravel(), self.feature.astype(np.int64) * columns.shape[1]
        found, at, open_ = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64), np.arange(len(row))
        while len(open_):
            for _ in range(3):  # sorting out the rows in leaves costs about as much as a level
                x = bins.take(first.take(at) + row)
                goes_left = self.left_bins.take(at if self.words == 1 else at * self.words + (x >> 6)) >> (x & 63) & 1
                at = self.right.take(at) - goes_left
            found[open_] = at
            on = np.flatnonzero(self.inner.take(at))
            at, row, open_ = at.take(on), row.take(on), open_.take(on)
        return found


def by_feature(rows: np.ndarray) -> np.ndarray:
    """Features x rows from rows of bins."""
    return np.ascontiguousarray(rows.T, np.int64)


TREE_PARTS = {"feature": np.int16, "left": np.int32, "bins": np.uint8, "share": np.float64}


def packed(tree: Tree) -> list[bytes]:
    return [np.ascontiguousarray(getattr(tree, n), kind).tobytes() for n, kind in TREE_PARTS.items()]


def unpacked(parts: Sequence[bytes]) -> Tree:
    feature, left, bins, share = (np.frombuffer(bytes(p), kind).copy() for p, kind in zip(parts, TREE_PARTS.values()))
    return Tree(feature, left, bins.reshape(len(feature), -1), share)


def cut_points(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 cuts with about equal numbers of values between them; frequent values get their own bin."""
    found, counts = np.unique(values, return_counts=True)
    if len(found) > bins:
        most = len(values) / bins
        for _ in range(bins):  # until no value fills more than one bin
            most = np.minimum(counts, most).sum() / bins
        share = np.minimum(counts, most).cumsum()
        found = found[np.unique(np.searchsorted(share, share[-1] * np.arange(1, bins) / bins))]
    return found[:-1] if len(found) and found[-1] == values.max() else found


def in_bins(values: Sequence[np.ndarray], cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Rows of bins from columns of values: bin i holds what is above cut i - 1 and not above cut i."""
    kind = np.uint8 if max(map(len, cuts), default=0) < 256 else np.uint16
    return np.column_stack([np.searchsorted(c, v).astype(kind) for v, c in zip(values, cuts)])


def drawn_features(width: int, features: Sequence[int], at_once: int | None, seed: int, path: np.ndarray) -> np.ndarray:
    """Whether each node (by its path) may split on each feature."""
    allowed = np.isin(np.arange(width), features)
    if at_once is None or at_once >= len(features):
        return np.broadcast_to(allowed, (len(path), width))
    x = path[:, None].astype(np.uint64) * np.uint64(width) + np.arange(width, dtype=np.uint64)
    x += np.uint64(seed % (1 << 32)) << np.uint64(32)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15):  # mixes the bits
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    x = np.where(allowed, x >> np.uint64(1), np.uint64(1 << 63))
    chosen = np.zeros(x.shape, bool)
    np.put_along_axis(chosen, np.argsort(x, 1)[:, :at_once], True, 1)
    return chosen


def best_splits(counts: np.ndarray, weights: np.ndarray, entropy: np.ndarray, allowed: np.ndarray,
                nominal: Sequence[int] = ()) -> tuple[np.ndarray, ...]:
    """Best split of each node: feature (-1 if none helps), the bins that go left, and its rows per class on both sides.

    ``counts``: nodes x features x bins x classes. Equal splits: the first feature and bin win. The categories of
    a ``nominal`` feature are ordered by their share of class 1 in the node, so that any split of this order is a
    split of the set.
    """
    orders = {}
    for f in nominal:
        weighted = counts[:, f, :, :2] * weights[:, None, :2]
        both = weighted.sum(-1)
        orders[f] = np.argsort(np.where(both > 0, weighted[..., 1] / np.maximum(both, 1e-300), 2.0), 1, kind="stable")
        counts[:, f] = np.take_along_axis(counts[:, f], orders[f][..., None], 1)
    left = counts.cumsum(2)
    total = left[:, :, -1:]
    right = total - left

    def impurity(rows: np.ndarray) -> np.ndarray:
        weighted = rows * weights[:, None, None, :]
        both = np.maximum(weighted.sum(-1), 1e-300)
        out = both - (weighted ** 2).sum(-1) / both
        if entropy.any():
            chosen = weighted[entropy]
            out[entropy] = -(chosen * np.log2(np.maximum(chosen / both[entropy][..., None], 1e-300))).sum(-1)
        return out

    whole = impurity(total)
    gain = whole - impurity(left) - impurity(right)
    gain[(left[..., :2].sum(-1) == 0) | (right[..., :2].sum(-1) == 0) | ~allowed[..., None]] = -np.inf
    flat, node = gain.reshape(len(counts), -1), np.arange(len(counts))
    feature, at = np.divmod(flat.argmax(1), counts.shape[2])
    helps = flat.max(1) > 1e-9 * np.maximum(weights.max(1), 1e-300) + 1e-13 * whole.max((1, 2))
    feature = np.where(helps, feature, total[:, :, 0].sum(-1).argmax(1))  # without a split, all rows are on the left
    at = np.where(helps, at, counts.shape[2] - 1)
    inside = np.arange(counts.shape[2]) <= at[:, None]
    for f, order in orders.items():
        mine = feature == f
        there = np.zeros_like(inside[mine])
        np.put_along_axis(there, order[mine], inside[mine], 1)
        inside[mine] = there
    return np.where(helps, feature, -1), np.packbits(inside, 1, "little"), left[node, feature, at], right[node, feature, at]


def _counts(rows: np.ndarray, kinds: Sequence[np.ndarray], slot: np.ndarray, slots: int, features: Sequence[int], bins: int) -> np.ndarray:
    """Nodes x features x bins x kinds: the sum of each kind of count."""
    out = np.zeros((slots, rows.shape[1], bins, len(kinds)))
    for f in features:
        cell = slot * bins + rows[:, f]
        for i, n in enumerate(kinds):
            out[:, f, :, i] = np.bincount(cell, n, slots * bins).reshape(slots, bins)
    return out


def _by_class(label: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    return [np.where(label == c, n, 0) for c in (0, 1)]


def _splittable(counts: np.ndarray, min_split: int) -> np.ndarray:
    return (counts[:, :2].min(-1) > 0) & (counts[:, :2].sum(-1) >= min_split)


def _share(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    weighted = counts[:, :2] * weights
    return weighted[:, 1] / np.maximum(weighted.sum(1), 1e-300)


def _children(tree: Tree, nodes: np.ndarray, splits: tuple[np.ndarray, ...], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split ``nodes``; returns the new nodes and their counts."""
    feature, bins, left, right = (s[splits[0] >= 0] for s in splits)
    nodes, first = nodes[splits[0] >= 0], len(tree.feature)
    if tree.bins.shape[1] < bins.shape[1]:
        tree.bins = np.zeros((first, bins.shape[1]), np.uint8)
    tree.feature[nodes], tree.bins[nodes], tree.left[nodes] = feature, bins, first + 2 * np.arange(len(nodes))
    counts = np.stack([left, right], 1).reshape(2 * len(nodes), left.shape[1])
    new = {"feature": np.full(len(counts), -1, np.int16), "left": np.zeros(len(counts), np.int32),
           "bins": np.zeros((len(counts), tree.bins.shape[1]), np.uint8), "share": _share(counts, weights),
           "path": (2 * tree.path[nodes][:, None] + np.arange(2)).ravel()}
    for name, values in new.items():
        setattr(tree, name, np.concatenate([getattr(tree, name), values]))
    return first + np.arange(len(counts)), counts


def grown(rows: np.ndarray, label: np.ndarray, n: np.ndarray, setting: TreeSettings, bins: int, depth: int,
          path: int = 1, nominal: Sequence[int] = ()) -> Tree:
    """One whole tree from distinct rows of bins in memory, each standing for ``n`` rows."""
    weights, entropy = np.array(setting.weights, float), setting.impurity == "entropy"
    kinds = _by_class(label, n)
    counts = np.array([[k.sum() for k in kinds]], float)
    tree = Tree(bins=np.zeros((1, -(-bins // 8)), np.uint8), share=_share(counts, weights), path=np.array([path], np.int64))
    node, open_ = np.zeros(len(rows), np.int64), np.flatnonzero(_splittable(counts, setting.min_split))
    while len(open_) and depth > 0:
        slot_of = np.full(len(tree.feature), -1)
        slot_of[open_] = np.arange(len(open_))
        inside = slot_of[node] >= 0
        rows, kinds, node = rows[inside], [k[inside] for k in kinds], node[inside]
        slot, found = slot_of[node], []
        for first in range(0, len(open_), NODES_TOGETHER):
            size = min(NODES_TOGETHER, len(open_) - first)
            part = slice(None) if size == len(open_) else (slot >= first) & (slot < first + size)
            table = _counts(rows[part], [k[part] for k in kinds], slot[part] - first, size, setting.features, bins)
            allowed = drawn_features(rows.shape[1], setting.features, setting.at_once, setting.seed, tree.path[open_[first:first + size]])
            found.append(best_splits(table, np.tile(weights, (size, 1)), np.full(size, entropy), allowed, nominal))
        new, counts = _children(tree, open_, tuple(np.concatenate(s) for s in zip(*found)), weights)
        split = tree.feature[node] >= 0
        rows, kinds, node = rows[split], [k[split] for k in kinds], node[split]
        x = rows[np.arange(len(rows)), tree.feature[node]]
        node = tree.left[node] + 1 - (tree.bins[node, x >> 3] >> (x & 7).astype(np.uint8) & 1).astype(np.int64)
        open_, depth = new[_splittable(counts, setting.min_split)], depth - 1
    return tree


@dataclass
class BaggedTrees:
    """Fitted trees, the cut points of their features (one row each, padded with infinity) and the rows in their bags."""

    trees: list[Tree]
    cuts: np.ndarray
    sizes: list[int]

    def _finite_cuts(self) -> list[np.ndarray]:
        return [c[np.isfinite(c)] for c in self.cuts]

    def _shares(self):
        """A function from rows of bins to every tree's share of class 1."""
        walks = [(Walk(t), t.share) for t in self.trees]

        def shares(rows: np.ndarray) -> np.ndarray:
            text = np.ascontiguousarray(rows).view(f"S{rows.shape[1] * rows.itemsize}").ravel()
            _, chosen, of_row = np.unique(text, return_index=True, return_inverse=True)  # equal rows share their leaves
            columns, out = by_feature(rows[chosen]), np.empty((len(chosen), len(walks)))
            for i, (walk, share) in enumerate(walks):
                out[:, i] = share[walk.leaves(columns, np.arange(len(chosen)))]
            return out[of_row]

        return shares

    def votes(self, columns: Sequence[str | Column]) -> Column:
        """Array with every tree's 0 or 1 for a row."""
        shares, cuts = self._shares(), self._finite_cuts()

        @F.arrow_udf("array<int>")
        def vote(*values: pa.Array) -> pa.Array:
            votes = (shares(_values_in_bins(values, cuts)) > 0.5).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(votes) + 1, dtype=np.int32) * votes.shape[1]), pa.array(votes.ravel()))

        return vote(*_doubles(columns))

    def mean_share(self, columns: Sequence[str | Column]) -> Column:
        """The trees' mean share of class 1 in a row's leaves."""
        shares, cuts = self._shares(), self._finite_cuts()

        @F.arrow_udf("double")
        def mean(*values: pa.Array) -> pa.Array:
            return pa.array(shares(_values_in_bins(values, cuts)).mean(1))

        return mean(*_doubles(columns))

    def binned(self, columns: Sequence[str | Column]) -> Column:
        """A row's bins as bytes. Rows with equal bins end in the same leaves of every tree."""
        cuts = self._finite_cuts()

        @F.arrow_udf("binary")
        def binned(*values: pa.Array) -> pa.Array:
            return _binary(_values_in_bins(values, cuts))

        return binned(*_doubles(columns))

    def mean_share_of_bins(self, bins: str) -> Column:
        """``mean_share`` of rows that are given by their bins, as ``binned`` returns them."""
        shares, width, kind = self._shares(), len(self.cuts), in_bins([np.zeros(0)] * len(self.cuts), self._finite_cuts()).dtype.type

        @F.arrow_udf("double")
        def mean(rows: pa.Array) -> pa.Array:
            return pa.array(shares(np.frombuffer(b"".join(rows.to_pylist()), kind).reshape(-1, width)).mean(1))

        return mean(F.col(bins))


def _values_in_bins(values: Sequence[pa.Array], cuts: Sequence[np.ndarray]) -> np.ndarray:
    return in_bins([v.to_numpy(zero_copy_only=False) for v in values], cuts)


def _doubles(columns: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).cast("double") for c in columns]


def _binary(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _lists(counts: np.ndarray) -> pa.Array:
    ends = np.arange(len(counts) + 1, dtype=np.int32) * counts.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int32).ravel()))


def _distinct_rows(rows: DataFrame, columns: Sequence[str | Column], label: str, settings: Sequence[TreeSettings],
                   cuts: Sequence[np.ndarray], total: int, bootstrap: int | None) -> DataFrame:
    """Write the distinct rows of bins and label, each with how many rows of every tree's bag it stands for."""
    names, trees = [f"x{i}" for i in range(len(columns))], len(settings)
    bags = [] if bootstrap is not None else [
        sum((F.when(s.bag, F.lit(1 << i)).otherwise(F.lit(0)) for i, s in enumerate(settings[at:at + _BITS])), F.lit(0)).cast("long")
        .alias(f"bag{at // _BITS}") for at in range(0, trees, _BITS)]
    kept = ["label", *[f"bag{i}" for i in range(len(bags))]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = in_bins([batch.column(n).to_numpy(zero_copy_only=False) for n in names], cuts)
            yield pa.record_batch([_binary(found), *[batch.column(k) for k in kept]], ["bins", *kept])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # sorted, so equal rows follow each other; those cut apart by a batch stay apart, which is right too
            text, of = np.array(batch.column("bins").to_pylist(), object), batch.column("label").to_numpy()
            first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (of[1:] != of[:-1])))
            inside = np.column_stack([batch.column(f"bag{t // _BITS}").to_numpy() >> (t % _BITS) & 1 for t in range(trees)])
            firsts = pa.array(first)
            yield pa.record_batch([batch.column("bins").take(firsts), batch.column("label").take(firsts),
                                   _lists(np.add.reduceat(inside, first, 0))], ["bins", "label", "rows"])

    def draw(key: tuple, part: pa.Table) -> pa.Table:
        part = part.sort_by([("bins", "ascending"), ("label", "ascending")]).combine_chunks()
        n = part["n"].to_numpy()
        drawn = np.random.default_rng([bootstrap, key[0].as_py()]).poisson(n[:, None], (len(n), trees))
        return pa.table({"bins": part["bins"], "label": part["label"], "rows": _lists(drawn)})

    plain = rows.select(*[c.alias(n) for c, n in zip(_doubles(columns), names)], F.col(label).cast("int").alias("label"), *bags)
    binned = plain.mapInArrow(run, "bins binary, label int" + "".join(f", {k} long" for k in kept[1:]))
    tasks, result = max(8, -(-total // _PLACED_ROWS)), "bins binary, label int, rows array<int>"
    if bootstrap is None:
        return stage(binned.repartition(tasks, "bins").sortWithinPartitions("bins", "label").mapInArrow(count, result), "distinct")
    # n rows of which each is drawn about once, with replacement, are drawn about n times
    seeds = F.pmod(F.xxhash64("bins", "label"), F.lit(max(8, total // _SEED_ROWS)))
    counted = binned.groupBy("bins", "label").agg(F.count(F.lit(1)).alias("n")).withColumn("seed", seeds)
    return stage(counted.repartition(tasks, "seed").groupBy("seed").applyInArrow(draw, result), "distinct")


def _slices(batches: Iterator[pa.RecordBatch], width: int, kind: type) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bins, labels and counts per tree of some distinct rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            rows = np.frombuffer(b"".join(part.column("bins").to_pylist()), kind).reshape(-1, width)
            yield rows, part.column("label").to_numpy(), part.column("rows").flatten().to_numpy().reshape(len(rows), -1)


def _open_rows(batches: Iterator[pa.RecordBatch], width: int, kind: type, trees: list[Tree],
               open_: dict[int, dict[int, int]]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (tree, bins, labels, counts, open node's number) of the rows that lie in open nodes of a tree, a slice at a time."""
    numbers, walks = {}, {t: Walk(trees[t]) for t in open_}
    for t, nodes in open_.items():
        numbers[t] = np.full(len(trees[t].feature), -1)
        numbers[t][list(nodes)] = list(nodes.values())
    for rows, label, counts in _slices(batches, width, kind):
        columns = by_feature(rows)
        for t, number_of in numbers.items():
            inside = np.flatnonzero(counts[:, t])
            number = number_of[walks[t].leaves(columns, inside)]
            inside, number = inside[number >= 0], number[number >= 0]
            if len(inside):
                yield t, rows[inside], label[inside], counts[inside, t], number


def _combinations(table: DataFrame, shapes: Mapping[int, tuple[int, ...]], settings: Sequence[TreeSettings], width: int, kind: type) -> DataFrame:
    """(tree, cell, rows): how many rows each tree has per combination of its features' bins and the label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {t: np.zeros(np.prod(shape), np.int64) for t, shape in shapes.items()}
        for rows, label, counts in _slices(batches, width, kind):
            for t, total in totals.items():
                cell = np.ravel_multi_index((*rows[:, settings[t].features].T.astype(np.int64), label), shapes[t])
                np.add.at(total, cell, counts[:, t].astype(np.int64))
        for t, total in totals.items():
            cell = np.flatnonzero(total)
            yield pa.record_batch([np.full(len(cell), t), cell, total[cell]], ["tree", "cell", "rows"])

    return table.mapInArrow(count, "tree long, cell long, rows long").groupBy("tree", "cell").agg(F.sum("rows").alias("rows"))


def fit_bagged_trees(rows: DataFrame, columns: Sequence[str | Column], settings: Sequence[TreeSettings], total: int, key: str | Column,
                     label: str = "label", bins: int = 32, bootstrap: int | None = None,
                     nominal: Mapping[int, int] | None = None) -> BaggedTrees:
    """Grow one tree per setting on the ``total`` rows of a table.

    No node with fewer than ``min_split`` rows splits. An empty bag gives a tree that predicts 0. With a seed for
    ``bootstrap``, each tree draws its rows with replacement from all rows instead of taking its bag. ``nominal``
    has the number of categories (0, 1, ...) of features whose values have no order.
    """
    nominal, width = dict(nominal or {}), len(columns)
    drawn = rows.where(unit_draw("cuts", key) < CUT_ROWS / max(total, 1)).select(
        *[c.alias(f"x{i}") for i, c in enumerate(_doubles(columns))]).toArrow()
    found = [np.arange(nominal[i] - 1.0) if i in nominal else cut_points(c.to_numpy(), bins) for i, c in enumerate(drawn.columns)]
    bins = max([bins, *nominal.values()])
    kind = in_bins([np.zeros(0)] * width, found).dtype.type
    cuts = np.full((width, bins), np.inf)
    for row, points in zip(cuts, found):
        row[:len(points)] = points
    table, trees = _distinct_rows(rows, columns, label, settings, found, total, bootstrap), [Tree() for _ in settings]
    weights = np.array([(*s.weights, 0.0) for s in settings], float)  # the last count is of distinct rows
    entropy = np.array([s.impurity == "entropy" for s in settings])
    settings = [TreeSettings(None, *[getattr(s, n) for n in list(TreeSettings.__dataclass_fields__)[1:]]) for s in settings]  # tasks need no bags

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, counts in _slices(batches, width, kind):
            yield pa.record_batch([np.arange(counts.shape[1]), counts.sum(0, np.int64), np.count_nonzero(counts, 0)], ["tree", "rows", "distinct"])

    sizes = {r["tree"]: (r["n"], r["d"]) for r in table.mapInArrow(measure, "tree long, rows long, distinct long").groupBy("tree").agg(
        F.sum("rows").alias("n"), F.sum("distinct").alias("d")).collect()}
    # open nodes as (tree, node, levels left), with their distinct rows
    open_ = {(t, 0, s.max_depth): sizes[t][1] for t, s in enumerate(settings) if t in sizes and sizes[t][0]}
    shapes = {t: (*[len(found[f]) + 1 for f in settings[t].features], 2) for t, _, _ in open_}
    shapes = {t: shape for t, shape in shapes.items() if math.prod(shape) <= min(COMBINATIONS, sizes[t][1])}
    open_ = {k: n for k, n in open_.items() if k[0] not in shapes}
    small = {}

    def numbered(nodes: Sequence[tuple]) -> dict[int, dict[int, int]]:
        out: dict[int, dict[int, int]] = {}
        for i, (t, node, _) in enumerate(nodes):
            out.setdefault(t, {})[node] = i
        return out

    while open_:
        small |= {k: n for k, n in open_.items() if n <= TASK_ROWS}
        large = [k for k, n in open_.items() if n > TASK_ROWS]
        open_ = {}
        if not large:
            break
        owner, places = np.array([t for t, _, _ in large]), numbered(large)
        paths = np.array([trees[t].path[node] for t, node, _ in large])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for t, x, y, n, number in _open_rows(batches, width, kind, trees, places):
                nodes, slot = np.unique(number, return_inverse=True)
                cells = _counts(x, [*_by_class(y, n), np.ones(len(y))], slot, len(nodes), settings[t].features, bins).reshape(len(nodes), -1)
                node, cell = np.nonzero(cells)
                yield pa.record_batch([nodes[node], cell, cells[node, cell].astype(np.int64)], ["node", "cell", "rows"])

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, NODES_TOGETHER):
                    part = batch.slice(at, NODES_TOGETHER)
                    node, lists = part.column("node").to_numpy(), part.column("cells")
                    cells, row = lists.flatten(), np.repeat(np.arange(len(node)), lists.value_lengths())
                    table = np.zeros((len(node), width * bins * 3))
                    table[row, cells.field("cell").to_numpy()] = cells.field("rows").to_numpy()
                    allowed = np.concatenate([drawn_features(width, settings[t].features, settings[t].at_once, settings[t].seed, paths[[n]])
                                              for n, t in zip(node, owner[node])])
                    feature, sets, left, right = best_splits(table.reshape(-1, width, bins, 3), weights[owner[node]], entropy[owner[node]],
                                                             allowed, list(nominal))
                    yield pa.record_batch([node, feature, _binary(sets), *left.astype(np.int64).T, *right.astype(np.int64).T],
                                          ["node", "feature", "bins", "l0", "l1", "l2", "r0", "r1", "r2"])

        cells = table.mapInArrow(count, "node long, cell long, rows long").groupBy("node", "cell").agg(F.sum("rows").alias("rows"))
        splits = (cells.groupBy("node").agg(F.collect_list(F.struct("cell", "rows")).alias("cells"))  # at most features x bins x 3
                  .mapInArrow(choose, "node long, feature long, bins binary, l0 long, l1 long, l2 long, r0 long, r1 long, r2 long")
                  .orderBy("node").toArrow())
        node, feature = splits["node"].to_numpy(), splits["feature"].to_numpy()
        sets = np.frombuffer(b"".join(splits["bins"].to_pylist()), np.uint8).reshape(len(node), -1)
        left, right = (np.stack([splits[f"{side}{i}"].to_numpy() for i in range(3)], 1) for side in "lr")
        for t in np.unique(owner[node]):
            mine = np.flatnonzero(owner[node] == t)
            nodes, levels = np.array([large[n][1] for n in node[mine]]), large[node[mine][0]][2] - 1
            new, counts = _children(trees[t], nodes, (feature[mine], sets[mine], left[mine], right[mine]), weights[t, :2])
            if levels:
                go_on = _splittable(counts, settings[t].min_split)
                open_ |= {(int(t), int(n), levels): int(c) for n, c in zip(new[go_on], counts[go_on, 2])}

    ends, places = list(small), numbered(list(small))
    paths = [int(trees[t].path[node]) for t, node, _ in ends]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x, y, n, number in _open_rows(batches, width, kind, trees, places):
            order = np.argsort(number, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(number[order]) > 0))
            parts = np.split(order, first[1:])
            yield pa.record_batch([pa.array(number[order[first]]), *[pa.array([v[p].tobytes() for p in parts], pa.binary())
                                                                     for v in (x, y.astype(np.int8), n.astype(np.int32))]],
                                  ["node", "bins", "label", "rows"])

    def finish(key: tuple, part: pa.Table) -> pa.Table:
        node = key[0].as_py()
        t, _, levels = ends[node]
        x, y, n = (np.frombuffer(b"".join(part[c].to_pylist()), k) for c, k in (("bins", kind), ("label", np.int8), ("rows", np.int32)))
        tree = grown(x.reshape(-1, width), y, n, settings[t], bins, levels, paths[node], list(nominal))
        return pa.table({"node": [node], **{name: pa.array([p], pa.binary()) for name, p in zip(TREE_PARTS, packed(tree))}})

    def from_combinations(key: tuple, part: pa.Table) -> pa.Table:
        t = key[0].as_py()
        *x, label = np.unravel_index(part["cell"].to_numpy(), shapes[t])
        rows_ = np.zeros((len(label), width), kind)
        rows_[:, settings[t].features] = np.column_stack(x)
        tree = grown(rows_, label, part["rows"].to_numpy(), settings[t], bins, settings[t].max_depth, nominal=list(nominal))
        return pa.table({"tree": [t], **{name: pa.array([p], pa.binary()) for name, p in zip(TREE_PARTS, packed(tree))}})

    def put(t: int, node: int, row: Mapping) -> None:
        other = unpacked([row[n] for n in TREE_PARTS])
        if trees[t].bins.shape[1] < other.bins.shape[1]:
            trees[t].bins = np.zeros((len(trees[t].feature), other.bins.shape[1]), np.uint8)
        trees[t].grow(node, other)

    parts = "".join(f", {n} binary" for n in TREE_PARTS)
    if ends:
        sent = table.mapInArrow(send, "node long, bins binary, label binary, rows binary").repartition(min(len(ends), 2000), "node")
        for row in sent.groupBy("node").applyInArrow(finish, "node long" + parts).collect():
            put(*ends[row["node"]][:2], row)
    if shapes:
        cells = _combinations(table, shapes, settings, width, kind).repartition(len(shapes), "tree")
        for row in cells.groupBy("tree").applyInArrow(from_combinations, "tree long" + parts).collect():
            put(row["tree"], 0, row)
    return BaggedTrees(trees, cuts, [int(sizes[t][0]) if t in sizes else 0 for t in range(len(trees))])
