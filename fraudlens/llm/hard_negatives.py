"""Mine hard negatives for contrastive training: rows of other labels that score almost as high as an anchor's positives.

Rows are sorted by label and along a Hilbert curve and written as Parquet
blocks of neighbours. A zone map keeps each block's labels and the least and
greatest value of every dimension, which bound the inner product of any anchor
with any row of the block. An anchor reads the blocks whose bounds meet one of
its score windows, best blocks first, and stops reading when no bound reaches
the rows it has already found.

Anchors meet zone maps, and later the blocks they chose, in tiles of bounded
size, so neither side is held whole by a task or the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from fraudlens.storage import stage

#: Rows of a block, and blocks of a group, which one task reads for one batch of anchors.
BLOCK_ROWS, GROUP_BLOCKS = 1024, 16
#: Anchors of a batch, and groups whose zone maps one task compares with it.
BATCH_ANCHORS, ZONE_GROUPS = 2048, 256
#: Bits of each dimension that order the curve.
CURVE_BITS = 4

_BLOCK = "group long, first long, last long, ids binary, labels binary, vectors binary, low binary, high binary"
_ANCHOR_COLUMNS = ["batch", "id", "label", "vector", "lows", "highs"]
_NUMBERS = pa.list_(pa.float64())
_CHOSEN = "batch int, id long, label long, vector array<double>, lows array<double>, highs array<double>, group long"
_FOUND = "anchor_id long, window int, found_id long, score long"


def whole_numbers(vector: str | Column, scale: int) -> Column:
    """floor(scale * x) of every component, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def finite(vector: str | Column) -> Column:
    """True if the vector and all its components are there and finite."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good), F.lit(False))


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Sortable keys of points along the Hilbert curve through all dimensions. ``points``: rows x dimensions, 0 to 1."""
    x = np.clip(points * (1 << bits), 0, (1 << bits) - 1).astype(np.uint8).T
    if not len(x):
        return [b""] * len(points)
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns and reflections of each finer cube
        below = np.uint8(level - 1)
        for i in range(len(x)):
            turned = (x[i] & level) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    last, level = np.zeros(x.shape[1], np.uint8), 1 << (bits - 1)
    while level > 1:
        last ^= np.where(x[-1] & level, np.uint8(level - 1), np.uint8(0))
        level >>= 1
    x ^= last
    planes = np.stack([(x >> b) & 1 for b in reversed(range(bits))])  # highest bits of all dimensions first
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, x.shape[1]).T, axis=1)]


def candidate_blocks(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Write rows (id, label, vector) as blocks of neighbours, each with its zone map."""
    ends = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, width = ends[0] or 0.0, max((ends[1] or 0.0) - (ends[0] or 0.0), 1.0)

    @F.pandas_udf("binary")
    def curve(vectors: pd.Series) -> pd.Series:
        points = (np.stack(vectors) - low) / width if len(vectors) else np.zeros((0, 0))
        return pd.Series(hilbert_keys(points), dtype=object)

    def packed(block: pa.Table, number: int) -> pa.RecordBatch:
        vectors = _rows(block["vector"])
        arrays = [block["id"].to_numpy(), block["label"].to_numpy(), vectors, vectors.min(0), vectors.max(0)]
        group = (block["part"][0].as_py() << 32) + number // GROUP_BLOCKS
        return pa.record_batch(
            [pa.array([n]) for n in (group, int(arrays[1].min()), int(arrays[1].max()))]
            + [pa.array([a.tobytes()], pa.binary()) for a in arrays],
            ["group", "first", "last", "ids", "labels", "vectors", "low", "high"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= block_rows:
                rows = pa.Table.from_batches(held)
                yield packed(rows[:block_rows], number)
                held, number = rows[block_rows:].to_batches(), number + 1
        if sum(b.num_rows for b in held):
            yield packed(pa.Table.from_batches(held), number)

    order = ["label", "curve", "id"]
    placed = rows.withColumn("curve", curve("vector")).repartitionByRange(*order).sortWithinPartitions(*order)
    slim = placed.select("id", "label", "vector", F.spark_partition_id().alias("part"))
    return stage(slim.mapInArrow(pack, _BLOCK), "blocks")


def _rows(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _matrix(packed: pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.frombuffer(value) for value in packed.to_pylist()])


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _meets(labels: np.ndarray, first: np.ndarray, last: np.ndarray, same: bool) -> np.ndarray:
    """Whether a block whose labels run from ``first`` to ``last`` has rows of the anchor's label, or of others."""
    mine = labels[:, None]
    return (first <= mine) & (mine <= last) if same else (first != mine) | (last != mine)


def _chosen(anchors: pa.Table, zones: pa.Table, same: bool) -> pa.Table:
    """The anchors, once for each group with a block whose bounds meet one of their windows."""
    kept = anchors.select(_ANCHOR_COLUMNS)
    kept = kept.cast(pa.schema([(f.name, _NUMBERS if pa.types.is_list(f.type) else f.type) for f in kept.schema]))
    if not anchors.num_rows or not zones.num_rows:
        return kept[:0].append_column("group", pa.array([], pa.int64()))
    least, greatest = bounds(_rows(anchors["vector"]), _matrix(zones["low"]), _matrix(zones["high"]))
    inside = np.zeros(least.shape, bool)
    for low, high in zip(_rows(anchors["lows"]).T, _rows(anchors["highs"]).T):
        inside |= (greatest >= low[:, None]) & (least <= high[:, None])
    inside &= _meets(anchors["label"].to_numpy(), zones["first"].to_numpy(), zones["last"].to_numpy(), same)
    groups, number = np.unique(zones["group"].to_numpy(), return_inverse=True)
    reached = np.zeros((len(groups), len(inside)), bool)
    np.logical_or.at(reached, number, inside.T)
    where, who = np.nonzero(reached)
    return kept.take(who).append_column("group", pa.array(groups[where]))


def _best(anchors: pa.Table, blocks: pa.Table, same: bool, count: int) -> pa.Table:
    """The best rows of the blocks in each anchor's windows; a block is read by the anchors whose bounds ask for it."""
    ids, labels, vectors = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _rows(anchors["vector"])
    lows, highs = _rows(anchors["lows"]), _rows(anchors["highs"])
    scores = np.full((*lows.shape, count), -np.inf)
    found = np.full(scores.shape, np.iinfo(np.int64).max)
    least, greatest = bounds(vectors, _matrix(blocks["low"]), _matrix(blocks["high"]))
    for b in np.argsort(-greatest.max(0), kind="stable"):
        row_ids, row_labels = (np.frombuffer(blocks[c][int(b)].as_py(), np.int64) for c in ("ids", "labels"))
        floors = np.maximum(lows, scores[:, :, -1])
        asked = ((greatest[:, b, None] >= floors) & (least[:, b, None] <= highs)).any(1)
        readers = np.flatnonzero(asked & _meets(labels, row_labels.min(), row_labels.max(), same)[:, 0])
        if not len(readers):
            continue
        rows = np.frombuffer(blocks["vectors"][int(b)].as_py()).reshape(len(row_ids), -1)
        new = vectors[readers] @ rows.T
        partner = ((row_labels == labels[readers, None]) == same) & (row_ids != ids[readers, None])
        new[~partner] = np.nan
        for w in range(lows.shape[1]):
            at, row = np.nonzero((new >= floors[readers, w, None]) & (new <= highs[readers, w, None]))
            who = np.concatenate([at, np.repeat(np.arange(len(readers)), count)])
            score = np.concatenate([new[at, row], scores[readers, w].ravel()])
            name = np.concatenate([row_ids[row], found[readers, w].ravel()])
            order = np.lexsort((name, -score, who))
            rank = np.arange(len(who)) - np.searchsorted(who[order], who[order])
            order, rank = order[rank < count], rank[rank < count]
            scores[readers[who[order]], w, rank], found[readers[who[order]], w, rank] = score[order], name[order]
    who, window, rank = np.nonzero(scores > -np.inf)
    return pa.table({"anchor_id": ids[who], "window": window.astype(np.int32), "found_id": found[who, window, rank],
                     "score": scores[who, window, rank].astype(np.int64)})


def best_in_windows(anchors: DataFrame, blocks: DataFrame, same: bool, count: int) -> DataFrame:
    """For each anchor and score window the ``count`` best rows of the same label, or of other labels.

    ``anchors``: id, label, vector (packed doubles), lows and highs (arrays with
    the windows' ends). Returns anchor_id, window (from 0), rank (from 1),
    found_id and score; equal scores go by id.
    """
    batches = -(-anchors.count() // BATCH_ANCHORS) or 1
    tiles = -(-blocks.select("group").distinct().count() // ZONE_GROUPS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    anchors = anchors.select(*_ANCHOR_COLUMNS[1:], F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int").alias("batch"))
    zones = blocks.select("group", "first", "last", "low", "high", F.pmod(F.xxhash64("group"), F.lit(tiles)).cast("int").alias("tile"))
    chosen = stage(
        anchors.withColumn("tile", every(tiles)).groupBy("batch", "tile")
        .cogroup(zones.withColumn("batch", every(batches)).groupBy("batch", "tile"))
        .applyInArrow(lambda a, z: _chosen(a, z, same), _CHOSEN), "chosen")
    asked = blocks.join(chosen.select(F.col("batch").alias("reader"), "group").distinct(), "group")
    found = (chosen.groupBy("batch", "group").cogroup(asked.groupBy("reader", "group"))
             .applyInArrow(lambda a, b: _best(a, b, same, count), _FOUND))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: str | Column, scale: int = 256, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    ``rows``: vec_id, label and embedding; ``is_anchor`` is a condition on
    vec_id. Scores are inner products of floor(``scale`` * x), exact below
    2**53. A negative scores from ``least`` to ``most`` percent of its positive.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; equal scores go by vec_id.

    Rows without an id, label or vector, or with a component that is null or
    not finite, take no part. Of rows with one id, the least one counts.
    Missing components at a vector's end count as zero. Other columns are
    ignored; an empty table gives an empty one.
    """
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding"))
    each = usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), whole_numbers("embedding", scale).alias("vector"))).alias("row"))
    each = stage(each.select("id", "row.*"), "vectors")
    size = each.agg(F.max(F.size("vector"))).first()[0] or 0
    each = each.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))
    blocks = candidate_blocks(each)

    anchors = each.withColumnRenamed("id", "vec_id").where(is_anchor).select(
        F.col("vec_id").alias("id"), "label", "vector")
    unbounded = anchors.select("*", F.array(F.lit(float("-inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs"))
    near = stage(best_in_windows(unbounded, blocks, True, positives)
                 .select("anchor_id", F.col("rank").alias("n"), F.col("found_id").alias("positive_id"),
                         F.col("score").alias("positive_score")), "positives")
    ends = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("n", "positive_score"))).alias("p"))  # at most ``positives`` each
    share = lambda percent: F.transform("p", lambda p: p["positive_score"] * percent / 100)
    windows = anchors.join(ends, "id").select("id", "label", "vector", share(least).alias("lows"), share(most).alias("highs"))
    far = best_in_windows(windows, blocks, False, negatives)
    return far.join(near.withColumn("window", F.col("n") - 1), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
