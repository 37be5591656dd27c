"""Uniform sharding, the Merkle manifest and hard negatives, against brute force on small made-up tables."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

import plain
from fraudlens.llm import hard_negatives, merkle, sharding

RECORD = "doc_id long, source string, lang string, n_chars long, text string"


def _records(count: int) -> list[tuple]:
    rng = random.Random(3)
    texts = [None, "", "Same text", "Same text", "é" * 40]
    return [(i * 3, rng.choice(["web", None]), rng.choice(["en", "en", "en", "de", None, "Ö"]), rng.choice([None, i]),
             rng.choice(texts + [f"text {i}"])) for i in range(count)]


# ------------------------------------------------------------------ sharding


def test_matrix_fits_blocks_and_pieces():
    room = sharding.even_sizes(1000, 7)
    ends = np.array([0, 13, 13, 400, 401, 1000])
    for seed in range(20):
        matrix = np.array([sharding.matrix_row(b, ends, room, seed) for b in range(5)])
        assert (matrix.sum(0) == room).all() and (matrix.sum(1) == np.diff(ends)).all() and (matrix >= 0).all()


def test_matrix_cells_follow_the_hypergeometric_law(monkeypatch):
    """Mean and variance of a cell, with numpy's sampler and with the one for populations beyond its range."""
    ends, room, share = np.array([0, 60, 200]), np.array([50, 150]), 60 / 200
    for limit in (sharding.NUMPY_POPULATION, 1):
        monkeypatch.setattr(sharding, "NUMPY_POPULATION", limit)
        cells = np.array([sharding.matrix_row(0, ends, room, seed)[0] for seed in range(4000)])
        variance = 50 * share * (1 - share) * 150 / 199
        assert abs(cells.mean() - 50 * share) < 4 * (variance / 4000) ** 0.5
        assert abs(cells.var() / variance - 1) < 0.1
    big = sharding.drawn(np.array([2 * 10 ** 9, 10 ** 9]), 3 * 10 ** 8, np.random.default_rng(1))
    assert big.sum() == 3 * 10 ** 8 and abs(big[0] - 2 * 10 ** 8) < 10 ** 5


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_shards_hold_every_row_once(spark, block_rows):
    """Nulls, repeated rows and columns that clash with the job's own stay as they are; slots have no gaps."""
    rows = [(i % 90 or None, None if i % 5 else f"t{i % 3}", "old", i) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard string, block long").repartition(3)
    got = sharding.uniform_shards(table, 6, block_rows=block_rows).collect()
    assert sorted((r.block, str(r.doc_id), str(r.text)) for r in got) == sorted((r[3], str(r[0]), str(r[1])) for r in rows)
    by = {s: sorted(r.slot for r in got if r.shard == s) for s in range(6)}
    assert all(slots == list(range(len(slots))) for slots in by.values())
    assert {len(slots) for slots in by.values()} == {33, 34}


def test_shards_depend_on_the_seed_alone(spark, tmp_path):
    path = str(tmp_path / "rows.parquet")
    spark.range(500).withColumnRenamed("id", "doc_id").repartition(4).write.parquet(path)
    place = lambda seed: {r.doc_id: (r.shard, r.slot) for r in sharding.uniform_shards(
        spark.read.parquet(path), 5, seed, block_rows=64).collect()}
    first = place(1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert place(1) == first != place(2)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sharding.uniform_shards(spark.read.parquet(path).where("doc_id < 0"), 5).count() == 0


# ------------------------------------------------------------------ manifest


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize("count", [1, 8, 9, 700])
def test_manifest_equals_plain_tree(spark, levels, count):
    """Blocks of one level make the job climb several times."""
    records = _records(count)
    leaves = spark.createDataFrame(records, RECORD).repartition(5).select(
        "doc_id", "lang", merkle.record_digest(*merkle.FIELDS).alias("leaf"))
    got = {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness])
           for r in merkle.with_witnesses(leaves, levels).collect()}
    assert got == plain.merkle(records)


def test_manifest_finds_changed_texts(spark):
    records = _records(60)
    docs = spark.createDataFrame(records, RECORD).withColumn("leaf", F.lit(1)).withColumn("at", F.lit(2))
    arrived = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r.verified for r in merkle.checked(docs.withColumn("arrived", arrived), "arrived").collect()}
    assert got == {r[0]: bool(r[0] % 2 or r[4] is None or r[4] == r[4].lower()) for r in records}
    assert set(got.values()) == {True, False}


def test_manifest_of_odd_tables(spark):
    """No rows; rows without an id and repeated rows are leaves like others."""
    assert merkle.manifest(spark.createDataFrame([], RECORD)).count() == 0
    row = (None, None, None, None, None)
    got = merkle.checked(spark.createDataFrame([row, row, (1, "a", "en", 1, "x")], RECORD)).collect()
    assert len(got) == 3 and all(r.verified for r in got)


# ------------------------------------------------------------------ negatives


def _vectors(count: int, size: int = 6) -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, size))
    rows = [(i, i % 3, (centres[i % 3] + rng.normal(size=size)).tolist()) for i in range(count)]
    return rows + [(count + i, 0, rows[0][2]) for i in range(30)]  # copies, so that scores tie


@pytest.mark.parametrize("sizes", [(8, 2, 5, 3), (1024, 16, 2048, 256)])
def test_negatives_equal_brute_force(spark, monkeypatch, sizes):
    for name, size in zip(("BLOCK_ROWS", "GROUP_BLOCKS", "BATCH_ANCHORS", "ZONE_GROUPS"), sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    monkeypatch.setattr(hard_negatives.candidate_blocks, "__defaults__", (sizes[0],))
    rows = _vectors(300)
    odd = [(None, 1, [1.0] * 6), (9000, None, [1.0] * 6), (9100, 1, None), (9200, 1, [float("nan")] + [1.0] * 5),
           (9300, 1, [float("inf")] * 6), (9400, 1, [None] * 6), (9500, 1, [1.0, 1.0]), (9600, 2, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, window string")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    usable = rows + [(9500, 1, [1.0, 1.0] + [0.0] * 4), (9600, 2, [0.0] * 6)]
    want = plain.hard_negatives([(i, label, np.floor(256 * np.array(v)).astype(int).tolist()) for i, label, v in usable], 10)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives.hard_negatives(table.where("vec_id < 0"), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_and_leave_blocks_out():
    rng = np.random.default_rng(1)
    rows, anchors = rng.normal(size=(50, 4)) + 3, rng.normal(size=(20, 4))
    least, greatest = hard_negatives.bounds(anchors, rows.min(0)[None], rows.max(0)[None])
    scores = anchors @ rows.T
    assert (least[:, 0] <= scores.min(1) + 1e-9).all() and (greatest[:, 0] >= scores.max(1) - 1e-9).all()


def test_hilbert_neighbours_touch():
    """In the order of the keys every cell of a grid is one step from the last."""
    for size, bits in ((2, 4), (3, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size), -1).reshape(-1, size)
        keys = hard_negatives.hilbert_keys((cells + 0.5) / (1 << bits), bits)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
