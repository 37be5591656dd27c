"""Shuffle documents uniformly into shards whose sizes are fixed beforehand.

Every order of the rows over all shards is equally likely. The rows lie in
blocks; how many rows of a block go to each piece of a shard is one row of a
communication matrix, drawn from the multivariate hypergeometric distribution
under the exact sizes of blocks and pieces. A block's task permutes its rows'
destinations, the rows are exchanged, and each piece is permuted again.

The matrix is never built as a whole: halving the range of blocks, with a
generator seeded by the range, leads every task to its own row. A row is known
by its place in its file, so repeated tasks send it to the same shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fraudlens.llm.text import whole
from fraudlens.sources.tables import read_table
from fraudlens.storage import stage

#: Rows of a block, which a task permutes, and most rows of a piece, which a task sorts.
BLOCK_ROWS = 1 << 18
#: numpy draws from populations below this size.
NUMPY_POPULATION = 10 ** 9


def even_sizes(total: int, parts: int) -> np.ndarray:
    """``parts`` sizes that sum to ``total`` and are at most one apart, larger ones first."""
    return total // parts + (np.arange(parts) < total % parts)


def _good_in_sample(good: int, bad: int, sample: int, rng: np.random.Generator) -> int:
    """A hypergeometric draw for populations of any size, by inversion around the most likely value."""
    total = good + bad
    least, most = max(0, sample - bad), min(sample, good)
    spread = (sample / total * good / total * bad * (total - sample) / max(total - 1, 1)) ** 0.5
    centre = (sample + 1) * (good + 1) // (total + 2)
    reach = int(12 * spread) + 20  # what lies outside is far below the precision of a double
    values = np.arange(max(least, centre - reach), min(most, centre + reach) + 1, dtype=float)
    k = values[:-1]
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return int(values[min(np.searchsorted(chance, rng.random() * chance[-1], "right"), len(values) - 1)])


def drawn(room: np.ndarray, sample: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``sample`` rows go to each piece when the pieces have ``room`` for all rows."""
    left = int(room.sum())
    if left < NUMPY_POPULATION:
        return rng.multivariate_hypergeometric(room, sample, method="marginals")
    out = np.zeros_like(room)
    for i, good in enumerate(room.tolist()):
        out[i] = _good_in_sample(good, left - good, sample, rng)
        left, sample = left - good, sample - int(out[i])
    return out


def matrix_row(block: int, ends: np.ndarray, room: np.ndarray, seed: int) -> np.ndarray:
    """Rows of ``block`` for each piece. ``ends``: 0 and the running total of the blocks' rows."""
    low, high = 0, len(ends) - 1
    while high - low > 1:
        middle = (low + high) // 2
        first = drawn(room, int(ends[middle] - ends[low]), np.random.default_rng([seed, low, high]))
        room, low, high = (first, low, middle) if block < middle else (room - first, middle, high)
    return room


def _stored(docs: DataFrame) -> tuple[DataFrame, list]:
    """The rows as a table read straight from files, and (file, rows) of each file."""
    def files(df: DataFrame) -> list:
        meta = df.metadataColumn("_metadata")
        return (df.groupBy(meta["file_path"].alias("file"))
                .agg(F.count(F.lit(1)).alias("rows"), F.max(meta["row_index"]).alias("last")).collect())

    try:
        found = files(docs)
        if all(f["last"] + 1 == f["rows"] for f in found):
            return docs, found
    except AnalysisException:
        pass  # the rows come from something other than files
    docs = stage(docs, "documents")
    return docs, files(docs)


def uniform_shards(docs: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without gaps) to every row.

    Shard sizes are at most one row apart. Null and equal values in any column
    make no difference; an empty table gives an empty one. Columns already
    called shard or slot are replaced. Rows that are not read unfiltered from
    Parquet files are written there first.
    """
    spark = docs.sparkSession
    docs, found = _stored(docs)
    found.sort(key=lambda f: f["file"])
    blocks = [np.append(np.full((f["rows"] - 1) // block_rows, block_rows), (f["rows"] - 1) % block_rows + 1) for f in found]
    ends = np.concatenate([[0], *blocks]).astype(np.int64).cumsum()
    total = int(ends[-1])
    first = np.cumsum([0, *map(len, blocks)]).tolist()
    pieces = max(1, -(-total // (shards * block_rows)))  # of each shard
    room = np.concatenate([even_sizes(int(size), pieces) for size in even_sizes(total, shards)])

    @F.pandas_udf("long")
    def piece_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        have, goals = None, None
        for block, place in batches:
            out = np.empty(len(block), np.int64)
            for b in block.unique():
                if b != have:
                    counts = matrix_row(b, ends, room, seed)
                    have, goals = b, np.random.default_rng([seed, b]).permutation(np.repeat(np.arange(len(room)), counts))
                rows = (block == b).to_numpy()
                out[rows] = goals[place[rows]]
            yield pd.Series(out)

    # the driver made this list from the files it has listed anyway
    files = spark.createDataFrame([(f["file"], n) for f, n in zip(found, first)], "file string, first long")
    meta = docs.metadataColumn("_metadata")
    placed = (docs.select(F.struct("*").alias("row"), meta["file_path"].alias("file"), meta["row_index"].alias("at"))
              .join(F.broadcast(files), "file")
              .select("row", F.expr(f"first + at div {block_rows}").alias("block"), (F.col("at") % block_rows).alias("place")))
    sent = placed.withColumn("piece", piece_of("block", "place"))
    within = Window.partitionBy("piece").orderBy(F.xxhash64(F.lit(seed), "block", "place"), "block", "place")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return sent.select("row", "piece", (F.row_number().over(within) - 1).alias("rank")).select(
        *kept, F.expr(f"piece div {pieces}").cast("int").alias("shard"),
        (F.col("rank") + _rows_before(F.col("piece"), total, shards, pieces)).alias("slot"))


def _rows_before(piece: Column, total: int, shards: int, pieces: int) -> Column:
    """Rows of the same shard in earlier pieces, by the rule of ``even_sizes``."""
    shard, number = F.floor(piece / pieces), piece % pieces
    size = total // shards + F.when(shard < total % shards, 1).otherwise(0)
    return (number * F.floor(size / pieces) + F.least(number, size % pieces)).cast("long")


def uniform_sharding(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Where every document goes when all are shuffled into shards with equal numbers of rows."""
    text = whole("text")
    return uniform_shards(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
