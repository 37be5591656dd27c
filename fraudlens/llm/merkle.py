"""Merkle manifest of a document table: a root over all records, and for each record the proof that it belongs there.

Records are the leaves of one tree per language, in the order of their ids;
the languages' roots are the leaves of one more tree. Up to ``BRANCHES``
neighbours become one node, whose digest is that of their joined digests.

A task appends the nodes of one aligned block in order. A node that waits for
its siblings keeps the partial witnesses of the leaves below it; once the last
sibling has come, each of them grows by one step. The blocks' roots are then
appended in the same way, until one is left, and the steps found above a block
are added to the witnesses in it. So no task holds more than a block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fraudlens.llm.text import small
from fraudlens.storage import stage

BRANCHES = 8
#: Levels that one task builds; a block has BRANCHES ** LEVELS nodes.
LEVELS = 4
#: Most rows of a table of partitions or languages that is sent to every executor.
BROADCAST_ROWS = 100_000

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_STEPS_SQL = "array<struct<before: string, after: string>>"
_NODE = "tree string, at long, size long, digest string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_digest(*values: str | Column) -> Column:
    """Digest of a record: each value with its length in bytes, a null as a dash."""
    text = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def levels_above(nodes: int) -> int:
    """How often runs of ``BRANCHES`` neighbours are joined until one node is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // BRANCHES), levels + 1
    return levels


def appended(digests: list[str], levels: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root ``levels`` above the nodes, and each node's witness: the siblings' digests before and after, per level."""
    witnesses: list[list[tuple[str, str]]] = [[] for _ in digests]
    waiting: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]  # digest and nodes below, by level

    def append(level: int, digest: str, first: int, end: int) -> None:
        waiting[level].append((digest, first, end))
        if len(waiting[level]) == BRANCHES and level < levels:
            complete(level)

    def complete(level: int) -> None:
        run, waiting[level] = waiting[level], []
        names = [name for name, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            step = ("".join(names[:i]), "".join(names[i + 1:]))
            for node in range(first, end):
                witnesses[node].append(step)
        append(level + 1, _digest("".join(names)), run[0][1], run[-1][2])

    for i, digest in enumerate(digests):
        append(0, digest, i, i + 1)
    for level in range(levels):  # the last runs stay short
        if waiting[level]:
            complete(level)
    return waiting[levels][0][0], witnesses


def _build(nodes: pa.Table, levels: int) -> tuple[pa.Table, str, list[list[tuple[str, str]]]]:
    """The block's nodes in order, its root and their witnesses within it."""
    nodes, size = nodes.sort_by("at"), nodes["size"][0].as_py()
    block = BRANCHES ** levels
    return nodes, *appended(nodes["digest"].to_pylist(), levels if size > block else levels_above(size))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place in its tree (``at``) and the tree's ``size``; one tree may hold most of the nodes."""
    row = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
           .withColumn("row", F.monotonically_increasing_id()))
    row = stage(row, "ordered").withColumn("part", F.shiftright("row", 33))
    runs = row.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return (row.join(small(runs, BROADCAST_ROWS), ["tree", "part"])
            .withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"at div {BRANCHES ** levels}"))


def _upwards(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, their blocks' roots, the roots of blocks of these, and so on up to one root per tree."""
    def root(key: tuple, block: pa.Table) -> pa.Table:
        digest, size = _build(block, levels)[1], -(-block["size"][0].as_py() // BRANCHES ** levels)
        return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "size": [size], "digest": [digest]})

    found, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(found) == 1 or largest > 1:
        slim = _blocks(found[-1].select("tree", "at", "size", "digest"), levels)
        found.append(stage(slim.groupBy("tree", "block").applyInArrow(root, _NODE), "nodes"))
        largest = -(-largest // BRANCHES ** levels)
    return found


def _downwards(found: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """The lowest nodes with their whole witnesses. ``top``: tree, at, subroot, root and witness of the highest."""
    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        nodes, _, steps = _build(block, levels)
        rest = [(s["before"], s["after"]) for s in above["witness"][0].as_py()]
        nodes = nodes.drop_columns(["size", "block"])
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.repeat(above[name][0], nodes.num_rows))
        as_structs = [[{"before": b, "after": a} for b, a in own + rest] for own in steps]
        return nodes.append_column("witness", pa.array(as_structs, _STEPS))

    for nodes in reversed(found[:-1]):
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name != "size")
        above = top.select("tree", F.col("at").alias("block"), "subroot", "root", "witness")
        top = (_blocks(nodes, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
               .applyInArrow(extend, f"{kept}, subroot string, root string, witness {_STEPS_SQL}"))
    return top


def with_witnesses(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add ``subroot`` (of the language), ``root`` and ``witness`` to rows of doc_id, lang, leaf and maybe ``arrived``.

    Rows with equal or null ids are leaves too: nulls come first, equal ids in
    the order of their digests. A null language has its own tree, ahead of all
    others. An empty table gives an empty one.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = _numbered(leaves.withColumnRenamed("leaf", "digest").withColumn("tree", tree).drop("lang"), ["doc_id", "digest"])
    found = _upwards(leaves, levels)
    languages = _numbered(
        found[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"), ["language"])
    over = _upwards(languages, levels)
    root = over[-1].select(
        "*", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.expr(f"CAST(array() AS {_STEPS_SQL})").alias("witness"))
    tops = _downwards(over, root, levels).select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("at"),
                                                  F.col("digest").alias("subroot"), "root", "witness")
    return _downwards(found, tops, levels).withColumnRenamed("digest", "leaf").drop("tree", "at")


def folded(leaf: str | Column, witness: str | Column = "witness") -> Column:
    """The root that follows from a leaf and its witness."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def checked(docs: DataFrame, arrived: str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and check each record with the text that ``arrived`` against it.

    One row per document: doc_id, leaf, subroot, root, proof_sha256 (digest of
    all sibling digests from the leaf to the root), folded_root and verified.
    Other columns than the record's five and ``arrived`` are ignored.
    """
    leaves = docs.select("doc_id", "lang", record_digest(*FIELDS).alias("leaf"),
                         record_digest(*FIELDS[:-1], arrived).alias("arrived"))
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["before"], step["after"])), "")
    return (with_witnesses(leaves).withColumn("folded_root", folded("arrived"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def manifest(docs: DataFrame) -> DataFrame:
    """Digest, roots and witness of every document, to keep beside a published table."""
    return with_witnesses(docs.select("doc_id", "lang", record_digest(*FIELDS).alias("leaf")))
