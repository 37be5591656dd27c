"""Exact duplicates by naming fixed-size blocks, then pairs of names, until one name is left.

Every text is cut into blocks of ``BLOCK_BYTES``. Blocks get integer names such
that two blocks share a name only if they are identical; then neighbouring
names are paired and each distinct pair gets a name, and so on. After
``log2(blocks)`` rounds a text has a single name, and two texts of equal length
class share it exactly when they are equal.

A name is the pair (bucket, rank): the bucket is a 64-bit hash of the content and
the rank is the content's place among the distinct contents of its bucket in
sorted order. Names therefore depend on the data only, not on partitions or
task order, so a recomputed task gives the same names. Only the distinct blocks
are shuffled with their content, once, to see which buckets hold more than one;
every later step moves numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from fraudlens.llm.text import lowered
from fraudlens.sources.tables import read_table
from fraudlens.storage import stage

BLOCK_BYTES = 4096
#: Bits of the hash that picks a bucket. Fewer bits only mean more ranks to sort.
BUCKET_BITS = 64


def _bucket(content: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(content), 64 - bits) if bits < 64 else F.xxhash64(content)


def _ranks(contents: DataFrame) -> DataFrame | None:
    """(bucket, content, rank) for the buckets that hold several contents, None if no bucket does."""
    crowded = stage(
        contents.distinct().groupBy("bucket").count().where("count > 1").select("bucket"), "crowded_buckets")
    if crowded.isEmpty():
        return None
    return stage(
        contents.join(crowded, "bucket", "left_semi").distinct()
        .withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy("content")) - 1),
        "ranks")


def _named(parts: DataFrame, bits: int) -> DataFrame:
    """Rows (row, at, content) with the content replaced by its name."""
    parts = parts.withColumn("bucket", _bucket(F.col("content"), bits))
    ranks = _ranks(parts.select("bucket", "content"))
    if ranks is None:
        rank = F.lit(0)
    else:
        parts, rank = parts.join(ranks, ["bucket", "content"], "left"), F.coalesce("rank", F.lit(0))
    return parts.select("row", "at", F.struct("bucket", rank.alias("rank")).alias("name"))


def text_names(texts: DataFrame, block_bytes: int = BLOCK_BYTES, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """(row, level, name) for a table (row, content binary); equal (level, name) means equal content.

    ``row`` has to be unique. An empty content is one empty block.
    """
    last = F.greatest(F.ceil(F.octet_length("content") / block_bytes).cast("int") - 1, F.lit(0))
    blocks = texts.select("row", "content", F.explode(F.sequence(F.lit(0), last)).alias("at")).select(
        "row", "at", F.substring("content", F.col("at") * block_bytes + 1, F.lit(block_bytes)).alias("content"))
    level, done = 0, []
    names = stage(_named(blocks, bucket_bits), "block_names")
    while True:
        # a text is finished when its only name stands at place 0
        longer = names.where("at > 0").select("row").distinct()
        done.append(names.join(longer, "row", "left_anti").select("row", F.lit(level).alias("level"), "name"))
        if longer.isEmpty():
            break
        level += 1
        pairs = (
            names.join(longer, "row", "left_semi")
            .groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("at"))
            .agg(F.min(F.struct("at", "name")).alias("a"), F.max(F.struct("at", "name")).alias("b"))
            .select("row", "at", F.struct(
                F.col("a.name").alias("left"),
                F.when(F.col("b.at") > F.col("a.at"), F.col("b.name")).alias("right")).alias("content"))
        )
        names = stage(_named(pairs, bucket_bits), "pair_names")
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def equal_texts(docs: DataFrame) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Columns: row, doc_id, keep_id (the largest doc_id of the group), group_size,
    kept. Texts are equal when they are identical after lower-casing A-Z; null
    counts as empty. ``row`` is a hash of id and text that names the row. A row
    delivered twice, with the same id and text, counts twice in ``group_size``
    and carries the same result on both rows. An empty table gives no rows.
    """
    rows = docs.select("doc_id", lowered("text").cast("binary").alias("content")).select(
        "doc_id", F.xxhash64("doc_id", "content").alias("row"), "content")
    named = rows.select("row", "doc_id").join(text_names(rows.select("row", "content")).distinct(), "row")
    groups = named.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "row", "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The document with the largest doc_id of each group of equal texts, with all its columns."""
    keep = equal_texts(docs).where("kept").select(F.col("row").alias("_row")).distinct()
    rows = docs.withColumn("_row", F.xxhash64("doc_id", lowered("text").cast("binary")))
    return rows.join(keep, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def exact_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents, each row with the digest of its normalised text."""
    docs = read_table(spark, data_dir, "documents")
    content = lowered("text").cast("binary")
    digests = docs.select(F.xxhash64("doc_id", content).alias("row"), F.sha2(content, 256).alias("text_sha256"))
    return equal_texts(docs).join(digests.dropDuplicates(["row"]), "row").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
