"""Link documents whose sets of word shingles are similar, with a grouped prefix join.

Two sets with a Jaccard similarity of at least ``PERCENT`` must share a shingle
among the first quarter (the prefix) of each, if all sets are sorted by the same
order. Rare shingles come first in that order, so that passages which many
documents share hardly ever meet in a prefix. Rarity is read from counts of all
shingles of the corpus in a table of fixed size; equal counts are ordered by
hash, and the result does not depend on how good the counts are.

Documents with the same prefix and size form one group, and only groups are
joined. What is asked for are connected documents, not all pairs, so the join
runs in three steps. First each group is compared with one neighbour, the first
group of the shingles they share most often; in a cluster of near copies this
mostly connects almost everything with one comparison per member. That neighbour
can be unlike the rest of its cluster, though. So members that are still apart
from others with their shingles are compared with a few of these, drawn anew in
every round, until a round finds hardly any link. Then the pairs that share a
prefix shingle and are still apart are filtered by size, by the number of shared
prefix shingles and by their places, and compared. Pairs inside a connected
cluster are never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from fraudlens.llm.text import batches_of, small
from fraudlens.llm.words import WHITE_SPACE, mix, slices, window_hashes, word_hashes
from fraudlens.sources.tables import read_table
from fraudlens.storage import stage

SHINGLE_WORDS, PERCENT = 5, 75
#: Bits of a shingle's hash that pick its count.
COUNT_BITS = 18
SLICE_BYTES = 1 << 20
#: Pairs of texts sent to Python at a time.
PAIRS_TOGETHER = 500
#: Up to so many document ids are broadcast to pick their texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Members drawn per shingle and round, most rounds, and the share of linked pairs below which they end.
DRAWN, ROUNDS, LEAST_FOUND = 4, 8, 0.02


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted. A text of fewer words is one shingle."""
    words, counts = word_hashes(texts, WHITE_SPACE, lower=True)
    shingles, at = window_hashes(words, SHINGLE_WORDS), 0
    for count in counts.tolist():
        if count >= SHINGLE_WORDS:
            yield np.unique(shingles[at:at + count - SHINGLE_WORDS + 1])
        else:
            yield window_hashes(words[at:at + count], count) if count else np.zeros(0, np.uint64)
        at += count


def _by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch, "text", SLICE_BYTES)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << COUNT_BITS, np.int64)
    for part in _by_slice(batches):
        for shingles in shingle_sets(part.column("text")):
            np.add.at(total, (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
    slots = np.flatnonzero(total)
    yield pa.record_batch([pa.array(slots), pa.array(total[slots])], ["slot", "n"])


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many documents hold the shingles of each hash slot: a table of fixed size over all documents."""
    rows = docs.select("text").mapInArrow(_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _signatures(counts: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _by_slice(batches):
            sizes, sets, groups, prefixes = [], [], [], []
            for shingles in shingle_sets(part.column("text")):
                n = len(shingles)
                order = np.argsort(counts[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")
                prefix = shingles[order[:n - -(-PERCENT * n // 100) + 1 if n else 0]]
                sizes.append(n)
                sets.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                groups.append(int(mix(prefix).sum(dtype=np.uint64).view(np.int64)))
                prefixes.append(prefix.view(np.int64))
            offsets = np.append(0, np.cumsum([len(p) for p in prefixes])).astype(np.int32)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(groups, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(prefixes)))],
                ["doc_id", "size", "set", "prefix_id", "prefix"])
    return run


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "left_text", SLICE_BYTES):
            links = []
            for a, b in zip(shingle_sets(part.column("left_text")), shingle_sets(part.column("right_text"))):
                both = len(np.intersect1d(a, b, assume_unique=True))
                links.append(both > 0 and 100 * both >= PERCENT * (len(a) + len(b) - both))
            keep = pa.array(links, pa.bool_())
            yield pa.record_batch([part.column(c).filter(keep) for c in ("a", "b")], ["a", "b"])


def linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of document ids whose texts are similar enough, written and read back."""
    pairs = stage(pairs.distinct(), "candidate_pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = stage(docs.select("doc_id", "text").join(small(ids, BROADCAST_IDS), "doc_id"), "candidate_texts")
    side = lambda key, name: texts.select(F.col("doc_id").alias(key), F.col("text").alias(name))
    both = pairs.join(side("a", "left_text"), "a").join(side("b", "right_text"), "b")
    found = both.select("a", "b", "left_text", "right_text").mapInArrow(_similar, "a long, b long")
    with batches_of(PAIRS_TOGETHER, docs.sparkSession):
        return stage(found, "links")


def components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node of the edges (a, b) is connected with.

    Every round a node takes the smallest label among its neighbours and then
    the label of that label, so distances halve; rounds end when nothing changes.
    """
    both = stage(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near"))
        lower = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = stage(lower.join(jump, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("further", "label")).alias("label")), "labels")
        labels = new.select("node", "label")
        if new.where("label < old").isEmpty():
            return labels


def _with_labels(rows: DataFrame, labels: DataFrame, node: str = "node") -> DataFrame:
    """Add ``label``; a node without links is its own label."""
    return rows.join(labels.withColumnRenamed("node", node), node, "left").withColumn(
        "label", F.coalesce("label", F.col(node)))


def _sizes_fit(a: str, b: str) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT


def _mixed(rows: DataFrame, key: str) -> DataFrame:
    """The rows of keys that hold several labels, with the key's most common label as ``usual``."""
    usual = (
        rows.groupBy(key, "label").count().groupBy(key)
        .agg(F.max_by("label", F.struct("count", "label")).alias("usual"), F.count("*").alias("labels"))
        .where("labels > 1").select(key, "usual")
    )
    return rows.join(usual, key)


def _apart(rows: DataFrame, key: str) -> DataFrame:
    """Pairs (a, b) of rows with equal ``key`` but different labels, as often as they share a key.

    The most common label of a key is paired only with the others, so the work
    follows the number of pairs that are apart and not the square of the rows.
    """
    mixed = _mixed(rows, key)
    named = lambda end: mixed.select(
        key, F.col("node").alias(end), F.col("size").alias(f"{end}_size"), F.col("label").alias(f"{end}_label"),
        (F.col("label") == F.col("usual")).alias(f"{end}_usual"))
    return named("a").where("NOT a_usual").join(named("b"), key).where(
        (F.col("a_label") != F.col("b_label")) & (F.col("b_usual") | (F.col("a") < F.col("b"))) & _sizes_fit("a_size", "b_size"))


def _by_shingle(shared: DataFrame, members: DataFrame) -> DataFrame:
    """(shingle, place, node, size) of every member of the groups that share a prefix shingle."""
    return stage(shared.select("shingle", "place", "group").join(members.select("node", "group", "size"), "group").select(
        "shingle", "place", "node", "size"), "shingles_of_members")


def _least_overlap(a: str, b: str) -> Column:
    """Fewest shingles that two similar sets of these sizes share."""
    return F.ceil((F.col(a) + F.col(b)) * PERCENT / (100 + PERCENT) - 1e-9)


def _least_shared(a: str, b: str) -> Column:
    """Fewest prefix shingles that two similar sets of these sizes share.

    Of the shingles they have to share, at most those behind the prefix of one
    of them can lie outside its prefix.
    """
    return _least_overlap(a, b) - (F.ceil(F.greatest(a, b) * PERCENT / 100) - 1)


def _with_drawn(by_shingle: DataFrame, members: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Pairs (a, b) of each member and at most ``DRAWN`` others that are apart from it and can be similar.

    Of the members with the same shingle, those with the smallest hashes are
    drawn, so that members with many common shingles mostly meet the same ones.
    Members of a group have all prefix shingles in common.
    """
    rows = _with_labels(
        by_shingle.select(F.col("shingle").alias("key"), "node", "size", F.lit(1).alias("shared")).union(
            members.where("several").select("group", "node", "size", "size")), labels)
    drawn = [F.min_by(F.struct("node", "size", "label"), F.xxhash64("node", F.lit(DRAWN * seed + i))) for i in range(DRAWN)]
    keys = rows.groupBy("key").agg(F.array(*drawn).alias("drawn"), F.min("label").alias("low"), F.max("label").alias("high"))
    met = rows.join(keys.where("low < high").select("key", "drawn"), "key").select(
        "node", "size", "label", "shared", F.posexplode("drawn").alias("draw", "other"))
    return (
        met.where((F.col("label") != F.col("other.label")) & _sizes_fit("size", "other.size"))
        .groupBy("node", "draw", "size", F.col("other.node").alias("b"), F.col("other.size").alias("b_size"))
        .agg(F.sum("shared").alias("shared")).where(F.col("shared") >= _least_shared("size", "b_size"))
        .groupBy("node", "draw").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
        .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    )


def _hopeful(mixed: DataFrame) -> DataFrame:
    """(node, size, other) of members that can be similar to one of size ``other``.

    Each member is asked how many of its shingles any member of a given size
    holds. Where that is too few for similar sets of these sizes, no pair with a
    member of that size has to be formed.
    """
    offered = mixed.select("shingle", F.col("size").alias("other")).distinct()
    return stage(
        mixed.join(offered, "shingle").where(_sizes_fit("size", "other")).groupBy("node", "size", "other").count()
        .where(F.col("count") >= _least_shared("size", "other")).select("node", "size", "other"), "hopeful_sizes")


def _across(by_shingle: DataFrame) -> DataFrame:
    """Pairs (a, b) that are apart and share one of the shingles with which similar sets have to start.

    Only the shingles up to the last place where the first shared one can stand
    are joined: for sets of equal size a seventh of them, not the quarter that
    sets of any size need.
    """
    mixed = _mixed(by_shingle, "shingle").select("shingle", "place", "node", "size", "label", "usual")
    hopeful = _hopeful(mixed)
    rows = stage(
        mixed.join(hopeful, ["node", "size"]).where(F.col("place") <= F.col("size") - _least_overlap("size", "other")),
        "hopeful_shingles")
    a = rows.where("label != usual").select(
        "shingle", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("other").alias("b_size"),
        F.col("label").alias("a_label"))
    b = rows.select(
        "shingle", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("other").alias("a_size"),
        F.col("label").alias("b_label"), (F.col("label") == F.col("usual")).alias("b_usual"))
    return (
        a.join(b, ["shingle", "a_size", "b_size"])
        .where((F.col("a_label") != F.col("b_label")) & (F.col("b_usual") | (F.col("a") < F.col("b"))))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable by links, the document's
    own included. Null and empty texts have no shingles and no links. Rows that
    repeat a doc_id are one node that has the links of all its texts; a row with
    a null doc_id has no links and a null component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stage(docs.mapInArrow(_signatures(shingle_counts(docs)),
                                   "doc_id long, size long, set long, prefix_id long, prefix array<long>"), "signatures")
    filled = signed.where("size > 0 AND doc_id IS NOT NULL")
    # one member for each distinct set, one group for each prefix and size
    members = stage(
        filled.groupBy("prefix_id", "size", "set").agg(F.min("doc_id").alias("node"))
        .withColumn("group", F.min("node").over(Window.partitionBy("prefix_id", "size")))
        .withColumn("several", F.max("node").over(Window.partitionBy("prefix_id", "size")) > F.col("group")), "members")
    groups = filled.groupBy("prefix_id", "size").agg(F.min("doc_id").alias("group"), F.first("prefix").alias("prefix"))
    shared_by = Window.partitionBy("shingle").orderBy("group")
    shared = stage(
        groups.select("group", F.posexplode("prefix").alias("place", "shingle"))
        .select("shingle", "place", "group", F.first("group").over(shared_by).alias("first"),
                F.lead("group").over(shared_by).alias("next"))
        .where("group != first OR next IS NOT NULL").select("shingle", "place", "group", "first"), "shared_shingles")

    nearest = shared.where("group != first").groupBy("group", "first").count().groupBy("group").agg(
        F.max_by("first", F.struct("count", "first")).alias("b"))
    stars = nearest.select(F.col("group").alias("a"), "b").union(
        members.where("node != group").select("node", "group"))
    links = linked(docs, stars)
    labels, by_shingle = components(links), _by_shingle(shared, members)
    hopeful = _hopeful(_mixed(_with_labels(by_shingle, labels), "shingle")).select("node").distinct()
    by_shingle = stage(by_shingle.join(small(hopeful, BROADCAST_IDS), "node", "left_semi"), "shingles_of_hopeful")
    for seed in range(ROUNDS):
        pairs = stage(_with_drawn(by_shingle, members, labels, seed), "drawn_pairs")
        found = linked(docs, pairs)
        asked, new = pairs.count(), found.count()
        if new:
            links = links.union(found)
            labels = components(links)
        if new <= LEAST_FOUND * asked:
            break
    # members of a group have its prefix, so they share all its shingles
    in_groups = _apart(_with_labels(members.select("node", "group", "size"), labels), "group").select("a", "b")
    across = _across(_with_labels(by_shingle, labels))
    links = links.union(linked(docs, across.union(in_groups)))
    final = components(links)

    named = members.select("prefix_id", "size", "set", "node")
    ids = _with_labels(
        filled.select("doc_id", "prefix_id", "size", "set").join(named, ["prefix_id", "size", "set"]), final
    ).groupBy("doc_id").agg(F.min("label").alias("label"))
    return signed.select("doc_id", F.col("size").alias("n_shingles")).join(ids, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of similar documents, with all its columns."""
    drop = similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(drop, "doc_id", "left_anti").select(docs.columns)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))
