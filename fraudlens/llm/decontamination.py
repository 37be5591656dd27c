"""Find benchmark passages inside documents with a prefix-filtered join.

Each benchmark item is cut into windows of consecutive words. A document holds
a window only if it holds the window's rarest shingle, so that one shingle (the
shortest sufficient prefix under the rarity order) is joined with the
documents' shingles. The offset at which the shingles meet says where the whole
window would have to lie; windows that do not fit into the document there are
dropped, and the others are compared word by word.

The documents are not shuffled: their shingles stream past a broadcast table of
window shingles, and only documents with a possible hit are compared. Where a
table outgrows ``BROADCAST_ROWS``, the same join runs as a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fraudlens.llm.text import small, words
from fraudlens.sources.tables import read_table
from fraudlens.storage import stage

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BROADCAST_ROWS = 200_000


def _shingle(array: str, at: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(array, at + i) for i in range(size)))


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per item and distinct window: (item_id, window array<string>).

    An item with fewer words than a window is one window; an item without
    words (null or empty text) has none.
    """
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    return (
        items.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
        .select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
        .select("item_id", F.slice("words", F.col("at") + 1, window_words).alias("window"))
        .distinct()
    )


def _document_shingles(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_words, pos, shingle) for every place of every text."""
    hashes = F.transform("words", lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, size))))
    return docs.select("doc_id", words("text").alias("words")).select(
        "doc_id", F.size("words").alias("n_words"), F.posexplode(hashes).alias("pos", "shingle"))


def window_hits(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every occurrence of an item window: (doc_id, item_id, start, length), words counted from 0."""
    windows = stage(item_windows(items, window_words), "benchmark_windows")
    distinct = windows.select("window").distinct()
    sizes = [r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    hits = [_held(docs, distinct.where(F.least(F.size("window"), F.lit(SHINGLE_WORDS)) == size), size)
            for size in sorted(sizes)]
    if not hits:
        return docs.select("doc_id").join(items.select("item_id"), F.lit(False)).selectExpr(
            "doc_id", "item_id", "0 AS start", "0 AS length")
    out = hits[0]
    for more in hits[1:]:
        out = out.union(more)
    return out.join(small(windows, BROADCAST_ROWS), "window").select("doc_id", "item_id", "start", F.size("window").alias("length"))


def _with(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Join by doc_id, where a missing id equals a missing id."""
    return docs.join(found.withColumnRenamed("doc_id", "__found_id"), F.col("doc_id").eqNullSafe(F.col("__found_id")), how)


def _held(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """(doc_id, start, window): the words at every place where one of the windows can lie, by shingles of ``size`` words."""
    shingles = windows.select(
        "window", F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"),
    ).withColumn("shingle", _shingle("window", F.col("offset"), size))
    known = small(shingles.select("shingle").distinct(), BROADCAST_ROWS)
    counts = stage(
        _document_shingles(docs, size).select("shingle").join(known, "shingle").groupBy("shingle").count(),
        "shingle_counts")
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")).alias("rarest"))
        .where("rarest.count > 0")
        .select("rarest.shingle", "rarest.offset", F.size("window").alias("length")).distinct()
    )
    start = F.col("pos") - F.col("offset")
    places = stage(
        _document_shingles(docs, size).join(small(rarest, BROADCAST_ROWS), "shingle")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select("doc_id", start.alias("start"), "length").distinct(),
        "possible_places")
    # a document has at most ``window_words`` places per word
    by_document = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    if places.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        by_document = F.broadcast(by_document)
    # the words are an argument of the outer function, so that the text is split once and not at each place
    held = F.transform(F.array(words("text")), lambda all_words: F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), F.slice(all_words, p["start"] + 1, p["length"]).alias("window"))))[0]
    return _with(docs.select("doc_id", "text"), by_document).select("doc_id", F.inline(held))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document with the benchmark passages found in it.

    Columns: doc_id, n_words, n_hit (words inside any found window), n_items,
    item_ids (array<string>, sorted), contaminated. Documents without text have
    no words and no hits. Rows that repeat a doc_id, or have none, share their findings. An
    empty benchmark finds nothing. Other columns of either table are ignored.
    """
    hits = stage(window_hits(docs, items, window_words), "benchmark_hits")
    covered = (
        hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("pos"))
        .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    )
    found = (
        hits.select("doc_id", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")).distinct()
        .groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("item_ids"))
    )
    return (
        docs.select("doc_id", F.size(words("text")).cast("long").alias("n_words"))
        .transform(_with, covered.transform(_with, found).drop("__found_id"), "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.

    Rows that repeat a doc_id, or have none, stay or go together.
    """
    return _with(docs, window_hits(docs, items).select("doc_id").distinct(), "left_anti")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by every benchmark item, items as a digest."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
