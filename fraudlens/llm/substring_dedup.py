"""Remove passages that occur more than once in the corpus.

A window is ``WINDOW`` consecutive words; every word covered by a window whose
word sequence also starts elsewhere goes. To compare only windows that can be
equal, each window is sent to the place named by its anchor: the run of
``ANCHOR`` words inside it with the smallest hash. Equal windows have equal
anchors, and neighbouring windows mostly share one, so they travel together.

1. The anchors of all documents are counted. Most occur once, and their windows
   cannot be repeated.
2. Documents with repeated anchors send the hashes of those windows, grouped by
   anchor; equal hashes in a group are repeats. A phrase that many documents hold
   would make one large group, so the windows of anchors with more than
   ``GROUP_ROWS`` places are counted one by one instead, each by its own hash.
3. The repeated stretches go back to their documents, which drop those words.

The texts are shuffled by document twice: to send windows and to drop words. All
other rows are numbers. No task has to hold more than the windows of
``GROUP_ROWS`` places at a time, however many documents share a phrase or a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fraudlens.llm.text import whole
from fraudlens.llm.words import WHITE_SPACE, mix, slices, sliding_least, window_hashes, word_hashes
from fraudlens.sources.tables import read_table
from fraudlens.storage import stage

WINDOW, ANCHOR = 35, 8
#: Up to so many places of an anchor are compared in one group.
GROUP_ROWS = 200
#: Bytes of text hashed together.
SLICE_BYTES = 1 << 22
_PLACE = np.uint64((1 << 30) - 1)


def anchored_windows(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Windows of a column of texts, in groups of neighbours with one anchor.

    Returns per group: text number, anchor hash, first window's word number in its
    text, number of windows; then the hashes of all windows, group after group.
    """
    words, counts = word_hashes(texts, WHITE_SPACE, lower=False)
    rows = np.repeat(np.arange(len(counts)), counts)
    if len(words) < WINDOW:
        return *(np.zeros(0, np.int64),) * 4, np.zeros(0, np.uint64)
    grams = window_hashes(words, ANCHOR)
    # the low bits hold the place, so that of equal hashes the first wins
    least = sliding_least((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), WINDOW - ANCHOR + 1)
    at = (least & _PLACE).astype(np.int64)
    inside = np.flatnonzero(rows[:len(at)] == rows[WINDOW - 1:])  # not across two texts
    at, row = at[inside], rows[inside]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1])
    begins = np.flatnonzero(new)
    first_word = np.cumsum(counts) - counts
    return (row[begins], grams[at[begins]].view(np.int64), inside[begins] - first_word[row[begins]],
            np.diff(np.append(begins, len(at))), window_hashes(words, WINDOW)[inside])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            row, anchor, *_ = anchored_windows(part.column("text"))
            yield pa.record_batch([part.column("key").take(pa.array(row)), pa.array(anchor)], ["key", "anchor"])


def _by_text(anchors: pa.ListArray) -> np.ndarray:
    """Each anchor of each list, hashed with the number of its list."""
    owner = np.repeat(np.arange(len(anchors)), anchors.value_lengths().to_numpy(False))
    return mix(anchors.flatten().to_numpy(False).view(np.uint64) + owner.astype(np.uint64))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Window hashes of the groups whose anchor is among the document's ``anchors``."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            row, anchor, start, count, hashes = anchored_windows(part.column("text"))
            named = mix(anchor.view(np.uint64) + row.astype(np.uint64))
            keep, frequent = (np.isin(named, _by_text(part.column(c))) for c in ("anchors", "frequent"))
            data = hashes[np.repeat(keep, count)].tobytes()
            offsets = np.append(0, np.cumsum(count[keep])).astype(np.int32) * 8
            blobs = pa.Array.from_buffers(pa.binary(), int(keep.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.record_batch([pa.array(anchor[keep]), pa.array(frequent[keep]),
                                   part.column("key").take(pa.array(row[keep])),
                                   pa.array(start[keep].astype(np.int32)), blobs],
                                  ["anchor", "frequent", "key", "start", "hashes"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (window, key, start) for each window of the groups."""
    for batch in batches:
        count = pa.compute.binary_length(batch.column("hashes")).to_numpy(False) // 8
        row = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        hashes = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.int64)
        yield pa.record_batch([pa.array(hashes), batch.column("key").take(pa.array(row)),
                               pa.array((batch.column("start").to_numpy(False)[row] + place).astype(np.int32))],
                              ["window", "key", "start"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges (key, start, end) of the windows that occur again; rows come sorted by anchor."""
    held = None  # of the anchor that the last batch ended with: one row for each of its windows
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        count = pa.compute.binary_length(batch.column("hashes")).to_numpy(False) // 8
        hashes = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.uint64)
        anchor, key, start = (batch.column(c).to_numpy(False) for c in ("anchor", "key", "start"))
        row = np.repeat(np.arange(len(count)), count)
        name = mix(hashes + mix(anchor.view(np.uint64))[row])
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        again = np.zeros(len(name), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        once = np.ones(len(name), bool)
        once[order[1:][same]] = False
        last = np.unique(row[once & (anchor[row] == anchor[-1])]) if len(anchor) else []
        held = batch.take(pa.array(last, pa.int64()))
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + start[row]
        found = np.flatnonzero(again)
        edge = np.ones(len(found), bool)
        edge[1:] = (np.diff(found) != 1) | (np.diff(row[found]) != 0)
        begins = np.flatnonzero(edge)
        ends = np.append(begins[1:], len(found)) - 1
        yield pa.record_batch([
            pa.array(key[row[found[begins]]]),
            pa.array(place[found[begins]].astype(np.int32)),
            pa.array((place[found[ends]] + WINDOW).astype(np.int32))], ["key", "start", "end"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            texts, words_in, removed = [], [], []
            for text, starts, ends in zip(part.column("text").cast(pa.binary()), part.column("starts").to_pylist(),
                                          part.column("ends").to_pylist()):
                words = text.as_py().split()
                words_in.append(len(words))
                if starts:
                    change = np.zeros(len(words) + 1, np.int32)
                    np.add.at(change, starts, 1)
                    np.add.at(change, ends, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                removed.append(words_in[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.record_batch([part.column("doc_id"), pa.array(words_in, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def shared_windows(texts: DataFrame) -> DataFrame:
    """Groups of windows (anchor, frequent, key, start, hashes) whose anchor has several places in the texts.

    ``frequent`` marks the anchors with more than ``GROUP_ROWS`` places.
    """
    anchors = stage(texts.select("key", "text").mapInArrow(_anchors, "key long, anchor long"), "anchors")
    # written first, as are the repeated windows: a join splits a frequent key only if it does not count it too
    repeated = stage(anchors.groupBy("anchor").count().where("count > 1"), "repeated_anchors")
    wanted = anchors.join(repeated, "anchor").groupBy("key").agg(
        F.collect_set("anchor").alias("anchors"),
        F.collect_set(F.when(F.col("count") > GROUP_ROWS, F.col("anchor"))).alias("frequent"))
    return stage(
        texts.join(wanted.hint("shuffle_hash"), "key")
        .mapInArrow(_windows, "anchor long, frequent boolean, key long, start int, hashes binary"), "windows")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the text of the words that stay.

    Words are runs of characters other than ASCII white space; those that stay
    are joined by single spaces. Null texts count as empty. A row delivered
    twice repeats its own passages, so from ``WINDOW`` words on both rows lose
    them. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole("text").alias("text")).select(
        F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    windows = shared_windows(texts)
    grouped = (
        windows.where("NOT frequent").select("anchor", "key", "start", "hashes")
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats, "key long, start int, end int")
    )
    single = stage(windows.where("frequent").select("key", "start", "hashes")
                   .mapInArrow(_single_windows, "window long, key long, start int"), "single_windows")
    again = stage(single.groupBy("window").count().where("count > 1").select("window"), "repeated_windows")
    ranges = grouped.union(
        single.join(again, "window").select("key", "start", (F.col("start") + WINDOW).alias("end"))
    ).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return (
        texts.join(ranges.hint("shuffle_hash"), "key", "left")
        .select("doc_id", "text", F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends"))
        .mapInArrow(_kept, "doc_id long, n_words long, n_removed long, text string")
    )


def substring_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document, as a digest."""
    return without_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
