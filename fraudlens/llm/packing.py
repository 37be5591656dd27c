"""Pack tokenised documents into training sequences, cut where cutting hurts least.

Documents stay in their order. The tokens of many documents form one stream, and
the stream is cut into windows of at most ``WINDOW`` tokens. Cuts are allowed at
the ends of documents and sentences and, for a penalty, inside long sentences.
A dynamic program picks the cuts with the least padding plus penalties: the best
cost of a cut is its own penalty plus the least ``cost + position`` among the
cuts at most one window back, and a monotone queue keeps that minimum, so the
work is linear in the number of cuts. A window whose length is a power of two
needs no padding.

Each task packs its partition in stretches of bounded size. The last window of a
stretch is not closed but starts the next stretch, so only the end of a partition
can leave a short window.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fraudlens.sources.tables import read_table

WINDOW = 4096
#: Id that ends each document.
END_OF_TEXT = 2
#: Tokens of padding that one cut inside a document, or inside a sentence, is worth.
SENTENCE_PENALTY, WORD_PENALTY = 2, 16
#: In sentences longer than this a cut is allowed after every so many tokens.
LONGEST_PIECE = 64
#: Tokens that are packed together.
STRETCH = 1 << 20
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 1_000_000

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def _number_class() -> str:
    """Character class of the Unicode numbers, as ranges."""
    points = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == "N"]
    ranges, first = [], points[0]
    for a, b in zip(points, [*points[1:], -1]):
        if b != a + 1:
            ranges.append(f"{chr(first)}-{chr(a)}")
            first = b
    return "".join(ranges)


class WordTokenizer:
    """Ids of whole texts from a vocabulary that tokenises word by word.

    The vocabulary's own rules are to lower-case the text and to split it into
    letters, single numbers and runs of other characters. Each distinct word is
    tokenised once and then looked up, which is many times faster than tokenising
    whole texts and gives the same ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        number, short = _number_class(), "'(?:s|t|re|ve|m|ll|d)"
        space = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
        self.special = re.compile(r"<\|(?:start|end)oftext\|>").search
        # most texts hold no letters beyond Latin-1, for which a plain character class is much faster
        latin = "a-z\xe0-\xf6\xf8-\xff"
        self.is_latin = re.compile(rf"[\x00-\x7f{latin}]*").fullmatch
        self.split_latin = re.compile(rf"[{latin}]+|{short}|[0-9]|[^\t-\r 0-9{latin}]+").findall
        self.split = re.compile(rf"[^\W{number}_]+|{short}|[{number}]|(?:[^\w{space}]|_)+").findall
        self.known = _Known(self.whole.model)

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if self.special(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        text = unicodedata.normalize("NFC", text)
        if "Σ" in text:  # only Python's lower() looks at a sigma's neighbours
            text = text.replace("Σ", "σ")
        text = text.lower()
        split = self.split_latin if self.is_latin(text) else self.split
        return b"".join(map(self.known.__getitem__, split(text)))


class _Known(dict):
    """Ids by word; a word that is not known yet is tokenised, and kept while there is room."""

    def __init__(self, model):
        super().__init__()
        self.tokenize = model.tokenize
        # the vocabulary spells each byte as one printable character
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.spelling = dict(zip([b for b in range(256) if b not in printable], range(256, 512)))

    def __missing__(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(self.spelling)
        ids = b"".join(t.id.to_bytes(4, "little") for t in self.tokenize(spelled))
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, kept for the life of the Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """Indices of the chosen cuts among ``places``, from the first to the last place.

    ``places`` are increasing positions no more than ``window`` apart. The cost
    of a window is its padding up to ``window`` (none if its length is a power of
    two) plus the penalty of its end.
    """
    at, penalty = places.tolist(), penalties.tolist()
    cost, back, queue = [0.0] * len(at), [0] * len(at), deque([0])
    exact: dict[int, list[int]] = {}
    for power in (1 << k for k in range(window.bit_length())):
        if power < window:
            found = np.searchsorted(places, places - power)
            for j in np.flatnonzero((places[np.minimum(found, len(at) - 1)] == places - power)).tolist():
                exact.setdefault(j, []).append(int(found[j]))
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0]] < here - window:
            queue.popleft()
        i = queue[0]
        best = cost[i] + window - here + at[i]
        for short in exact.get(j, ()):
            if cost[short] < best:
                best, i = cost[short], short
        cost[j], back[j] = best + penalty[j], i
        level = cost[j] + here
        while queue and cost[queue[-1]] + at[queue[-1]] >= level:
            queue.pop()
        queue.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, final: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and each place's penalty. ``ends``: where documents end."""
    sentences = np.flatnonzero(sentence_end[np.minimum(ids, len(sentence_end) - 1)]) + 1
    places = np.union1d(np.union1d(sentences, ends), [0, len(ids)])
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > LONGEST_PIECE)
    inner = [np.arange(places[i] + LONGEST_PIECE, places[i + 1], LONGEST_PIECE) for i in long]
    if final:  # near the end any place may be cut, so that powers of two can fill the rest
        inner.append(np.arange(max(0, len(ids) - WINDOW), len(ids)))
    hard = np.setdiff1d(np.concatenate(inner), places) if inner else np.zeros(0, np.int64)
    penalties = np.concatenate([np.full(len(places), SENTENCE_PENALTY), np.full(len(hard), WORD_PENALTY)])
    places = np.concatenate([places, hard])
    order = np.argsort(places, kind="stable")
    places, penalties = places[order], penalties[order]
    penalties[np.searchsorted(places, np.append(ends, [0, len(ids)]))] = 0
    return places, penalties


def _packed(batches: Iterator[pa.RecordBatch], path: str, stretch: int) -> Iterator[pa.RecordBatch]:
    encode = tokenizer(path)
    vocabulary = encode.whole.get_vocab()
    sentence_end = np.zeros(max(vocabulary.values()) + 1, bool)
    sentence_end[[i for word, i in vocabulary.items() if re.fullmatch(r"[^\w]*[.!?]+[^\w]*(</w>)", word)]] = True
    first = sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
    held: list[tuple] = []  # (doc_id, ids, start, doc_tokens) that no closed window holds yet
    size = 0

    def pack(final: bool) -> pa.RecordBatch:
        nonlocal held, size, sequence
        ids = np.concatenate([h[1] for h in held])
        ends = np.cumsum([len(h[1]) for h in held])
        places, penalties = _places(ids, ends, sentence_end, final)
        cuts = places[best_cuts(places, penalties)]
        if not final:
            cuts = cuts[:-1]
        rows, left, begin = [], [], 0
        closed, at = int(cuts[-1]), 1
        for (doc_id, part, start, total), end in zip(held, ends.tolist()):
            done = 0
            while begin + done < min(end, closed):
                while cuts[at] <= begin + done:
                    at += 1
                to = min(end, int(cuts[at])) - begin
                rows.append((doc_id, start + done, to - done, zlib.crc32(part[done:to]), total,
                             sequence + at - 1, begin + done - int(cuts[at - 1])))
                done = to
            if begin + done < end:
                left.append((doc_id, part[done:], start + done, total))
            begin = end
        sequence += len(cuts) - 1
        held, size = left, len(ids) - closed
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        columns = zip(*rows) if rows else [[]] * 7
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.frombuffer(encode(text.as_py() or "") + END_OF_TEXT.to_bytes(4, "little"), "<u4")
            for at in range(0, len(ids), stretch):  # a very long text spans several stretches
                part = ids[at:at + stretch]
                held.append((doc_id, part, at, len(ids)))
                size += len(part)
                if size >= stretch:
                    yield pack(final=False)
    if held:
        yield pack(final=True)
    assert sequence - first < 1 << 40


def packed_sequences(docs: DataFrame, vocabulary: str, stretch: int = STRETCH) -> DataFrame:
    """Pack every document's ids into sequences of at most ``WINDOW`` tokens.

    One row per piece: doc_id, start (ids of its document before it), length,
    ids_crc32, doc_tokens (with the end id), sequence_id and offset in the
    sequence. Each id lies in exactly one piece. Null and empty texts consist of
    the end id. Rows that repeat a doc_id are packed one by one; a null doc_id
    stays null. ``vocabulary`` is the path of the tokenizer's file on the workers.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _packed(batches, vocabulary, stretch), SCHEMA)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences, with the vocabulary from ``TOKENIZER_DIR``."""
    return packed_sequences(read_table(spark, data_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
