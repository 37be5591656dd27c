"""Word and word-window hashes of whole Arrow text columns, computed on raw bytes.

UTF-8 never uses a byte below 0x80 inside a longer character, so separators
that are ASCII characters can be found byte by byte. All texts of a batch are
hashed together with NumPy: a running polynomial sum over the bytes gives each
word's hash as one subtraction, and a running sum over the word hashes gives
each window's hash the same way. Work arrays are bounded by ``PIECE_BYTES``
however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Bytes hashed at a time; a longer text is cut, between two words where it can be.
PIECE_BYTES = 1 << 19

_MASK = 0xFFFFFFFFFFFFFFFF
_BYTE_BASE = 0x9E3779B97F4A7C13  # 3 mod 8, so powers repeat as late as they can
_WORD_BASE = 0xD1342543DE82EF93
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20250301)).integers(
    1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_UPPER = np.arange(256) - 65 < 26
_LOWERED = np.where((np.arange(256) >= 65) & _UPPER, np.arange(256) + 32, np.arange(256)).astype(np.uint8)

#: True for the bytes 0x20 and 0x09-0x0D, the white space between words.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: True for every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BYTE_POWERS = _powers(_BYTE_BASE, PIECE_BYTES + 1)
_BYTE_INVERSES = _powers(pow(_BYTE_BASE, -1, 1 << 64), PIECE_BYTES + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of a 64-bit hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def word_bounds(texts: pa.Array, separators: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (bytes, starts, ends, rows, goes_on) of the words, piece by piece and in order.

    ``starts`` and ``ends`` index the piece's ``bytes``; ``rows`` numbers the
    texts. A word is cut only if it alone is longer than a piece; ``goes_on``
    says that the piece's first word is the rest of the last word before it.
    """
    data, offsets = _bytes_and_offsets(texts)
    at, last = int(offsets[0]) if len(offsets) else 0, int(offsets[-1]) if len(offsets) else 0
    while at < last:
        to = min(at + PIECE_BYTES, last)
        if to < last and to not in offsets[np.searchsorted(offsets, to):][:1]:
            gaps = np.flatnonzero(separators[data[at:to]])
            row_end = offsets[np.searchsorted(offsets, to, "right") - 1]
            cut = max(int(row_end), at + int(gaps[-1]) + 1 if len(gaps) else at)
            to = cut if cut > at else to
        piece = data[at:to]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = ~separators[piece]
        first, final = np.searchsorted(offsets, at, "right"), np.searchsorted(offsets, to, "left")
        breaks = np.unique(offsets[first:final]) - at
        edges = np.diff(inside)
        starts, ends = edges[:-1] == 1, edges[1:] == -1
        breaks = breaks[(breaks > 0) & (breaks < len(piece))]
        joined = breaks[(inside[breaks] == 1) & (inside[breaks + 1] == 1)]
        starts[joined], ends[joined - 1] = True, True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        goes_on = (at > offsets[0] and not separators[data[at - 1:at + 1]].any()
                   and offsets[np.searchsorted(offsets, at)] != at)
        yield piece, starts, ends, np.searchsorted(offsets, starts + at, "right") - 1, goes_on
        at = to


def word_hashes(texts: pa.Array, separators: np.ndarray, lower: bool,
                beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the number of words of each text.

    With ``beginnings``, the hashes have a row for the whole word and one for
    each number of bytes in it: the hash of the word cut to so many bytes.
    """
    hashes, counts = [np.zeros((1 + len(beginnings), 0), np.uint64)], np.zeros(len(texts), np.int64)
    for piece, starts, ends, rows, goes_on in word_bounds(texts, separators):
        values = _BYTE_VALUES[_LOWERED[piece] if lower else piece]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values * _BYTE_POWERS[:len(piece)], out=sums[1:])
        cuts = np.stack([ends, *(np.minimum(ends, starts + size) for size in beginnings)])
        if goes_on:  # its beginnings may lie in earlier pieces
            cuts[1:, 0] = np.minimum(ends[0], np.maximum(np.array(beginnings, np.int64) - last_sizes[0], 0))
        word, sizes = (sums[cuts] - sums[starts]) * _BYTE_INVERSES[starts], cuts - starts
        if goes_on:
            word[:, 0] = last + word[:, 0] * np.uint64(pow(_BYTE_BASE, int(last_sizes[0]), 1 << 64))
            sizes[:, 0] += last_sizes
            hashes[-1] = hashes[-1][:, :-1]
            counts[rows[0]] -= 1
        last, last_sizes = word[:, -1:].sum(axis=1, dtype=np.uint64), sizes[:, -1:].sum(axis=1)
        hashes.append(mix(word + sizes.astype(np.uint64)))
        counts += np.bincount(rows, minlength=len(texts))
    found = np.concatenate(hashes, axis=1)
    return found if beginnings else found[0], counts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, as if all texts were one."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_WORD_BASE, len(words)), out=sums[1:])
    count = len(words) - size + 1
    return mix((sums[size:] - sums[:count]) * _powers(pow(_WORD_BASE, -1, 1 << 64), count))


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of whole rows with about ``size`` bytes of ``column`` each, one row at least."""
    lengths = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(False))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(lengths, (lengths[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width`` neighbours."""
    least, have = values, 1
    while have * 2 <= width:
        least, have = np.minimum(least[:-have], least[have:]), have * 2
    return np.minimum(least[:len(least) - (width - have)], least[width - have:]) if have < width else least
