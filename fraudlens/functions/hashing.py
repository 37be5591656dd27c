"""Seeded 32-bit hashes: reproducible random draws that ignore partitioning.

``h(seed, key)`` is the first 8 hex digits of ``md5('<seed>:<key>')`` read as an
unsigned 32-bit integer. A row's draw depends only on its own key, so splits
and bags are identical on any cluster layout, row order or partition count,
and the same number can be computed outside Spark (SQL engines, Python).
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32

_SINES = [int(abs(math.sin(i + 1)) * HASH_RANGE) for i in range(64)]
_TURNS = [(7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)]
_WORDS = [(1, 0), (5, 1), (3, 5), (7, 0)]


def _digits(seed, key: Column | str) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))


def seeded_hash(seed, key: Column | str) -> Column:
    """``h(seed, key)`` as a BIGINT in ``[0, 2**32)``."""
    return F.conv(F.substring(_digits(seed, key), 1, 8), 16, 10).cast("bigint")


def drawn_below(seed, key: Column | str, share: float) -> Column:
    """``unit_draw(seed, key) < share`` by comparing hex digits, which is cheaper where each row has many draws."""
    limit = math.ceil(share * HASH_RANGE)
    return _digits(seed, key) >= "0" if limit >= HASH_RANGE else _digits(seed, key) < F.lit(f"{max(limit, 0):08x}")


def _md5_starts(blocks: np.ndarray) -> np.ndarray:
    """First 32 bits of the MD5 of messages of one padded block each (16 x messages)."""
    first = [np.full(blocks.shape[1], x, np.uint32) for x in (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)]
    a, b, c, d = first
    for i in range(64):
        part = i // 16
        mixed = d ^ (b & (c ^ d)) if part == 0 else c ^ (d & (b ^ c)) if part == 1 else b ^ c ^ d if part == 2 else c ^ (b | ~d)
        step, start = _WORDS[part]
        mixed = mixed + a + np.uint32(_SINES[i]) + blocks[(step * i + start) % 16]
        turn = _TURNS[part][i % 4]
        a, b, c, d = d, b + (mixed << np.uint32(turn) | mixed >> np.uint32(32 - turn)), b, c
    return (a + first[0]).byteswap()


def seeded_hashes(seed, keys: pa.Array) -> np.ndarray:
    """``h(seed, key)`` of many keys, given as strings, at a time; 0 for null."""
    start, keys = f"{seed}:".encode(), keys.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset:keys.offset + len(keys) + 1]
    data, sizes, out = np.frombuffer(keys.buffers()[2] or b"", np.uint8), np.diff(ends), np.zeros(len(keys), np.uint32)
    for size in np.unique(sizes):
        rows, whole = np.flatnonzero(sizes == size), len(start) + int(size)
        if whole > 55:  # more than one block
            out[rows] = [int(hashlib.md5(start + keys[i].as_py()).hexdigest()[:8], 16) for i in rows.tolist()]
            continue
        blocks = np.zeros((len(rows), 64), np.uint8)
        blocks[:, :len(start)] = np.frombuffer(start, np.uint8)
        blocks[:, len(start):whole] = data[ends[rows][:, None] + np.arange(size)]
        blocks[:, whole], blocks[:, 56], blocks[:, 57] = 0x80, whole * 8 & 255, whole * 8 >> 8
        out[rows] = _md5_starts(np.ascontiguousarray(blocks.view("<u4").T))
    return out


def drawn_below_in_batches(seed, key: Column | str, share: float) -> Column:
    """``drawn_below`` for rows with dozens of draws each: hashes whole Arrow batches with NumPy."""
    limit = math.ceil(share * HASH_RANGE)

    @F.arrow_udf("boolean")
    def drawn(keys: pa.Array) -> pa.Array:
        return pa.array(seeded_hashes(seed, keys) < limit, mask=keys.is_null().to_numpy(zero_copy_only=False))

    return drawn((F.col(key) if isinstance(key, str) else key).cast("string"))


def unit_draw(seed, key: Column | str) -> Column:
    """A uniform draw in ``[0, 1)``: ``h(seed, key) / 2**32``."""
    return seeded_hash(seed, key) / F.lit(float(HASH_RANGE))


def seeded_hash_value(seed, key) -> int:
    """The same hash for one Python value, for driver-side parameters."""
    return int(hashlib.md5(f"{seed}:{key}".encode("utf-8")).hexdigest()[:8], 16)


def unit_draw_value(seed, key) -> float:
    """The same uniform draw for one Python value."""
    return seeded_hash_value(seed, key) / float(HASH_RANGE)


def train_threshold(train: float) -> int:
    """Hash values below ``floor(train * 2**32)`` fall in the training share."""
    if not 0.0 <= train <= 1.0:
        raise ValueError(f"train share must lie in [0, 1], got {train}")
    return int(train * HASH_RANGE)
