"""Vectorised access to the bytes and words of Arrow text columns.

Functions here work inside a Spark task on one slice of a batch at a time, so
memory stays bounded by ``SLICE_BYTES`` plus the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once.
SLICE_BYTES = 4 << 20
#: Bytes whose words are hashed at once, in a long text too.
HASHED_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


def text_slices(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, bytes, ends) for consecutive runs of texts; NULL text is empty.

    ``ends`` has one entry more than ``ids``: text i is bytes[ends[i]:ends[i + 1]].
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"") if len(texts) else texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    ids = np.asarray(ids.to_numpy(zero_copy_only=False))
    i = 0
    while i < len(ids):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        yield ids[i:j], data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


@lru_cache(maxsize=8)
def byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit code per byte; ``fold_case`` gives A-Z the codes of a-z."""
    codes = np.random.default_rng(20180917).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64, for i < size."""
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(size, BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every input bit spread over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA24BAED4963EE407)
    return x ^ (x >> np.uint64(32))


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Rolling sums from which ``span_hash`` reads the hash of any span of ``data``."""
    room = 1 << max(20, int(len(data)).bit_length())
    up, down = powers(room)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes(fold_case)[data] * up[: len(data)], out=sums[1:])
    return sums, down


def span_hash(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, stop); equal spans hash alike wherever they lie."""
    total, down = sums
    return mixed((total[stops] - total[starts]) * down[starts])


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of the words between white space, and the first word of each text (one entry more)."""
    solid = np.ones(256, bool)
    solid[list(SPACES)] = False
    inside = np.concatenate(([False], solid[data], [False]))
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    bounds = ends[(ends > 0) & (ends < len(data))]
    first[bounds] |= inside[1:-1][bounds]
    last[bounds - 1] |= inside[1:-1][bounds - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, stops, np.searchsorted(starts, ends)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of words, A-Z in lower case, taken over ``HASHED_BYTES`` of text at a time."""
    out, i = np.zeros(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(stops, starts[i] + HASHED_BYTES, "right")))
        sums = prefix_sums(data[starts[i] : stops[j - 1]], fold_case=True)
        out[i:j] = span_hash(sums, starts[i:j] - starts[i], stops[i:j] - starts[i])
        i = j
    return out


def run_hash(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive entries of ``words``."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(BASE) + words[k : k + n]
    return mixed(total)
