"""Walking through Arrow batches of documents in blocks of bounded size, with hashed words as NumPy arrays.

Everything here works on the UTF-8 bytes of a block of texts at once. A word is a
maximal run of bytes other than space and the control characters 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[str, np.ndarray] = {}

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column with about ``limit`` bytes each (a longer text stands alone), and where each starts."""
    texts = batch.column(batch.schema.get_field_index(column))
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset where each begins (one more offset ends the last)."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


class ByteHasher:
    """Hashes of any substring of a byte array in constant time, from prefix sums modulo 2**64."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts begins and ends."""
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~_SPACE[data]
    steps = np.diff(solid)
    begins, ends = steps[:-1] == 1, steps[1:] == -1
    # Words end with their text even where the next one begins without a space.
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = joints[(solid[joints] == 1) & (solid[joints + 1] == 1)]
    begins[joints] = True
    ends[joints - 1] = True
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the texts, and the word offset where each text begins."""
    data, offsets = text_bytes(texts)
    if lower:
        data = lower_bytes(data)
    starts, stops = word_bounds(data, offsets)
    return ByteHasher(data)(starts, stops), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words of each text and the offset where each text's begin.

    A text with fewer words, but one at least, has its whole word sequence as its only shingle.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(offsets[:-1] - out_offsets[:-1], n) + np.arange(out_offsets[-1])
    left = np.repeat(np.minimum(counts, width), n)
    value = np.zeros(len(first), np.uint64)
    for k in range(width):
        here = left > k
        word = words[np.minimum(first + k, max(len(words) - 1, 0))]
        value = np.where(here, mix(value * np.uint64(0xD1342543DE82EF95) + word + np.uint64(k + 1)), value)
    return value, out_offsets


def pack_numbers(*columns: np.ndarray) -> bytes:
    """Columns of unsigned numbers, split into byte planes and compressed."""
    planes = [c.astype(np.uint64).view(np.uint8).reshape(-1, 8).T for c in columns]
    return pa.compress(np.concatenate(planes).tobytes(), "zstd", asbytes=True)


def unpack_numbers(n: int, packed: bytes, columns: int) -> list[np.ndarray]:
    """The given number of columns of ``n`` numbers each."""
    planes = np.frombuffer(pa.decompress(packed, 8 * columns * n, "zstd", asbytes=True), np.uint8).reshape(columns, 8, n)
    return [np.ascontiguousarray(c.T).view(np.uint64).reshape(n) for c in planes]
