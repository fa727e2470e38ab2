"""Vectorised hashing of words, word shingles and byte windows over Arrow text.

Everything works on the UTF-8 bytes of many documents at once, in blocks of a
few megabytes, so that a task's memory does not depend on the batch size. Any
substring's hash comes from prefix sums of a polynomial modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SHINGLE_WORDS = 5

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler: close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i < n at least."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, BLOCK_BYTES + 65536)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            out = np.full(size, b, np.uint64)
            out[0] = 1
            both.append(np.cumprod(out, dtype=np.uint64))
        known = _powers[base] = (both[0], both[1])
    return known


class Substrings:
    """Hashes of any substrings of one byte array."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        up, self.down = powers(base, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes, by its start."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n] + np.uint64(width))


@dataclass
class Block:
    """Consecutive documents of a batch: rows ``first`` to ``first + len(lengths)``."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def docs(self) -> int:
        return len(self.starts) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into runs of whole documents of about ``block_bytes``; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield Block(at, data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at])
        at = to


def words(block: Block, members: np.ndarray = ~SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every run of member bytes, by default of those that are no white space."""
    solid = members[block.data]
    edge = np.zeros(len(solid) + 1, bool)
    edge[block.starts] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(block.starts, start, "right") - 1


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash (A-Z lower-cased) and the document of every word, in order."""
    start, end, doc = words(block)
    return Substrings(LOWER[block.data]).hash(start, end), doc


def shingles(block: Block, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each document, ordered by document.

    A document of fewer words has its whole sequence as the one shingle; one
    without words has none.
    """
    word, doc = word_hashes(block)
    if not len(word):
        return word, doc
    factors = mix(np.arange(11, 11 + size, dtype=np.uint64)) | np.uint64(1)
    count = np.bincount(doc, minlength=block.docs)
    first = np.cumsum(count) - count
    whole = np.flatnonzero(count >= 1)
    n = max(0, len(word) - size + 1)
    full = np.zeros(n, np.uint64)
    for j in range(size):
        full += word[j: j + n] * factors[j]
    inside = doc[:n] == doc[size - 1:] if n else np.zeros(0, bool)
    short = whole[count[whole] < size]
    part = np.zeros(len(short), np.uint64)
    for j in range(size - 1):
        has = count[short] > j
        part[has] += word[first[short[has]] + j] * factors[j]
    part += count[short].astype(np.uint64)
    value = mix(np.concatenate([full[inside], part]))
    owner = np.concatenate([doc[:n][inside], short])
    salt = mix(np.arange(block.docs, dtype=np.uint64) + np.uint64(1 << 40))
    _, kept = np.unique(value ^ salt[owner], return_index=True)
    kept = kept[np.argsort(owner[kept], kind="stable")]
    return value[kept], owner[kept]
