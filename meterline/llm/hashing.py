"""Word and word-window hashes of whole texts, computed column-wise with NumPy inside Spark tasks.

Words are runs of bytes other than ASCII white space. A word's hash is a
polynomial over random per-byte values; a window's hash is a polynomial over its
word hashes, taken from prefix sums, so its cost does not depend on its length.
Texts are handled in blocks, so memory stays a small multiple of the block size
plus eight bytes for each word of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
U64 = np.uint64
_BYTE_VALUES = np.random.default_rng(20_240_607).integers(1, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % (1 << 64), dtype=np.uint64)
    if count:
        steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@dataclass
class Words:
    """The words of a block of texts: hash, first byte, end byte, and the index of the text each belongs to."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.concatenate([[0], np.cumsum(self.counts)[:-1]]).astype(np.int64)


def _hash_span(data: np.ndarray, ignored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words of one span that ends in white space."""
    space = _IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[0::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    counted = ~(space | ignored[data])
    before = np.concatenate([[0], np.cumsum(counted)])
    first, last = before[starts], before[ends]
    letters = data[counted]
    place = np.arange(len(letters)) - np.repeat(first, last - first)
    terms = _BYTE_VALUES[letters] * powers(_BYTE_BASE, int((last - first).max()))[place]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return mix(sums[last] - sums[first]), starts, ends


def hash_words(texts: list[bytes], ignored: bytes = b"") -> Words:
    """Hash every word of some texts (UTF-8), without the bytes to ignore. Empty texts have no words."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    skip = np.zeros(256, dtype=bool)
    skip[list(ignored)] = True
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end - 1]]:
            end += 1
        h, s, e = _hash_span(data[at:end], skip)
        parts.append((h, s + at, e + at))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    limits = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(limits, starts, side="right")
    return Words(data, hashes, starts, ends, text, np.bincount(text, minlength=len(texts)))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive values, by its first index. Runs may span texts; see `inside`."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up = powers(_WORD_BASE, len(hashes))
    down = powers(pow(_WORD_BASE, -1, 1 << 64), n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up, dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * down + U64(size))


def inside(text: np.ndarray, size: int) -> np.ndarray:
    """True where the run of `size` words starting there lies in one text."""
    if len(text) < size:
        return np.empty(0, bool)
    return text[: len(text) - size + 1] == text[size - 1 :]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of Arrow batches holding about BLOCK_BYTES of text each (a longer text stands alone); null is empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
        first, held = 0, 0
        for i, t in enumerate(texts):
            if held and held + len(t) > BLOCK_BYTES:
                yield batch.slice(first, i - first), texts[first:i]
                first, held = i, 0
            held += len(t) + 1
        if first < len(texts):
            yield batch.slice(first), texts[first:]
