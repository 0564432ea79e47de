"""Vectorised words and shingles of Arrow text columns.

Tasks receive texts as Arrow batches. The helpers here find and hash the words
of many texts at once with numpy, reading whole texts in slices of a few
megabytes so that memory stays bounded whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
# Bytes whose powers are summed at once while hashing words.
HASH_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~SPACE
# Letters of running text: ASCII letters and every byte of a non-ASCII character.
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one-to-one."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, n: int, name: str) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * HASH_BYTES), base, np.uint64)
        have[0] = 1
        have = _powers[name] = np.multiply.accumulate(have)
    return have[:n]


@dataclass
class Texts:
    """Adjacent texts as bytes: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in order, a bounded slice at a time; null is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, side="right")) - 1)
        yield Texts(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi
    # Python workers live on between stages, and Arrow would keep the memory of earlier batches
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """Words of a slice: byte spans, and the first word of each text (plus the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def words_of(texts: Texts, is_word: np.ndarray = NOT_SPACE, fold: np.ndarray | None = LOWER) -> Words:
    """Maximal runs of ``is_word`` bytes in each text, with 64-bit hashes of the folded bytes."""
    data, offsets = texts.data, texts.offsets
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    folded = data if fold is None else fold[data]
    return Words(start, end, np.searchsorted(start, offsets), span_hashes(folded, start, end))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start[i]:end[i]]``; spans are in order of their starts and ends."""
    out = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        base = int(start[lo])
        hi = max(lo + 1, int(np.searchsorted(end, base + HASH_BYTES, side="right")))
        piece = _BYTE_VALUES[data[base : int(end[hi - 1])]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _power(_ODD, len(piece), "up"), out=sums[1:])
        a, b = start[lo:hi] - base, end[lo:hi] - base
        shift = _power(_ODD_INVERSE, len(piece) + 1, "down")
        out[lo:hi] = mix((sums[b] - sums[a]) * shift[a] + (b - a).astype(np.uint64))
        lo = hi
    return out


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """64-bit hashes of all ``n``-byte strings of ``data``, one for each place where one begins."""
    if len(data) < n:
        return np.empty(0, np.uint64)
    out = np.empty(len(data) - n + 1, np.uint64)
    for lo in range(0, len(out), HASH_BYTES):
        piece = _BYTE_VALUES[data[lo : lo + HASH_BYTES + n - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _power(_ODD, len(piece), "up"), out=sums[1:])
        value = (sums[n:] - sums[:-n]) * _power(_ODD_INVERSE, len(sums) - n, "down")
        value ^= value >> np.uint64(32)
        out[lo : lo + HASH_BYTES] = value * np.uint64(0xD6E8FEB86659FD93)
    return out


def shingles_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the ``n``-word shingles of each text in order, repeats included.

    A text of fewer than ``n`` words has its whole sequence as its only
    shingle; one without words has none. ``first`` is as in ``Words``.
    """
    count = np.diff(words.first)
    total = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(total)])
    h = words.hash
    whole = np.zeros(max(len(h) - n + 1, 0), np.uint64)
    for i in range(n):
        whole = mix(whole * _ODD + h[i : i + len(whole)])
    # positions of the words that begin a full shingle
    begins = np.repeat(words.first[:-1] - first[:-1], total) + np.arange(first[-1])
    out = np.zeros(first[-1], np.uint64)
    full = np.repeat(count >= n, total)
    out[full] = whole[begins[full]]
    for t in np.flatnonzero((count > 0) & (count < n)):
        short = count[t : t + 1].astype(np.uint64)
        for i in range(words.first[t], words.first[t + 1]):
            short = mix(short * _ODD + h[i : i + 1])
        out[first[t]] = short[0]
    return out, first
