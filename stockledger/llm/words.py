"""Words of many texts as flat numpy arrays, read straight from Arrow buffers.

The text operators look at every word of every document.  Python objects per
word would cost most of their time, so a batch of texts is cut into blocks of
bounded size, and a block's words become one array of 64-bit hashes plus the
number of words of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 20


def _byte_table(separators: bytes, lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


# A-Z lower-cased; a word is a run of letters, digits and non-ASCII characters.
FOLDED = _byte_table(bytes(c for c in range(128) if not chr(c).isalnum()), lower=True)
# A word is a run of characters other than space, tab, line feed, VT, FF and CR.
SPACED = _byte_table(b" \t\n\v\f\r", lower=False)
SPACED[0] = 255  # a NUL character is part of a word; UTF-8 has no byte 255


@dataclass
class Block:
    """The words of consecutive texts.

    ``counts`` has the words of each text and ``offsets`` its first byte in
    ``data``, the texts' bytes with 0 for separators.  The rest is per word.
    """

    first: int
    offsets: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def begins(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    @property
    def text_of(self) -> np.ndarray:
        """Position in the block of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of an Arrow string array; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def spans(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together, at least one text each."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def blocks(texts: pa.Array, table: np.ndarray = FOLDED, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut texts into words; a block never splits a text."""
    data, offsets = text_buffers(texts)
    for lo, hi in spans(offsets, size):
        raw = data[offsets[lo]:offsets[hi]]
        at = offsets[lo:hi + 1] - offsets[lo]
        yield _block(lo, raw, at, table)


def _block(first: int, raw: np.ndarray, at: np.ndarray, table: np.ndarray) -> Block:
    codes = table[raw]
    inside = codes != 0
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    edge[heads] = inside[heads]
    starts = np.flatnonzero(edge)
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return Block(first, at, np.zeros(len(at) - 1, np.int64), np.zeros(0, np.uint64), empty, empty, codes)
    codes_in = codes[inside]
    begins = np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(begins, len(codes_in)))
    place = np.arange(len(codes_in)) - np.repeat(begins, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    hashes = mix(np.add.reduceat(_BYTE_VALUES[codes_in] * powers[place], begins))
    counts = np.diff(np.searchsorted(starts, at))
    return Block(first, at, counts, hashes, starts, starts + lengths, codes)


def byte_runs(block: Block, words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of the given words, which have that many."""
    powers = np.cumprod(np.full(size, _STEP, np.uint64))
    total = np.zeros(len(words), np.uint64)
    for i in range(size):
        total += _BYTE_VALUES[block.data[block.starts[words] + i]] * powers[i]
    return total


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words, by text.

    A text of fewer words, but not none, is one window.  Returns the window
    hashes, the index of each window's first word, and the windows per text.
    """
    n = len(hashes)
    begins = np.cumsum(counts) - counts
    factors = np.cumprod(np.full(size, _STEP, np.uint64))
    total = hashes * factors[0]
    for j in range(1, min(size, n)):
        total[:n - j] += hashes[j:] * factors[j]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for j in range(1, size):  # take back the words of the texts that follow
        over = short[(counts[short] <= j) & (begins[short] + j < n)]
        total[begins[over]] -= hashes[begins[over] + j] * factors[j]
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.repeat(begins, number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    length = np.repeat(np.minimum(counts, size), number).astype(np.uint64)
    return mix(total[first] + length), first, number
