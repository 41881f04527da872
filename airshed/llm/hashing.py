"""Vectorised hashing of the words of many texts at once.

The texts of an Arrow batch already lie end to end in one UTF-8 buffer.
Every function here works on that buffer as a whole, so that no Python
code runs per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_PRIME = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_PRIME, -1, 2**64)

# Lower-case ASCII letters, digits and all non-ASCII bytes belong to words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = True

#: Texts are joined up to about this many bytes; one longer text stands alone. Hashing
#: takes some forty times as much memory.
BLOCK_BYTES = 512 << 10


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each one starts
    (with the total length last). A null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES):
    """Slices of ``batch`` whose texts add up to about ``size`` bytes."""
    i = batch.schema.get_field_index(column)
    _, starts = text_bytes(batch.column(i))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def word_hashes(data: np.ndarray, starts: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and where each text's words
    begin among them (with the number of words last). With ``prefixes``, the
    hashes are a matrix whose further columns hold those of the words' first
    so many bytes.

    A word is a run of bytes in ``IS_WORD``, with A-Z in lower case; it never
    reaches over the end of a text.
    """
    n = len(data)
    if not n:
        return np.zeros((0, 1 + len(prefixes)) if prefixes else 0, np.uint64), np.zeros(len(starts), np.int64)
    inside = IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers = np.full(n + 1, _PRIME, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[LOWER[data]] * powers[:-1], out=sums[1:])
    back = np.full(n + 1, _INVERSE, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    hashes = [mix((sums[end] - sums[first]) * back[first]) for end in (last, *(np.minimum(last, first + k) for k in prefixes))]
    return np.stack(hashes, axis=1) if prefixes else hashes[0], np.searchsorted(first, starts)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``width`` words, and where each text's runs
    begin. A text of fewer words, but at least one, has one run: all of them."""
    counts = np.diff(starts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = starts[text] + np.arange(begins[-1]) - begins[text]
    end = starts[text + 1]
    out = np.zeros(len(at), np.uint64)
    for i in range(width):
        there = at + i < end
        word = words[np.minimum(at + i, max(len(words) - 1, 0))] if len(words) else words
        out = out * np.uint64(_PRIME) + np.where(there, word, np.uint64(i + 1))
    return mix(out), begins
