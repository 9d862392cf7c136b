"""Hashes of word shingles, computed for many texts at once.

A word is a maximal run of characters other than ASCII white space, with A-Z in
lower case. A text's shingles are its runs of `width` words; a text with fewer
words has its whole word sequence as its one shingle, and a text without words
has none. Every shingle becomes one 64-bit hash, the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()


class _Powers:
    """Powers of an odd number modulo 2**64, and their inverses."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            base = int(_STEP) | 1
            for name, factor in (("up", base), ("down", pow(base, -1, 1 << 64))):
                powers = np.full(n, factor, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))


_POWERS = _Powers()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word of all texts in order, and each text's first position in them."""
    joined = b" ".join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    raw = np.frombuffer(joined, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_WHITE[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a sum of byte values times powers that start anew at each
    # word: prefix sums over the chunk, divided by the power at the word's start.
    _POWERS.grow(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * _POWERS.up[:len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _POWERS.down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, text_starts)


def shingles_of_words(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words, or of the whole sequence if it is shorter."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = mix(out * _STEP + words[i:len(words) - width + 1 + i])
    return out


def shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text (null: empty), the hashes of its shingles in order, repeats included."""
    chunk: list[bytes] = []
    size = 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
        if size >= _CHUNK_BYTES:
            yield from _chunk_shingles(chunk, width)
            chunk, size = [], 0
    yield from _chunk_shingles(chunk, width)


def _chunk_shingles(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    if not texts:
        return
    words, first = word_hashes(texts)
    hashes = shingles_of_words(words, width)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= width:
            yield hashes[start:end - width + 1]
        else:
            yield shingles_of_words(words[start:end], width)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text (null: empty), its distinct shingle hashes in ascending order."""
    for hashes in shingles(texts, width):
        ordered = np.sort(hashes)
        new = np.ones(len(ordered), bool)
        np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
        yield ordered[new]
