"""Vectorised word hashing: one NumPy pass over the bytes of many texts.

A word is a maximal run of ASCII letters and digits or of bytes outside ASCII,
in lower case.  Words get 64-bit polynomial hashes, so equal words of any two
texts, tasks or runs have equal numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 20

_BYTE_CODES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_WORD_CODES = np.where(_IS_WORD, _BYTE_CODES, np.uint64(0))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES * 2)
        both = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = (both[0], both[1])
    return _powers[0][:n], _powers[1][:n]


def slices(lengths: list[int], size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices whose lengths sum to at most ``size`` (or one element)."""
    begin, total = 0, 0
    for i, n in enumerate(lengths):
        if total + n > size and i > begin:
            yield slice(begin, i)
            begin, total = i, 0
        total += n
    if begin < len(lengths):
        yield slice(begin, len(lengths))


def _hash_run(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    edges = np.flatnonzero(begins)
    if not len(edges):
        return edges, np.zeros(0, np.uint64)
    up, down = powers(len(data))
    codes = _WORD_CODES.take(data)
    codes *= up
    return edges, mix(np.add.reduceat(codes, edges) * down[edges])


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    parts = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(parts), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in parts])
    is_word = _IS_WORD.take(data)
    edges, hashes, begin = [], [], 0
    while begin < len(data):  # a very long text goes through in runs that end between words
        end = min(begin + 4 * CHUNK_BYTES, len(data))
        while end < len(data) and is_word[end]:
            end += 1
        e, h = _hash_run(data[begin:end], is_word[begin:end])
        edges.append(e + begin)
        hashes.append(h)
        begin = end
    edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
    upto = np.searchsorted(edges, ends)
    joined = hashes[0] if len(hashes) == 1 else np.concatenate([np.zeros(0, np.uint64), *hashes])
    return joined, np.diff(upto, prepend=0)


def shingles(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and their number per
    text.  A text of fewer words is one shingle; a text without words has none."""
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    if not len(words):
        return np.zeros(0, np.uint64), kept
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    ends = np.cumsum(counts)
    starts = ends - counts
    text_of = np.repeat(np.arange(len(counts)), kept)
    at = starts[text_of] + np.arange(len(text_of)) - (np.cumsum(kept) - kept)[text_of]
    left = ends[text_of] - at
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = (left > k).astype(np.uint64)
        total = total * _BASE + padded[at + k] * inside
    return mix(total), kept
