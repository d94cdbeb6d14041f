"""Words of a batch of texts as numpy arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _INVERSE)):
            powers = np.full(max(n + 1, BLOCK_BYTES * 2), base, dtype=np.uint64)
            powers[0] = 1
            _powers[i] = np.multiply.accumulate(powers)
    return _powers[0], _powers[1]


class Words(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch and their words in order.

    ``offsets`` bounds each text in ``data``; ``start`` and ``end`` bound each
    word there, ``doc`` is its text's place in this block, and ``hash``
    stands for the word with A-Z in lower case.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts, about ``BLOCK_BYTES`` at a time, and their offsets. Null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        own = offsets[first:last + 1]
        yield first, data[own[0]:own[-1]], own - own[0]
        first = last


def word_blocks(texts: pa.Array) -> Iterator[Words]:
    for first, data, offsets in text_blocks(texts):
        gap = _SPACE[data]
        begins, ends = ~gap, ~gap
        begins[1:] &= gap[:-1]
        ends[:-1] &= gap[1:]
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = ~gap[edges]
        edges = offsets[1:][np.diff(offsets) > 0] - 1
        ends[edges] = ~gap[edges]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        powers, inverse = _powers_to(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * powers[:len(data)], out=sums[1:])
        doc = np.searchsorted(offsets, start, side="right") - 1
        yield Words(first, data, offsets, start, end, doc, mix((sums[end] - sums[start]) * inverse[start]))


def hash_runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each run of ``n`` words; a text with fewer words gives one for all of them."""
    factors = mix(np.arange(1, n + 1, dtype=np.uint64))
    sizes = np.bincount(words.doc, minlength=len(words.offsets) - 1)
    firsts = np.cumsum(sizes) - sizes
    m = max(0, len(words.hash) - n + 1)
    runs = np.zeros(m, dtype=np.uint64)
    for k in range(n):
        runs += words.hash[k:k + m] * (factors[k] | np.uint64(1))
    inside = words.doc[:m] == words.doc[n - 1:n - 1 + m]
    docs, runs = words.doc[:m][inside], mix(runs[inside])
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if not len(short):
        return docs, runs
    whole = np.array([int(mix((words.hash[firsts[d]:firsts[d] + sizes[d]] * (factors[:sizes[d]] | np.uint64(1)))
                              .sum(dtype=np.uint64, keepdims=True) + np.uint64(sizes[d]))[0]) for d in short],
                     dtype=np.uint64)
    docs, runs = np.concatenate([docs, short]), np.concatenate([runs, whole])
    order = np.argsort(docs, kind="stable")
    return docs[order], runs[order]
