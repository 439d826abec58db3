"""Vectorised 64-bit hashes of bytes, words and word windows for Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_random = np.random.default_rng(20240607)
BYTE_VALUES = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64)
BASE = int(_random.integers(1, 2**63, dtype=np.uint64)) * 8 + 5 & (2**64 - 1)
INVERSE = pow(BASE, -1, 2**64)
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def slices(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of encoded texts of about a megabyte, with the index of their first text.

    A text is never cut: a longer one is a run by itself.
    """
    run: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        if run and size + len(data) > SLICE_BYTES:
            yield first, run
            run, first, size = [], i, 0
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def find_words(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """White-space-separated words of all texts, A-Z lower-cased.

    Returns the bytes of all texts, a line feed after each, the words' starts and
    ends there, and each text's first word number, with the total at last.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(WHITE[data], prepend=True))
    start, end = edges[::2], edges[1::2]
    return data, start, end, np.concatenate([[0], np.searchsorted(start, ends)])


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    back = powers(INVERSE, len(data))
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive entries."""
    count = max(len(hashes) - n + 1, 0)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count])
    return out


def shingle_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``n``-word shingles.

    A text with fewer words is one shingle by itself; one without words has none.
    """
    data, start, end, first = find_words(texts)
    words = hash_words(data, start, end)
    shingles = join_hashes(words, n)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= n:
            yield np.unique(shingles[a : b - n + 1])
        else:
            yield join_hashes(words[a:b], b - a) if b > a else words[:0]
