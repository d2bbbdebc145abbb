"""Vectorised 64-bit hashes of the words of many texts at once.

Texts are lower-cased for A-Z only and split at ASCII white space.  All words
of a block of texts are hashed with a handful of numpy passes over its bytes: a
prefix sum of ``byte * P**position`` gives any word's polynomial hash by one
subtraction, made independent of the position by the inverse power of ``P``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BLOCK = 1 << 20
SPACE = re.compile(rb"[\x09-\x0d ]")
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Words(NamedTuple):
    """All words in order: their hashes, the index of each text's first word (one more entry than texts), last bytes, and
    where words begin in the texts joined by single bytes."""

    hashes: np.ndarray
    first: np.ndarray
    endings: np.ndarray
    begins: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes the words of lists of texts; keeps the power tables between calls."""

    def __init__(self) -> None:
        self._grow(BLOCK + 4096)

    def _grow(self, n: int) -> None:
        self.up, self.down = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)

    def __call__(self, texts: list[bytes | None]) -> Words:
        texts = [t or b"" for t in texts]
        data = b"\n".join(texts).lower() + b"\n"
        starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
        found, at = [], 0
        while at < len(data):  # blocks end at white space, so no word is cut
            end = SPACE.search(data, min(at + BLOCK, len(data)) - 1).end()
            found.append(self._block(data[at:end], at))
            at = end
        begins, hashes, endings = (np.concatenate(x) for x in zip(*found, strict=True))
        return Words(hashes, np.searchsorted(begins, starts), endings, begins)

    def _block(self, data: bytes, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(data) >= len(self.up):
            self._grow(len(data) + 1)
        raw = np.frombuffer(data, dtype=np.uint8)
        space = _IS_SPACE[raw]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        begin, end = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.up[: len(raw)], out=sums[1:])
        hashes = mix((sums[end] - sums[begin]) * self.down[begin])
        tail = np.zeros(len(begin), dtype=np.uint32)
        for back in (1, 2, 3):  # the last three bytes, zeros where the word is shorter
            tail = (tail << np.uint32(8)) | np.where(end - back >= begin, raw[end - back], 0).astype(np.uint32)
        return begin + at, hashes, tail


def blocks(texts: list[bytes | None], limit: int = BLOCK) -> Iterator[slice]:
    """Consecutive ranges of ``texts`` that hold about ``limit`` bytes each."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t or b"")
        if held >= limit:
            yield slice(first, i + 1)
            first, held = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def text_blocks(column: pa.Array, limit: int = BLOCK) -> Iterator[tuple[slice, list[bytes | None]]]:
    """The same ranges of a column of binary texts, each with its texts; only one block is copied at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        held = ends[first - 1] if first else 0
        last = min(int(np.searchsorted(ends, held + limit)) + 1, len(column))
        yield slice(first, last), column[first:last].to_pylist()
        first = last
