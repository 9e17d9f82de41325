"""Words and rolling hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Texts are worked through in slices of a
megabyte, so memory depends on the longest text and not on the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1_000_000

_rng = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE_CODE = _rng.integers(0, 2**64, 256, dtype=U64)
_BYTE_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xC2B2AE3D27D4EB4B

BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit integers that spreads every bit over the word."""
    z = values + U64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> U64(27))) * U64(0x94D049BB133111EB)
    return z ^ (z >> U64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, U64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 borders between them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(borders):
        borders = np.zeros(1, np.int64)
    return data[borders[0] : borders[-1]], borders - borders[0]


def slices(table: pa.RecordBatch | pa.Table, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Consecutive row ranges of at most ``limit`` text bytes (or a single longer text)."""
    table = pa.Table.from_batches([table]) if isinstance(table, pa.RecordBatch) else table
    sizes = pc.fill_null(pc.binary_length(table[column]), 0).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield table.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Words of several documents: byte ranges, 64-bit hashes, and first word per document."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    borders: np.ndarray  # document k holds words borders[k] to borders[k + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.borders)

    def documents(self) -> np.ndarray:
        """The document ordinal of every word."""
        return np.repeat(np.arange(len(self.borders) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one document."""
        runs = np.maximum(self.counts - size + 1, 0)
        first = np.repeat(self.borders[:-1] - np.concatenate(([0], np.cumsum(runs)[:-1])), runs) + np.arange(runs.sum())
        return first, self.sequences(first, size)

    def sequences(self, first: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Rolling (Rabin-Karp) hashes of the word runs that begin at ``first``."""
        up, down = _word_powers.upto(len(self.hashes) + 1)
        sums = np.zeros(len(self.hashes) + 1, U64)
        np.cumsum(self.hashes * up[:-1], out=sums[1:])
        return mix((sums[first + size] - sums[first]) * down[first])


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; ``lower`` folds A-Z first. Null texts hold no words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~BLANK[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:-1]
    finishes[:-1] &= ~inside[1:] | fresh[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
    sums, down = hash_sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def pack(values: np.ndarray) -> bytes:
    """Ascending 64-bit integers as byte planes of their steps, which compress well."""
    steps = np.diff(values, prepend=U64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(U64).ravel(), dtype=U64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Ascending distinct values, by sorting."""
    values = np.sort(values)
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return values[fresh]


def hash_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums s and factors f so that (s[b] - s[a]) * f[a] is a hash of data[a:b]."""
    up, down = _byte_powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_CODE[data] * up[:-1], out=sums[1:])
    return sums, down


def byte_grams(data: np.ndarray, sizes: tuple[int, ...], bits: int) -> list[np.ndarray]:
    """For each size, a hash of ``bits`` bits of the n-gram that starts at every byte."""
    sums, down = hash_sums(data)
    return [((sums[n:] - sums[:-n]) * down[: len(data) + 1 - n] >> U64(64 - bits)).view(np.int64) for n in sizes]
