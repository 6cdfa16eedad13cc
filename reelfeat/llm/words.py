"""Vectorised word splitting and hashing of Arrow text columns.

A word is a maximal run of bytes other than space and the control characters
0x09 to 0x0D, so UTF-8 text needs no decoding.  All words of a block of
documents are found and hashed by a handful of numpy passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 1 << 12

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_U = np.uint64


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x + _U((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64; kept for blocks of the usual size."""
    if base in _POWERS and len(_POWERS[base]) >= n:
        return _POWERS[base][:n]
    out = np.full(max(n, BLOCK_BYTES), _U(base), dtype=np.uint64)
    out[:1] = 1
    np.multiply.accumulate(out, out=out)
    if len(out) == BLOCK_BYTES:
        _POWERS[base] = out
    return out[:n]


@dataclass
class Block:
    """Documents of one slice of a batch: their bytes and where each begins and ends."""

    first: int            # index of the slice's first document in the batch
    data: np.ndarray      # bytes of all its documents, one after the other
    bounds: np.ndarray    # document i covers data[bounds[i]:bounds[i + 1]]

    @property
    def size(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a block: byte spans, and for document i the words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column (null: empty) into runs of whole documents of about ``block_bytes``.

    A block has at most ``BLOCK_DOCUMENTS`` documents.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_DOCUMENTS, len(column))
        yield Block(first, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def split(block: Block, separators: np.ndarray = _SPACE) -> Words:
    """Find the words of every document; ``separators`` marks the bytes between words."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = ~separators[block.data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word that runs over the end of its document is cut there.
    cuts = block.bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(block.data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return Words(starts, ends, np.searchsorted(starts, block.bounds))


def hashes(block: Block, words: Words, lower: bool = False, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every word; ``lower`` folds A-Z first."""
    if not len(words.starts):
        return np.zeros(0, dtype=np.uint64)
    table = mix(np.arange(256, dtype=np.uint64), 17 + seed)
    if lower:
        table = table[_FOLD]
    base = (0x5851F42D4C957F2D + 2 * seed) | 1
    inverse = pow(base, -1, 1 << 64)
    n = len(block.data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(table[block.data] * _powers(base, n), out=sums[1:])
    whole = (sums[words.ends] - sums[words.starts]) * _powers(inverse, n)[words.starts]
    return mix(whole + (words.ends - words.starts).astype(np.uint64), seed)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                seed: int = 0) -> np.ndarray:
    """Hash of every run ``values[start:end]``: equal runs are equal wherever they stand."""
    base = (0xD1342543DE82EF95 + 2 * seed) & 0xFFFFFFFFFFFFFFFF | 1
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    total = (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), len(values) + 1)[starts]
    return mix(total + (ends - starts).astype(np.uint64), seed)


def grams(values: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values (across documents too)."""
    starts = np.arange(max(0, len(values) - length + 1))
    return span_hashes(values, starts, starts + length, seed)


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return np.ascontiguousarray(values).view(np.int64)
