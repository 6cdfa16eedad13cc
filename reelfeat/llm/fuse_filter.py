"""Binary-fuse filters: static membership filters of about nine bits a key.

Each key owns three slots in neighbouring segments whose 8-bit fingerprints
XOR to the key's own; keys that were never added match once in 256.
"""

from __future__ import annotations

import math

import numpy as np

from reelfeat.llm.words import mix

_U = np.uint64
_HEAD = 4  # 32-bit numbers before the slots: seed, segment length, segments, keys


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int):
    hashed = mix(keys, seed)
    first = ((hashed >> _U(32)) * _U(segments * segment)) >> _U(32)
    low = _U(segment - 1)
    slots = np.stack([first, (first + _U(segment)) ^ ((hashed >> _U(18)) & low),
                      (first + _U(2 * segment)) ^ (hashed & low)], axis=1).astype(np.int64)
    return slots, (hashed ^ (hashed >> _U(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter that holds every one of the distinct 64-bit ``keys``."""
    n = len(keys)
    segment = 1 << max(2, min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, -(-int(n * factor) // segment))
    for seed in range(1000):
        slots, prints = _slots(keys, seed, segment, segments)
        order = _peel(slots, (segments + 2) * segment)
        if order is not None:
            break
    else:
        raise ValueError("no filter found: the keys are not distinct")
    table = np.zeros((segments + 2) * segment, dtype=np.uint8)
    for rows, own in reversed(order):
        table[own] = 0
        table[own] = prints[rows] ^ np.bitwise_xor.reduce(table[slots[rows]], axis=1)
    return np.array([seed, segment, segments, n], dtype="<u4").tobytes() + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Take keys that have a slot to themselves, round by round; None if some never do."""
    count = np.bincount(slots.ravel(), minlength=size)
    held = np.zeros(size, dtype=np.int64)  # XOR of the keys in a slot: the key, once it is alone
    for column in slots.T:
        np.bitwise_xor.at(held, column, np.arange(len(slots)))
    order, taken, single = [], 0, np.flatnonzero(count == 1)
    while len(single):
        rows, at = np.unique(held[single], return_index=True)
        order.append((rows, single[at]))
        taken += len(rows)
        touched = slots[rows].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(held, touched, np.repeat(rows, 3))
        touched = np.unique(touched)
        single = touched[count[touched] == 1]
    return order if taken == len(slots) else None


def contains(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key that was added, and for about one in 256 others."""
    seed, segment, segments, n = np.frombuffer(filter_, dtype="<u4", count=_HEAD).tolist()
    if not n:
        return np.zeros(len(keys), dtype=bool)
    table = np.frombuffer(filter_, dtype=np.uint8, offset=4 * _HEAD)
    slots, prints = _slots(keys, seed, segment, segments)
    return np.bitwise_xor.reduce(table[slots], axis=1) == prints
