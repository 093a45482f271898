"""XXH64 of many short byte ranges at once."""

from __future__ import annotations

import numpy as np

# The five multipliers of XXH64.
P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return x << np.uint64(by) | x >> np.uint64(64 - by)


def _mix(lane: np.ndarray) -> np.ndarray:
    return _turn(lane * P2, 31) * P1


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 with ``seed`` of ``data[start : start + length]`` for every range.

    ``data`` is uint8 and must reach at least 8 bytes beyond the last range, so
    that 8-byte words can be read at every offset.
    """
    words = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))
    at, size = starts.copy(), lengths.astype(np.uint64)
    seed = np.array([seed], np.uint64)  # arrays wrap around silently, single numbers warn
    left = lengths.copy()
    h = np.repeat(seed + P5, len(starts))
    long = np.flatnonzero(left >= 32)
    if len(long):
        lanes = np.tile(np.array([seed + P1 + P2, seed + P2, seed, seed - P1]), len(long))
        open_ = np.arange(len(long))
        while len(open_):
            rows = long[open_]
            for i in range(4):
                lane = lanes[i, open_] + words[at[rows] + 8 * i] * P2
                lanes[i, open_] = _turn(lane, 31) * P1
            at[rows] += 32
            left[rows] -= 32
            open_ = open_[left[rows] >= 32]
        total = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
        for lane in lanes:
            total = (total ^ _mix(lane)) * P1 + P4
        h[long] = total
    h += size
    for _ in range(3):
        rows = np.flatnonzero(left >= 8)
        h[rows] = _turn(h[rows] ^ _mix(words[at[rows]]), 27) * P1 + P4
        at[rows] += 8
        left[rows] -= 8
    rows = np.flatnonzero(left >= 4)
    h[rows] = _turn(h[rows] ^ (words[at[rows]] & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
    at[rows] += 4
    left[rows] -= 4
    for _ in range(3):
        rows = np.flatnonzero(left > 0)
        h[rows] = _turn(h[rows] ^ data[at[rows]].astype(np.uint64) * P5, 11) * P1
        at[rows] += 1
        left[rows] -= 1
    h = (h ^ h >> np.uint64(33)) * P2
    h = (h ^ h >> np.uint64(29)) * P3
    return h ^ h >> np.uint64(32)
