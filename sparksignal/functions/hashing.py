"""Hashes of whole numbers for code that runs inside tasks."""

from __future__ import annotations

import numpy as np

# The primes of XXH64 (Collet, 2014).
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """What the SQL function of this name gives for arrays of 32-bit or 64-bit integers, broadcast together."""
    state = np.array([42], np.uint64)
    for column in columns:
        if column.itemsize == 4:
            state = (
                _rotate_left(
                    (state + (_P5 + 4))
                    ^ (column.view(np.uint32).astype(np.uint64) * _P1),
                    23,
                )
                * _P2
                + _P3
            )
        else:
            state = (
                _rotate_left(
                    (state + (_P5 + 8))
                    ^ (_rotate_left(column.view(np.uint64) * _P2, 31) * _P1),
                    27,
                )
                * _P1
                + _P4
            )
        for bits, prime in ((33, _P2), (29, _P3)):
            state ^= state >> bits
            state *= prime
        state ^= state >> 32
    return state.view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> 64 - bits)
