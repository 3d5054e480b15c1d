"""Vectorized rolling and fixed-width hashes of byte arrays."""

import hashlib

import numpy as np

GEAR_WINDOW = 32

# Lookup table with a fixed pseudo-random number for each byte value.
GEAR = np.frombuffer(hashlib.shake_128(b"gear").digest(256 * 4), "<u4")

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit gear hash ``h = 2 * h + GEAR[byte]`` after each byte.

    A byte is shifted out after ``GEAR_WINDOW`` steps, so five doubling passes replace the per-byte
    loop.
    """
    hashes = GEAR.take(data)
    for step in (1, 2, 4, 8, 16):
        hashes[step:] += hashes[:-step] << np.uint32(step)
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each complete window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_tuples(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of the integer ``columns``."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = (hashes ^ column.astype(np.uint64, copy=False)) * _GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    return hashes * _GOLDEN_RATIO_64
