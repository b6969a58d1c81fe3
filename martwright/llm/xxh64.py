"""Vectorized XXH64 hashing of short spans within a single buffer."""

import numpy as np
from xxhash import xxh64_intdigest

# The five primes of the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def span_hashes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each ``data[start:stop]``, falling back to ``xxhash`` for spans of a stripe or more."""
    padded = np.append(data, np.zeros(8, np.uint8))
    # Strided view of the little-endian 64-bit word at each byte offset.
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = stops - starts
    hashes = sizes.astype(np.uint64) + _P5 + np.uint64(seed)

    for offset in (0, 8, 16):
        rows = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_left(lanes[starts[rows] + offset] * _P2, 31) * _P1
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * _P1 + _P4
    rows = np.flatnonzero(sizes & 4 > 0)
    half_lane = lanes[stops[rows] - (sizes[rows] & 7)] & 0xFFFFFFFF
    hashes[rows] = _rotate_left(hashes[rows] ^ half_lane * _P1, 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        rows = np.flatnonzero(sizes & 3 >= remaining)
        hashes[rows] = (
            _rotate_left(hashes[rows] ^ padded[stops[rows] - remaining] * _P5, 11) * _P1
        )
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    hashes ^= hashes >> 32

    rows = np.flatnonzero(sizes >= _STRIPE_BYTES)
    buffer = memoryview(padded)
    spans = zip(starts[rows].tolist(), stops[rows].tolist(), strict=True)
    hashes[rows] = [xxh64_intdigest(buffer[start:stop], seed) for start, stop in spans]
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
