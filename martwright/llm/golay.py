"""Fuzzy hashing with the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. Decoding a word and its 23 neighbours gives either one codeword or six. Two
words within Hamming distance 2 have a common neighbour, so they share one of those codewords
(Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing").
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_NEARBY_CODEWORDS = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def decode(words: np.ndarray) -> np.ndarray:
    """Return the nearest codeword for each word."""
    return words ^ _build_syndrome_table()[compute_syndromes(words)]


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of six nearby codewords per word, repeated if there is only one."""
    return (
        words[:, None] ^ _build_nearby_error_table()[compute_syndromes(words)]
    ) >> _CHECK_BITS


@cache
def _build_syndrome_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of up to three bits."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    patterns = np.array(
        [sum(masks) for weight in range(4) for masks in combinations(bit_masks, weight)]
    )
    return patterns[np.argsort(compute_syndromes(patterns))]


@cache
def _build_nearby_error_table() -> np.ndarray:
    """Build the XOR masks from a word to its nearby codewords, which depend only on its syndrome."""
    words = _build_syndrome_table()[:, None]
    error_patterns = words ^ decode(words ^ (1 << np.arange(WORD_BITS)))
    return np.array(
        [np.resize(np.unique(row), _MAX_NEARBY_CODEWORDS) for row in error_patterns]
    )
