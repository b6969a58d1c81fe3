"""Task-level helpers for tokenizing and hashing batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.arrays import sizes_to_offsets


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as a ragged array of indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. Null texts produce no tokens."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def digests(values: pa.Array) -> np.ndarray:
    """Return an (n, 2) array with two independent 64-bit hashes per string or binary value."""
    byte_values = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, byte_values)), "<u8"
    ).reshape(-1, 2)


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that each output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
