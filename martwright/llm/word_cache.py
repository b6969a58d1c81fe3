"""Cache token ids per distinct word, for tokenizers whose tokens never cross word boundaries."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import from_binary, to_binary
from martwright.llm.xxh64 import span_hashes

TOKEN_ID = np.dtype("<u4")
# Pre-tokenization pattern for byte-level BPE vocabularies; each match is encoded separately.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WHITE_SPACE = [
    chr(codepoint).encode() for codepoint in range(0x3001) if chr(codepoint).isspace()
]
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [space[0] for space in _WHITE_SPACE])
_MAY_END_SPACE = np.isin(np.arange(256), [space[-1] for space in _WHITE_SPACE])
_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ASCII_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class WordCache:
    """Splits texts at guaranteed pre-tokenizer boundaries and caches each segment's token ids.

    ``encode_words`` returns each segment's ids as serialized ``TOKEN_ID`` values. When full, the
    cache evicts its newer half, since frequent words appear early. It is stored as flat arrays with
    a sorted hash index, which uses a quarter of the memory of a dictionary.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[bytes]],
        max_bytes: int = 24 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        # Sentinel entry: the empty word with the maximum hash keeps every search in bounds.
        self._entries = pa.record_batch({"word": [b""], "ids": [b""]})
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets for a block of texts."""
        data, text_offsets = from_binary(texts)
        split_offsets = _cuts(data, text_offsets)
        words = to_binary(data, split_offsets).dictionary_encode()
        ids, word_offsets = from_binary(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(split_offsets, text_offsets)]
        return ids.view(TOKEN_ID), offsets // TOKEN_ID.itemsize

    def _look_up(self, words: pa.Array) -> pa.Array:
        data, offsets = from_binary(words)
        hashes = span_hashes(data, offsets[:-1], offsets[1:], seed=0)
        indices = self._places[np.searchsorted(self._hashes, hashes)]
        misses = np.flatnonzero(
            pc.not_equal(self._entries["word"].take(indices), words)
        )
        misses = misses[np.argsort(hashes[misses])]
        indices[misses] = len(self._entries) + np.arange(len(misses))
        self._remember(words.take(misses), hashes[misses], indices[misses])

        ids = self._entries["ids"].take(indices)
        while self._entries.nbytes > self._max_bytes and len(self._entries) > 1:
            self._entries = self._entries[: len(self._entries) // 2]
            is_retained = self._places < len(self._entries)
            self._hashes, self._places = (
                self._hashes[is_retained],
                self._places[is_retained],
            )
        return ids

    def _remember(
        self, words: pa.Array, sorted_hashes: np.ndarray, indices: np.ndarray
    ) -> None:
        ids = self._encode_words(
            words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        new_entries = pa.record_batch([words, ids], self._entries.schema)
        self._entries = pa.concat_batches([self._entries, new_entries])
        insert_positions = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes)
        self._places = np.insert(self._places, insert_positions, indices)


def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer always splits, regardless of wider context.

    Splits fall before a space or line feed that starts a whitespace run, after a single line feed,
    and between a letter and punctuation. A byte that may be non-ASCII whitespace prevents a split.
    """
    padded = np.pad(data, 1, constant_values=ord(" "))
    prev_bytes, next_bytes = padded[:-2], padded[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True

    whitespace = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    whitespace = whitespace[~_MAY_END_SPACE[prev_bytes[whitespace]]]
    is_boundary[whitespace] = True
    line_feeds = whitespace[data[whitespace] == ord("\n")]
    is_boundary[line_feeds[~_MAY_BEGIN_SPACE[next_bytes[line_feeds]]] + 1] = True
    punctuation = np.flatnonzero(_ASCII_PUNCTUATION.take(data))
    is_boundary[punctuation[_ASCII_LETTER[prev_bytes[punctuation]]]] = True
    return np.flatnonzero(is_boundary)
