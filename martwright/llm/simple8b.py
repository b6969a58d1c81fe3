"""Simple-8b: word-aligned integer encoding (Anh and Moffat, "Index compression using 64-bit
words", 2010).

The top four bits of a word select how its other 60 are divided into slots, lowest slot first. A
slot stores an id plus one. Zero is an escape marker: the id is read from a separate list, so that
a rare large id does not widen its neighbours' slots. Each block of ``BLOCK_IDS`` ids starts a new
word at a recorded offset, so blocks can be encoded in parallel and decoded independently.
"""

from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import sizes_to_offsets

BLOCK_IDS = 512
# Slot count and bit width for each selector. The first two selectors encode runs of escapes.
SLOT_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_SHIFT = 60
_MAX_ESCAPED_FRACTION = 1 / 32
_FIELD_TYPES = ("<u8", "<u4", "<u4", "<u4")


class PackedIds(NamedTuple):
    """Encoded ids. Block ``i`` spans the words and escapes between offsets ``i`` and ``i + 1``."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray

    @classmethod
    def encode(cls, ids: np.ndarray) -> "PackedIds":
        """Greedily pack unsigned 32-bit ids into 64-bit words."""
        slots = ids.astype(np.uint64) + 1
        bit_widths = np.frexp(slots)[1].astype(np.uint8)
        escape_indices = np.flatnonzero(bit_widths > _choose_max_slot_width(bit_widths))
        slots[escape_indices] = bit_widths[escape_indices] = 0

        block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
        selectors = _greedy_selectors(bit_widths)
        starts = _word_starts(selectors, block_offsets)
        return cls(
            _pack_words(slots, starts, selectors[starts]),
            np.searchsorted(starts, block_offsets),
            ids[escape_indices],
            np.searchsorted(escape_indices, block_offsets),
        )

    def decode(self, first_block: int = 0, stop_block: int | None = None) -> np.ndarray:
        """Decode the ids in a range of blocks (all blocks by default)."""
        stop = -1 if stop_block is None else stop_block
        slots = _unpack_words(
            self.words[self.word_offsets[first_block] : self.word_offsets[stop]]
        )
        ids = (slots - 1).astype("<u4")
        ids[slots == 0] = self.escapes[
            self.escape_offsets[first_block] : self.escape_offsets[stop]
        ]
        return ids

    @classmethod
    def from_bytes(cls, *fields: bytes) -> "PackedIds":
        return cls(*map(np.frombuffer, fields, _FIELD_TYPES))

    def to_bytes(self) -> list[bytes]:
        """Serialize each field as little-endian integers: uint64 for words, uint32 otherwise."""
        return [
            arr.astype(dtype).tobytes()
            for arr, dtype in zip(self, _FIELD_TYPES, strict=True)
        ]


def _choose_max_slot_width(bits: np.ndarray) -> int:
    max_escapes = len(bits) * _MAX_ESCAPED_FRACTION
    return next(
        width
        for width in SLOT_BITS.tolist()
        if np.count_nonzero(bits > width) <= max_escapes
    )


def _greedy_selectors(bits: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most ids within the block."""
    num_blocks = -(-len(bits) // BLOCK_IDS)
    sentinel = np.iinfo(np.uint8).max
    padded = np.pad(
        bits, (0, num_blocks * BLOCK_IDS - len(bits)), constant_values=sentinel
    )
    padded = np.pad(
        padded.reshape(num_blocks, BLOCK_IDS),
        ((0, 0), (0, 1)),
        constant_values=sentinel,
    )

    # Rolling maximum bit width over growing spans. If a span fits in a word, so do shorter ones.
    max_bits, span = padded.ravel(), 1
    selectors = np.full(len(max_bits), len(SLOT_COUNTS) - 1, np.uint8)
    for count, width in zip(
        SLOT_COUNTS[-2::-1].tolist(), SLOT_BITS[-2::-1].tolist(), strict=True
    ):
        max_bits = np.maximum(max_bits[: span - count], max_bits[count - span :])
        span = count
        selectors[: len(max_bits)] -= max_bits <= width
    return selectors.reshape(padded.shape)[:, :BLOCK_IDS].ravel()[: len(bits)]


def _word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the index of each word's first id, advancing all blocks one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    stops = block_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SLOT_COUNTS.take(selectors.take(positions))
        is_active = positions < stops
        positions = positions[is_active]
        stops = stops[is_active]
    return np.flatnonzero(is_word_start)


def _pack_words(
    slots: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx, (slot_idx, shifts) = np.flatnonzero(
            selectors == selector
        ), _slot_layout(selector)
        words[word_idx] |= np.bitwise_or.reduce(
            slots.take(slot_idx + starts[word_idx]) << shifts
        )
    return words


def _unpack_words(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    offsets = sizes_to_offsets(SLOT_COUNTS.take(selectors))
    slots = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx, (slot_idx, shifts) = np.flatnonzero(
            selectors == selector
        ), _slot_layout(selector)
        mask = (1 << int(SLOT_BITS[selector])) - 1
        slots[slot_idx + offsets[word_idx]] = words[word_idx] >> shifts & mask
    return slots


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a selector's slot indices and bit offsets as column vectors."""
    slot_idx = np.arange(SLOT_COUNTS[selector])[:, None]
    return slot_idx, (slot_idx * SLOT_BITS[selector]).astype(np.uint64)
