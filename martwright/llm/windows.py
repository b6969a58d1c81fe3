"""Rabin-Karp hashes of word windows, and their serialization into chunks for shuffling."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import concat_ranges, find_run_offsets
from martwright.llm.words import Words, digests

# The base of the polynomial, modulo 2 ** 64: the multiplier of Knuth's MMIX generator.
_BASE = 6364136223846793005
_COLUMN_TYPES = tuple(map(np.dtype, ("<u8", "<i8", "<i4", "<i4", "<u4")))
_WINDOW_BYTES = sum(dtype.itemsize for dtype in _COLUMN_TYPES)


def rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every ``width`` consecutive tokens in each matrix row.

    Each is derived from the difference of two prefix hashes, so wider windows cost no more.
    """
    num_rows, length = tokens.shape
    count = max(length - width + 1, 0)
    prefixes = np.zeros((num_rows, length + 1), np.uint64)
    np.cumsum(tokens * _powers(_BASE, length), axis=1, out=prefixes[:, 1:])
    return (prefixes[:, width:] - prefixes[:, :count]) * _powers(
        pow(_BASE, -1, 1 << 64), count
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Windows(NamedTuple):
    """Window occurrences, stored as parallel arrays.

    ``version`` distinguishes texts that share an id. ``route`` starts as a second, independent
    hash, of which each shuffle consumes one digit.
    """

    hash: np.ndarray
    doc_id: np.ndarray
    version: np.ndarray
    start: np.ndarray
    route: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch, width: int, num_routes: int) -> "Windows":
        """Hash every window in the documents and assign each a route below ``num_routes``."""
        words = Words.of(docs["text"])
        counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
        batch_starts = concat_ranges(words.bounds[:-1], counts)
        tokens = digests(words.vocabulary).T.take(words.codes, axis=1)
        hashes, route_hashes = rolling_hashes(tokens, width).take(batch_starts, axis=1)
        ids, versions = (
            np.repeat(docs[name].to_numpy(), counts) for name in ("id", "version")
        )
        starts = (batch_starts - np.repeat(words.bounds[:-1], counts)).astype(np.int32)
        route = ((route_hashes >> 32) * num_routes >> 32).astype(np.uint32)
        return cls(hashes, ids, versions, starts, route)

    @classmethod
    def unpack(cls, chunks: Iterable[bytes]) -> "Windows":
        planes = np.hstack(
            [np.frombuffer(c, np.uint8).reshape(_WINDOW_BYTES, -1) for c in chunks]
        )
        columns = []
        for dtype in _COLUMN_TYPES:
            column_planes = planes[: dtype.itemsize]
            planes = planes[dtype.itemsize :]
            columns.append(np.stack(column_planes, axis=1).view(dtype).ravel())
        return cls(*columns)

    def pack(self) -> bytes:
        return self._byte_planes().tobytes()

    def parcels(self, fan_out: int) -> Iterator[tuple[int, bytes]]:
        """Partition by the next route digit, preserving order, and yield ``(digit, chunk)``."""
        next_routes, digits = np.divmod(self.route, fan_out)
        order = np.argsort(digits.astype(np.min_scalar_type(fan_out)), stable=True)
        planes = self._replace(route=next_routes).take(order)._byte_planes()
        digits = digits[order]
        for low, high in pairwise(find_run_offsets(digits).tolist()):
            yield int(digits[low]), planes[:, low:high].tobytes()

    def take(self, indexer: np.ndarray) -> "Windows":
        return Windows(*(column[indexer] for column in self))

    def judge(self) -> tuple["Windows", "Windows"]:
        """Split into originals (smallest document id per hash) and duplicates in later documents.

        Identical occurrences, such as those from duplicate rows, are kept only once.
        """
        order = np.argsort(self.hash)
        group_sizes = np.diff(find_run_offsets(self.hash[order]))
        order = order[np.repeat(group_sizes > 1, group_sizes)]
        order = order[np.lexsort(self.take(order)[-2::-1])]
        is_original = np.ones(len(self.hash), bool)
        is_duplicate = np.zeros(len(self.hash), bool)
        is_original[order] = False

        order = order[find_run_offsets(*self.take(order))[:-1]]
        ids = self.doc_id[order]
        run_offsets = find_run_offsets(self.hash[order])
        is_duplicate[order] = ids > np.repeat(
            ids[run_offsets[:-1]], np.diff(run_offsets)
        )
        is_original[order] = ~is_duplicate[order]
        return self.take(is_original), self.take(is_duplicate)

    def _byte_planes(self) -> np.ndarray:
        """Put byte ``i`` of every window in row ``i``, giving shuffle compression long runs."""
        planes = np.empty((_WINDOW_BYTES, len(self.hash)), np.uint8)
        row = 0
        for column, dtype in zip(self, _COLUMN_TYPES, strict=True):
            column_bytes = np.ascontiguousarray(column, dtype).view(np.uint8)
            planes[row : row + dtype.itemsize] = column_bytes.reshape(
                -1, dtype.itemsize
            ).T
            row += dtype.itemsize
        return planes
