"""Exact membership testing with a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first level encodes the member keys. The second encodes the first level's false positives in a
known universe of keys, the third encodes the second level's false positives among the members, and
so on until a level has none. The first level that rejects a key determines its membership.

The first level is sized to produce about as many false positives as there are members, so the
cascade grows linearly with the number of members and only logarithmically with the universe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.llm.frames import prepare_workers
from martwright.llm.words import digests, mix64
from martwright.workspace import Workspace

MAX_CASCADE_BYTES = 256 << 20


@dataclass(frozen=True)
class BloomFilter:
    size: int
    probes: int
    seed: int
    bits: np.ndarray | None = None

    @classmethod
    def sized_for(cls, num_keys: int, error_rate: float, seed: int) -> "BloomFilter":
        probes = max(1, math.ceil(-math.log2(error_rate)))
        return cls(math.ceil(num_keys * probes / math.log(2)), probes, seed)

    def filled(self, keys_df: DataFrame) -> "BloomFilter":
        """Return a copy populated from the ``key`` column. Only the bits are collected."""

        def compute_bit_positions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = digests(batch["key"])
                for probe in range(self.probes):
                    yield pa.record_batch({"bit": self._positions(hashes, probe)})

        words = (
            keys_df.mapInArrow(compute_bit_positions, "bit long")
            .groupBy(expr("bit DIV 64 AS place"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS word"))
            .toArrow()
        )
        bits = np.zeros(-(-self.size // 64), np.int64)
        bits[words["place"].to_numpy()] = words["word"].to_numpy()
        return replace(self, bits=bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the rows in ``hashes`` whose probed bits are all set."""
        candidates = np.arange(len(hashes))
        for probe in range(self.probes):
            positions = self._positions(hashes[candidates], probe)
            candidates = candidates[
                self.bits[positions >> 6] >> (positions & 63) & 1 == 1
            ]
        return candidates

    def passing(self, keys_df: DataFrame) -> DataFrame:
        """Return the distinct ``key`` values that pass the filter."""
        broadcast_filter = keys_df.sparkSession.sparkContext.broadcast(self)

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distinct_keys = batch["key"].unique()
                matches = distinct_keys.take(
                    broadcast_filter.value.may_hold(digests(distinct_keys))
                )
                yield pa.record_batch({"key": matches})

        return keys_df.mapInArrow(filter_batches, "key string").distinct()

    def _positions(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        mixed = mix64(
            hashes[:, 0] + (hashes[:, 1] | 1) * np.uint64(self.seed << 8 | probe)
        )
        return (mixed % self.size).astype(np.int64)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        error_rate: float = 1 / 64,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> "BloomCascade":
        """Build a cascade that is exact for every string ``key`` in both inputs, ignoring nulls.

        The universe is scanned twice, but only the few keys that pass the first level are shuffled
        or joined. Raises ValueError before building a level that takes the total over ``max_bytes``.
        """
        prepare_workers(members_df.sparkSession)
        with Workspace(members_df.sparkSession) as workspace:
            include_df = workspace.keep(members_df.select("key").dropna().distinct())
            exclude_df, levels = universe_df.select("key").dropna(), []
            while count := include_df.count():
                rate = (
                    error_rate
                    if levels
                    else min(error_rate, count / (exclude_df.count() + 1))
                )
                level = BloomFilter.sized_for(count, rate, seed=len(levels))
                if (
                    sum(bloom_filter.size for bloom_filter in [*levels, level])
                    > 8 * max_bytes
                ):
                    raise ValueError(
                        f"the list needs a cascade of over {max_bytes} bytes"
                    )
                levels.append(level.filled(include_df))
                false_positives_df = (
                    levels[-1].passing(exclude_df).join(include_df, "key", "left_anti")
                )
                include_df, exclude_df = workspace.keep(false_positives_df), include_df
        return cls(tuple(levels))

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask for keys in the universe. Members pass an odd number of levels."""
        encoded_keys = keys.dictionary_encode()
        hashes = digests(encoded_keys.dictionary)
        is_member = np.zeros(len(hashes), bool)
        candidates = np.arange(len(hashes))
        for level in self.levels:
            candidates = candidates[level.may_hold(hashes[candidates])]
            is_member[candidates] ^= True
        return is_member[encoded_keys.indices.to_numpy()]
