"""Byte-level BPE encoding and decoding of documents, using a token rank file."""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from martwright.llm.arrays import from_binary, from_lists, to_lists
from martwright.llm.bpe_transducer import BpeTransducer
from martwright.llm.frames import (
    column,
    prepare_workers,
    text_udf,
    sanitize_text,
    expand_struct,
)
from martwright.llm.utf8_stream import Utf8StreamDecoder
from martwright.llm.word_cache import BYTE_LEVEL_PATTERN, WordCache
from martwright.operators.rows import repartition_if_small

_IDS_PER_CHUNK = 1 << 14
_WORD_CACHE_BYTES = 32 << 20
_UNKNOWN_TOKEN = "\ufffd".encode()


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer without special tokens. Each byte-level pattern match is encoded separately.

    The DataFrame methods work row by row: they preserve all rows and columns, overwrite columns
    named like their outputs, and do not shuffle large inputs.
    """

    rank_file: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a file with one base64-encoded token and its rank per line."""
        return cls(Path(path).read_bytes())

    def encode(self, df: DataFrame, *, text: str = "text") -> DataFrame:
        """Add a ``token_ids`` column. Null or empty text produces an empty array."""
        broadcast_bpe = self._shared(df.sparkSession)
        encode_udf = text_udf(
            lambda texts: broadcast_bpe.value.encode_texts(texts), "array<int>"
        )
        return expand_struct(
            repartition_if_small(df),
            struct(encode_udf(sanitize_text(text)).alias("token_ids")),
        )

    def decode(self, df: DataFrame, *, token_ids: str = "token_ids") -> DataFrame:
        """Add ``decoded``. Null arrays count as empty; unknown IDs and invalid UTF-8 give U+FFFD."""
        broadcast_bpe = self._shared(df.sparkSession)
        decode_udf = arrow_udf(
            lambda id_lists: broadcast_bpe.value.decode_lists(id_lists), "string"
        )
        return expand_struct(df, struct(decode_udf(column(token_ids)).alias("decoded")))

    def round_trip(self, df: DataFrame, *, text: str = "text") -> DataFrame:
        """Apply ``encode`` and then ``decode``, using one Python worker instead of two."""
        broadcast_bpe = self._shared(df.sparkSession)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = broadcast_bpe.value.encode_texts(texts)
            fields = {
                "token_ids": ids,
                "decoded": broadcast_bpe.value.decode_lists(ids),
            }
            return pa.record_batch(fields).to_struct_array()

        round_trip_udf = text_udf(
            encode_and_decode, "token_ids array<int>, decoded string"
        )
        return expand_struct(
            repartition_if_small(df), round_trip_udf(sanitize_text(text))
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._word_cache.encode(texts)
        return to_lists(ids.astype(np.int32), offsets)

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        texts = []
        for tokens in np.split(ids, offsets[1:])[:-1]:
            chunks = (
                tokens[i : i + _IDS_PER_CHUNK]
                for i in range(0, len(tokens), _IDS_PER_CHUNK)
            )
            texts.append("".join(self.decode_stream(chunks)))
        return pa.array(texts, pa.string())

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Incrementally decode chunks of token IDs, flushing any buffered bytes at the end."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._spellings) - 1
        for ids in chunks:
            indices = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
                np.int32
            )
            yield decoder.feed(from_binary(self._spellings.take(indices))[0].tobytes())
        yield decoder.finish()

    def __reduce__(self) -> tuple:
        return type(self), (self.rank_file,)

    def _shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast the tokenizer so each worker reuses its compiled transducer across tasks."""
        prepare_workers(spark)
        return spark.sparkContext.broadcast(self)

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        lines = (line.rpartition(b" ") for line in self.rank_file.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, _, rank in lines}

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by ID, with the unknown token as the last entry."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        token_bytes = [
            tokens.get(rank, _UNKNOWN_TOKEN) for rank in range(max(tokens) + 2)
        ]
        return pa.array(token_bytes, pa.large_binary())

    @cached_property
    def _word_cache(self) -> WordCache:
        encode = BpeTransducer(self.ranks).encode
        split = regex.compile(BYTE_LEVEL_PATTERN).findall

        def encode_words(words: list[str]) -> list[bytes]:
            return [
                b"".join([encode(piece.encode()) for piece in split(word)])
                for word in words
            ]

        return WordCache(encode_words, _WORD_CACHE_BYTES)
