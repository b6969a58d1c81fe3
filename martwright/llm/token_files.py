"""Store a corpus as files of Simple-8b encoded token ids, sorted by ascending document id.

The folder contains two tables. ``frames`` has one file per shard (a range of document ids). Each
row is a frame: the ids and token counts of consecutive documents, their start offset in the shard,
and the four binary fields of ``PackedIds``. ``shards`` stores each shard's start offset in the
corpus and is written last. Parquet is only a container format: it provides Spark's commit
protocol on any file system, so a retried task leaves no partial output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.arrays import sizes_to_offsets, iter_text_blocks, to_binary
from martwright.llm.frames import column, prepare_workers, sanitize_text
from martwright.llm.simple8b import PackedIds
from martwright.llm.tokenizing import DocumentTokenizer

_FRAME_TEXT_BYTES = 1 << 20
_FRAME_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "token_counts": pa.list_(pa.int64()),
    }
    | dict.fromkeys(PackedIds._fields, pa.binary())
)
# Frames are large and already packed, so row groups are kept small and left uncompressed.
_FRAME_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class TokenFiles:
    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: DocumentTokenizer,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> None:
        """Tokenize each text in full and write the ids. Fails if the token files already exist.

        Null text is treated as empty and yields only the end id. Null ids sort first. Rows that
        share an id are all written, ordered by text hash. There is one shard per shuffle partition.
        """
        prepare_workers(self.spark)
        tokenizer_bc = self.spark.sparkContext.broadcast(tokenizer)
        df = docs.select(
            column(doc_id).cast("long").alias("id"),
            xxhash64(column(text)).alias("text_hash"),
            # Salt the sort key so that a heavily duplicated row can span several range partitions.
            spark_partition_id().alias("origin"),
            sanitize_text(text).alias("text"),
        )
        # Range partitioning reruns the upstream plan to sample boundaries, so tokenize afterwards.
        sort_cols = ["id", "text_hash", "origin"]
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        frames = sorted_df.select(
            spark_partition_id().alias("shard"), "id", "text"
        ).mapInArrow(
            lambda batches: _pack_frames(batches, tokenizer_bc.value),
            from_arrow_schema(_FRAME_SCHEMA),
        )
        frames.write.options(**_FRAME_FILE_OPTIONS).parquet(f"{self.folder}/frames")
        self._shard_starts().write.parquet(f"{self.folder}/shards")

    def read(self) -> DataFrame:
        """Return one ``(doc_id, start, n_tokens, ids)`` row per document.

        ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as
        little-endian unsigned 32-bit integers.
        """
        prepare_workers(self.spark)
        shard_reader = self.spark.read.schema("shard int, shard_start long")
        frames = self._frames().join(
            shard_reader.parquet(f"{self.folder}/shards"), "shard"
        )
        output_schema = "doc_id long, start long, n_tokens long, ids binary"
        return frames.mapInArrow(_unpack_frames, output_schema)

    def _frames(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_FRAME_SCHEMA)).parquet(
            f"{self.folder}/frames"
        )

    def _shard_starts(self) -> DataFrame:
        """Compute shard start offsets with a running sum over one row per shard."""
        frame_tokens = aggregate(
            "token_counts", lit(0).cast("long"), lambda acc, n: acc + n
        )
        shard_sizes = (
            self._frames().groupBy("shard").agg(F.sum(frame_tokens).alias("n_tokens"))
        )
        running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
        return shard_sizes.withColumn("shard_start", running_total - col("n_tokens"))


def _pack_frames(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer
) -> Iterator[pa.RecordBatch]:
    start = 0
    for batch in batches:
        for block in iter_text_blocks(batch["text"], _FRAME_TEXT_BYTES):
            ids, offsets = tokenizer.encode(batch["text"][block])
            doc_fields = [batch["id"][block].to_pylist(), offsets[1:] - offsets[:-1]]
            packed = PackedIds.encode(ids)
            frame = [batch["shard"][0].as_py(), start, *doc_fields, *packed.to_bytes()]
            yield pa.record_batch([[value] for value in frame], _FRAME_SCHEMA)
            start += len(ids)


def _unpack_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for frame in batch.to_pylist():
            packed = PackedIds.from_bytes(*(frame[name] for name in PackedIds._fields))
            offsets = sizes_to_offsets(frame["token_counts"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                    "start": frame["shard_start"]
                    + frame["start_in_shard"]
                    + offsets[:-1],
                    "n_tokens": frame["token_counts"],
                    "ids": to_binary(packed.decode(), offsets),
                }
            )
