"""The keyed staging table, with a storage layout optimized for many small batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from martwright.operators.skew import splittable_join
from martwright.schemas import INT, LONG, PAYMENTS_SCHEMA, schema
from martwright.sinks.catalog import CatalogTable
from martwright.sinks.partitions import PartitionedFiles

STAGING_SCHEMA = schema(*PAYMENTS_SCHEMA, arrival_seq=LONG)
DEFAULT_BUCKETS = 8

_STORAGE_SCHEMA = schema(*STAGING_SCHEMA, shard=INT)
_ROWS_PER_FILE = 2_000_000


class StagingTable:
    """Payments keyed by ID, each with the ``arrival_seq`` of its source record, if any.

    IDs are hashed into buckets, so key lookups for a batch of any size scan only its buckets.
    The table and its database are created if missing, and ``buckets`` is fixed at creation.

    Each bucket is a sequence of partitions called shards. Batches append files to the last shard,
    which is compacted when it exceeds ``files_per_shard`` and closed once it reaches
    ``shard_bytes``. This keeps the file count low and compaction cost bounded as the table grows.
    """

    def __init__(
        self,
        table: CatalogTable,
        buckets: int = DEFAULT_BUCKETS,
        files_per_shard: int = 16,
        shard_bytes: int = 128 * 2**20,
    ):
        table.create(_STORAGE_SCHEMA, ["shard"], properties={"buckets": buckets})
        self.buckets = int(table.properties()["buckets"])
        self._table = table
        self._files = PartitionedFiles(
            table.spark, table.location(), "shard", _STORAGE_SCHEMA
        )
        self._files_per_shard = files_per_shard
        self._shard_bytes = shard_bytes

    def read(self) -> DataFrame:
        return self._table.read().drop("shard")

    def read_keys(self, batch_df: DataFrame) -> DataFrame:
        """Return the staged rows whose IDs appear in a materialized batch."""
        self._files.recover()
        ids_df = batch_df.select("transaction_id").dropna()
        buckets = set(ids_df.agg(collect_set(self._bucket())).first()[0])
        staged_df = self._files.read(
            n for n in self._shards() if n % self.buckets in buckets
        )
        return splittable_join(
            staged_df.drop("shard"), ids_df.distinct(), ["transaction_id"], "semi"
        )

    def append(self, payments_df: DataFrame) -> None:
        """Append payments. Their IDs must be unique and not already staged."""
        open_shards = self._open_shards()
        shard = lit(open_shards)[self._bucket()]
        self._files.append(payments_df.to(STAGING_SCHEMA).withColumn("shard", shard))
        shards_to_compact = [
            n
            for n in open_shards
            if self._files.folder(n).entry_count() > self._files_per_shard
        ]
        self._files.rewrite(shards_to_compact, ["transaction_id"], _ROWS_PER_FILE)
        self._table.add_partitions({"shard": n} for n in open_shards)
        self._table.refresh()
        for n in shards_to_compact:
            if self._files.folder(n).size() >= self._shard_bytes:
                self._files.folder(n + self.buckets).create_folder()

    def _bucket(self) -> Column:
        return pmod(xxhash64("transaction_id"), self.buckets).cast(INT)

    def _shards(self) -> list[int]:
        return sorted(map(int, self._files.values()))

    def _open_shards(self) -> list[int]:
        """Return each bucket's last shard. Bucket ``b`` has shards ``b``, ``b + buckets``, ..."""
        last_shard_by_bucket = {shard % self.buckets: shard for shard in self._shards()}
        return [
            last_shard_by_bucket.get(bucket, bucket) for bucket in range(self.buckets)
        ]
