"""Atomic upserts on plain files, for which Spark has no ``MERGE INTO``."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, pmod, xxhash64
from pyspark.sql.types import StructType

from martwright.formats import PARQUET, FileFormat
from martwright.locations import Location
from martwright.operators.skew import splittable_join
from martwright.sinks.catalog import CatalogTable
from martwright.sinks.partitions import rebalance_for_write, overwrite_partitions

INITIAL_BUCKETS = 8
BUCKET_BYTES = 128 * 2**20


@dataclass(frozen=True)
class _Commit:
    """Metadata for a table version. Bucket ``b`` uses slot ``2b`` or ``2b + 1``, unless empty."""

    buckets: int
    version: int = 0
    slots: list[int] = field(default_factory=list)
    batch_id: int | None = None
    sql_name: str | None = None

    def standby_slot(self, bucket: Column) -> Column:
        even_slot_buckets = [slot // 2 for slot in self.slots if slot % 2 == 0]
        return 2 * bucket + bucket.isin(even_slot_buckets).cast("int")


class MergeTable:
    """A table, hash-bucketed by ``keys``, holding the result of ``reduce`` over all merged rows.

    ``reduce`` aggregates input rows into table rows, such as the latest row or the sum per key. It
    may only combine rows with equal ``keys``, and must give the same result however its input is
    split and pre-aggregated. ``view`` is the SQL query applied to the stored rows on read.

    Each bucket has two directories (slots), one active and one standby. A merge writes the affected
    buckets to their standby slots, then activates them atomically with a small commit file. An
    interrupted merge therefore leaves the last version intact, reads need no shuffle, and no
    directory is orphaned. Only one writer is supported at a time, and a read must finish before
    the second merge after it starts.

    ``buckets`` is the bucket count for a new table. Buckets split when they exceed
    ``bucket_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
        *,
        view: str = "SELECT * FROM {table}",
        file_format: FileFormat = PARQUET,
        buckets: int = INITIAL_BUCKETS,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self._root = Location(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._reduce = reduce
        self._view = view
        self._format = file_format
        self._first_buckets = buckets
        self._bucket_bytes = bucket_bytes

    def read(self) -> DataFrame:
        return self._root.spark.sql(self._view, table=self.read_stored())

    def read_stored(self) -> DataFrame:
        """Read the stored rows without applying ``view``."""
        return self._read(self._last_commit().slots)

    def read_keys(self, batch_df: DataFrame) -> DataFrame:
        """Read the stored rows matching the batch's non-null keys, scanning only their buckets."""
        last_commit = self._last_commit()
        keys_df = batch_df.select(*self._keys).distinct()
        return splittable_join(
            self._read(self._slots_of(batch_df, last_commit)),
            keys_df,
            self._keys,
            "semi",
        )

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows, creating the table if it does not exist. ``df`` is evaluated twice.

        Streaming callers pass ``batch_id`` if ``reduce`` would double-count a replayed batch.
        """
        last_commit = self._last_commit()
        # After an interrupted run, the catalog view may still point to slots this merge overwrites.
        self._point_name_at(last_commit)
        if batch_id is not None and last_commit.batch_id is not None:
            if batch_id == last_commit.batch_id:
                return
            if batch_id < last_commit.batch_id:
                raise ValueError(
                    f"{self._root.path} is ahead of this stream's checkpoint"
                )

        df = df.to(self._schema)
        affected_slots = self._slots_of(df, last_commit)
        merged_df = self._reduce(self._read(affected_slots).unionByName(df))
        next_commit = (
            last_commit if batch_id is None else replace(last_commit, batch_id=batch_id)
        )
        self._commit(merged_df, next_commit, replacing=affected_slots)

    def merge_reduced(self, df: DataFrame) -> None:
        """Merge rows that are already reduced, avoiding a shuffle if the table is empty."""
        last_commit = self._last_commit()
        if last_commit.slots:
            self.merge(df)
        else:
            self._commit(df, last_commit, replacing=set())

    def publish_as(self, table: CatalogTable) -> None:
        """Register the table as a catalog view, which each subsequent merge updates."""
        table.create_database()
        self._record(
            replace(self._last_commit(), sql_name=f"{table.database}.{table.name}")
        )

    def _commit(self, df: DataFrame, base_commit: _Commit, replacing: set[int]) -> None:
        """Write rows to their buckets' standby slots and commit those in place of ``replacing``."""
        bucketed_df = df.to(self._schema).withColumn(
            "slot", base_commit.standby_slot(self._bucket(base_commit))
        )
        writer = self._format.writer(
            rebalance_for_write(bucketed_df, ["slot"], self._keys)
        ).partitionBy("slot")
        retained_slots = set(base_commit.slots) - replacing
        untouched_slots = set(base_commit.slots) | {slot ^ 1 for slot in retained_slots}
        reusable_folders = {
            slot: self._folder(slot) for slot in self._stored_slots() - untouched_slots
        }
        stale_slots = overwrite_partitions(writer, self._root, reusable_folders)

        written_slots = self._stored_slots() - untouched_slots - stale_slots
        commit = self._record(
            replace(base_commit, slots=sorted(retained_slots | written_slots))
        )
        if (
            written_slots
            and self._folder(min(written_slots)).size() > self._bucket_bytes
        ):
            self._split_buckets(commit)

    def _split_buckets(self, commit: _Commit) -> None:
        """Rebucket if the average bucket is too large. One skewed key alone causes no split."""
        total_bytes = sum(self._folder(slot).size() for slot in commit.slots)
        if (size_ratio := total_bytes / (commit.buckets * self._bucket_bytes)) > 1:
            resized_commit = replace(
                commit,
                buckets=commit.buckets * 2 ** math.ceil(math.log2(2 * size_ratio)),
            )
            self._commit(
                self._read(commit.slots), resized_commit, replacing=set(commit.slots)
            )

    def _record(self, commit: _Commit) -> _Commit:
        """Write the next commit. Two files alternate, so a partial write keeps the previous one."""
        commit = replace(commit, version=commit.version + 1)
        self._commit_file(commit.version).create_text(
            json.dumps(asdict(commit)), overwrite=True
        )
        self._point_name_at(commit)
        return commit

    def _last_commit(self) -> _Commit:
        commits = [_Commit(self._first_buckets)]
        for file in filter(Location.exists, map(self._commit_file, (0, 1))):
            with suppress(json.JSONDecodeError):
                commits.append(_Commit(**json.loads(file.read_text())))
        return max(commits, key=lambda commit: commit.version)

    def _point_name_at(self, commit: _Commit) -> None:
        if commit.sql_name:
            slots_glob = (
                self._root.url + "/slot={" + ",".join(map(str, commit.slots)) + "}"
            )
            source_sql = self._format.sql(
                self._schema, slots_glob if commit.slots else None
            )
            catalog_table = CatalogTable.named(self._root.spark, commit.sql_name)
            catalog_table.define_view(self._view.format(table=f"({source_sql})"))

    def _slots_of(self, batch_df: DataFrame, commit: _Commit) -> set[int]:
        """Return the active slots that may contain the batch's keys."""
        if not commit.slots:
            return set()
        buckets = set(batch_df.agg(collect_set(self._bucket(commit))).first()[0])
        return {slot for slot in commit.slots if slot // 2 in buckets}

    def _bucket(self, commit: _Commit) -> Column:
        return pmod(xxhash64(*self._keys), commit.buckets).cast("int")

    def _stored_slots(self) -> set[int]:
        names = self._root.names()
        return {
            int(name.removeprefix("slot="))
            for name in names
            if name.startswith("slot=")
        }

    def _read(self, slots: Iterable[int]) -> DataFrame:
        paths = [self._folder(slot).path for slot in sorted(slots)]
        return self._format.read(self._root.spark, self._schema, *paths)

    def _folder(self, slot: int) -> Location:
        return self._root / f"slot={slot}"

    def _commit_file(self, version: int) -> Location:
        return self._root / f"_commit_{version % 2}.json"
