"""Tests for file formats, workspaces, catalog tables and merge tables, including crash recovery."""

import shutil
from datetime import datetime
from itertools import product
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from martwright.formats import (
    COMMA_CSV,
    HEADERLESS_CSV,
    JSON_LINES,
    PARQUET,
    SEMICOLON_CSV,
)
from martwright.locations import Location
from martwright.schemas import LONG, TEXT, TIMESTAMP_NTZ, schema
from martwright.sinks import partitions
from martwright.sinks.catalog import CatalogTable
from martwright.sinks.compaction import compact, file_counts
from martwright.sinks.merge_table import MergeTable
from martwright.sinks.partitions import PartitionedFiles
from martwright.workspace import Workspace, materialize, get_shared_dir
from tests.awkward_data import TEXTS
from tests.support import (
    SimulatedCrash,
    to_multiset,
    list_data_files,
    get_final_plan,
    stopping_at,
    table,
)

COUNTS_SCHEMA = schema(key=TEXT, n=LONG)


@pytest.mark.parametrize(
    "file_format", [COMMA_CSV, SEMICOLON_CSV, HEADERLESS_CSV, JSON_LINES]
)
def test_text_formats_round_trip_losslessly(spark, file_format):
    texts = [None, *map("".join, product([*'\r,;"\\\n\t #\0я', ""], repeat=3))]
    row_schema = schema(first=TEXT, at=TIMESTAMP_NTZ, last=TEXT)
    timestamps = [
        None,
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        datetime(2024, 3, 10, 2),
    ]
    rows = [(text, ts, text) for text in [*texts, *TEXTS, "first"] for ts in timestamps]
    path = Workspace(spark).path("files")
    file_format.writer(table(spark, row_schema, rows)).save(path)
    assert to_multiset(file_format.read(spark, row_schema, path)) == to_multiset(rows)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_workspace_cleanup_removes_only_its_own_files(spark):
    unrelated_df = materialize(spark.range(3))
    with Workspace(spark) as workspace:
        assert workspace.keep(spark.range(2)).count() == 2
    assert not Path(workspace.path("")).exists()
    assert unrelated_df.count() == 3


def test_append_matches_columns_by_name_and_sorts_each_file(spark, catalog_table):
    first_batch = spark.range(200).selectExpr(
        "hash(id) AS n", "string(id % 2) AS part", "1 AS run"
    )
    catalog_table.append(first_batch, ["part"], ["n"])
    catalog_table.append(
        first_batch.selectExpr("2 AS run", "part", "n"), ["part"], ["n"]
    )
    assert to_multiset(catalog_table.read().groupBy("run").count()) == to_multiset(
        [(1, 200), (2, 200)]
    )
    files = list_data_files(catalog_table.location())
    assert {file.parent.name for file in files} == {"part=0", "part=1"}
    for file in files:
        values = pq.read_table(file, partitioning=None)["n"].to_pylist()
        assert values == sorted(values)


def test_rebuild_replaces_all_rows_and_preserves_data_on_failure(spark, catalog_table):
    for size in (5, 4, 3):
        catalog_table.rebuild(
            spark.range(size).selectExpr("id", "id AS part"), ["part"]
        )
        assert catalog_table.read().count() == size
    failing_df = spark.range(9).select(
        when(col("id") > 7, raise_error("lost")).otherwise(1)
    )
    with pytest.raises(Exception, match="lost"):
        catalog_table.rebuild(failing_df.toDF("id"))
    assert catalog_table.read().count() == 3


def test_rebuild_rejects_existing_table_not_created_by_rebuild(spark, catalog_table):
    catalog_table.append(spark.range(2))
    with pytest.raises(ValueError, match="not made by a rebuild"):
        catalog_table.rebuild(spark.range(1))
    assert catalog_table.read().count() == 2


def make_sum_merge_table(spark, path, **options) -> MergeTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n")).where("n != 0")

    return MergeTable(spark, str(path), COUNTS_SCHEMA, ["key"], sum_by_key, **options)


def make_unit_counts_df(spark, num_keys: int):
    return spark.range(num_keys).selectExpr("CAST(id AS string) AS key", "1L AS n")


def test_merge_is_idempotent_for_replayed_batch(spark, tmp_path):
    batch = table(spark, COUNTS_SCHEMA, [("a", 1), ("a", 2), (None, 5)])
    assert make_sum_merge_table(spark, tmp_path).read().isEmpty()
    for batch_id in (0, 0, 1, 1):
        make_sum_merge_table(spark, tmp_path).merge(batch, batch_id)
    assert to_multiset(make_sum_merge_table(spark, tmp_path).read()) == to_multiset(
        [("a", 6), (None, 10)]
    )
    with pytest.raises(ValueError, match="ahead of this stream"):
        make_sum_merge_table(spark, tmp_path).merge(batch, 0)


@pytest.mark.parametrize("torn_commit", [False, True])
def test_interrupted_merge_leaves_table_unchanged_and_retry_succeeds(
    spark, tmp_path, torn_commit
):
    totals = make_sum_merge_table(spark, tmp_path)
    batch = table(spark, COUNTS_SCHEMA, [("a", 1)])
    totals.merge(batch, 0)
    with stopping_at(Location, "create_text"):
        totals.merge(batch.union(make_unit_counts_df(spark, 50)), 1)
    if torn_commit:
        (tmp_path / "_commit_0.json").write_text('{"buckets": 8, "version": 2, "slo')
    assert to_multiset(totals.read()) == to_multiset([("a", 1)])
    totals.merge(batch, 1)
    assert to_multiset(totals.read()) == to_multiset([("a", 2)])


def test_merge_rewrites_only_affected_buckets_and_read_avoids_shuffle(spark, tmp_path):
    totals = make_sum_merge_table(spark, tmp_path, buckets=30)
    totals.merge(make_unit_counts_df(spark, 5_000))
    files_before = set(totals.read().inputFiles())
    totals.merge(make_unit_counts_df(spark, 10))
    assert (
        len(files_before) == 30
        and len(files_before & set(totals.read().inputFiles())) >= 20
    )
    assert "Exchange" not in get_final_plan(totals.read())
    assert to_multiset(totals.read(), "n") == {(1,): 4_990, (2,): 10}
    matched_df = totals.read_keys(table(spark, COUNTS_SCHEMA, [("7", 0)]))
    assert (to_multiset(matched_df), len(matched_df.inputFiles())) == ({("7", 2): 1}, 1)


def test_read_keys_returns_exact_matches_for_any_batch_size(spark, tmp_path):
    totals = make_sum_merge_table(spark, tmp_path)
    totals.merge(
        make_unit_counts_df(spark, 1_000).union(
            table(spark, COUNTS_SCHEMA, [(None, 1)])
        )
    )
    for num_keys in (0, 3, 200, 201, 900):
        batch = (
            make_unit_counts_df(spark, num_keys)
            .union(make_unit_counts_df(spark, num_keys))
            .union(table(spark, COUNTS_SCHEMA, [(None, 1)]))
        )
        assert to_multiset(totals.read_keys(batch)) == to_multiset(
            make_unit_counts_df(spark, num_keys)
        )


def test_merges_keep_two_slots_per_bucket_and_clear_emptied_buckets(spark, tmp_path):
    for _ in range(10):
        make_sum_merge_table(spark, tmp_path, buckets=2).merge(
            make_unit_counts_df(spark, 20)
        )
    assert len(list(tmp_path.glob("slot=*"))) == len(list_data_files(tmp_path)) == 4
    make_sum_merge_table(spark, tmp_path).merge(
        make_unit_counts_df(spark, 19).withColumn("n", lit(-10))
    )
    assert to_multiset(make_sum_merge_table(spark, tmp_path).read()) == to_multiset(
        [("19", 10)]
    )


def test_buckets_split_as_the_table_grows(spark, tmp_path):
    totals = make_sum_merge_table(spark, tmp_path, buckets=2, bucket_bytes=20_000)
    for num_keys in (10, 20_000, 10):
        totals.merge(make_unit_counts_df(spark, num_keys))
    assert len(totals.read().inputFiles()) >= 8
    assert to_multiset(totals.read(), "n") == {(1,): 19_990, (3,): 10}


@pytest.mark.parametrize("file_format", [PARQUET, JSON_LINES])
def test_published_view_exposes_only_complete_commits_from_any_writer(
    spark, tmp_path, catalog_table, file_format
):
    def merge_batch(batch_id):
        make_sum_merge_table(spark, tmp_path, file_format=file_format).merge(
            make_unit_counts_df(spark, 3), batch_id
        )

    def read_view():
        return to_multiset(spark.sql(f"SELECT n FROM {catalog_table.identifier}"))

    make_sum_merge_table(spark, tmp_path, file_format=file_format).publish_as(
        catalog_table
    )
    assert not read_view()
    merge_batch(0)
    with stopping_at(CatalogTable, "define_view", 2):
        merge_batch(1)
    assert read_view() == {(1,): 3}
    for batch_id in (1, 2):
        merge_batch(batch_id)
        assert read_view() == {(batch_id + 1,): 3}


@pytest.fixture
def fragmented(spark, tmp_path) -> PartitionedFiles:
    """Return a dataset with three multi-file partitions (6, 6 and 30 rows) and one single-file partition."""
    dataset = PartitionedFiles(spark, str(tmp_path), "key", COUNTS_SCHEMA)
    dataset.append(table(spark, COUNTS_SCHEMA, [("compact", 1)]))
    for _ in range(2):
        sizes = {None: 3, "a/b": 3, "large": 15}
        rows = [(key, -n) for key, size in sizes.items() for n in range(size)]
        dataset.append(table(spark, COUNTS_SCHEMA, rows))
    return dataset


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    tmp_path, fragmented
):
    rows = to_multiset(fragmented.read())
    untouched_files = list_data_files(tmp_path / "key=compact")
    assert set(compact(fragmented, ["n"], rows_per_file=10)) == {None, "a/b", "large"}
    files_per_partition = dict(file_counts(fragmented).select("key", "files").collect())
    assert 3 <= files_per_partition.pop("large") <= 6 and set(
        files_per_partition.values()
    ) == {1}
    assert (
        to_multiset(fragmented.read()) == rows
        and list_data_files(tmp_path / "key=compact") == untouched_files
    )
    assert len(list_data_files(tmp_path)) == len(fragmented.read().inputFiles())
    for file in list_data_files(tmp_path):
        values = pq.read_table(file, partitioning=None)["n"].to_pylist()
        assert values == sorted(values) and len(values) <= 10
    assert compact(fragmented, ["n"], rows_per_file=10) == []


@pytest.mark.parametrize("dropped", [None, "key=large"])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    tmp_path, fragmented, dropped
):
    def crash_during_overwrite(*_):
        if dropped:
            shutil.rmtree(tmp_path / dropped)
        raise SimulatedCrash

    rows = to_multiset(fragmented.read())
    with patch.object(
        partitions, "overwrite_partitions", crash_during_overwrite
    ), pytest.raises(SimulatedCrash):
        compact(fragmented, ["n"], rows_per_file=100)
    compact(fragmented, ["n"], rows_per_file=100)
    assert (
        to_multiset(fragmented.read()) == rows
        and len(fragmented.read().inputFiles()) == 4
    )
