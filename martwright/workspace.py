"""Storage for intermediate results that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martwright.locations import Location
from martwright.session import settings

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 16
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="martwright-")


class Workspace:
    """A uniquely named working directory, created under the shared directory by default.

    When used as a context manager, it is deleted on exit. Otherwise it is retained, so that
    DataFrames backed by its files remain readable.
    """

    def __init__(
        self, spark: SparkSession, parent: str | None = None, prefix: str = "work"
    ):
        self.spark = spark
        self.run_id = uuid.uuid4().hex
        self.name = f"{prefix}-{self.run_id}"
        self._folder = Location(spark, parent or get_shared_dir(spark)) / self.name
        self._folder.create_folder()

    def path(self, name: str = "") -> str:
        return (self._folder / name).path

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet in this workspace and read the result back.

        This truncates the lineage and gives the optimizer accurate size statistics for deciding
        whether to broadcast the data.
        """
        path = self.path(uuid.uuid4().hex)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def keep_and_release(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` with ``keep`` and clean up the shuffle files immediately.

        Spark would otherwise retain them until garbage collection runs on the driver.
        """
        with settings(self.spark, _SHUFFLE_CLEANUP_CONFIG):
            return self.keep(rows)

    def discard(self) -> None:
        """Delete this workspace's directory. The library deletes nothing else."""
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a retained workspace so a lazy plan can reuse them without recomputation."""
    return Workspace(rows.sparkSession).keep(rows)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so small jobs do not underutilize the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
