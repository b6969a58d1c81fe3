"""Distribution of this package to executors that do not have it installed."""

import io
import zipfile
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from martwright.locations import Location
from martwright.workspace import Workspace


def ship_package(spark: SparkSession) -> None:
    """Ship the package's modules to the executors, once per application."""
    shipped_archives = _get_shipped_archives(spark.sparkContext)
    if not shipped_archives:
        workspace = Workspace(spark, prefix="code")
        archive = Location(
            spark, workspace.path(f"{__package__}-{workspace.run_id}.zip")
        )
        archive.create_file(_zip_package())
        spark.sparkContext.addPyFile(archive.url)
        shipped_archives.append(archive.url)


@cache
def _get_shipped_archives(context: SparkContext) -> list[str]:
    return []


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_modules(archive, files(__package__), __package__)
    return buffer.getvalue()


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
