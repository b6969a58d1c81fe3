import os
from pathlib import Path

import pytest

from martwright.operators.skew import ROWS_PER_TASK_SETTING
from martwright.session import build_session, settings
from martwright.sinks.catalog import CatalogTable
from martwright.workspace import Workspace
from tests.awkward_data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "martwright tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.catalogImplementation": "in-memory",
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a zone with DST to expose jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    """Return each source dataset's directory. The edge-case dataset also exercises skew handling."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def tiny_tasks(spark):
    """Lower the skew threshold so that any key with more than a few rows is treated as hot."""
    with settings(spark, {ROWS_PER_TASK_SETTING: 6}):
        yield


@pytest.fixture
def catalog_table(spark) -> CatalogTable:
    """Return a table reference for which neither the table nor its database exists yet."""
    return CatalogTable.in_workspace(Workspace(spark), "layer", "target")
