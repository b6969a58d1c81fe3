"""Entry points that run the API jobs on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.api import documents, launches
from martwright.sinks.catalog import CatalogTable
from martwright.sources.tables import read_table
from martwright.workspace import Workspace


def api_json_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land each URL's latest valid JSON response and return it with the URL's failure count."""
    table = documents.get_landed_documents_table(
        spark, Workspace(spark).path("documents")
    )
    return documents.land_responses(read_table(spark, sf_dir, "api_responses"), table)


def api_launch_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and return the raw-layer table of typed payload rows from the latest launch lists."""
    table = CatalogTable.in_workspace(Workspace(spark), "raw", "launch_payloads")
    table.rebuild(launches.flatten_payloads(read_table(spark, sf_dir, "api_responses")))
    return table.read()


def api_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fields and types in the documents, and when each was first and last seen."""
    return launches.field_inventory(read_table(spark, sf_dir, "api_responses"))


def api_launch_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect added, removed and changed launches by comparing consecutive full snapshots."""
    return launches.diff_snapshots(read_table(spark, sf_dir, "api_responses"))
