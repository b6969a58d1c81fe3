"""Parquet tables in the session's catalog, with one database per layer."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sinks.partitions import range_partition_and_sort
from martwright.workspace import Workspace


def quote_identifiers(*names: str, separator: str = ", ") -> str:
    """Quote the names as SQL identifiers and join them with ``separator``."""
    return separator.join("`" + name.replace("`", "``") + "`" for name in names)


def _format_assignments(values: Mapping[str, object]) -> str:
    """Format numeric or date values as a DDL list of ``name = 'value'`` pairs."""
    return ", ".join(
        f"{quote_identifiers(name)} = '{value}'" for name, value in values.items()
    )


@dataclass(frozen=True)
class CatalogTable:
    """A table that may not exist yet. ``database_location`` applies only to a new database."""

    spark: SparkSession
    database: str
    name: str
    database_location: str | None = None

    @classmethod
    def named(cls, spark: SparkSession, qualified_name: str) -> "CatalogTable":
        """Return the table for ``database.name``, using the current database if unqualified."""
        database, _, name = qualified_name.rpartition(".")
        return cls(spark, database or spark.catalog.currentDatabase(), name)

    @classmethod
    def in_workspace(
        cls, workspace: Workspace, layer: str, name: str
    ) -> "CatalogTable":
        """Return a table in a run-scoped database, avoiding collisions with other runs."""
        return cls(
            workspace.spark, f"{layer}_{workspace.run_id}", name, workspace.path(layer)
        )

    @property
    def identifier(self) -> str:
        return quote_identifiers(self.database, self.name, separator=".")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows written by other sessions."""
        self.refresh()
        return self.spark.table(self.identifier)

    def refresh(self) -> None:
        """Invalidate the session's cached file listing for the table."""
        self.spark.catalog.refreshTable(self.identifier)

    def details(self) -> dict[str, str]:
        """Return the table's catalog metadata, such as its "Location"."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def location(self) -> str:
        return self.details()["Location"]

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect())

    def partitions(self) -> set[str]:
        """Return the registered partitions as ``column=value`` directory names."""
        return {
            name
            for (name,) in self.spark.sql(
                f"SHOW PARTITIONS {self.identifier}"
            ).collect()
        }

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, int] | None = None,
    ) -> None:
        """Create the database and the table if they do not exist."""
        self.create_database()
        partition_clause = (
            f"PARTITIONED BY ({quote_identifiers(*partition_by)})"
            if partition_by
            else ""
        )
        properties_clause = (
            f"TBLPROPERTIES ({_format_assignments(properties)})" if properties else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} {properties_clause}"
        )

    def add_partitions(self, partitions: Iterable[Mapping[str, object]]) -> None:
        """Register any new partitions in one statement, making their files visible to readers."""
        specs = " ".join(
            f"PARTITION ({_format_assignments(partition)})" for partition in partitions
        )
        if specs:
            self.spark.sql(f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {specs}")

    def locate_partition(self, partition: Mapping[str, object], path: str) -> None:
        statement = f"ALTER TABLE {self.identifier} PARTITION ({_format_assignments(partition)})"
        self.spark.sql(f"{statement} SET LOCATION :path", args={"path": path})

    def define_view(self, query: str) -> None:
        """Create the view, or alter it in place so that it stays available to readers."""
        command = "ALTER" if self.exists() else "CREATE"
        self.spark.sql(f"{command} VIEW {self.identifier} AS {query}")

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append rows by column name as sorted files, creating the table on first use."""
        self.create(df.schema, partition_by)
        sort_cols = [*partition_by, *sort_by]
        output_df = range_partition_and_sort(df, sort_cols) if sort_cols else df
        output_df.select(*self.read().columns).write.insertInto(self.identifier)

    def rebuild(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        view: str = "SELECT * FROM {table}",
    ) -> None:
        """Atomically replace all rows using a blue-green swap.

        The public name is a view over one of two backing tables. Rows are written to the standby
        table before the view is switched to it, so a failure leaves the old rows readable.
        """
        self.create_database()
        blue, green = (
            replace(self, name=f"{self.name}__{color}") for color in ("blue", "green")
        )
        current_view_sql = self.details().get("View Text") if self.exists() else ""
        if current_view_sql is None:
            raise ValueError(
                f"{self.identifier} is a table that was not made by a rebuild"
            )
        standby = green if blue.identifier in current_view_sql else blue
        df.write.saveAsTable(
            standby.identifier, "parquet", "overwrite", list(partition_by)
        )
        self.define_view(view.format(table=standby.identifier))

    def create_database(self) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifiers(self.database)}"
        if self.database_location:
            self.spark.sql(
                f"{statement} LOCATION :path", args={"path": self.database_location}
            )
        else:
            self.spark.sql(statement)
