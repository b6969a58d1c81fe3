"""Quarantine invalid extract lines so that loads never drop them silently."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, when

from martwright.extracts.lines import INVALID_VERDICTS
from martwright.schemas import EXTRACT_LINES_SCHEMA, TEXT, schema
from martwright.sinks.partitions import PartitionedFiles
from martwright.sources.card_extracts import LAYOUTS
from martwright.workspace import Workspace


def get_line_quarantine(spark: SparkSession, path: str) -> PartitionedFiles:
    """Return the table of raw invalid lines and rejection reasons, partitioned by source file."""
    return PartitionedFiles(
        spark, path, "file_name", schema(*EXTRACT_LINES_SCHEMA, reason=TEXT)
    )


class MaterializedLines:
    """Validated lines, materialized once for several writers. Only invalid lines keep raw text."""

    def __init__(self, validated_lines: DataFrame, workspace: Workspace):
        invalid_line_text = when(
            col("verdict").isin(*INVALID_VERDICTS), col("line_text")
        )
        self._lines = workspace.keep(
            validated_lines.withColumn("line_text", invalid_line_text)
        )

    def with_verdict(self, *verdicts: str) -> DataFrame:
        return self._lines.where(col("verdict").isin(*verdicts))

    def days_by_entity(self) -> dict[str, set[date]]:
        """Return the source file dates for each entity."""
        file_dates = dict(
            self._lines.groupBy("entity").agg(collect_set("file_date")).collect()
        )
        return {
            layout.entity: set(file_dates.get(layout.entity, ())) for layout in LAYOUTS
        }

    def set_damaged_aside(
        self, quarantine: PartitionedFiles, file_names: Iterable[str]
    ) -> None:
        """Overwrite each given file's quarantine partition with its invalid lines, even if none."""
        invalid_lines = self.with_verdict(*INVALID_VERDICTS).withColumnRenamed(
            "verdict", "reason"
        )
        quarantine.replace(invalid_lines, file_names)
