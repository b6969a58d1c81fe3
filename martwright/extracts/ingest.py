"""Load raw extract lines into typed lake tables or the mart, quarantining invalid lines."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.extracts.lines import VALID_VERDICTS, parse_lines, to_extracts
from martwright.extracts.quarantine import MaterializedLines
from martwright.mart.build import build_mart
from martwright.mart.lake import MartLake
from martwright.schemas import DATE, LONG, schema
from martwright.sinks.partitions import PartitionedFiles
from martwright.sources.card_extracts import LAYOUTS, CardExtracts
from martwright.workspace import Workspace, run_concurrently


class TypedExtracts:
    """One Parquet table per entity under ``path``, each partitioned by ``file_date``."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = {
            layout.entity: PartitionedFiles(
                spark,
                f"{path}/{layout.entity}",
                "file_date",
                schema(*layout.schema, line_id=LONG, file_date=DATE),
            )
            for layout in LAYOUTS
        }

    def read(self) -> CardExtracts:
        return CardExtracts(*(table.read() for table in self.tables.values()))


def ingest_lines(
    lines: DataFrame, target: TypedExtracts, quarantine: PartitionedFiles
) -> None:
    """Write valid lines as typed rows. Re-ingesting a file overwrites its existing rows."""
    with Workspace(lines.sparkSession) as workspace:
        parsed_lines = MaterializedLines(parse_lines(lines), workspace)
        days_by_entity = parsed_lines.days_by_entity()
        valid_extracts = to_extracts(
            parsed_lines.with_verdict(*VALID_VERDICTS), "line_id", "file_date"
        )
        write_tasks = (
            partial(
                target.tables[layout.entity].replace, df, days_by_entity[layout.entity]
            )
            for layout, df in valid_extracts.with_layouts()
        )
        quarantine_task = partial(
            parsed_lines.set_damaged_aside, quarantine, _get_file_names(days_by_entity)
        )
        run_concurrently(lines.sparkSession, quarantine_task, *write_tasks)


def load_mart_from_lines(lines: DataFrame, lake: MartLake) -> None:
    """Build the mart from accepted lines and overwrite partitions for days with all three files."""
    with Workspace(lines.sparkSession) as workspace:
        parsed_lines = MaterializedLines(parse_lines(lines), workspace)
        days_by_entity = parsed_lines.days_by_entity()
        mart = build_mart(to_extracts(parsed_lines.with_verdict("accepted")))
        run_concurrently(
            lines.sparkSession,
            partial(
                parsed_lines.set_damaged_aside,
                lake.quarantine,
                _get_file_names(days_by_entity),
            ),
            partial(
                lake.replace_days, mart, set.intersection(*days_by_entity.values())
            ),
        )


def _get_file_names(days_by_entity: dict[str, set[date]]) -> list[str]:
    return [
        layout.file_name(day)
        for layout in LAYOUTS
        for day in days_by_entity[layout.entity]
    ]
