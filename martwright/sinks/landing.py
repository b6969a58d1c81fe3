"""Write card extracts in the format that the landing readers expect."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from martwright.formats import SEMICOLON_CSV
from martwright.sinks.partitions import PartitionedFiles
from martwright.sources.card_extracts import CardExtracts, ExtractLayout
from martwright.sources.landing import PARTS_COLUMN
from martwright.workspace import run_concurrently


def write_dated_extracts(
    extracts: CardExtracts, folder: str, days: Sequence[date] = ()
) -> None:
    """Write one extract per entity and ``file_date``, overwriting any with the same name.

    All three extracts are written for each date in ``days``, header-only if there are no rows.
    """
    spark = extracts.orders.sparkSession

    def write_extract(layout: ExtractLayout, df: DataFrame) -> None:
        file_name = concat(lit(f"{layout.entity}_"), "file_date", lit(".csv"))
        output_df = select_extract_columns(
            layout, df.withColumn(PARTS_COLUMN, file_name), PARTS_COLUMN
        )
        files = PartitionedFiles(
            spark, folder, PARTS_COLUMN, output_df.schema, SEMICOLON_CSV
        )
        files.replace(output_df, map(layout.file_name, days), create_empty=True)

    write_tasks = (
        partial(write_extract, layout, df) for layout, df in extracts.with_layouts()
    )
    run_concurrently(spark, *write_tasks)


def select_extract_columns(
    layout: ExtractLayout, df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the extract's columns in file order and rename them to match its header."""
    return df.select(*layout.schema.names, *extra_columns).toDF(
        *layout.header.split(";"), *extra_columns
    )
