"""The raw layer's daily load: an hourly series of IDs and names, and a small people table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, make_dt_interval

from martwright.formats import COMMA_CSV
from martwright.functions.dates import hour_start, year_month
from martwright.operators.rows import repeat_rows
from martwright.schemas import DATE
from martwright.sinks.catalog import CatalogTable

# Seed data for the name series and the people table (name, age and city).
NAMES = ("Alice", "Bob", "Charlie", "David", "Eve")
PEOPLE_SQL = """
    VALUES ('Alice', 25L, 'New York'), ('Bob', 30L, 'Los Angeles'), ('Charlie', 35L, 'Chicago')
    AS people (Name, Age, City)
"""

IDS_PER_RUN = 1_000


def name_series(runs_df: DataFrame, num_ids: int = IDS_PER_RUN) -> DataFrame:
    """Generate all ID and name pairs per run, dated ``id`` hours before its ``clock`` hour."""
    ids_df = repeat_rows(
        runs_df.select("clock", lit(num_ids).alias("ids")), "ids", number="id"
    )
    timestamp = hour_start(col("clock")) - make_dt_interval(hours="id")
    names = explode(lit(list(NAMES)))
    return ids_df.select("id", names.alias("name"), timestamp.cast(DATE).alias("dt"))


def load_raw_layer(
    runs_df: DataFrame, series_table: CatalogTable, people_path: str
) -> None:
    """Append each run's series to the month-partitioned table and overwrite the people file."""
    series_df = name_series(runs_df).withColumn("year_month", year_month(col("dt")))
    series_table.append(series_df, partition_by=["year_month"], sort_by=["id", "dt"])
    write_people(runs_df.sparkSession, people_path)


def write_people(spark: SparkSession, path: str) -> None:
    COMMA_CSV.writer(spark.sql(PEOPLE_SQL).coalesce(1)).mode("overwrite").save(path)
