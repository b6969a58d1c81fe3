"""Tests for SQL models and the raw layer."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from martwright.plans.raw_layer import load_raw_layer
from martwright.sinks.catalog import CatalogTable
from tests.support import to_multiset, list_data_files, table

# Emits two rows per requested day, with `run` set to the target table's current maximum plus one.
RUN_COUNTER_MODEL_SQL = """
    SELECT day, (SELECT coalesce(max(own.run), 0) + 1 FROM IDENTIFIER(:this) own) AS run, n
    FROM (SELECT explode(try_cast(:days AS array<date>)) AS day)
    LATERAL VIEW explode(array(2, 1)) AS n
"""


def runs_by_day(target: CatalogTable) -> dict:
    return to_multiset(target.read().selectExpr("day(day)", "run"))


def test_load_raw_layer_appends_series_and_overwrites_people(
    spark, tmp_path, catalog_table
):
    run_df = table(spark, "clock timestamp_ntz", [(datetime(2024, 7, 1, 0, 30),)])
    for _ in range(2):
        load_raw_layer(run_df, catalog_table, str(tmp_path))

    series_df = catalog_table.read()
    assert series_df.count() == 10_000
    expected_dates = [
        (0, date(2024, 7, 1)),
        (1, date(2024, 6, 30)),
        (24, date(2024, 6, 30)),
    ]
    eve_df = series_df.where("name = 'Eve' AND id IN (0, 1, 24, 25)")
    assert to_multiset(eve_df, "id", "dt") == to_multiset(
        [*expected_dates, (25, date(2024, 6, 29))] * 2
    )
    (people_file,) = list_data_files(tmp_path)
    assert people_file.read_text().splitlines()[:2] == [
        "Name,Age,City",
        "Alice,25,New York",
    ]
