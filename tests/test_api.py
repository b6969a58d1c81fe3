"""Tests for the API jobs using synthetic, valid JSON documents that cover edge cases."""

from datetime import datetime

import pytest

from martwright.api import documents, launches
from martwright.schemas import API_RESPONSES_SCHEMA
from tests.support import to_multiset, table

MINIMAL_BODY = '[{"launch_id": 1}]'
# Bodies are SQL expressions so that large ones are generated inside Spark. Each has two launches.
EDGE_CASE_BODIES = {
    "a repeated member": """'[{"launch_id": 1}, {"launch_id": 2, "details": 1, "details": "b"}]'""",
    "a very long string": """
        '[{"launch_id": 1}, {"launch_id": 2, "details": "' || repeat('x', 21000000 + id) || '"}]'
    """,
}


def make_responses_df(spark, url: str, *bodies: str):
    rows = [
        (n, url, datetime(2024, 8, 1 + n), 200, body) for n, body in enumerate(bodies)
    ]
    return table(spark, API_RESPONSES_SCHEMA, rows)


@pytest.mark.parametrize("case", EDGE_CASE_BODIES)
def test_all_jobs_accept_valid_edge_case_documents(spark, tmp_path, case):
    latest_response_exprs = (
        "9L",
        "'url'",
        "TIMESTAMP_NTZ '2024-09-01'",
        "200",
        EDGE_CASE_BODIES[case],
    )
    responses_df = make_responses_df(spark, "url", MINIMAL_BODY).union(
        spark.range(1).selectExpr(*latest_response_exprs)
    )
    documents_table = documents.get_landed_documents_table(spark, str(tmp_path))
    report_df = documents.land_responses(responses_df, documents_table)
    assert to_multiset(
        report_df, "response_id", "record_count", "failed_responses"
    ) == to_multiset([(9, 2, 0)])
    documents.land_responses(
        make_responses_df(spark, "url", MINIMAL_BODY), documents_table
    )
    assert to_multiset(documents_table.read(), "response_id") == to_multiset([(9,)])

    assert to_multiset(
        launches.flatten_payloads(responses_df), "launch_id"
    ) == to_multiset([(1,), (2,)])
    fields = to_multiset(
        launches.field_inventory(responses_df), "field_name", "json_type", "occurrences"
    )
    assert fields == to_multiset([("launch_id", "number", 3), ("details", "string", 1)])
    assert to_multiset(
        launches.diff_snapshots(responses_df), "launch_id", "change_kind"
    ) == {(2, "added"): 1}


def test_25_mb_array_lands_without_breaking_later_loads(spark, tmp_path):
    launch_expr = f"""'{{"launch_id": 1, "details": "{"x" * 1_000}"}}'"""
    body_expr = (
        f"'[' || array_join(array_repeat({launch_expr}, int(25000 + id)), ',') || ']'"
    )
    large_df = spark.range(1).selectExpr(
        "9L", "'large'", "TIMESTAMP_NTZ '2024-09-01'", "200", body_expr
    )
    large_df = large_df.toDF(*API_RESPONSES_SCHEMA.names)
    documents_table = documents.get_landed_documents_table(spark, str(tmp_path))
    for responses_df in (large_df, make_responses_df(spark, "small", MINIMAL_BODY)):
        documents.land_responses(responses_df, documents_table)
    assert to_multiset(documents_table.read(), "url", "record_count") == to_multiset(
        [("large", 25_000), ("small", 1)]
    )
    assert launches.flatten_payloads(large_df).count() == 25_000


@pytest.mark.parametrize(
    "body",
    ["[" * 5_000 + "]" * 5_000, '[{"' + "n" * 60_000 + '": 1}]'],
    ids=["deep", "long name"],
)
def test_document_exceeding_parser_limits_raises_with_url_before_writing(
    spark, tmp_path, body
):
    responses_df = make_responses_df(spark, "the-url", MINIMAL_BODY, body)
    documents_table = documents.get_landed_documents_table(spark, str(tmp_path))
    for job in (
        lambda df: documents.land_responses(df, documents_table),
        launches.field_inventory,
    ):
        with pytest.raises(Exception, match="limits of Spark's parser: the-url"):
            job(responses_df)
    assert documents_table.read().isEmpty()
