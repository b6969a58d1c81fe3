"""Tests for database and HTTP connectors, using an embedded database and a fake service."""

import io
from datetime import datetime
from email.message import Message
from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from martwright.api.documents import land_responses, get_landed_documents_table
from martwright.schemas import API_RESPONSES_SCHEMA, PAYMENTS_SCHEMA
from martwright.sources import web
from martwright.sources.tables import read_table
from tests.support import to_multiset, table


def test_fetch_urls_isolates_failures_and_avoids_duplicate_requests(spark, tmp_path):
    def fake_http_get(url):
        with (tmp_path / url).open("a") as request_log:
            request_log.write("x")
        if url == "down":
            raise ConnectionError("refused")
        is_busy = url == "busy at first" and (tmp_path / url).read_text() == "x"
        return (
            (503, "wait") if is_busy else (404, None) if url == "gone" else (200, "[]")
        )

    urls_df = table(
        spark,
        "url string",
        [(u,) for u in ("up", "up", "down", "gone", "busy at first")],
    )
    responses_df = web.fetch_urls(urls_df, fake_http_get, backoff_seconds=0, tasks=2)
    assert responses_df.count() == 4
    assert to_multiset(
        responses_df, "url", "http_status", "body", "attempts", "error"
    ) == to_multiset(
        [
            ("up", 200, "[]", 1, None),
            ("gone", 404, None, 1, None),
            ("busy at first", 200, "[]", 2, None),
            ("down", None, None, 3, "ConnectionError: refused"),
        ]
    )
    request_counts = [(file.name, len(file.read_text())) for file in tmp_path.iterdir()]
    assert to_multiset(request_counts) == to_multiset(responses_df, "url", "attempts")


def test_http_get_returns_error_responses_and_rejects_file_urls():
    headers = Message()
    headers["Content-Type"] = "text/plain; charset=windows-1251"
    body = io.BytesIO("ждите".encode("cp1251"))
    rate_limit_error = HTTPError("https://api.example", 429, "", headers, body)
    with patch.object(web, "urlopen", side_effect=rate_limit_error):
        assert web.http_get("https://api.example") == (429, "ждите")
    with pytest.raises(ValueError, match="only http"):
        web.http_get("file:///some/local/file")


def test_landed_document_is_replaced_only_by_newer_valid_response(spark, tmp_path):
    documents_table = get_landed_documents_table(spark, str(tmp_path))

    def land_response(day, status, body):
        response = (day, "url", datetime(2024, 8, day), status, body)
        report = land_responses(
            table(spark, API_RESPONSES_SCHEMA, [response]), documents_table
        ).first()
        return report.document, report.record_count, report.failed_responses

    assert land_response(1, 200, "[1,") == (None, None, 1)
    assert land_response(3, 200, "[1.50,\n2]") == ("[1.50,\n2]", 2, 0)
    assert land_response(4, 503, "[]") == ("[1.50,\n2]", 2, 1)
    assert land_response(2, 200, "[]") == ("[1.50,\n2]", 2, 0)
    assert land_response(5, 200, "{}") == ("{}", None, 0)
