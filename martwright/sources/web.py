"""Fetch a DataFrame of URLs in parallel on the executors."""

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from martwright.schemas import INT, TEXT, TIMESTAMP_NTZ, schema
from martwright.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str], tuple[int, str | None]]

# Retryable HTTP statuses: timeouts, throttling and server errors.
TRANSIENT_STATUSES = frozenset({408, 429, 500, 502, 503, 504})

_RESPONSE_SCHEMA = schema(
    url=TEXT,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INT,
    body=TEXT,
    attempts=INT,
    error=TEXT,
)
_MAX_BUFFERED_RESPONSES = 128


def http_get(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """Send a GET request and return its status and body. HTTP error statuses do not raise."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("only http and https urls are fetched")
    try:
        response = urlopen(
            Request(url, headers={"Accept": "application/json"}), timeout=timeout
        )
    except HTTPError as http_error:
        response = http_error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return response.status, response.read().decode(charset, errors="replace")


def task_id_for_url(tasks: int) -> Column:
    """Hash each row's ``url`` to the ID of the task that fetches it."""
    return pmod(xxhash64("url"), tasks).cast(INT)


def fetch_urls(
    urls: DataFrame,
    transport: Transport = http_get,
    attempts: int = 3,
    backoff_seconds: float = 1.0,
    tasks: int | None = None,
    connections_per_task: int = 4,
) -> DataFrame:
    """Fetch each distinct ``url`` and record the response or error from its final attempt.

    Exceptions and transient statuses are retried with exponential backoff. At most ``tasks`` times
    ``connections_per_task`` requests run concurrently. The result is materialized before it is
    returned, so downstream actions never repeat the requests.
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")

    def fetch_with_retries(url: str) -> tuple:
        for attempt in range(1, attempts + 1):
            try:
                (status, body), error = transport(url), None
            except Exception as exc:
                status, body, error = None, None, f"{type(exc).__name__}: {exc}"
            if attempt == attempts or not (error or status in TRANSIENT_STATUSES):
                break
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
        return url, datetime.now(UTC).replace(tzinfo=None), status, body, attempt, error

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                for start in range(0, len(batch), _MAX_BUFFERED_RESPONSES):
                    url_chunk = batch["url"].iloc[
                        start : start + _MAX_BUFFERED_RESPONSES
                    ]
                    yield pd.DataFrame(
                        pool.map(fetch_with_retries, url_chunk),
                        columns=_RESPONSE_SCHEMA.names,
                    )

    tasks = tasks or urls.sparkSession.sparkContext.defaultParallelism
    distinct_urls_df = (
        urls.select("url")
        .dropna()
        .distinct()
        .repartitionById(tasks, task_id_for_url(tasks))
    )
    responses_df = distinct_urls_df.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)
    return materialize(
        responses_df.select(xxhash64("url", "fetched_at").alias("response_id"), "*")
    )
