"""Tests for corpus queries against their reference SQL on sample, edge-case and empty tables."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from martwright.llm import queries, sql
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import arrow_table, assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    queries.embedding_near_dedup: sql.EMBEDDING_GROUPS_SQL,
    queries.url_filter: sql.URL_VERDICTS_SQL,
    queries.exact_top_k: sql.TOP_INNER_PRODUCTS_SQL,
    queries.substring_dedup: sql.SUBSTRING_DEDUP_SQL,
}
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string",
}


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows keyed by table name. All texts and URLs are synthetic."""
    words = prose(random.Random(2), 40).split()
    passages = [
        " ".join(words),
        "\t".join(words[:12]),
        "\n".join(["new", *words[5:18], "end"]),
    ]
    similarity_chain = [[math.cos(n * 0.15), math.sin(n * 0.15)] for n in range(14)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [
        *invalid_vectors,
        *similarity_chain,
        similarity_chain[0],
        [2.0],
        [1.0, 0.0, 0.1],
        *invalid_vectors,
        similarity_chain[3],
        similarity_chain[3],
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "http://",
        "https://example.net",
        "https://A.Example.NET/en/page?next=http://example.com/de/",
        "https://example.net/EN/",
        "https://notexample.net/en/",
        "https://example.com/de/#top",
        "https://example.com:8080/de/",
        "https://example.com?/de/",
        "ftp://É.example.org/fr/a\nb",
    ]
    return {
        "documents": list(
            enumerate([*EDGE_CASE_TEXTS, *passages, *EDGE_CASE_TEXTS], -3)
        ),
        "embeddings": [
            (50 * n, v, None if n % 9 == 4 else n // 30) for n, v in enumerate(vectors)
        ],
        "pages": list(enumerate(urls)),
    }


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def corpus_tables(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_folder")
    folder = tmp_path_factory.mktemp(request.param)
    for table_name, rows in generate_edge_case_rows().items():
        rows_to_write = rows if request.param == "awkward" else []
        output_table = arrow_table(
            StructType.fromDDL(SCHEMAS[table_name]), rows_to_write
        )
        pq.write_table(output_table, folder / f"{table_name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, corpus_tables, query):
    assert_matches_sql(
        query(spark, corpus_tables), corpus_tables, REFERENCE_SQL_BY_QUERY[query]
    )
