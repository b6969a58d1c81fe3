"""Tests for substring deduplication against a brute-force index of all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from martwright.llm import substring_dedup
from martwright.llm.substring_dedup import remove_repeated_passages
from martwright.llm.windows import Windows, rolling_hashes
from martwright.session import settings
from tests.llm import brute_force
from tests.llm.texts import DOCUMENTS_SCHEMA, make_edge_case_documents, prose
from tests.support import NO_BROADCAST_CONFIG, to_multiset, table


def assert_matches_brute_force(spark, rows: list[tuple], width: int, **options) -> None:
    actual_rows = remove_repeated_passages(
        table(spark, DOCUMENTS_SCHEMA, rows), width, **options
    ).collect()
    expected_words = brute_force.deduplicate_substrings(rows, width)
    assert to_multiset(
        (row.doc_id, *brute_force.words(row.text)) for row in actual_rows
    ) == to_multiset(
        (doc_id, *words)
        for (doc_id, _), words in zip(rows, expected_words, strict=True)
    )
    assert all(
        a.stop < b.start
        for row in actual_rows
        for a, b in zip(row.removed, row.removed[1:])
    )


def test_rolling_hash_is_position_independent():
    tokens = np.random.default_rng(1).integers(0, 2**64, 3, np.uint64)[
        [0, 1, 2, 0, 1, 2, 1, 0]
    ]
    (hashes,) = rolling_hashes(tokens[None, :], 3).tolist()
    assert hashes[0] == hashes[3] and len(set(hashes)) == 5
    assert rolling_hashes(tokens[None, :], 20).size == 0


@pytest.mark.parametrize("max_fan_out", [2, 1_000], ids=["three hops", "one hop"])
@pytest.mark.parametrize("width", [1, 4, 13])
def test_matches_brute_force_on_random_texts_with_small_vocabulary(
    spark, width, max_fan_out
):
    rng = random.Random(width)
    vocabulary = [str(n) for n in range({1: 2_000, 4: 9, 13: 2}[width])]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(999), 150), texts, strict=True))
    assert_matches_brute_force(spark, rows, width, max_fan_out=max_fan_out)


def test_matches_brute_force_on_edge_cases_and_skewed_data(spark):
    rng = random.Random(2)
    passage = prose(rng, 55)
    edge_case_rows = make_edge_case_documents()
    shared_passage_rows = [
        (100 + n, f"{prose(rng, n)} {passage} {prose(rng, 9)}") for n in range(60)
    ]
    duplicate_rows = [(1_000 + n, text) for n, (_, text) in enumerate(edge_case_rows)]
    hot_key_rows = [(500, passage)] * 40 + [(500, prose(rng, 55)), (None, passage)]
    with settings(spark, NO_BROADCAST_CONFIG):
        assert_matches_brute_force(
            spark,
            edge_case_rows + shared_passage_rows + duplicate_rows + hot_key_rows,
            13,
        )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (2, "  keep\tthis\na b c d  and\n\nb c d end "),
        (1, "a b c d a b c d"),
        (3, None),
    ]
    conflicting_columns = {
        name: lit(name) for name in ("id", "version", "rest", "a.b", "Removed")
    }
    result_df = remove_repeated_passages(
        table(spark, DOCUMENTS_SCHEMA, rows).withColumns(conflicting_columns), 3
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "id",
        "version",
        "rest",
        "a.b",
        "removed",
    ]
    assert to_multiset(result_df, "id", "version", "rest") == {
        ("id", "version", "rest"): 3
    }
    assert {row.doc_id: (row.text, row.removed) for row in result_df.collect()} == {
        1: ("a b c d a b c d", []),
        2: ("  keep\tthis\nand\n\nend ", [(2, 6), (7, 10)]),
        3: (None, []),
    }


def test_flags_same_duplicates_when_bucket_is_processed_incrementally(monkeypatch):
    blocks = [
        {"id": [doc_id], "version": np.int32([0]), "text": ["a b c a b"]}
        for doc_id in (5, 9, 2, 2, 7)
    ]
    payloads = [Windows.of(pa.record_batch(block), 2, 1).pack() for block in blocks]
    batches = [
        pa.record_batch({"settled": [False], "windows": [payload]})
        for payload in payloads
    ]
    monkeypatch.setattr(substring_dedup, "_PENDING_PARCEL_BYTES", 1)
    duplicates = [
        windows
        for windows, is_duplicate in substring_dedup._flag_duplicate_windows(
            iter(batches)
        )
        if is_duplicate
    ]
    positions = [
        position
        for windows in duplicates
        for position in zip(windows.doc_id, windows.start, strict=True)
    ]
    assert sorted(positions) == [
        (doc_id, start) for doc_id in (5, 7, 9) for start in range(4)
    ]


def test_empty_input_produces_no_rows(spark):
    assert remove_repeated_passages(table(spark, DOCUMENTS_SCHEMA, []), 13).count() == 0
