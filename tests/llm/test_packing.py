"""Tests for minimum bin slack planning and lossless sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from martwright.llm import recipe
from martwright.llm.bin_slack import find_fullest_combination, plan_packing
from martwright.llm.packing import assemble_sequences, tokenize_into_chunks, pack_chunks
from tests.llm import brute_force
from tests.llm.texts import DOCUMENTS_SCHEMA, make_edge_case_documents, prose
from tests.support import to_multiset, table


def assert_contiguous_packing(chunks: list, capacity: int) -> int:
    """Assert that chunks are packed contiguously within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 50))
def test_fullest_combination_matches_brute_force_subset_sum(lengths, capacity):
    selected = find_fullest_combination(Counter(lengths), capacity)
    subset_sums = (
        sum(subset) for n in range(10) for subset in combinations(lengths, n)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@pytest.mark.parametrize(("low", "high"), [(1, 1_024), (200, 600), (1, 300)])
def test_plan_packs_all_items_in_no_more_bins_than_best_fit_decreasing(low, high):
    lengths = random.Random(1).choices(range(low, high + 1), k=2_000)
    plan = plan_packing(Counter(lengths), 1_024)
    bins = [
        list(Counter(items).elements()) for items, count in plan for _ in range(count)
    ]
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert max(map(sum, bins)) <= 1_024
    assert len(bins) <= brute_force.best_fit_decreasing(lengths, 1_024)


def test_plan_does_not_grow_with_the_number_of_items():
    plan = plan_packing({4: 10**12, 3: 2 * 10**12}, 10)
    assert plan == [({4: 1, 3: 2}, 10**12)]


def test_packed_sequences_preserve_all_document_tokens(spark):
    rng = random.Random(2)
    rows = (
        make_edge_case_documents()
        + [(100 + n, prose(rng, n)) for n in range(90)]
        + [(7_000, "hot")] * 70
    )
    rows += [(8_000 + n, " a" * n) for n in (126, 127, 128, 255, 256)]
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows).withColumn("length", lit("clash"))
    packed_df = pack_chunks(
        tokenize_into_chunks(
            docs_df, recipe.load_tokenizer(recipe.PACKING_TOKENIZER), 128
        ),
        128,
    )
    chunks = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = brute_force.encode_document(text, recipe.PACKING_TOKENIZER)
        boundaries = [0, *reversed(range(len(ids), 0, -128))]
        for chunk_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    brute_force.token_ids_to_bytes(ids[start:stop]),
                )
            )
    assert to_multiset(
        (*chunk[:4], bytes(chunk.ids)) for chunk in chunks
    ) == to_multiset(expected)
    lengths = [chunk.length for chunk in chunks]
    assert assert_contiguous_packing(chunks, 128) <= brute_force.best_fit_decreasing(
        lengths, 128
    )

    expected_sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        expected_sequences[chunk.sequence_id] += chunk.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_preserves_extra_columns_and_overwrites_existing_offset(spark):
    columns = ("rank", "lane", "row", "claim", "Offset")
    chunks_df = table(spark, "length int", [(3,), (7,)]).withColumns(
        {name: lit(name) for name in columns}
    )
    assert to_multiset(pack_chunks(chunks_df, 10)) == to_multiset(
        [(7, *columns[:4], 0, 0), (3, *columns[:4], 0, 7)]
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(table(spark, "length int", [(5,), (length,)]), 10)


def test_empty_input_produces_no_chunks(spark):
    chunks_df = tokenize_into_chunks(
        table(spark, DOCUMENTS_SCHEMA, []),
        recipe.load_tokenizer(recipe.PACKING_TOKENIZER),
        8,
    )
    assert pack_chunks(chunks_df, 8).count() == 0
