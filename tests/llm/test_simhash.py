"""Tests for the Golay code, and for SimHash grouping against an all-pairs fingerprint comparison."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from martwright.llm import golay
from martwright.llm.frames import prepare_workers
from martwright.llm.groups import assign_component_leaders
from martwright.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    group_by_simhash,
)
from martwright.llm.xxh64 import span_hashes
from martwright.workspace import Workspace
from tests.llm import brute_force
from tests.llm.texts import DOCUMENTS_SCHEMA, make_edge_case_documents, prose
from tests.support import to_multiset, table


def generate_near_duplicates() -> list[tuple]:
    rng, texts = random.Random(1), []
    for _ in range(8):
        words = prose(rng, 400).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    return list(zip(rng.sample(range(100, 1_000), len(texts)), texts, strict=True))


def test_span_hashes_match_xxhash_across_lengths():
    data = random.Random(0).randbytes(90)
    stops = np.arange(5, 91)
    hashes = span_hashes(
        np.frombuffer(data, np.uint8), np.full_like(stops, 5), stops, seed=42
    )
    assert hashes.tolist() == [
        xxhash.xxh64_intdigest(data[5:stop], 42) for stop in stops
    ]


def test_golay_code_has_min_distance_seven_and_covering_radius_three():
    words = np.arange(1 << golay.WORD_BITS, dtype=np.int32)
    decoded = golay.decode(words)
    codewords = words[decoded == words]
    assert len(codewords) == 1 << golay.INDEX_BITS
    assert np.bitwise_count(codewords[1:]).min() == 7
    assert np.bitwise_count(decoded ^ words).max() == 3


def test_words_within_two_bits_share_a_nearby_codeword():
    # The code is linear, so testing one word for each of the 2,048 syndromes covers all words.
    words = np.arange(2_048)
    original_indices = golay.find_nearby_codeword_indices(words)
    assert {len(set(row)) for row in original_indices.tolist()} == {1, 6}
    for error_mask in {1 << a | 1 << b for a in range(23) for b in range(23)}:
        perturbed_indices = golay.find_nearby_codeword_indices(words ^ error_mask)
        assert (
            (original_indices[:, :, None] == perturbed_indices[:, None, :])
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(2, 1), (2, 4), (2, 999), (1, 4), (0, 4)]
)
def test_connected_components_match_brute_force_across_bucket_limits(
    spark, distance, bucket_limit
):
    rng, fingerprints = random.Random(2), set()
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(rng.choice([2, 3, 20])):
            fingerprints.add(fingerprint - 2**63)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))
            )
    fingerprints = sorted(fingerprints)
    prepare_workers(spark)
    nodes_df = table(spark, "node long, first long", zip(fingerprints, fingerprints))
    result_df = assign_component_leaders(
        nodes_df, fingerprint_links(nodes_df, Workspace(spark), distance, bucket_limit)
    )
    expected = brute_force.find_component_ids(
        fingerprints, brute_force.hamming_adjacency_matrix(fingerprints, distance)
    )
    assert to_multiset(result_df, "node", "leader") == to_multiset(
        zip(fingerprints, expected, strict=True)
    )


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark, tiny_tasks):
    rows = (
        generate_near_duplicates()
        + make_edge_case_documents()
        + [(2_000 + n, "one hot text") for n in range(60)]
    )
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"node": lit(1), "words": lit(2)}
    )
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in group_by_simhash(docs_df).collect()
    ]
    expected = brute_force.simhash_groups(rows)
    assert to_multiset(actual) == to_multiset(expected)
    assert (
        len({group_id for *_, group_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 10
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (7, "A b c d", "x"),
        (3, "a B c  d", "y"),
        (3, "a B c  d", "y"),
        (3, "other text", "z"),
    ]
    rows += [
        (None, "A b c d", "n"),
        (None, "only without id", "m"),
        (9, None, "p"),
        (8, "", "q"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, f"{DOCUMENTS_SCHEMA}, member string", rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "member"]
    assert sorted(row.member for row in deduplicated_df.collect()) == [
        "m",
        "q",
        "y",
        "z",
    ]


def test_empty_input_produces_no_groups(spark):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    assert (
        group_by_simhash(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 2"):
        group_by_simhash(table(spark, DOCUMENTS_SCHEMA, []), max_distance=3)
