"""Tests for per-word tokenization, Simple-8b encoding and token file storage."""

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from martwright.llm import recipe
from martwright.llm.simple8b import BLOCK_IDS, PackedIds
from martwright.llm.token_files import TokenFiles
from martwright.llm.tokenizing import DocumentTokenizer
from martwright.llm.word_cache import WordCache
from martwright.session import settings as session_settings
from tests.llm import brute_force
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXT_STRATEGY,
    make_edge_case_documents,
)
from tests.support import to_multiset, list_data_files, table

TOKENIZERS = {
    name: recipe.load_tokenizer(name)
    for name in (recipe.STORAGE_TOKENIZER, recipe.PACKING_TOKENIZER)
}


def encode_to_id_lists(
    tokenizer: DocumentTokenizer, texts: list[str]
) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_to_id_lists(TOKENIZERS[name], texts) == [
        brute_force.encode_document(text, name) for text in texts
    ]


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    config = json.loads(TOKENIZERS[recipe.PACKING_TOKENIZER].definition)
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "joined",
    }
    expected = Tokenizer.from_str(json.dumps(config)).encode("say a b").ids
    tokenizer = DocumentTokenizer(json.dumps(config), end_id=9)
    assert encode_to_id_lists(tokenizer, ["say a b", ""]) == [[*expected, 9], [9]]


def test_full_cache_retains_earliest_entries_and_encodes_correctly():
    cache_misses = Counter()

    def encode_numeric_words(words: list[str]) -> list[bytes]:
        cache_misses.update(words)
        return [brute_force.token_ids_to_bytes([int(word)]) for word in words]

    cache = WordCache(encode_numeric_words, max_bytes=2_000)
    for numbers in [
        [0],
        *([0, *range(n, n + 30)] for n in range(0, 900, 20)),
        [0, 500],
    ]:
        ids, _ = cache.encode(pa.array(["".join(f" {n}" for n in numbers)]))
        assert ids.tolist() == numbers
    assert cache_misses[" 0"] == 1 < cache_misses[" 500"]


def test_simple8b_word_matches_hand_computed_value():
    # Selector 12 has four slots of 15 bits, and each slot holds its id plus one.
    (word,) = PackedIds.encode(np.uint32([0, 1, 2, 30_000])).words.tolist()
    assert word == 12 << 60 | 30_001 << 45 | 3 << 30 | 2 << 15 | 1


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.sampled_from([1, 2, 7, 130, 3_000])),
        max_size=8,
    )
)
def test_simple8b_round_trips_runs_of_any_bit_width(runs):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 2**bits, length) for bits, length in runs)]
    ).astype("<u4")
    packed = PackedIds.from_bytes(*PackedIds.encode(ids).to_bytes())
    assert packed.decode().tolist() == ids.tolist()
    for block in range(len(packed.word_offsets) - 1):
        decoded_block = packed.decode(block, block + 1)
        assert (
            decoded_block.tolist()
            == ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS].tolist()
        )


def test_outlier_ids_are_escaped_instead_of_increasing_bit_width():
    ids = np.full(40 * BLOCK_IDS, 5, "<u4")
    ids[::100] = ids[:400] = 2**32 - 1
    packed = PackedIds.encode(ids)
    assert len(packed.escapes) == np.count_nonzero(ids > 5)
    assert {0, 1} <= set((packed.words >> 60).tolist()) and len(packed.words) <= 40 * 26
    assert (packed.decode() == ids).all()


def test_writes_all_documents_sorted_by_id(spark, tmp_path):
    rows = make_edge_case_documents() + [
        (1_000 - n, f"document number {n}") for n in range(300)
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"shard": lit("x"), "start": lit("y")}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        TokenFiles(spark, str(tmp_path)).write(
            docs_df, TOKENIZERS[recipe.STORAGE_TOKENIZER]
        )

    actual_rows = TokenFiles(spark, str(tmp_path)).read().orderBy("start").collect()
    expected = [
        (doc_id, brute_force.encode_document(text, recipe.STORAGE_TOKENIZER))
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, bytes(row.ids)) for row in actual_rows
    ) == to_multiset(
        (doc_id, len(ids), brute_force.token_ids_to_bytes(ids))
        for doc_id, ids in expected
    )
    assert [row.start for row in actual_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in actual_rows[:-1]]),
    ]
    shards = [
        pq.read_table(path)["doc_ids"].to_pylist()
        for path in list_data_files(tmp_path / "frames")
    ]
    stored_doc_ids = [
        doc_id for frames in shards for frame in frames for doc_id in frame
    ]
    assert len(shards) > 1
    assert (
        stored_doc_ids
        == [row.doc_id for row in actual_rows]
        == [None, *sorted(stored_doc_ids[1:])]
    )


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    token_files.write(empty_df, TOKENIZERS[recipe.STORAGE_TOKENIZER])
    assert token_files.read().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write(empty_df, TOKENIZERS[recipe.STORAGE_TOKENIZER])
