"""Tests for the BPE transducer against tiktoken, and for streaming decoding."""

import codecs
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from martwright.llm.bpe_transducer import BpeTransducer
from martwright.llm.byte_bpe import ByteBpe
from martwright.llm.recipe import BYTE_RANKS
from martwright.llm.tokenizing import tokenizer_file
from martwright.llm.utf8_stream import Utf8StreamDecoder
from tests.llm import brute_force
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXT_STRATEGY,
    make_edge_case_documents,
)
from tests.support import to_multiset, table

# One byte from each range that UTF-8 treats differently.
UTF8_BOUNDARY_BYTES = b"a\x80\x90\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff"


@pytest.fixture(scope="module", params=[BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request) -> ByteBpe:
    return ByteBpe.from_file(tokenizer_file(request.param))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return brute_force.build_tiktoken_encoding(vocabulary.ranks).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(categories="LMNPSZ")),
        max_size=5,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode_lists(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(20))
def test_random_ranks_match_tiktoken_across_transducer_rebuilds(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *merged_tokens]
        )
    }
    transducer = BpeTransducer(ranks, max_transitions=50)
    reference = brute_force.build_tiktoken_encoding(ranks)
    for _ in range(100):
        piece = "".join(rng.choices("abc", k=rng.randint(1, 30)))
        ids = reference.encode_ordinary(piece)
        assert transducer.encode(piece.encode()) == brute_force.token_ids_to_bytes(ids)


def test_lookahead_stays_bounded_on_long_inputs(vocabulary, expected_ids):
    transducer = BpeTransducer(vocabulary.ranks)
    rng = random.Random(1)
    for piece in (
        "=" * 20_000,
        "ab" * 10_000,
        "".join(rng.choices("etaoin", k=20_000)),
    ):
        assert transducer.encode(piece.encode()) == brute_force.token_ids_to_bytes(
            expected_ids(piece)
        )
    assert transducer.longest_lookahead <= 3 * max(map(len, vocabulary.ranks))


@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES)).map(bytes)))
def test_stream_decoder_matches_stdlib_on_invalid_utf8(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == codecs.decode(b"".join(chunks), errors="replace")


def test_character_split_across_tokens_is_buffered_until_complete(vocabulary):
    single_token_chunks = [
        np.array([vocabulary.ranks[bytes([byte])]]) for byte in "a🙂".encode()
    ]
    assert list(vocabulary.decode_stream(single_token_chunks)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
    ]
    assert list(vocabulary.decode_stream(single_token_chunks[:3])) == [
        "a",
        "",
        "",
        "\ufffd",
    ]


def test_edge_case_documents_round_trip(spark, vocabulary, expected_ids):
    docs_df = table(spark, DOCUMENTS_SCHEMA, make_edge_case_documents()).withColumn(
        "Token_Ids", lit("clash")
    )
    expected = to_multiset(
        (n, t, *expected_ids(t or ""), t or "") for n, t in make_edge_case_documents()
    )
    for result_df in (
        vocabulary.round_trip(docs_df),
        vocabulary.decode(vocabulary.encode(docs_df)),
    ):
        assert (
            to_multiset(
                (n, t, *ids, decoded) for n, t, ids, decoded in result_df.collect()
            )
            == expected
        )
    assert vocabulary.round_trip(docs_df.limit(0)).count() == 0


def test_unknown_ids_decode_to_replacement_characters(spark, vocabulary):
    ids = [-1, vocabulary.ranks[b"a"], None, 10**9]
    ids_df = table(spark, "token_ids array<int>", [(None,), (ids,)])
    assert to_multiset(vocabulary.decode(ids_df), "decoded") == to_multiset(
        [("",), ("\ufffda\ufffd\ufffd",)]
    )
