"""Tests for the pipeline stages on a synthetic corpus and the queries on the sample tables."""

import hashlib
import math
import random
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from martwright.llm import queries, recipe
from tests.llm import brute_force
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.texts import junk, make_edge_case_documents, prose
from tests.support import to_multiset, table

SOURCE_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)


def make_documents_df(spark, rows: list[tuple]):
    return table(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "aa", None, text and len(text) or None)
            for doc_id, text in rows
        ],
    )


def read_sample_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    sorted_table = pq.read_table(f"{folder}/{table_name}.parquet").sort_by(columns[0])
    return list(
        zip(*(sorted_table[column].to_pylist() for column in columns), strict=True)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def planted() -> dict[int, str]:
    """Return synthetic texts keyed by doc_id.

    IDs 0-149 are clean and 150-199 are low quality. The rest cover an exact duplicate (200),
    a near duplicate (201), a repeated passage (202) and null text (203).
    """
    rng = random.Random(1)
    texts = {
        doc_id: (prose if doc_id < 150 else junk)(rng, 80 if doc_id else 3_000)
        for doc_id in range(200)
    }
    unique_prefix = prose(rng, 40) + " "
    return texts | {
        200: texts[1],
        201: texts[0] + " ka",
        202: unique_prefix + texts[2],
        203: None,
    }


@pytest.fixture(scope="module")
def corpus_folder(spark, planted, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, planted.items()).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_df = table(
        spark,
        "doc_id long, quality int",
        [(doc_id, int(doc_id < 150)) for doc_id in range(200)],
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def docs(sample_folder) -> list[tuple]:
    return read_sample_rows(sample_folder, "documents", "doc_id", "text")


def test_pipeline_filters_deduplicates_and_packs_documents(
    spark, planted, corpus_folder
):
    chunks = corpus_pipeline.run(spark, corpus_folder).orderBy("piece").collect()
    packed = {}
    for chunk in chunks:
        packed[chunk.doc_id] = packed.get(chunk.doc_id, b"") + chunk.ids
    expected_texts = {doc_id: planted[doc_id] for doc_id in range(150)} | {
        202: planted[202].removesuffix(planted[2])
    }
    expected_ids = {
        doc_id: brute_force.encode_document(text, recipe.PACKING_TOKENIZER)
        for doc_id, text in expected_texts.items()
    }
    assert packed == {
        doc_id: brute_force.token_ids_to_bytes(ids)
        for doc_id, ids in expected_ids.items()
    }
    assert_contiguous_packing(chunks, recipe.SEQUENCE_TOKENS)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus_folder, name, stage
):
    conflicting_columns = (
        "score",
        "predicted",
        "lang_pred",
        "removed",
        "rest",
        "member",
        "length",
        "a.b",
    )
    input_df = make_documents_df(spark, make_edge_case_documents()).withColumns(
        {c: lit(c) for c in conflicting_columns}
    )
    result_df = stage(spark, input_df, corpus_folder)
    rows = result_df.collect()
    assert {-5, 2**62} <= {row.doc_id for row in rows}
    if stage is not corpus_pipeline.pack_sequences:
        assert result_df.dtypes == input_df.dtypes
        assert not to_multiset(rows) - to_multiset(input_df)
    assert stage(spark, input_df.limit(0), corpus_folder).count() == 0


def test_language_stage_drops_texts_without_letters(spark, corpus_folder):
    input_df = make_documents_df(spark, [(1, "kalo mira"), (2, "12 + 3"), (3, None)])
    filtered_df = corpus_pipeline.keep_known_languages(spark, input_df, corpus_folder)
    assert to_multiset(filtered_df, "doc_id") == {(1,): 1}


def test_substring_dedup_stage_updates_length_and_drops_emptied_documents(
    spark, corpus_folder, planted
):
    input_df = make_documents_df(
        spark, [(1, planted[1]), (2, planted[1]), (3, f"é {planted[1]}")]
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, input_df, corpus_folder
    )
    assert to_multiset(deduplicated_df, "doc_id", "n_chars") == to_multiset(
        [(1, len(planted[1])), (3, 2)]
    )


def test_embedding_query(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "embeddings", "vec_id", "embedding", "label")
    result_df = queries.embedding_near_dedup(spark, sample_folder)
    assert to_multiset(result_df) == to_multiset(
        brute_force.embedding_groups(rows, 0.98)
    )


def test_search_query(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(1_024 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = brute_force.top_k(
        [row for row in vectors if row[0] % 100 == 0], vectors, 10
    )
    assert to_multiset(queries.exact_top_k(spark, sample_folder)) == to_multiset(
        expected
    )


def test_url_query(spark, sample_folder):
    pages = read_sample_rows(sample_folder, "pages", "page_id", "url")
    expected = [
        (page_id, *brute_force.classify_url(url, recipe.URL_RULES))
        for page_id, url in pages
    ]
    assert to_multiset(queries.url_filter(spark, sample_folder)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("query", "truths", "truth", "guess", "folds", "fold"),
    [
        (queries.language_id, "documents", "lang", "lang_pred", 3, 1),
        (queries.quality_classifier, "labels", "quality", "predicted", 5, 0),
    ],
)
def test_classifier_query_accuracy_on_held_out_documents(
    spark, sample_folder, docs, query, truths, truth, guess, folds, fold
):
    labels = dict(read_sample_rows(sample_folder, truths, "doc_id", truth))
    predictions = query(spark, sample_folder).orderBy("doc_id").collect()
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % folds == fold) for doc_id, _ in docs
    ]
    assert [(row.doc_id, row.held_out) for row in predictions] == expected_split
    eval_rows = [row for row in predictions if row.held_out and row.doc_id in labels]
    is_correct = [row[guess] == labels[row.doc_id] for row in eval_rows]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_simhash_query(spark, sample_folder, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force.simhash_groups(docs)
    ]
    assert to_multiset(queries.simhash_near_dedup(spark, sample_folder)) == to_multiset(
        expected
    )


def test_substring_query(spark, sample_folder, docs):
    word_counts = [(doc_id, len(brute_force.words(text))) for doc_id, text in docs]
    assert to_multiset(queries.substring_dedup(spark, sample_folder)) == to_multiset(
        (
            doc_id,
            word_count,
            word_count - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for (doc_id, word_count), retained_words in zip(
            word_counts, brute_force.deduplicate_substrings(docs, 13), strict=True
        )
    )


def test_token_file_query(spark, sample_folder, docs):
    encoded = [
        brute_force.encode_document(text, recipe.STORAGE_TOKENIZER) for _, text in docs
    ]
    assert to_multiset(queries.token_files(spark, sample_folder)) == to_multiset(
        (
            doc_id,
            stop - len(ids),
            len(ids),
            zlib.crc32(brute_force.token_ids_to_bytes(ids)),
        )
        for (doc_id, _), ids, stop in zip(
            docs, encoded, accumulate(map(len, encoded)), strict=True
        )
    )


def test_packing_query(spark, sample_folder, docs):
    encoded = {
        doc_id: brute_force.encode_document(text, recipe.PACKING_TOKENIZER)
        for doc_id, text in docs
    }
    chunks = queries.best_fit_packing(spark, sample_folder).collect()
    for chunk in chunks:
        ids = encoded[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(brute_force.token_ids_to_bytes(ids))
    lengths = [chunk.length for chunk in chunks]
    assert sum(lengths) == sum(map(len, encoded.values()))
    assert assert_contiguous_packing(chunks, 1_024) <= brute_force.best_fit_decreasing(
        lengths, 1_024
    )


def test_byte_bpe_query(spark, sample_folder, docs):
    encoded = [
        brute_force.encode_document(text, recipe.PACKING_TOKENIZER)[:-1]
        for _, text in docs
    ]
    assert to_multiset(
        queries.byte_bpe_round_trip(spark, sample_folder)
    ) == to_multiset(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(docs, encoded, strict=True)
    )
