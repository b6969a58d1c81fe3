"""Tests for language identification and quality classification on held-out and edge-case texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from martwright.llm.language_id import CharNgramHasher, LanguageIdentifier
from martwright.llm.quality import Ftrl, QualityClassifier, WordNgramHasher
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    junk,
    make_edge_case_documents,
    prose,
)
from tests.support import to_multiset, table

LABELLED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def generate_multilingual_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (doc_id, prose(rng, 12, language), language)
        for doc_id, language in enumerate(languages)
    ]


def generate_mixed_quality_documents(seed: int, count: int) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fourth text is low quality."""
    rng = random.Random(seed)
    return [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(20, 200)))
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(None, None, "aa"), (900, "text without a language", None)]
    return LanguageIdentifier.fit(
        table(
            spark,
            LABELLED_DOCUMENTS_SCHEMA,
            generate_multilingual_documents(1, 90) + invalid_rows,
        )
    )


@pytest.fixture(scope="module")
def classifier(spark):
    docs = generate_mixed_quality_documents(1, 1_200)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in docs] + [
        (None, 1),
        (5, None),
        (6, 1),
        (9_999, 0),
    ]
    docs_with_duplicates_df = table(spark, DOCUMENTS_SCHEMA, docs + docs[:9])
    return QualityClassifier.fit(
        docs_with_duplicates_df, table(spark, LABELS_SCHEMA, labels)
    )


def test_identifies_language_of_held_out_documents(spark, identifier):
    predictions = identifier.identify(
        table(spark, LABELLED_DOCUMENTS_SCHEMA, generate_multilingual_documents(2, 60))
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.99 for row in predictions)


def test_char_ngram_counts_match_normalized_text():
    texts = ["Ab, ab!", "", "é", "x 1 y"]
    counts = CharNgramHasher(bits=20).counts(pa.array(texts))
    for index, text in enumerate(texts):
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        ngrams = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(counts.row(index)[1]) == sorted(ngrams.values())


def test_language_model_aggregates_counts_across_partitions(spark):
    rows = generate_multilingual_documents(3, 40)
    hasher = CharNgramHasher(bits=8)
    model = LanguageIdentifier.fit(
        table(spark, LABELLED_DOCUMENTS_SCHEMA, rows).repartition(5), grams=hasher
    )
    for language, log_probs in zip(
        model.languages, model.log_probabilities, strict=True
    ):
        _, features = hasher.occurrences(
            pa.array([text for _, text, label in rows if label == language])
        )
        counts = np.bincount(features, minlength=256) + 0.1
        assert np.allclose(np.exp(log_probs), counts / counts.sum(), rtol=1e-4)


def test_language_prediction_does_not_truncate_long_text(identifier):
    rng = random.Random(4)
    text = f"{prose(rng, 60_000, 'aa')} {prose(rng, 120_000, 'bb')}"
    assert identifier.predict(pa.array([text]))[0]["lang_pred"].as_py() == "bb"


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    docs_df = table(spark, DOCUMENTS_SCHEMA, make_edge_case_documents())
    conflicting_df = docs_df.withColumns({"Score": lit("old"), "a.b": lit(1)})
    result_df = identifier.identify(conflicting_df)
    assert result_df.columns == ["doc_id", "text", "a.b", "lang_pred", "score"]
    assert to_multiset(result_df, "doc_id", "text") == to_multiset(docs_df)
    for row in result_df.collect():
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und", 0 < row.score <= 1) == (
            has_letters,
            has_letters,
        )


def test_language_ties_are_broken_alphabetically(spark):
    model = LanguageIdentifier.fit(
        table(spark, LABELLED_DOCUMENTS_SCHEMA, [(1, "same", "zz"), (2, "same", "mm")])
    )
    assert model.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "mm", "score": 0.5}
    ]


def test_language_model_fit_on_empty_data_predicts_undetermined(spark):
    empty_df = table(spark, LABELLED_DOCUMENTS_SCHEMA, [])
    model = LanguageIdentifier.fit(empty_df)
    assert model.identify(empty_df).count() == 0
    assert model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]


def test_rejects_model_too_large_to_broadcast(spark):
    docs_df = table(
        spark,
        LABELLED_DOCUMENTS_SCHEMA,
        [(n, "text", f"language {n}") for n in range(40)],
    )
    with pytest.raises(ValueError, match="at most 32 languages"):
        LanguageIdentifier.fit(docs_df, grams=CharNgramHasher(bits=20))


def test_classifies_quality_of_held_out_documents(spark, classifier):
    result_df = classifier.classify(
        table(spark, DOCUMENTS_SCHEMA, generate_mixed_quality_documents(2, 200))
    )
    assert to_multiset(result_df, "doc_id", "predicted") == to_multiset(
        (n, int(n % 4 > 0)) for n in range(200)
    )


def test_edge_case_texts_get_valid_probabilities(spark, classifier):
    docs_df = table(spark, DOCUMENTS_SCHEMA, make_edge_case_documents())
    result_df = classifier.classify(
        docs_df.withColumns({"score": lit("x"), "predicted": lit("y")})
    )
    assert sorted(result_df.columns) == ["doc_id", "predicted", "score", "text"]
    assert to_multiset(result_df, "doc_id", "text") == to_multiset(docs_df)
    for row in result_df.collect():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.score == 0 or row.text.strip()


def test_scores_are_independent_of_batching(classifier):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    individual_scores = [
        classifier.predict(pa.array([text]))[0].as_py() for text in texts
    ]
    assert classifier.predict(pa.array(texts)).to_pylist() == pytest.approx(
        individual_scores
    )


def test_word_ngram_vectors_have_unit_norm():
    vectors = WordNgramHasher().vectors(pa.array(["a", "a b a b c"]))
    assert [np.linalg.norm(vectors.row(i)[1]) for i in (0, 1)] == pytest.approx([1, 1])


def test_single_ftrl_step_matches_hand_computed_weights():
    # The gradient is -0.5 for the first feature, and below the L1 threshold for the second.
    learner = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=1, epochs=1)
    weights = learner.train([(np.array([0, 1]), np.array([1, 0.1]), 1)], size=3)
    assert weights.tolist() == pytest.approx([0.4 / ((1 + 0.5) / 0.5 + 1), 0, 0])


def test_training_respects_max_examples(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(n, f"word{n}") for n in range(50)])
    labels_df = docs_df.select("doc_id", lit(1).alias("quality"))
    model = QualityClassifier.fit(
        docs_df, labels_df, max_examples=3, learner=Ftrl(l1=0)
    )
    # Three word features plus their shared word-shape feature.
    assert np.count_nonzero(model.weights) == 4


def test_classifier_fit_on_empty_data_predicts_neutral_score(spark):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    model = QualityClassifier.fit(empty_df, table(spark, LABELS_SCHEMA, []))
    assert model.classify(empty_df).count() == 0
    assert model.predict(pa.array(["words"])).to_pylist() == [0.5]
