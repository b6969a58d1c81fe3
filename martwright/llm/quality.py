"""Document quality classification by logistic regression on hashed word n-grams.

One model is trained per shard with FTRL-Proximal (McMahan et al., "Ad click prediction: a view from
the trenches", 2013), and their weights are then averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from martwright.llm.arrays import (
    from_binary,
    offsets_to_row_indices,
    row_sums,
    iter_text_blocks,
)
from martwright.llm.frames import (
    column,
    prepare_workers,
    text_udf,
    sanitize_text,
    expand_struct,
)
from martwright.llm.sparse import SparseRows
from martwright.llm.words import Words, digests, mix64
from martwright.operators.ranking import top_rows
from martwright.operators.rows import repartition_if_small
from martwright.workspace import Workspace

_BLOCK_BYTES = 1 << 20
_EXAMPLES_PER_SHARD = 1_000
_TEXT_BYTES_PER_SHARD = 16 << 20
# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordNgramHasher:
    """Hashes word n-grams of length 1 to ``longest`` into ``2 ** bits`` features.

    Each n-gram is hashed twice: as lowercased words and as word shapes. A shape encodes a word's
    case, its last character class and whether it repeats the previous word. Shape features help
    the model generalize to out-of-vocabulary words.
    """

    longest: int = 2
    bits: int = 20

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return a unit vector per text: the square roots of its relative n-gram frequencies."""
        words = Words.of(texts)
        row_indices = offsets_to_row_indices(words.bounds, np.uint32)
        word_hashes = digests(pc.utf8_lower(words.vocabulary))[:, 0].take(words.codes)
        rows, features = [], []
        for tokens in (word_hashes, _hash_word_shapes(words, row_indices)):
            hashes = np.zeros(len(tokens) + 1, np.uint64)
            for offset in range(self.longest):
                hashes = (hashes[:-1] + tokens[offset:]) * _HASH_MULTIPLIER
                in_same_text = row_indices[offset:] == row_indices[: len(hashes)]
                rows.append(row_indices[offset:][in_same_text])
                features.append(
                    (hashes >> (64 - self.bits)).astype(np.uint32)[in_same_text]
                )
        grams = SparseRows.count(
            *map(np.concatenate, (rows, features)), len(texts), self.bits
        )
        totals = np.repeat(
            row_sums(grams.values, grams.bounds, np.float64), np.diff(grams.bounds)
        )
        return replace(grams, values=np.sqrt(grams.values / totals).astype(np.float32))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer for logistic loss with per-feature learning rates."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 5

    def train(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], size: int
    ) -> np.ndarray:
        """Return weights fitted to ``(features, values, label)`` examples, shuffled each epoch."""
        linear_terms = np.zeros(size)
        squared_gradients = np.zeros(size)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                z = linear_terms.take(features)
                n = squared_gradients.take(features)
                weights = self._leader(z, n)
                gradient = (_sigmoid(weights @ values) - label) * values
                new_n = n + gradient * gradient
                sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
                linear_terms[features], squared_gradients[features] = (
                    z + gradient - sigma * weights,
                    new_n,
                )
        return self._leader(linear_terms, squared_gradients)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized objective over past gradients."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityClassifier:
    grams: WordNgramHasher
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        max_examples: int = 20_000,
        grams: WordNgramHasher = WordNgramHasher(),
        learner: Ftrl = Ftrl(),
    ) -> "QualityClassifier":
        """Fit the model to 0/1 labels using the full text of at most ``max_examples`` documents.

        Samples the labelled ids with the lowest hashes. The sample is bounded so it can be
        broadcast, which avoids shuffling the corpus. Null ids and labels are dropped, multiple
        labels for an id are averaged, and documents are deduplicated by id. With no examples,
        all weights are zero.
        """
        prepare_workers(docs.sparkSession)
        labelled = labels.select(column(doc_id), column(label).cast("double")).toDF(
            "id", "y"
        )
        targets = labelled.dropna().groupBy("id").agg(avg("y").alias("label"))
        sample = targets.orderBy(xxhash64("id"), "id").limit(max_examples)
        texts = docs.select(column(doc_id).alias("id"), column(text).alias("text"))
        examples = top_rows(
            texts.join(broadcast(sample), "id"), ["id"], [desc("text")], 1
        )
        with Workspace(docs.sparkSession) as workspace:
            training_df = workspace.keep(
                examples.select("id", sanitize_text("text").alias("text"), "label")
            )
            return cls(grams, _train_shards(training_df, grams, learner))

    def classify(
        self, docs: DataFrame, *, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

        Texts that are null or have no words score 0. Existing output columns are overwritten.
        Scores depend only on the text, and large inputs are not shuffled.
        """
        score = self._scores(docs.sparkSession, text)
        scored = expand_struct(repartition_if_small(docs), struct(score.alias("score")))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def predict(self, texts: pa.Array) -> pa.Array:
        """Score a block of texts using sparse dot products."""
        vectors = self.grams.vectors(texts)
        return pa.array(
            np.where(np.diff(vectors.bounds), _sigmoid(vectors.dot(self.weights)), 0)
        )

    def _scores(self, spark: SparkSession, text: str) -> Column:
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)
        predict_udf = text_udf(
            lambda texts: broadcast_model.value.predict(texts), "double", _BLOCK_BYTES
        )
        return predict_udf(sanitize_text(text))


def _train_shards(
    examples: DataFrame, grams: WordNgramHasher, learner: Ftrl
) -> np.ndarray:
    """Train one model per shard and average the weights. Shards are sized to fit in task memory."""
    num_examples, text_bytes = examples.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    weights = np.zeros(1 << grams.bits, np.float32)
    if not num_examples:
        return weights
    num_shards = math.ceil(
        max(num_examples / _EXAMPLES_PER_SHARD, text_bytes / _TEXT_BYTES_PER_SHARD)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_weights = learner.train(
            list(_iter_examples(shard.sort_by("id"), grams)), 1 << grams.bits
        )
        nonzero = np.flatnonzero(shard_weights)
        return pa.table(
            {
                "feature": nonzero,
                "weight": shard_weights[nonzero] * (len(shard) / num_examples),
            }
        )

    with_shard_id = examples.withColumn("shard", pmod(F.hash("id"), num_shards))
    sharded = with_shard_id.repartitionById(num_shards, "shard")
    models = sharded.groupBy("shard").applyInArrow(
        train_shard, "feature long, weight double"
    )
    averaged = models.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
    return weights


def _iter_examples(
    shard: pa.Table, grams: WordNgramHasher
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    for block in iter_text_blocks(texts, _BLOCK_BYTES):
        vectors = grams.vectors(texts[block])
        for index, label in enumerate(labels[block]):
            yield *vectors.row(index), label


def _hash_word_shapes(words: Words, row_indices: np.ndarray) -> np.ndarray:
    data, offsets = from_binary(words.vocabulary)
    last_byte_classes = _LAST_BYTE_CLASSES.take(data[offsets[1:] - 1])
    is_upper, is_title = (
        predicate(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.uint64)
        for predicate in (pc.utf8_is_upper, pc.utf8_is_title)
    )
    shapes = (last_byte_classes << 3 | is_upper << 2 | is_title << 1).take(words.codes)
    shapes[1:] |= (words.codes[1:] == words.codes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    return mix64(shapes)


def _classify_last_byte(last_byte: int) -> int:
    """Map letters and non-ASCII bytes to ``a``, digits to ``0``, and other bytes to themselves."""
    character = chr(last_byte)
    if last_byte > 127 or character.isalpha():
        return ord("a")
    return ord("0") if character.isdigit() else last_byte


_LAST_BYTE_CLASSES = np.array(
    [_classify_last_byte(byte) for byte in range(256)], np.uint64
)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
