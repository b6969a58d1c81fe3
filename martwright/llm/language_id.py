"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    offsets_to_row_indices,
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
from martwright.operators.rows import repartition_if_small

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25

_BLOCK_BYTES = 1 << 18
_SPACE_CODE_POINT = ord(" ")
# Fibonacci hashing multiplier: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` features.

    Letters are lowercased, and consecutive non-letter characters collapse into a single space.
    """

    longest: int = 3
    bits: int = 16

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and feature index of every n-gram occurrence."""
        code_points, row_indices = _to_normalized_code_points(texts)
        rows, features = [], []
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(self.longest):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
            ) * _HASH_MULTIPLIER
            in_same_text = row_indices[offset:] == row_indices[: len(hashes)]
            rows.append(row_indices[offset:][in_same_text])
            features.append(hashes[in_same_text] >> (32 - self.bits))
        return np.concatenate(rows), np.concatenate(features)

    def counts(self, texts: pa.Array) -> SparseRows:
        return SparseRows.count(*self.occurrences(texts), len(texts), self.bits)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes model with a log prior and a row of log P(n-gram | language) per language."""

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text: str = "text",
        language: str = "lang",
        grams: CharNgramHasher = CharNgramHasher(),
        smoothing: float = 0.1,
    ) -> "LanguageIdentifier":
        """Fit the model on the full text of every row with a non-null language.

        N-gram counts are pre-aggregated per task and summed by Spark, so only the count matrix is
        collected. Raises ValueError up front if the matrix would exceed ``MAX_MODEL_CELLS`` cells.
        Duplicate rows are each counted. With no labelled rows, the model has no languages.
        """
        prepare_workers(docs.sparkSession)
        examples = docs.select(
            column(language).cast("string").alias("language"),
            sanitize_text(text).alias("text"),
        ).where("language IS NOT NULL")
        max_languages = MAX_MODEL_CELLS >> grams.bits
        doc_counts = dict(
            examples.groupBy("language")
            .count()
            .orderBy("language")
            .take(max_languages + 1)
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"a model of {grams.bits} bits holds at most {max_languages} languages"
            )

        counts = (
            _count_ngrams(repartition_if_small(examples), list(doc_counts), grams)
            + smoothing
        )
        log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(
            grams, tuple(doc_counts), np.log(list(doc_counts.values())), log_likelihoods
        )

    def identify(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score`` to every row.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages. Ties are broken by language name. Existing output columns are
        overwritten. Predictions depend only on the text, and large inputs are not shuffled.
        """
        prepare_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        predict_udf = text_udf(
            lambda texts: broadcast_model.value.predict(texts),
            "lang_pred string, score double",
            _BLOCK_BYTES,
        )
        return expand_struct(
            repartition_if_small(docs), predict_udf(sanitize_text(text))
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Score a block of texts using a sparse matrix product."""
        language_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            counts = self.grams.counts(texts)
            log_joint = np.column_stack(
                [counts.dot(row) for row in self.log_probabilities]
            )
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            log_joint = log_joint[has_letters] + self.log_priors
            language_indices[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(language_indices)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def _count_ngrams(
    examples: DataFrame, languages: list[str], grams: CharNgramHasher
) -> np.ndarray:
    num_cells = len(languages) << grams.bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_cells, np.int64)
        for batch in batches:
            offsets = (
                pc.index_in(batch["language"], pa.array(languages)).to_numpy()
                << grams.bits
            )
            for block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                rows, features = grams.occurrences(batch["text"][block])
                np.add.at(totals, offsets[block].take(rows) + features, 1)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "occurrences": totals[cells]})

    partial_counts = examples.mapInArrow(count_partition, "cell long, occurrences long")
    total_counts = (
        partial_counts.groupBy("cell")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    counts = np.zeros(num_cells)
    counts[total_counts["cell"].to_numpy()] = total_counts["occurrences"].to_numpy()
    return counts.reshape(len(languages), 1 << grams.bits)


def _to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the normalized, space-padded texts and their row indices."""
    data, _ = from_binary(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    sizes = pc.utf8_length(texts).to_numpy()
    code_points = np.insert(
        code_points, np.repeat(sizes_to_offsets(sizes), 2)[1:-1], _SPACE_CODE_POINT
    )
    offsets = sizes_to_offsets(sizes + 2)

    lookup = np.bincount(code_points).astype(np.uint32)
    observed = np.flatnonzero(lookup)
    lookup[observed] = [
        ord(c.lower()[0]) if c.isalpha() else _SPACE_CODE_POINT
        for c in map(chr, observed)
    ]
    code_points = lookup.take(code_points)

    keep_mask = code_points != _SPACE_CODE_POINT
    keep_mask[1:] |= code_points[:-1] != _SPACE_CODE_POINT
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], offsets_to_row_indices(offsets, np.uint32)[keep_mask]
