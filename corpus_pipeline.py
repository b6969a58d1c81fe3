"""Clean raw documents and pack them into sequences: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the labelled training tables.
All stages except the last preserve the input columns. Every stage accepts an empty DataFrame, and
input columns whose names collide with an operator's output columns are passed through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from martwright.llm import recipe
from martwright.llm.frames import WORD_PATTERN, column
from martwright.llm.language_id import UNDETERMINED
from martwright.llm.packing import assemble_sequences, tokenize_into_chunks, pack_chunks
from martwright.llm.simhash import drop_near_duplicates
from martwright.llm.substring_dedup import remove_repeated_passages
from martwright.session import build_session
from martwright.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including those with null text or no words."""
    model = recipe.fit_quality_model(spark, sf_dir)
    scored = model.classify(_pack_columns(docs), threshold=recipe.QUALITY_THRESHOLD)
    return _unpack_columns(scored.where("predicted = 1"), like=docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a language score below ``recipe.MIN_LANGUAGE_SCORE``."""
    model = recipe.fit_language_model(
        recipe.read_corpus_table(spark, sf_dir, "documents")
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= recipe.MIN_LANGUAGE_SCORE
    )
    return _unpack_columns(
        model.identify(_pack_columns(docs)).where(is_known), like=docs
    )


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash cluster and drop exact duplicate rows."""
    return drop_near_duplicates(
        docs,
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_FINGERPRINT_DISTANCE,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents this leaves with no words.

    ``n_chars`` is recomputed for modified documents; all other documents are unchanged.
    """
    has_removals = size("removed") > 0
    cleaned = remove_repeated_passages(_pack_columns(docs), recipe.WINDOW_WORDS)
    filtered = cleaned.where(~has_removals | col("text").rlike(WORD_PATTERN))
    if "n_chars" in docs.columns:
        n_chars = when(has_removals, length("text")).otherwise(col("rest.n_chars"))
        filtered = filtered.withColumn(
            "rest", col("rest").withField("n_chars", n_chars)
        )
    return _unpack_columns(filtered, like=docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, assigned sequence and offset."""
    chunks = tokenize_into_chunks(
        docs, recipe.load_tokenizer(recipe.PACKING_TOKENIZER), recipe.SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")), recipe.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_first_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.keep_and_release(stage(spark, docs, sf_dir))
        # Packing materializes its own chunks, so the four intermediate results can be deleted.
        return packing_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new Parquet folder with one row per training sequence"
    )
    args = parser.parse_args()
    chunks = run(build_session("corpus pipeline"), args.data)
    assemble_sequences(chunks).write.parquet(args.output)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting other columns in a struct so operators cannot overwrite them."""
    passthrough = struct(*(column(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", passthrough.alias("rest"))


def _unpack_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    passthrough = col("rest")
    return df.select(
        *(c if c == "text" else passthrough[c].alias(c) for c in like.columns)
    )


if __name__ == "__main__":
    main()
