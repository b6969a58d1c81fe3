"""Queries that run each corpus operator with production settings on a folder of tables.

Texts and token ids are reported as digests, which makes runs easy to compare.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad

from martwright.llm import recipe
from martwright.llm.byte_bpe import ByteBpe
from martwright.llm.embedding_dedup import group_similar_embeddings
from martwright.llm.frames import split_words
from martwright.llm.packing import tokenize_into_chunks, pack_chunks
from martwright.llm.pivot_search import PivotTable, quantize_vector
from martwright.llm.recipe import read_corpus_table
from martwright.llm.simhash import group_by_simhash
from martwright.llm.substring_dedup import remove_repeated_passages
from martwright.llm.token_files import TokenFiles
from martwright.llm.tokenizing import tokenizer_file
from martwright.llm.url_filter import classify_urls
from martwright.workspace import Workspace


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and flag the ones to keep."""
    return group_similar_embeddings(
        read_corpus_table(spark, folder, "embeddings"),
        recipe.DUPLICATE_COSINE_THRESHOLD,
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    rules = pa.table(
        list(zip(*recipe.URL_RULES, strict=True)), ["host", "path", "verdict"]
    )
    return classify_urls(pages, spark.createDataFrame(rules)).drop("url")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, folder, "documents")
    is_holdout = recipe.is_language_holdout().alias("held_out")
    predictions = recipe.fit_language_model(docs).identify(docs)
    return predictions.select("doc_id", is_holdout, "lang_pred", "score")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = group_by_simhash(
        read_corpus_table(spark, folder, "documents"),
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_FINGERPRINT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files in a new workspace and read them back with checksums."""
    files = TokenFiles(spark, Workspace(spark).path("tokens"))
    docs = read_corpus_table(spark, folder, "documents")
    files.write(docs, recipe.load_tokenizer(recipe.STORAGE_TOKENIZER))
    return _with_checksums(files.read())


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-k neighbours of every hundredth embedding by quantized inner product."""
    vector = quantize_vector(col("embedding"), recipe.QUANTIZATION_SCALE).alias(
        "vector"
    )
    vectors = read_corpus_table(spark, folder, "embeddings").select("vec_id", vector)
    queries = vectors.where(col("vec_id") % recipe.QUERY_ID_STEP == 0)
    return PivotTable.build(vectors).search(queries, recipe.NUM_NEIGHBOURS)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, folder, "documents")
    is_holdout = recipe.is_quality_holdout().alias("held_out")
    scored = recipe.fit_quality_model(spark, folder).classify(
        docs, threshold=recipe.QUALITY_THRESHOLD
    )
    return scored.select("doc_id", is_holdout, "score", "predicted")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    docs = read_corpus_table(spark, folder, "documents")
    deduplicated = remove_repeated_passages(docs, recipe.WINDOW_WORDS).select(
        "doc_id",
        expr(
            "aggregate(removed, 0L, (n, span) -> n + span.stop - span.start) AS n_removed"
        ),
        split_words(col("text")).alias("kept"),
    )
    return deduplicated.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk with its training sequence id and offset."""
    docs = read_corpus_table(spark, folder, "documents")
    chunks = tokenize_into_chunks(
        docs, recipe.load_tokenizer(recipe.PACKING_TOKENIZER), recipe.SEQUENCE_TOKENS
    )
    return pack_chunks(_with_checksums(chunks), recipe.SEQUENCE_TOKENS)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = ByteBpe.from_file(tokenizer_file(recipe.BYTE_RANKS))
    return tokenizer.round_trip(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _with_checksums(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
