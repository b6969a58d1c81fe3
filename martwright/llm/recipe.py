"""Production settings for the corpus operators, and helpers to fit models on a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from martwright.llm.language_id import LanguageIdentifier
from martwright.llm.quality import QualityClassifier
from martwright.llm.tokenizing import DocumentTokenizer, tokenizer_file
from martwright.llm.url_filter import ALLOW, BLOCK

QUALITY_THRESHOLD = 0.3
MIN_LANGUAGE_SCORE = 0.5
SHINGLE_WORDS = 3
MAX_FINGERPRINT_DISTANCE = 2
WINDOW_WORDS = 13
DUPLICATE_COSINE_THRESHOLD = 0.98
QUANTIZATION_SCALE = 1024
NUM_NEIGHBOURS = 10
QUERY_ID_STEP = 100
SEQUENCE_TOKENS = 1024
END_ID = 2
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

STORAGE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_tokenizer(file_name: str) -> DocumentTokenizer:
    return DocumentTokenizer.from_file(tokenizer_file(file_name), END_ID)


def is_language_holdout() -> Column:
    return _is_in_fold(1, folds=3)


def is_quality_holdout() -> Column:
    return _is_in_fold(0, folds=5)


def fit_language_model(docs: DataFrame) -> LanguageIdentifier:
    return LanguageIdentifier.fit(docs.where(~is_language_holdout()))


def fit_quality_model(spark: SparkSession, folder: str) -> QualityClassifier:
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return QualityClassifier.fit(docs, labels.where(~is_quality_holdout()))


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to the given fold. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
