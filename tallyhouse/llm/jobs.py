"""Report jobs that run each operator over a directory's full ``documents`` or ``pages`` table.

Each job returns one row per document or page, with counts and digests in place of large outputs,
so that two runs or two corpora can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    try_element_at,
)
from tokenizers import Tokenizer

from tallyhouse.llm import secret_scan
from tallyhouse.llm.byte_bpe import round_trip, tokenizer_from_ranks
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.lm_scoring import fit_text_model, score_texts
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import count_tokens, resolve_tokenizer_path
from tallyhouse.llm.url_filter import ALLOW, BLOCK, UrlRules, classify_urls
from tallyhouse.scratch import scratch_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

SITE_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def near_duplicate_groups(
    spark: SparkSession, source: str, shingle_words: int = 3, min_percent: int = 85
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group, the one to keep."""
    return find_near_duplicates(read_table(spark, source), shingle_words, min_percent)


def language_predictions(spark: SparkSession, source: str, folds: int = 4) -> DataFrame:
    """Predict each document's language with a model trained on all but a held-out fold."""
    documents = read_table(spark, source)
    model = fit_language_model(documents.filter(~_is_holdout(folds)))
    return identify_languages(documents, model).select(
        "doc_id",
        _is_holdout(folds).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        "lang_family",
    )


def text_probabilities(spark: SparkSession, source: str, folds: int = 7) -> DataFrame:
    """Score each document with a language model trained on all but a held-out fold."""
    documents = read_table(spark, source)
    model = fit_text_model(documents.filter(~_is_holdout(folds)))
    return score_texts(documents, model).select(
        "doc_id",
        _is_holdout(folds).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def encoding_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to byte-level token ids, decode them, and hash both results."""
    tokenizer = tokenizer_from_ranks(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return round_trip(read_table(spark, source), tokenizer).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        coalesce(try_element_at("token_ends", lit(-1)), lit(0)).alias("chars_covered"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report the counts and spans of secrets in each document, without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    kinds = secret_scan.PATTERNS
    return secret_scan.find_secrets(read_table(spark, source)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_file_index(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    end_id: int = 1,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    folder = folder or scratch_path(spark, "tokens")
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir))
    )
    write_token_files(read_table(spark, source), folder, tokenizer, end_id)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        size("token_ids").cast("bigint").alias("n_tokens"),
        crc32("packed_ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's repetition metrics and the quality rules it violates."""
    basic_rules = array(lit("too_short"), lit("repeated_words"))
    return evaluate_quality(read_table(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", basic_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def packing_plan(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document to a training sequence."""
    return pack_texts(read_table(spark, source), tokenizer_dir)


def pack_texts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack texts by byte-level token count, adding one end token even for null or empty text."""
    tokenizer = tokenizer_from_ranks(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    token_counts = count_tokens(documents.select("doc_id", "text"), tokenizer)
    return pack_documents(token_counts.withColumn("n_tokens", col("n_tokens") + 1))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified = classify_urls(read_table(spark, source, "pages"), UrlRules(SITE_RULES))
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def _is_holdout(folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold (index 2). False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
