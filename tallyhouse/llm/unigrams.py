"""Corpus word counts and a baseline unigram model with add-one (Laplace) smoothing.

Tokens are ASCII-lowercased words, plus one end token per text. The vocabulary grows with the
corpus, so it stays in a DataFrame. Only frequent words are shipped with the tasks. They account
for most tokens in any text, and handling them map-side avoids skew in the join on rare words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from tallyhouse.llm.arrays import to_list_array, sizes_to_offsets, segment_sum
from tallyhouse.llm.batches import iter_slices, sanitize_text
from tallyhouse.llm.words import split_words
from tallyhouse.scratch import materialize

# Minimum fraction of all tokens for a word to count as frequent. At most 2**21 words can qualify.
FREQUENT_SHARE = 2**-21
MAX_FREQUENT_BYTES = 32

PARTIAL_SCORES_DDL = (
    "n_tokens bigint, n_known bigint, log_counts double, rare_words array<string>"
)

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""


@dataclass(frozen=True)
class FrequentWordScorer:
    """Kernel that scores each text's frequent tokens and returns the rest as ``rare_words``."""

    words: pa.Array
    counts: np.ndarray
    ends: int

    def __call__(self, texts: pa.Array) -> dict:
        words = split_words(pc.ascii_lower(texts))
        indices = (
            pc.index_in(words.vocabulary, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        counts = np.append(self.counts, 0)[indices]
        is_rare = (counts == 0)[words.ids]
        log_counts = segment_sum(np.log10(counts + 1)[words.ids], words.bounds)
        rare_offsets = sizes_to_offsets(is_rare)[words.bounds]
        return {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - np.diff(rare_offsets) + (self.ends > 0),
            "log_counts": log_counts + math.log10(self.ends + 1),
            "rare_words": to_list_array(
                words.vocabulary.take(words.ids[is_rare]), rare_offsets
            ),
        }


@dataclass(frozen=True)
class UnigramCounts:
    """Total (``tokens``) and ``distinct`` token counts, plus counts per frequent and rare word."""

    tokens: int
    distinct: int
    frequent: FrequentWordScorer
    rare: DataFrame

    def complete(self, partial_scores_df: DataFrame) -> DataFrame:
        """Join rare word counts to compute ``n_known``, ``train_tokens`` and ``base_score``.

        The input must contain the columns in ``PARTIAL_SCORES_DDL``.
        """
        indexed_df = materialize(
            partial_scores_df.withColumn("place", monotonically_increasing_id())
        )
        rare_scores_df = (
            indexed_df.select("place", explode("rare_words").alias("word"))
            .join(self.rare, "word")
            .groupBy("place")
            .agg(
                count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs")
            )
        )
        log_counts = col("log_counts") + coalesce("logs", lit(0))
        log_total = math.log10(self.tokens + self.distinct + 1)
        score_columns = {
            "n_known": col("n_known") + coalesce("known", lit(0)),
            "train_tokens": lit(self.tokens).cast("bigint"),
            "base_score": log_counts - col("n_tokens") * log_total,
        }
        scored_df = (
            indexed_df.drop("rare_words")
            .join(rare_scores_df, "place", "left")
            .withColumns(score_columns)
        )
        return scored_df.drop("place", "log_counts", "known", "logs")


def count_unigrams(documents: DataFrame) -> UnigramCounts:
    """Count all tokens in the corpus, pre-aggregating within each task before the shuffle."""
    counts_df = documents.select(sanitize_text()).mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts_df = materialize(
        counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_end_tokens = F.sum(when(col("word") == _END_TOKEN, col("count"))).alias("ends")
    n_tokens, n_distinct, n_end_tokens = (
        counts_df.agg(F.sum("count"), count("*"), n_end_tokens).fillna(0).first()
    )
    is_frequent = (col("count") >= n_tokens * FREQUENT_SHARE) & (
        octet_length("word") <= MAX_FREQUENT_BYTES
    )
    table = counts_df.filter(is_frequent).toArrow()
    scorer = FrequentWordScorer(
        table["word"].combine_chunks(), table["count"].to_numpy(), n_end_tokens
    )
    return UnigramCounts(n_tokens, n_distinct, scorer, counts_df.filter(~is_frequent))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_slices((batch[0] for batch in batches), scale=4):
        words = split_words(pc.ascii_lower(texts))
        counts = np.bincount(words.ids, minlength=len(words.vocabulary))
        yield pa.record_batch({"word": words.vocabulary, "count": counts}).filter(
            counts > 0
        )
        yield pa.record_batch(
            {"word": pa.array([_END_TOKEN], texts.type), "count": [len(texts)]}
        )
