"""Evaluate text quality using repetition metrics and a few markup and spam heuristics.

A rolling hash is extended one word at a time, producing n-grams of every length in one pass.
Only a repeated n-gram can be the prefix of a longer repeated one, so each length checks only the
positions that repeated at the previous length. The metrics follow Rae et al. (2021), except that
the first occurrence of a duplicate is not penalized.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, struct, when

from tallyhouse.llm.arrays import (
    flatten_strings,
    offsets_to_parent_indices,
    mix64,
    is_run_start,
    segment_sum,
)
from tallyhouse.llm.batches import apply_kernel, sanitize_text
from tallyhouse.llm.words import TextSegments, split_lines, split_words

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_capital_words n_repeat_words "
    "n_lines line_chars n_dup_lines dup_line_chars"
).split()


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: a minimum word count and a maximum ratio for each metric.

    ``max_dup_gram_chars`` maps an n-gram length to the maximum fraction of word characters covered
    by n-grams that occurred earlier in the text.
    """

    min_words: int = 50
    max_repeat_words: float = 0.5
    max_dup_lines: float = 0.5
    max_dup_line_chars: float = 0.35
    max_dup_gram_chars: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.6, 3: 0.45, 5: 0.35, 7: 0.33, 10: 0.3}
    )
    max_symbols_per_word: float = 0.1
    max_capital_words: float = 0.5

    def broken(self) -> dict[str, Column]:
        """Return the violation condition for each rule, keyed by rule name."""

        def exceeds(metric_col: str, max_ratio: float, total_col: str) -> Column:
            return col(metric_col) > max_ratio * col(total_col)

        return {
            "too_short": col("n_words") < self.min_words,
            "repeated_words": exceeds(
                "n_repeat_words", self.max_repeat_words, "n_words"
            ),
            "duplicate_lines": exceeds("n_dup_lines", self.max_dup_lines, "n_lines"),
            "duplicate_line_text": exceeds(
                "dup_line_chars", self.max_dup_line_chars, "line_chars"
            ),
            **{
                f"duplicate_{n}grams": exceeds(
                    f"dup_{n}gram_chars", max_ratio, "word_chars"
                )
                for n, max_ratio in self.max_dup_gram_chars.items()
            },
            "symbols": exceeds("n_symbols", self.max_symbols_per_word, "n_words"),
            "capitals": exceeds("n_capital_words", self.max_capital_words, "n_words"),
        }


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``broken_rules`` and a ``kept`` flag to each row, without a shuffle.

    Lengths are in code points, matching is case-sensitive, and lines without words are ignored.

    - ``n_words``, ``word_chars``, ``n_lines``, ``line_chars``: word and line counts and lengths.
    - ``n_symbols``, ``n_capital_words``: markup characters and uppercase words.
    - ``n_dup_lines``, ``dup_line_chars``: lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated trigrams, including the first occurrence.
    - ``dup_<n>gram_chars``: characters of words in n-grams that occurred earlier.

    A null or empty text has 0 for every metric and fails as too short. Long texts are not truncated.
    A ratio exactly at its threshold passes. Rows are evaluated independently, so duplicate rows get
    the same results, and empty input returns an empty DataFrame.
    """
    gram_lengths = sorted(rules.max_dup_gram_chars)
    metric_names = [*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in gram_lengths)]
    schema = ", ".join(f"{name} bigint" for name in metric_names)
    violations = [when(condition, name) for name, condition in rules.broken().items()]
    return (
        apply_kernel(
            documents,
            sanitize_text(),
            partial(_compute_metrics, gram_lengths=gram_lengths),
            schema,
        )
        .withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("kept", size("broken_rules") == 0)
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with their columns unchanged."""
    wrapped = documents.select("text", struct("*").alias("row"))
    return evaluate_quality(wrapped, rules).filter("kept").select("row.*")


def _compute_metrics(texts: pa.Array, gram_lengths: list[int]) -> dict[str, np.ndarray]:
    data, offsets = flatten_strings(texts)
    words = split_words(texts)
    lines = split_lines(texts)
    word_chars = words.lengths()
    line_chars = lines.lengths()
    is_uppercase = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)[
        words.ids
    ]
    _, is_dup_line = _flag_duplicates(_keys(lines))
    metrics = {
        "n_words": words.counts,
        "word_chars": segment_sum(word_chars, words.bounds),
        "n_symbols": segment_sum(_IS_SYMBOL[data], offsets),
        "n_capital_words": segment_sum(is_uppercase, words.bounds),
        "n_lines": lines.counts,
        "line_chars": segment_sum(line_chars, lines.bounds),
        "n_dup_lines": segment_sum(is_dup_line, lines.bounds),
        "dup_line_chars": segment_sum(line_chars * is_dup_line, lines.bounds),
    }
    for n, repeat_starts, dup_starts in _find_repeated_ngrams(
        words, max([WINDOW_WORDS, *gram_lengths])
    ):
        if n == WINDOW_WORDS:
            metrics["n_repeat_words"] = segment_sum(
                _ngram_coverage(words, repeat_starts, n), words.bounds
            )
        if n in gram_lengths:
            dup_chars = word_chars * _ngram_coverage(words, dup_starts, n)
            metrics[f"dup_{n}gram_chars"] = segment_sum(dup_chars, words.bounds)
    return metrics


def _find_repeated_ngrams(
    words: TextSegments, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the start positions of n-grams that repeat within their text.

    The first array includes every occurrence, and the second excludes first occurrences.
    """
    keys = mix64(_keys(words))
    text_ends = np.repeat(words.bounds[1:], words.counts)
    starts = np.arange(len(keys))
    hashes = np.zeros_like(keys)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _ROLLING_HASH_BASE + keys[starts + n - 1]
        is_repeated, seen_before = _flag_duplicates(hashes)
        yield n, starts[is_repeated], starts[seen_before]
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _keys(segments: TextSegments) -> np.ndarray:
    """Return integer keys that match only for identical segments of the same text."""
    return offsets_to_parent_indices(segments.bounds) << 32 | segments.ids


def _flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for values that occur more than once and values that occurred earlier."""
    # Codes are assigned in order of first appearance, so a new value raises the running maximum.
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1, ~is_run_start(np.maximum.accumulate(codes))


def _ngram_coverage(words: TextSegments, starts: np.ndarray, n: int) -> np.ndarray:
    covered = np.zeros(len(words.ids), bool)
    for i in range(n):
        covered[starts + i] = True
    return covered
