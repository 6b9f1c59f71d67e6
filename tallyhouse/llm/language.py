"""Hierarchical language identification: predict the family first, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs) over hashed byte
n-grams. The SVM for two closely related languages is trained on only that pair, so its weights
focus on the features that distinguish them.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import flatten_strings, is_run_start, segment_sum
from tallyhouse.llm.batches import SLICE_BYTES, apply_kernel, sanitize_text
from tallyhouse.llm.svm import OneVersusOne, Row, SparseRows
from tallyhouse.operators.ordered import top_per_key

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "semitic": "am ar he mt",
    "iranian": "fa ku ps tg",
    "indic": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
}
LANGUAGE_TO_FAMILY = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 4
# A language's common n-grams are its most frequent ones, covering this fraction of occurrences.
COMMON_FEATURE_COVERAGE = 0.99

_LETTER = r"\p{L}"
# ASCII digits, punctuation and whitespace are all treated as word separators.
_LETTER_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``families``, plus one classifier per family over its ``languages``.

    ``usual`` is a mask of the features that are common in at least one language.
    """

    families: OneVersusOne
    languages: Mapping[str, OneVersusOne]
    usual: np.ndarray

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        family = np.full(len(texts), UNDETERMINED, object)
        language = family.copy()
        score = np.zeros(len(texts))
        coverage = np.zeros(len(texts))
        if self.languages:
            rows = _extract_features(texts)
            has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER))
            family[has_letter], score[has_letter] = self.families.predict(
                rows.select(has_letter)
            )
            for family_name, classifier in self.languages.items():
                in_family = has_letter & (family == family_name)
                language[in_family], conditional_prob = classifier.predict(
                    rows.select(in_family)
                )
                score[in_family] *= conditional_prob
            coverage = self._familiar_share(rows)
        return {
            "lang_family": family,
            "lang_pred": language,
            "lang_score": score,
            "familiar": coverage,
        }

    def _familiar_share(self, rows: SparseRows) -> np.ndarray:
        """Return the fraction of common n-grams in each text, corrected for hash collisions."""
        rare_fraction = segment_sum(
            ~self.usual[rows.columns] * rows.values**2, rows.bounds
        )
        return 1 - rare_fraction * len(self.usual) / max(
            np.count_nonzero(~self.usual), 1
        )


def fit_language_model(
    labelled: DataFrame,
    max_rows: int = 4_000,
    family_map: Mapping[str, str] = LANGUAGE_TO_FAMILY,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_rows`` rows, with an equal quota per label.

    Rows are sampled by text hash and deduplicated, so the sample is independent of partitioning.
    Only its feature vectors, each with at most ``2**FEATURE_BITS`` entries, are collected to the
    driver. Rows with no label or no letters are ignored; if none remain, the model has no
    languages.
    """
    sample = _balanced_sample(labelled, max_rows)

    def vectorize(texts: pa.Array) -> dict:
        columns, values = (
            [*map(bytes, arrays)] for arrays in zip(*_extract_features(texts).each())
        )
        return {"columns": columns, "values": values}

    features = apply_kernel(
        sample, col("text"), vectorize, "columns binary, values binary"
    )
    by_family: dict[str, list[tuple[Row, str]]] = {}
    for label, _, columns, values in sorted(features.drop("text").collect()):
        row = np.frombuffer(columns, np.uint16), np.frombuffer(values, np.float32)
        by_family.setdefault(family_map.get(label, label), []).append((row, label))

    def fit(examples: list[tuple[Row, str]]) -> OneVersusOne:
        rows = [row for row, _ in examples]
        labels = [label for _, label in examples]
        return OneVersusOne.fit(rows, labels, 2**FEATURE_BITS)

    families = fit(
        [(row, family) for family, examples in by_family.items() for row, _ in examples]
    )
    languages = {family: fit(examples) for family, examples in by_family.items()}
    return LanguageModel(
        families, languages, _find_common_features(chain(*by_family.values()))
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_family``, ``lang_pred`` and its probability ``lang_score``, without a shuffle.

    Predictions depend only on the full text, so duplicate rows get identical results. Text that is
    null or has no letters gets ``und`` with score 0, as does all text if the model has no
    languages. Ties go to the first name in code point order. Empty input produces empty output.
    """
    schema = "lang_family string, lang_pred string, lang_score double"
    return apply_kernel(documents, sanitize_text(), model, schema)


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return the documents, unchanged, whose language probability is at least ``min_score``.

    That probability is relative to the known languages only, so at least ``min_coverage`` of a
    text's n-grams must also be common in them. This filters out unknown languages and scripts,
    even if the model was trained on very few languages.

    The defaults keep text that is split evenly between two known languages. Text with no letters
    is always dropped. A model with no languages cannot score the remaining rows, so it keeps them.
    """
    with_letters = documents.filter(sanitize_text().rlike(_LETTER))
    if not model.languages:
        return with_letters
    df = with_letters.select("text", struct("*").alias("row"))
    scored = apply_kernel(
        df, sanitize_text(), model, "lang_score double, familiar double"
    )
    is_identified = (col("lang_score") >= min_score) & (col("familiar") >= min_coverage)
    return scored.filter(is_identified).select("row.*")


def _find_common_features(examples: Iterable[tuple[Row, str]]) -> np.ndarray:
    common = np.zeros(2**FEATURE_BITS, bool)
    for _, language_examples in groupby(
        sorted(examples, key=itemgetter(1)), key=itemgetter(1)
    ):
        frequencies = np.zeros(len(common))
        for (columns, values), _ in language_examples:
            frequencies[columns] += values**2
        order = np.argsort(-frequencies, kind="stable")
        cumulative = np.cumsum(frequencies[order])
        common[
            order[
                : np.searchsorted(cumulative, COMMON_FEATURE_COVERAGE * cumulative[-1])
                + 1
            ]
        ] = True
    return common


def _balanced_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    df = labelled.select(col("lang").cast("string"), sanitize_text().alias("text"))
    df = df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    counts = (
        df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(max_rows + 1)
        .collect()
    )
    if len(counts) > max_rows:
        raise ValueError(
            f"There are more labels than the {max_rows} rows to learn from"
        )
    quota = max_rows // max(len(counts), 1)
    # Downsample to about twice the quota first so that a large language does not skew one task.
    fractions = [
        lit(entry) for label, count in counts for entry in (label, 2 * quota / count)
    ]
    fraction = create_map(*fractions)[col("lang")] if fractions else lit(0)
    sample_key = pmod(xxhash64("text"), 2**52) / 2**52
    downsampled = df.filter(sample_key < fraction).distinct()
    return top_per_key(downsampled, ["lang"], [sample_key], quota, "turn").repartition(
        "turn"
    )


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return unit-norm rows of square-rooted n-gram frequencies, which damp frequent n-grams."""
    data, bounds = flatten_strings(pc.utf8_lower(texts))
    padding = MAX_NGRAM_LENGTH - 1
    letters = np.insert(_LETTER_BYTES[data], np.repeat(bounds, padding), ord(" "))
    row_starts = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    byte_row_keys = np.repeat(row_starts[:-1], np.diff(bounds) + padding)

    keys, counts = np.zeros(0, np.uint32), np.zeros(0)
    for start in range(0, len(byte_row_keys), 2 * SLICE_BYTES):
        row_keys = byte_row_keys[start : start + 2 * SLICE_BYTES]
        new_keys, new_counts = _count_ngrams(
            letters[start : start + len(row_keys) + padding], row_keys
        )
        if len(keys):
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        keys, counts = new_keys, new_counts

    bounds = np.searchsorted(keys, row_starts)
    frequencies = counts / np.repeat(segment_sum(counts, bounds), np.diff(bounds))
    columns = (keys % 2**FEATURE_BITS).astype(np.uint16)
    return SparseRows(columns, np.sqrt(frequencies, dtype=np.float32), bounds)


def _count_ngrams(
    letters: np.ndarray, row_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, packed (row, feature) keys and counts for n-grams that contain a letter."""
    grams = np.zeros(len(row_keys), np.uint32)
    has_letter = np.zeros(len(row_keys), bool)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        next_bytes = letters[offset : offset + len(row_keys)]
        grams = grams << 8 | next_bytes
        has_letter |= next_bytes != ord(" ")
        if offset:
            # Knuth's multiplicative hash.
            keys.append(
                (row_keys | grams * np.uint32(2654435761) >> 32 - FEATURE_BITS)[
                    has_letter
                ]
            )
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(is_run_start(sorted_keys))
    return sorted_keys[run_starts], np.diff(run_starts, append=len(sorted_keys))
