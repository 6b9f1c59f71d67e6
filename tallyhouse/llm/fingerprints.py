"""Additive document fingerprints, computed as multiset hashes of paragraphs.

Each paragraph is hashed to a wide vector, and a document's vectors are summed lane-wise modulo
2**32 (Bellare and Micciancio, 1997). The fingerprint is therefore independent of paragraph order
and can be updated incrementally when a paragraph is inserted or deleted.

Paragraph lanes are signed 16-bit integers, so sums rarely overflow and the vectors of different
paragraphs are nearly orthogonal. This also lets fingerprints estimate document similarity.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    pmod,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from tallyhouse.llm.arrays import to_list_array, segment_sum
from tallyhouse.llm.batches import iter_slices, sanitize_text
from tallyhouse.llm.words import split_lines

LANES = 256
MODULUS = 2**32
PARAGRAPHS_AT_ONCE = 2**13


def fingerprint(text: str) -> Column:
    """Return the fingerprint of a text column as an array of ``LANES`` integers.

    A paragraph is any non-blank line. Paragraphs are matched exactly, and every occurrence counts.
    Long texts are not truncated. Null, empty or blank text produces all zeros.
    """
    return arrow_udf(_compute_fingerprints, "array<int>")(sanitize_text(text))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text``, without a shuffle.

    Rows are hashed independently, so duplicate rows get identical fingerprints and empty input
    produces empty output.
    """
    return documents.withColumn("fingerprint", fingerprint("text"))


def add_fingerprint(base: Column, part: Column) -> Column:
    """Return the fingerprint ``base`` with the paragraphs of fingerprint ``part`` added."""
    return zip_with(base, part, lambda a, b: _wrap_to_int32(a.cast("bigint") + b))


def subtract_fingerprint(base: Column, part: Column) -> Column:
    """Return the fingerprint ``base`` with the paragraphs of fingerprint ``part`` removed."""
    return zip_with(base, part, lambda a, b: _wrap_to_int32(a.cast("bigint") - b))


def aggregate_fingerprints(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``fingerprint`` per group, so corpora can be compared regardless of storage layout.

    Sums are partially aggregated before the shuffle. Null keys form their own group, and empty
    input produces empty output.
    """
    lanes = df.select(struct(*keys).alias("key"), posexplode("fingerprint"))
    total = _wrap_to_int32(F.sum(col("col").cast("decimal(28,0)"))).alias("total")
    ordered = sort_array(collect_list(struct("pos", "total")))["total"]
    sums = (
        lanes.groupBy("key", "pos")
        .agg(total)
        .groupBy("key")
        .agg(ordered.alias("fingerprint"))
    )
    return sums.select("key.*", "fingerprint")


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the fraction of paragraphs that two documents have in common, from 0 to 1.

    Uses the Tanimoto coefficient of the fingerprints, with a standard error below 0.04. Identical
    fingerprints, including those of empty texts, score exactly 1. A null input returns null.
    """
    return arrow_udf(_tanimoto_similarity, "double")(first, second)


def _wrap_to_int32(value: Column) -> Column:
    return (pmod(value + MODULUS // 2, MODULUS) - MODULUS // 2).cast("int")


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    sums = np.concatenate(
        [
            np.zeros((0, LANES), np.int32),
            *map(_sum_paragraph_hashes, iter_slices([texts])),
        ]
    )
    return to_list_array(sums.ravel(), np.arange(len(texts) + 1) * LANES).cast(
        pa.list_(pa.int32())
    )


def _sum_paragraph_hashes(texts: pa.Array) -> np.ndarray:
    paragraphs = split_lines(texts)
    encoded = paragraphs.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    sums = np.zeros((len(texts), LANES), np.int64)
    for start in range(0, len(paragraphs.ids), PARAGRAPHS_AT_ONCE):
        batch = encoded[paragraphs.ids[start : start + PARAGRAPHS_AT_ONCE]]
        digests = b"".join(
            hashlib.shake_128(paragraph).digest(2 * LANES) for paragraph in batch
        )
        vectors = np.frombuffer(digests, "<i2").reshape(-1, LANES)
        sums += segment_sum(vectors, np.clip(paragraphs.bounds - start, 0, len(batch)))
    return sums.astype(np.int32)


def _tanimoto_similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    valid = np.asarray(first.is_valid()) & np.asarray(second.is_valid())
    a, b = (
        side.filter(valid).flatten().to_numpy().reshape(-1, LANES)
        for side in (first, second)
    )
    aa, ab, bb = (
        np.einsum("ij,ij->i", *pair, dtype=float) for pair in ((a, a), (a, b), (b, b))
    )
    scores = np.ones(len(valid))
    scores[valid] = np.divide(
        ab, aa + bb - ab, out=np.ones(len(a)), where=(a != b).any(axis=1)
    )
    return pa.array(np.clip(scores, 0, 1), mask=~valid)
