"""Filter and range-partition documents by id while minimizing shuffles of their text."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    from_json,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.llm.batches import temp_column_name
from tallyhouse.operators.ordered import with_range_index
from tallyhouse.scratch import materialize

MIN_RANGES, MAX_RANGES = 32, 2**16
SAMPLES_PER_RANGE = 16


def filter_by_id(
    documents: DataFrame, ids: DataFrame, include: bool = True
) -> DataFrame:
    """Keep documents whose ``doc_id`` is in the one-column ``ids``, or the rest if not ``include``.

    Ids are packed into a bitmap, 64 per row, so up to 64 times as many fit under Spark's broadcast
    threshold. Above that threshold Spark shuffles the documents. A null id never matches.
    """
    word = temp_column_name()
    bits = temp_column_name()
    bitmap = (
        ids.toDF("doc_id")
        .groupBy(_word().alias(word))
        .agg(bit_or(_doc_id_bitmask()).alias(bits))
    )
    join_condition = (_word() == col(word)) & (
        col(bits).bitwiseAND(_doc_id_bitmask()) != 0
    )
    return documents.join(
        materialize(bitmap), join_condition, "left_semi" if include else "left_anti"
    )


def sample_range_boundaries(documents: DataFrame, rows_per_range: int) -> list[int]:
    """Return existing ids, in ascending order, that split the documents into roughly equal ranges.

    Reads only the id column and collects about ``SAMPLES_PER_RANGE`` ids per range.
    """
    ids = documents.select(col("doc_id").cast("bigint")).dropna()
    num_ids = ids.count()
    num_ranges = min(max(num_ids // rows_per_range, MIN_RANGES), MAX_RANGES)
    stride = -(-num_ids // (num_ranges * SAMPLES_PER_RANGE)) or 1
    sample = ids.filter(pmod(xxhash64("doc_id"), stride) == 0).distinct().toArrow()
    return sorted(sample["doc_id"].to_pylist())[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def with_range_id(
    documents: DataFrame, starts: Sequence[int], output_col: str
) -> DataFrame:
    """Add each document's range index. Range 0 holds null ids and ids below the first boundary."""
    boundaries = from_json(lit(json.dumps(list(starts))), "array<bigint>")
    return with_range_index(
        documents, col("doc_id"), boundaries, len(starts), output_col
    )


def _word() -> Column:
    return shiftright(col("doc_id").cast("bigint"), 6)


def _doc_id_bitmask() -> Column:
    return expr("shiftleft(1L, int(bigint(doc_id) & 63))")
