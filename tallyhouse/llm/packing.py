"""Pack documents into training sequences of several allowed lengths, with little padding.

Packing is global: the result is independent of partitioning and as tight as best-fit decreasing
over the whole corpus. Only the histogram of chunk lengths is collected to the driver, with at most
one row per token of the longest sequence. Each chunk is then assigned a global row number, which
is used to look up its placement in the plan.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from tallyhouse.llm.batches import apply_kernel
from tallyhouse.llm.best_fit import plan_best_fit
from tallyhouse.operators.ordered import number_rows
from tallyhouse.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)


def training_cost(length: int, overhead: int = 64, model_width: int = 4096) -> float:
    """Estimate sequence cost in tokens, with fixed overhead and attention (Kaplan et al., 2020)."""
    return overhead + length * (1 + length / (12 * model_width))


def pack_documents(
    documents: DataFrame,
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    cost: Callable[[int], float] = training_cost,
) -> DataFrame:
    """Pack documents, given by ``doc_id`` and ``n_tokens``, into sequences to minimize total cost.

    A document is split only if it exceeds the maximum length, into chunks of that length plus a
    remainder. Returns one row per chunk: ``doc_id``, its ``token_start`` in the document and its
    ``n_tokens``; its zero-based ``sequence_id`` and ``position`` in that sequence; and the
    sequence's ``sequence_length`` and ``sequence_tokens``, whose difference is the padding.

    A document with a null or zero token count produces no chunks. Chunks of equal length are placed
    in ascending id order, nulls first. Duplicate rows are each packed. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    if not lengths or min(lengths) < 1:
        raise ValueError(
            "There must be at least one sequence length, and all must be positive"
        )
    max_length = max(lengths)
    doc_length = col("n_tokens").cast("bigint")
    start = col("token_start")
    chunks = materialize(
        documents.select("doc_id", "n_tokens")
        .filter(doc_length > 0)
        .withColumn(
            "token_start", explode(sequence(lit(0), doc_length - 1, lit(max_length)))
        )
        .select(
            "doc_id",
            start,
            least(doc_length - start, lit(max_length)).alias("n_tokens"),
        )
        # Tie-breaker for otherwise identical chunks; stable once materialized.
        .withColumn("copy", monotonically_increasing_id())
    )
    histogram = dict(chunks.groupBy("n_tokens").count().collect())
    plan = plan_best_fit(histogram, {length: cost(length) for length in lengths})

    def assign_sequences(row_numbers: pa.Array) -> dict:
        return plan.place(row_numbers.to_numpy())

    sort_keys = [-col("n_tokens"), "doc_id", "token_start", "copy"]
    numbered = number_rows(chunks, sort_keys, "turn", first=0)
    schema = (
        "sequence_id bigint, position int, sequence_length int, sequence_tokens int"
    )
    return apply_kernel(numbered, col("turn"), assign_sequences, schema).drop(
        "turn", "copy"
    )


def assemble_sequences(chunks: DataFrame, tokens: DataFrame, pad_id: int) -> DataFrame:
    """Build the planned sequences from the ``token_ids`` of each ``doc_id``.

    Returns ``sequence_id``, its padded ``token_ids``, and the ``doc_ids`` and ``positions`` of its
    chunks for building attention masks. ``tokens`` must have one row per id. Rows are grouped by
    sequence, so group size is bounded.
    """
    chunk_tokens = F.slice(
        "token_ids", expr("int(token_start + 1)"), col("n_tokens").cast("int")
    )
    sorted_chunks = sort_array(
        collect_list(struct("position", "doc_id", chunk_tokens.alias("ids")))
    )
    padding = array_repeat(lit(pad_id), col("sequence_length") - col("sequence_tokens"))
    doc_tokens = tokens.select(col("doc_id").alias("owner"), "token_ids")
    return (
        chunks.join(doc_tokens, col("doc_id").eqNullSafe(col("owner")))
        .groupBy("sequence_id", "sequence_length", "sequence_tokens")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concat(flatten("parts.ids"), padding).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.position").alias("positions"),
        )
    )
