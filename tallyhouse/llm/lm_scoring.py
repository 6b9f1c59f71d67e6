"""Train a context-mixing language model on a full corpus and score texts with it.

Each task first aggregates its texts into distinct byte windows, which are materialized. From these,
tasks count the bytes that follow each context, and the partial counts are summed per segment.
Each task then trains the mixers online against these counts, and the per-task weights are combined
in an evidence-weighted average.

The counts are exact and grow with the corpus. Counts for the most frequent contexts are broadcast,
up to ``MAX_BROADCAST_GRAMS``. Any others stay in a DataFrame that is joined to the windows and
texts that need them. Only in that case are the scored texts shuffled, once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    to_list_array,
    flatten_strings,
    factorize,
    offsets_to_parent_indices,
    hash_to_slots,
    is_run_start,
)
from tallyhouse.llm.batches import apply_kernel, iter_slices, sanitize_text
from tallyhouse.llm.context_mixing import (
    WINDOW_BATCH_SIZE,
    EncodedTexts,
    Coder,
    MixerNetwork,
    PredictionTable,
    ngram_keys,
)
from tallyhouse.llm.memory import release_freed_memory
from tallyhouse.llm.unigrams import (
    PARTIAL_SCORES_DDL,
    FrequentWordScorer,
    UnigramCounts,
    count_unigrams,
)
from tallyhouse.scratch import materialize, materialize_and_count

ORDERS = 5
# An n-gram takes 24 bytes and a hash slot takes 4, so the broadcast is at most 112 MiB.
MAX_BROADCAST_GRAMS = 2**22
# A task buffers this many distinct windows, then flushes them as MIN_MINIBATCHES or more rows.
HELD_WINDOWS = 2**20
MIN_MINIBATCHES = 64

_MINIBATCH_SCHEMA = pa.schema({"windows": pa.binary(), "times": pa.binary()})
_SEGMENT_SCHEMA = pa.schema({"segment": pa.int64(), "counts": pa.binary()})
_SEGMENT_DDL = "segment bigint, counts binary"
# The grams column interleaves n-gram keys and counts: [key, count, key, count, ...].
_CONTEXT_SCHEMA = pa.schema(
    {"context": pa.int64(), "total": pa.int64(), "grams": pa.list_(pa.int64())}
)
_CONTEXT_DDL = "context bigint, total bigint, grams array<bigint>"

Batches = Iterator[pa.RecordBatch]
ArrayPairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TextModel:
    """A context-mixing ``network``, its prediction ``table`` and a unigram ``baseline``.

    ``rare`` holds the contexts that do not fit in the broadcast table, or None if all fit.
    """

    network: MixerNetwork
    table: Broadcast
    rare: DataFrame | None
    baseline: UnigramCounts


def fit_text_model(documents: DataFrame, orders: int = ORDERS) -> TextModel:
    """Train a model on every byte of ``text``. Nulls count as empty, and duplicates are included.

    There is one predictor for each context length up to ``orders``. The counts are independent of
    partitioning, but the mixer weights vary slightly with it. Empty input gives a model that
    predicts every bit with probability 0.5.
    """
    network = MixerNetwork(orders)
    minibatches, num_minibatches = materialize_and_count(
        _build_minibatches(documents, orders)
    )
    broadcast = documents.sparkSession.sparkContext.broadcast
    frequent, rare = _split_by_frequency(
        materialize(_count_contexts(minibatches, num_minibatches, orders))
    )
    training_table = broadcast(PredictionTable(frequent, leave_out=1))
    minibatches = _with_rare_ngrams(
        minibatches,
        col("windows"),
        _iter_minibatch_windows,
        network,
        training_table,
        rare,
    )
    if rare is not None:
        # Online training is order-sensitive, so restore the grouping and order lost in the join.
        minibatches = minibatches.repartition(
            shiftright("place", 33)
        ).sortWithinPartitions("place")
    _train_mixers(minibatches, network, training_table)
    training_table.unpersist()
    table = broadcast(PredictionTable(frequent))
    return TextModel(network, table, rare, count_unigrams(documents))


def score_texts(documents: DataFrame, model: TextModel) -> DataFrame:
    """Return each row's ``doc_id`` with likelihood scores for its full ``text``.

    - ``score``: the log10 probability under the context-mixing model.
    - ``bits_per_byte``: the equivalent code length per byte, comparable across text lengths.
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing.
    - ``n_tokens``, ``n_known``, ``train_tokens``: the number of words plus the end token, how many
      of those were seen in training, and the total number of training tokens.

    A null, empty or blank text consists of only the end token. Texts are scored independently, so
    identical texts score the same, and rows with null or duplicate ids are each scored. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    kernel = _Scorer(model.network, model.table, model.baseline.frequent)
    schema = f"{PARTIAL_SCORES_DDL}, score double, bits_per_byte double"
    texts = documents.select("doc_id", "text")
    text = sanitize_text().alias("text")
    texts = _with_rare_ngrams(
        texts, text, _iter_text_windows, model.network, model.table, model.rare
    )
    partial_scores = apply_kernel(
        texts, struct(text, "grams"), kernel, schema, slice_scale=4
    )
    return model.baseline.complete(partial_scores.drop("text", "grams"))


@dataclass
class _Scorer:
    network: MixerNetwork
    table: Broadcast
    frequent_words: FrequentWordScorer
    coder: Coder | None = None

    def __call__(self, rows: pa.StructArray) -> dict:
        texts, ngrams = rows.flatten()
        self.coder = self.coder or Coder(self.network, self.table.value)
        bits, sizes = self.coder.code_lengths(texts, _flatten_ngrams(ngrams))
        scores = {"score": -bits * math.log10(2), "bits_per_byte": bits / sizes}
        return self.frequent_words(texts) | scores


def _build_minibatches(documents: DataFrame, order: int) -> DataFrame:
    """Pack the byte windows of all texts, with their counts, into one row per minibatch."""

    def pack_minibatches(batches: Batches) -> Batches:
        for window_counts in _count_windows(batches, order):
            num_minibatches = max(
                len(window_counts[0]) // WINDOW_BATCH_SIZE,
                min(len(window_counts[0]), MIN_MINIBATCHES),
            )
            packed = (
                [values[i::num_minibatches].tobytes() for i in range(num_minibatches)]
                for values in window_counts
            )
            yield pa.record_batch(list(packed), _MINIBATCH_SCHEMA)

    return documents.select(sanitize_text()).mapInArrow(
        pack_minibatches, "windows binary, times binary"
    )


def _unpack_minibatches(batches: Batches) -> ArrayPairs:
    for windows, counts in _iter_rows(
        batch.select(_MINIBATCH_SCHEMA.names) for batch in batches
    ):
        yield np.frombuffer(windows, np.uint64), np.frombuffer(counts, np.int64)


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _count_windows(batches: Batches, order: int) -> ArrayPairs:
    """Yield a partition's distinct windows and counts, flushing whenever the buffer fills."""
    buffered, counts = empty = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for texts in iter_slices(batch[0] for batch in batches):
        for *_, windows in EncodedTexts(texts, order).blocks(scale=3):
            prev_size = len(buffered)
            buffered, codes = factorize(np.concatenate([buffered, windows]))
            counts, prev_counts = (
                np.bincount(codes[prev_size:], minlength=len(buffered)),
                counts,
            )
            counts[codes[:prev_size]] += prev_counts
            if len(buffered) > HELD_WINDOWS:
                yield buffered, counts
                buffered, counts = empty
    yield buffered, counts


def _count_contexts(lots: DataFrame, num_minibatches: int, orders: int) -> DataFrame:
    """Aggregate minibatches into each ``context``, its ``total`` count and up to 256 ``grams``."""
    # Use enough segments that each gets roughly as many windows as a task buffers.
    segment_bits = (
        num_minibatches * WINDOW_BATCH_SIZE // HELD_WINDOWS
    ).bit_length() + 1

    def count_ngrams(batches: Batches) -> Batches:
        for keys, counts in _coalesce_minibatches(_unpack_minibatches(batches)):
            for order in range(orders, 0, -1):
                keys, counts = _sum_by_key(ngram_keys(keys, order), counts)
                yield _build_segment_batch(keys, counts, segment_bits)
        release_freed_memory()

    def merge_counts(batches: Batches) -> Batches:
        for _, rows in groupby(_iter_rows(batches), key=itemgetter(0)):
            keys, counts = _sum_by_key(
                *np.hstack([_unpack_segment(payload) for _, payload in rows])
            )
            starts = np.flatnonzero(is_run_start(keys >> 8))
            pairs = np.column_stack([keys, counts]).view(np.int64).ravel()
            ngrams = to_list_array(pairs, 2 * np.append(starts, len(keys)))
            columns = [keys[starts] >> 8, np.add.reduceat(counts, starts), ngrams]
            yield pa.record_batch(columns, _CONTEXT_SCHEMA.names).cast(_CONTEXT_SCHEMA)
        release_freed_memory()

    partial_counts = lots.mapInArrow(count_ngrams, _SEGMENT_DDL)
    grouped = partial_counts.repartition("segment").sortWithinPartitions("segment")
    return grouped.mapInArrow(merge_counts, _CONTEXT_DDL)


def _coalesce_minibatches(lots: ArrayPairs) -> ArrayPairs:
    """Concatenate minibatches into chunks of roughly ``HELD_WINDOWS`` windows."""
    buffered, num_windows = [], 0
    for minibatch in lots:
        buffered.append(minibatch)
        num_windows += len(minibatch[0])
        if num_windows > HELD_WINDOWS:
            yield tuple(map(np.concatenate, zip(*buffered)))
            buffered, num_windows = [], 0
    if buffered:
        yield tuple(map(np.concatenate, zip(*buffered)))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    starts = np.flatnonzero(is_run_start(keys))
    return keys[starts], np.add.reduceat(counts[sort_indices], starts)


def _build_segment_batch(
    keys: np.ndarray, counts: np.ndarray, segment_bits: int
) -> pa.RecordBatch:
    """Hash-partition sorted n-grams by context. Keys are delta-encoded to improve compression."""
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = []
    segments = hash_to_slots(keys >> 8, segment_bits)
    sort_indices = np.argsort(segments, kind="stable")
    for indices in np.split(
        sort_indices, np.flatnonzero(is_run_start(segments[sort_indices]))[1:]
    ):
        values = np.stack(
            [
                np.diff(keys[indices], prepend=np.uint64(0)),
                counts[indices].view(np.uint64),
            ]
        )
        rows.append(
            {"segment": segments[indices[0]], "counts": compress(values.astype("<u8"))}
        )
    return pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)


def _unpack_segment(segment: bytes) -> np.ndarray:
    deltas, counts = np.frombuffer(zstandard.decompress(segment), "<u8").reshape(2, -1)
    return np.stack([np.cumsum(deltas), counts])


def _flatten_ngrams(ngram_lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(ngram_lists).to_numpy().view(np.uint64).reshape(-1, 2)


def _split_by_frequency(contexts: DataFrame) -> tuple[np.ndarray, DataFrame | None]:
    """Return the most frequent contexts' n-grams, up to the broadcast limit, and any other contexts."""
    # Break ties by hash so that many equally frequent contexts do not leave capacity unused.
    priority = 64 * floor(log2("total")) + pmod(xxhash64("context"), 64)
    capacity, rare = MAX_BROADCAST_GRAMS, None
    sizes = contexts.groupBy(priority).agg(F.sum(F.size("grams") / 2)).collect()
    for level, size in sorted(sizes, reverse=True):
        capacity -= size
        if capacity < 0:
            contexts, rare = contexts.filter(priority > level), contexts.filter(
                priority <= level
            )
            break
    return _flatten_ngrams(contexts.select("grams").toArrow()["grams"]), rare


def _with_rare_ngrams(
    df: DataFrame,
    source: Column,
    iter_windows: Callable[[pa.Array, int], ArrayPairs],
    network: MixerNetwork,
    table: Broadcast,
    rare_contexts: DataFrame | None,
) -> DataFrame:
    """Add a ``grams`` column with the n-grams of the rare contexts in each row's ``source``.

    If there are rare contexts, the rows are shuffled and ``place`` records their original position.
    """
    empty_array = array().cast("array<bigint>")
    if rare_contexts is None:
        return df.withColumn("grams", empty_array)

    def find_missing_contexts(values: pa.Array) -> dict:
        pairs = []
        for row_indices, windows in iter_windows(values, network.orders):
            distinct_windows, codes = factorize(windows)
            for keys in network.keys(distinct_windows).reshape(network.orders, -1):
                missing = np.flatnonzero(table.value.lacks_context(keys)[codes])
                pairs.append(
                    _distinct_pairs(row_indices[missing], keys[codes[missing]] >> 8)
                )
        row_indices, contexts = _distinct_pairs(*map(np.concatenate, zip(*pairs)))
        offsets = np.searchsorted(row_indices, np.arange(len(values) + 1))
        return {"contexts": to_list_array(contexts, offsets)}

    with_contexts = apply_kernel(
        df, source, find_missing_contexts, "contexts array<bigint>"
    )
    with_contexts = materialize(
        with_contexts.withColumn("place", monotonically_increasing_id())
    )
    ngrams_by_row = (
        with_contexts.select("place", explode("contexts").alias("context"))
        .join(rare_contexts, "context")
        .groupBy("place")
        .agg(flatten(collect_list("grams")).alias("grams"))
    )
    joined = with_contexts.join(ngrams_by_row, "place", "left")
    return joined.drop("contexts").withColumn("grams", coalesce("grams", empty_array))


def _distinct_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.lexsort([values, row_indices])
    first_indices = sort_indices[
        is_run_start(row_indices[sort_indices]) | is_run_start(values[sort_indices])
    ]
    return row_indices[first_indices], values[first_indices]


def _iter_minibatch_windows(lots: pa.Array, order: int) -> ArrayPairs:
    data, offsets = flatten_strings(lots)
    yield offsets_to_parent_indices(offsets // 8), data.view(np.uint64)


def _iter_text_windows(texts: pa.Array, order: int) -> ArrayPairs:
    for row_indices, _, sizes, windows in EncodedTexts(texts, order).blocks():
        yield np.repeat(row_indices, sizes), windows


def _train_mixers(lots: DataFrame, network: MixerNetwork, table: Broadcast) -> None:
    def train_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_index, (windows, counts) in enumerate(_unpack_minibatches([batch])):
                ngrams = _flatten_ngrams(batch["grams"].slice(row_index, 1))
                network.learn(table.value.extended(ngrams), windows, counts)
        for mixer_index, mixer in enumerate(network.mixers):
            inputs, gates = np.nonzero(
                np.broadcast_to(mixer.evidence, mixer.weights.shape)
            )
            yield pa.record_batch(
                {
                    "mixer": np.full(len(gates), mixer_index),
                    "input": inputs,
                    "gate": gates,
                    "weight": mixer.weights[inputs, gates],
                    "evidence": mixer.evidence[gates],
                }
            )

    schema = "mixer bigint, input bigint, gate bigint, weight float, evidence double"
    weighted_mean = F.sum(col("weight") * col("evidence")) / F.sum("evidence")
    avg_weights = (
        lots.mapInArrow(train_partition, schema)
        .groupBy("mixer", "input", "gate")
        .agg(weighted_mean)
    )
    for mixer_index, input_index, gate, weight in avg_weights.collect():
        network.mixers[mixer_index].weights[input_index, gate] = weight
