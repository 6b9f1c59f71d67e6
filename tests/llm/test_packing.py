import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, sequence

from tallyhouse.llm.best_fit import plan_best_fit
from tallyhouse.llm.packing import assemble_sequences, pack_documents, training_cost
from tests.llm.corpus import sorted_records, with_conflicting_columns
from tests.support.world import bag, by_key


def get_packing_plan(lengths: list[int], costs: dict) -> dict[str, list[int]]:
    placements = plan_best_fit(Counter(lengths), costs).place(np.arange(len(lengths)))
    return {name: values.tolist() for name, values in placements.items()}


def get_sequence_lengths(lengths: list[int], costs: dict) -> list[int]:
    placements = get_packing_plan(lengths, costs)
    return list(
        dict(zip(placements["sequence_id"], placements["sequence_length"])).values()
    )


def counts(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint")


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_plan_matches_sequential_best_fit_decreasing(lengths):
    bin_loads, expected = [], []
    for length in sorted(lengths, reverse=True):
        candidates = [
            (-load, n) for n, load in enumerate([*bin_loads, 0]) if load + length <= 20
        ]
        _, best_bin = min(candidates)
        bin_loads += [0] * (best_bin == len(bin_loads))
        expected.append((best_bin, bin_loads[best_bin]))
        bin_loads[best_bin] += length
    placements = get_packing_plan(lengths, {20: 1})
    assert list(zip(placements["sequence_id"], placements["position"])) == expected


def test_selects_bin_size_with_lowest_cost_per_token():
    assert get_sequence_lengths([6] * 4, {6: 7, 16: 17}) == [6] * 4
    assert get_sequence_lengths([6] * 4 + [4] * 2, {6: 7, 16: 17}) == [16] * 2
    assert get_sequence_lengths([6] * 4, {6: 7, 16: 9}) == [16] * 2


def test_bin_shrinks_to_fit_contents():
    # The bin for the 9 is sized to also hold a 3, but both 3s are assigned to the 13s' bins first.
    assert get_sequence_lengths([13, 13, 9, 8, 3, 3], {10: 10, 16: 11}) == [
        16,
        16,
        10,
        10,
    ]


def test_mixed_sequence_lengths_cost_less_than_fixed_length():
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6.3, 1)) + 1, 8192) for _ in range(20_000)]
    costs = {size: training_cost(size) for size in (512, 1024, 2048, 4096, 8192)}
    mixed = get_sequence_lengths(lengths, costs)
    fixed = get_sequence_lengths(lengths, {8192: costs[8192]})
    assert sum(map(costs.get, mixed)) < sum(map(costs.get, fixed))
    assert sum(lengths) > 0.995 * sum(mixed)


def test_plan_size_stays_bounded_for_large_chunk_counts():
    plan = plan_best_fit(
        {length: 10**10 // length for length in range(1, 513)}, {256: 3, 512: 5}
    )
    assert len(plan.runs) < 10_000


def test_packs_each_token_once_regardless_of_partitioning(spark, tiny_partitions):
    rng = random.Random(1)
    rows = [(n, 7 if n % 3 == 0 else rng.randrange(1, 150)) for n in range(400)]
    rows += [
        (400, 10_000),
        (None, 5),
        (None, 5),
        (3, 7),
        (401, 0),
        (402, None),
        (403, -1),
    ]
    documents = with_conflicting_columns(counts(spark, rows), "turn", "position")
    chunks = sorted_records(pack_documents(documents, [16, 32, 64]), "position")

    chunk_counts = Counter(
        (row["doc_id"], row["token_start"], row["n_tokens"]) for row in chunks
    )
    assert chunk_counts == Counter(
        (n, start, min(size - start, 64))
        for n, size in rows
        for start in range(0, size or 0, 64)
    )
    sequence_tokens = defaultdict(int)
    for row in chunks:
        assert row["position"] == sequence_tokens[row["sequence_id"]]
        sequence_tokens[row["sequence_id"]] += row["n_tokens"]
    assert sorted(sequence_tokens) == list(range(len(sequence_tokens)))
    for row in chunks:
        assert row["sequence_tokens"] == sequence_tokens[row["sequence_id"]]
        assert row["sequence_length"] == min(
            n for n in (16, 32, 64) if n >= row["sequence_tokens"]
        )
    assert bag(pack_documents(documents.repartition(3), [16, 32, 64])) == bag(chunks)


def test_assembles_sequences_with_padding(spark):
    documents = counts(spark, [(1, 11), (2, 4), (3, 4)])
    first = col("doc_id") * 100
    tokens = documents.withColumn(
        "token_ids", sequence(first, first + col("n_tokens") - 1)
    )
    sequences = assemble_sequences(pack_documents(documents, [4, 8]), tokens, pad_id=0)
    assert by_key(sequences, "sequence_id", "token_ids", "doc_ids", "positions") == {
        0: (list(range(100, 108)), [1], [0]),
        1: ([200, 201, 202, 203, 300, 301, 302, 303], [2, 3], [0, 4]),
        2: ([108, 109, 110, 0], [1], [0]),
    }


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(counts(spark, [])).isEmpty()
