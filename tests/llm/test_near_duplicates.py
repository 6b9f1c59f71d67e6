from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import minhash, near_duplicates
from tallyhouse.llm.arrays import sizes_to_offsets, mix64
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.world import bag, by_key


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_groups(texts: list, width: int, threshold_pct: int) -> dict:
    sets = [shingles(text, width) for text in texts]
    group_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return {
        n: (len(sets[n]), group_ids[n], group_ids[n] == n) for n in range(len(texts))
    }


def make_minhash_sets(*members: range) -> minhash.Sets:
    return mix64(np.concatenate(members).astype(int)), sizes_to_offsets(
        list(map(len, members))
    )


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 8)
    original = prose(1, 150)
    passage = prose(2, 100)
    long_text = prose(3, 30_000)
    edit_chain = [prose(4, 200)]
    for step in range(25):
        edit_chain.append(mutate_words(edit_chain[-1], step, 4))
    # Each outlier matches its mutated copy, but neither matches the other texts in its buckets.
    outliers = [mutate_words(original, 500 + n, 6) for n in range(6)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        *[mutate_words(original, n, n % 7) for n in range(70)],
        *outliers,
        *[mutate_words(text, 9, 3) for text in outliers],
        *[f"{passage} {prose(100 + n, 2 + n)}" for n in range(30)],
        *edit_chain,
        long_text,
        long_text[: len(long_text) // 2],
        mutate_words(long_text, 0, 100),
    ]
    actual = find_near_duplicates(
        with_conflicting_columns(table(spark, texts), "kept", "digest"), 3, 85
    )
    assert by_key(actual, *actual.columns) == brute_force_groups(texts, 3, 85)


def test_tiled_comparison_finds_pairs_missed_by_bucket_centers(spark, monkeypatch):
    def assign_single_bucket(
        banding: minhash.Banding, sets: minhash.Sets
    ) -> np.ndarray:
        return np.zeros((len(sets[1]) - 1, banding.bands), int)

    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 3)
    monkeypatch.setattr(minhash.Banding, "buckets", assign_single_bucket)
    words = [f"w{n}" for n in range(60)]
    # Sharing 9 of 10 words gives Jaccard 9 / 11; sharing 8 of 9 is exactly the threshold, 8 / 10.
    spans = [*[(n, 10) for n in range(8)], (30, 9), (31, 9), (45, 8), (46, 8)]
    texts = [" ".join(words[start : start + size]) for start, size in spans]
    actual = find_near_duplicates(table(spark, texts), 1, 80, miss_rate=0.7)
    expected = brute_force_groups(texts, 1, 80)
    assert by_key(actual, *actual.columns) == expected
    assert [group_id for _, group_id, _ in expected.values()] == [0] * 8 + [
        8,
        8,
        10,
        11,
    ]


def test_deduplicates_rows_with_duplicate_or_null_ids(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [
        (7, a),
        (7, a),
        (9, a),
        (None, b),
        (None, b),
        (None, a),
        (3, c),
        (4, None),
        (5, None),
    ]
    ids, texts = zip(*rows)
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(table(spark, texts, ids), "count", "kept")
    )
    assert deduplicated.columns == ["doc_id", "text", "count", "kept", "a.b"]
    expected = [{"doc_id": n, "text": text} for n, text in set(rows) - {(9, a)}]
    assert bag(deduplicated.select("doc_id", "text")) == bag(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()


def test_sketch_fills_all_bins_for_nonempty_sets():
    sketches = minhash.sketch(
        make_minhash_sets(range(1), range(0), range(2), range(5_000)), 252
    )
    assert (sketches == np.iinfo(np.uint64).max).sum(axis=1).tolist() == [0, 252, 0, 0]


def test_union_sketch_is_elementwise_minimum():
    a, b, union = minhash.sketch(
        make_minhash_sets(range(3), range(2, 400), range(400)), 128
    )
    assert (np.minimum(a, b) == union).all()


@pytest.mark.parametrize("size", [9, 90, 900])
def test_sketch_match_rate_estimates_jaccard_similarity(size):
    starts = range(0, 200 * 2_000, 2_000)
    left = minhash.sketch(make_minhash_sets(*[range(n, n + size) for n in starts]), 256)
    shifted = [range(n + size // 9, n + size * 10 // 9) for n in starts]
    right = minhash.sketch(make_minhash_sets(*shifted), 256)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.1 * (0.8 * 0.2 / 256) ** 0.5


def test_pairs_at_threshold_share_lsh_bucket():
    banding = minhash.Banding.for_similarity(0.8, 1e-6)
    starts = range(0, 400_000, 200)
    left = banding.buckets(make_minhash_sets(*[range(n, n + 90) for n in starts]))
    right = banding.buckets(
        make_minhash_sets(*[range(n + 10, n + 100) for n in starts])
    )
    assert (left == right).any(axis=1).all()


def test_intersection_sizes_are_exact_across_matrix_chunks(monkeypatch):
    monkeypatch.setattr(minhash, "MATRIX_COLUMNS", 16)
    texts = ["", *[mutate_words(prose(1), n, 3 * n) for n in range(5)]]
    sets = minhash.shingle_sets(pa.array(texts), 2)
    expected = [[len(shingles(a, 2) & shingles(b, 2)) for b in texts] for a in texts]
    assert minhash.intersection_sizes(sets, sets).tolist() == expected
