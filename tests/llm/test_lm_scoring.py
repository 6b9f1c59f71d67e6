import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import context_mixing, lm_scoring, unigrams
from tallyhouse.llm.context_mixing import EncodedTexts, Coder, MixerNetwork, ngram_keys
from tallyhouse.llm.lm_scoring import fit_text_model, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_records,
    prose,
    table,
    with_conflicting_columns,
)

ORDERS = 4
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    "x" * 50,
    "x" * 50,
    *[prose(n, 300) for n in range(60)],
]


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def compute_code_lengths(
    model, *texts: str, network: MixerNetwork | None = None
) -> np.ndarray:
    return Coder(network or model.network, model.table.value).code_lengths(
        pa.array(texts)
    )[0]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with limits that make most words rare and force multiple batches per task."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(unigrams, "FREQUENT_SHARE", 0.001)
        monkeypatch.setattr(lm_scoring, "HELD_WINDOWS", 5_000)
        monkeypatch.setattr(context_mixing, "BLOCKS_AT_ONCE", 200)
        return fit_text_model(table(spark, TRAINING_TEXTS), ORDERS)


def test_unigram_baseline_matches_reference(spark, model, small_slices):
    texts = [*TRAINING_TEXTS[:13], prose(100), prose(101, 20_000), "never seen"]
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    total = counts.total() + len(counts) + 1
    actual = sorted_records(
        score_texts(
            with_conflicting_columns(table(spark, texts), "score", "place"), model
        )
    )

    assert len(model.baseline.frequent.words) and not model.baseline.rare.isEmpty()
    for row, doc_tokens in zip(actual, map(tokens, texts), strict=True):
        n_known = sum(token in counts for token in doc_tokens)
        assert (row["n_tokens"], row["n_known"]) == (len(doc_tokens), n_known)
        assert row["train_tokens"] == counts.total()
        log_probs = [math.log10((counts[token] + 1) / total) for token in doc_tokens]
        assert row["base_score"] == pytest.approx(sum(log_probs))
        assert row["score"] < 0


def byte_windows(*texts: str | None) -> list[int]:
    streams = [b"\n" * ORDERS + b" ".join(tokens(text)[:-1]) + b"\n" for text in texts]
    return [
        int.from_bytes(s[n : n + ORDERS + 1])
        for s in streams
        for n in range(len(s) - ORDERS)
    ]


@pytest.mark.parametrize("order", range(1, ORDERS + 1))
def test_context_table_matches_reference_bit_counts(model, order):
    window_counts = Counter(byte_windows(*TRAINING_TEXTS))
    counts = Counter()
    size = 256 ** (order + 1)
    for window, count in window_counts.items():
        for shift in range(8):
            counts[shift, window % size >> shift] += count
    windows = [*window_counts, *byte_windows(prose(300, lang="fr"), prose(301))]
    contexts = [
        (shift, w % size >> shift & ~1) for w in windows for shift in range(7, -1, -1)
    ]
    zeros, ones = (
        np.array([counts[pos, prefix | bit] for pos, prefix in contexts])
        for bit in (0, 1)
    )

    cells = model.table.value.cells(
        ngram_keys(np.array(windows, np.uint64), order)
    ).ravel()
    log_odds = np.log(
        (ones + context_mixing.PRIOR_COUNT) / (zeros + context_mixing.PRIOR_COUNT)
    )
    assert np.abs((cells >> 3) - 256 * log_odds.clip(-12, 12)).max() < 0.501
    assert np.array_equal(cells & 7, np.minimum(np.ceil(np.log1p(zeros + ones)), 7))


def test_unseen_contexts_produce_zero_logits(model):
    uppercase = np.random.default_rng(0).integers(
        ord("A"), ord("Z"), (2_000, ORDERS + 1), np.uint8
    )
    windows = np.array([int.from_bytes(row.tobytes()) for row in uppercase], np.uint64)
    assert not model.network.predict(model.table.value, windows).any()


@pytest.mark.parametrize("room", [0, 2_000])
def test_scores_are_independent_of_broadcast_limit(spark, monkeypatch, room):
    training = table(spark, TRAINING_TEXTS).coalesce(1)
    documents = table(
        spark, [*TRAINING_TEXTS[:13], prose(100, 2_000), prose(101, lang="de")]
    )
    uncapped = fit_text_model(training, ORDERS)
    monkeypatch.setattr(lm_scoring, "MAX_BROADCAST_GRAMS", room)
    capped = fit_text_model(training, ORDERS)

    keys = np.unique(
        capped.network.keys(np.array(byte_windows(*TRAINING_TEXTS), np.uint64))
    )
    assert uncapped.rare is None
    assert (
        room / 2 <= np.sum(~capped.table.value.lacks_context(keys)) <= room < len(keys)
    )
    expected = [
        row["score"] for row in sorted_records(score_texts(documents, uncapped))
    ]
    assert [
        row["score"] for row in sorted_records(score_texts(documents, capped))
    ] == pytest.approx(expected)


def test_next_byte_probabilities_sum_to_one(model):
    windows = np.array(
        [int.from_bytes(b"ther" + bytes([byte])) for byte in range(256)], np.uint64
    )
    p_one = 1 / (
        1
        + np.exp(-model.network.predict(model.table.value, windows)[0].reshape(8, 256))
    )
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0)
    assert np.where(bits, p_one, 1 - p_one).prod(axis=0).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_code_length_matches_sequential_block_coding(model):
    text = prose(7, 80, "de")
    ((*_, windows),) = EncodedTexts(pa.array([text]), 4).blocks()
    weights = np.array([1.0, 0.0])
    bits = 0
    grad_sq_sum = context_mixing.ADAPTATION_DAMPING**2
    for start in range(0, len(windows), context_mixing.BLOCK_BYTES):
        block = windows[start : start + context_mixing.BLOCK_BYTES]
        inputs = model.network.predict(model.table.value, block)
        targets = np.unpackbits(block.astype(np.uint8)[None], axis=0).ravel()
        p_one = 1 / (1 + np.exp(-weights @ inputs))
        bits -= np.log2(np.where(targets, p_one, 1 - p_one)).sum()
        gradient = inputs @ (targets - p_one)
        grad_sq_sum += gradient**2
        weights += context_mixing.ADAPTATION_RATE * gradient / grad_sq_sum**0.5
    assert compute_code_lengths(model, text)[0] == pytest.approx(bits, rel=0.005)


def test_held_out_prose_compresses_better_than_other_languages_and_noise(spark, model):
    # The last text is deliberately scrambled.
    scrambled = "".join(np.random.default_rng(0).permutation(list(prose(200))))
    scored = score_texts(
        table(spark, [prose(200), prose(200, lang="fr"), scrambled]), model
    )
    english, french, noise = (row["bits_per_byte"] for row in sorted_records(scored))
    assert english < 2.1 and min(french, noise) > 2 * english


def test_model_adapts_to_short_text_after_64_bytes(model, monkeypatch):
    text = prose(202, 100, "es").encode()[:120].decode(errors="ignore")
    adapted = compute_code_lengths(model, text)[0]
    monkeypatch.setattr(context_mixing, "ADAPTATION_RATE", 0)
    assert adapted < compute_code_lengths(model, text)[0]


def test_score_is_independent_of_batching_case_and_whitespace(model, monkeypatch):
    text = prose(5, 3_000)
    expected = compute_code_lengths(model, text)[0]
    monkeypatch.setattr(context_mixing, "BLOCKS_AT_ONCE", 50)
    monkeypatch.setattr(context_mixing, "REMEMBERED_WINDOW_BITS", 6)
    batched = compute_code_lengths(
        model, "", text, prose(6), " " + text.upper().replace(" ", "\t ")
    )
    assert batched[[1, 3]] == pytest.approx([expected, expected], rel=1e-6)


def test_scores_rows_with_null_or_duplicate_ids_separately(spark, model):
    texts = [prose(1, 300), prose(1, 300), prose(1, 300), ""]
    actual = score_texts(table(spark, texts, [None, 1, 1, 1]), model).collect()
    assert Counter((row.n_tokens, row.n_known) for row in actual) == {
        (301, 301): 3,
        (1, 1): 1,
    }


def test_untrained_model_predicts_uniform_bit_probabilities(spark):
    model = fit_text_model(table(spark, []), ORDERS)
    (row,) = score_texts(table(spark, ["a b"]), model).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_texts(table(spark, []), model).isEmpty()
