import random
import re
from collections import Counter

from tallyhouse.llm.jobs import quality_verdicts, read_table
from tallyhouse.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_records,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.world import by_key

WORD = re.compile(r"[^ \t-\r]+")


def reference_metrics(text: str) -> dict:
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    duplicate_lines = (Counter(lines) - Counter(set(lines))).elements()
    lengths = [len(line) for line in duplicate_lines]
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lengths),
        "dup_line_chars": sum(lengths),
    }
    for n in QualityRules().max_dup_gram_chars:
        ngram_spans = {}
        for start in range(len(words) - n + 1):
            ngram_spans.setdefault(tuple(words[start : start + n]), []).append(
                range(start, start + n)
            )
        dup_indices = set().union(
            *(span for spans in ngram_spans.values() for span in spans[1:])
        )
        metrics[f"dup_{n}gram_chars"] = sum(len(words[index]) for index in dup_indices)
        if n == 3:
            first_spans = (spans[0] for spans in ngram_spans.values() if len(spans) > 1)
            metrics["n_repeat_words"] = len(dup_indices.union(*first_spans))
    return metrics


def test_metrics_match_reference(spark, small_slices):
    rng = random.Random(0)
    parts = ["a ", "A ", "bé ", "a\n", "#\t", "\n", " "]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b",
        "a b",
        "a " * 500,
        prose(1, 10_000) * 2,
    ]
    actual = sorted_records(
        evaluate_quality(
            with_conflicting_columns(table(spark, texts), "n_words", "kept")
        )
    )
    for row, text in zip(actual, texts, strict=True):
        assert reference_metrics(text or "").items() <= row.items()


def test_rules_flag_low_quality_text_and_pass_clean_prose(spark):
    clean = prose(1, 240)
    passage = " ".join(f"word{n}" for n in range(25))
    unique = " ".join(f"unique{n}" for n in range(50))
    cases = [
        (clean, None),
        (clean, None),
        (f"{clean}\n{clean.splitlines()[0]}", None),
        (prose(2, 50), None),
        (f"{passage} {unique} {passage}", None),
        (f"{passage} {unique[8:]} {passage}", "repeated_words"),
        (None, "too_short"),
        (prose(2, 49), "too_short"),
        (clean + "\nBuy" * 25, "duplicate_lines"),
        (unique + f" {'x' * 60} {'y' * 60}" * 8, "duplicate_10grams"),
        (clean.replace(" ", " | "), "symbols"),
        (clean.upper(), "capitals"),
    ]
    documents = with_conflicting_columns(
        table(spark, [text for text, _ in cases]), "row", "kept"
    )
    for row, (_, rule) in zip(
        sorted_records(evaluate_quality(documents)), cases, strict=True
    ):
        assert rule in row["broken_rules"] if rule else row["broken_rules"] == []

    filtered = drop_low_quality(documents)
    assert filtered.columns == documents.columns
    assert by_key(filtered, "doc_id", "kept") == dict.fromkeys(range(5), "stale")


def test_verdicts_match_sample_labels(spark, sample_source):
    verdicts = quality_verdicts(spark, sample_source).filter("n_words >= 50")
    rows = verdicts.join(read_table(spark, sample_source, "labels"), "doc_id").collect()
    assert sum(row.kept == row.quality for row in rows) > 0.99 * len(rows) > 300
    assert not any(row.kept and row.base_failed for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(table(spark, [])).isEmpty()
