import hashlib
import struct

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import fingerprints
from tallyhouse.llm.fingerprints import (
    LANES,
    aggregate_fingerprints,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    subtract_fingerprint,
    add_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_records,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.world import by_key


def by_hand(text: str | None) -> list[int]:
    lanes = [0] * LANES
    for paragraph in filter(bytes.strip, (text or "").encode().split(b"\n")):
        vector = struct.unpack(
            f"<{LANES}h", hashlib.shake_128(paragraph).digest(2 * LANES)
        )
        lanes = [a + b for a, b in zip(lanes, vector)]
    return [(lane + 2**31) % 2**32 - 2**31 for lane in lanes]


def paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def test_fingerprints_match_reference(spark, small_slices, monkeypatch):
    monkeypatch.setattr(fingerprints, "PARAGRAPHS_AT_ONCE", 7)
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2, 20_000)]
    actual = sorted_records(
        fingerprint_documents(
            with_conflicting_columns(table(spark, texts), "fingerprint")
        )
    )
    assert [row["fingerprint"] for row in actual] == list(map(by_hand, texts))
    assert fingerprint_documents(table(spark, [])).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    texts = ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nb\nC"]
    actual = sorted_records(fingerprint_documents(table(spark, texts)))
    first, *others = (row["fingerprint"] for row in actual)
    assert [other == first for other in others] == [True, False, False]


def test_adds_and_removes_paragraphs_incrementally(spark):
    df = spark.createDataFrame([("a\nb\nc", "x\ny", "b")], ["text", "added", "removed"])
    combined = add_fingerprint(fingerprint("text"), fingerprint("added"))
    [updated] = df.select(
        subtract_fingerprint(combined, fingerprint("removed"))
    ).first()
    assert updated == by_hand("y\na\nc\nx")


def test_lanes_wrap_on_int32_overflow(spark):
    max_lanes = lit([2**31 - 1] * LANES)
    ones = lit([1] * LANES)
    wrapped = add_fingerprint(max_lanes, ones)
    row = (
        spark.range(1)
        .select(wrapped[0], subtract_fingerprint(wrapped, ones)[0])
        .first()
    )
    assert row == (-(2**31), 2**31 - 1)


def test_aggregate_matches_fingerprint_of_all_paragraphs(spark):
    texts = ["a\nb", "c", "a", None]
    sources = ["x", "x", None, None]
    documents = fingerprint_documents(table(spark, texts, source=sources))
    by_source = by_key(
        aggregate_fingerprints(documents, ["source"]), "source", "fingerprint"
    )
    assert by_source == {"x": by_hand("a\nb\nc"), None: by_hand("a")}
    assert aggregate_fingerprints(documents).collect() == [(by_hand("a\na\nb\nc"),)]


def test_similarity_estimates_paragraph_jaccard_index(spark):
    base_text = paragraphs(range(40))
    pairs = [(base_text, paragraphs(range(n, n + 40))) for n in (0, 4, 20, 40)]
    pairs += [("", None), ("", "a")]
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    a, b = fingerprint("a"), fingerprint("b")
    actual = [
        similarity
        for (similarity,) in df.select(fingerprint_similarity(a, b)).collect()
    ]
    assert actual == pytest.approx([1, 36 / 44, 20 / 60, 0, 1, 0], abs=0.1)
    assert actual[0] == actual[4] == 1
    assert df.select(
        fingerprint_similarity(a, lit(None).cast("array<int>"))
    ).first() == (None,)
